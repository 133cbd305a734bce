"""Queries and end-to-end jobs over the input tables, with one package per dataset.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take an
``output_dir``; rerunning a job overwrites its previous output.
"""
