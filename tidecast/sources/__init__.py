"""Readers and writers for input tables, CSV files, job outputs and keyed tables with upsert support."""
