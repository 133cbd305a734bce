"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each call processes the files added since the previous call with the same ``output_dir`` and returns
the table. No job sets a watermark, so late rows are never dropped and the result is independent of
batching and arrival order. An interrupted job resumes without losing or duplicating rows.
"""
