"""Ingestion of the demand CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.columns import append
from tidecast.sources.csv import read_csv
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import DEMAND_FUTURE, DEMAND_HISTORY


def ingest_demand(
    spark: SparkSession,
    history_csv: str,
    future_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Union the history and future CSV files and write them to the typed ``demand`` table.

    No rows are dropped. History rows have a null ``id``, and future rows have null ``units``.
    """
    history = read_csv(spark, history_csv, DEMAND_HISTORY.schema)
    future = read_csv(spark, future_csv, DEMAND_FUTURE.schema)
    return OutputStore(spark, output_dir, "demand-ingest").table(
        "demand", append(history, future)
    )
