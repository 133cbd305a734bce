"""CSV ingestion for hourly load readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.ordering import number_within_series
from tidecast.plans.load import panel
from tidecast.sources.csv import infer_numeric_types, read_csv
from tidecast.sources.outputs import OutputStore


def ingest_load(
    spark: SparkSession, readings_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the readings and add a zero-based ``row_index`` in time order within each zone.

    Writes valid rows to the ``readings`` table and rows with malformed timestamps to ``quarantine``.
    """
    outputs = OutputStore(spark, output_dir, "load-ingest")
    raw_df = infer_numeric_types(
        read_csv(spark, readings_csv, multiline=True), keep_text=("read_at",)
    )
    outputs.table("quarantine", panel.rejected(raw_df))
    return outputs.table(
        "readings",
        number_within_series(panel.accepted(raw_df), panel.LOAD, "row_index"),
    )
