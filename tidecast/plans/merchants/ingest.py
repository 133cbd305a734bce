"""CSV ingestion for the merchant export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidecast.plans.merchants import panel
from tidecast.sources.csv import read_csv
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import MERCHANT_DAYS


def ingest_merchants(
    spark: SparkSession, export_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Split a CSV export into valid and invalid rows, reading its unnamed first column as the row index.

    Writes parsed valid rows to ``merchant_days`` and raw invalid rows to ``quarantine``. Returns all
    rows, parsed, with a ``status`` column.
    """
    outputs = OutputStore(spark, output_dir, "merchant-ingest")
    raw_df = read_csv(
        spark, export_csv, MERCHANT_DAYS.schema, index="row_id", multiline=True
    )
    valid_df = outputs.table("merchant_days", panel.accepted(raw_df))
    quarantined_df = outputs.table("quarantine", panel.rejected(raw_df))
    return panel.parse_merchant_rows(quarantined_df).unionByName(
        valid_df.withColumn("status", lit("ok"))
    )
