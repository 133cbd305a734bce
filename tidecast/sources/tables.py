"""Input table definitions and schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Table:
    """An input table stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up new files as they arrive."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source treats a plain path as a directory; a glob can also match a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


DEMAND_HISTORY = Table(
    "demand_history", "sale_date date, store bigint, item bigint, units bigint"
)
DEMAND_FUTURE = Table(
    "demand_future", "id bigint, sale_date date, store bigint, item bigint"
)
DEMAND_REVISIONS = Table(
    "demand_revisions",
    "revision_id bigint, received_at timestamp_ntz, sale_date date, store bigint, item bigint,"
    " units bigint",
)
MERCHANT_DAYS = Table(
    "merchant_days",
    "row_id bigint, transaction_date string, merchant_id bigint, total_transaction bigint,"
    " total_paid double",
)
LOAD_READINGS = Table(
    "load_readings", "reading_id bigint, zone_id bigint, read_at string, load_mw double"
)
STATION_READINGS = Table(
    "station_readings", "station_id bigint, sampled_on date, co2 double"
)
ROUTE_MONTHS = Table(
    "route_months", "route_id bigint, travel_month string, total_passengers bigint"
)
EVENT_DAYS = Table("event_days", "event_name string, event_date date")
