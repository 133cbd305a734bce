"""Gap and duplicate detection, and hourly resampling, for load readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.regularity import gap_report
from tidecast.operators.resample import resample_and_backfill
from tidecast.plans.load.panel import LOAD, readings


def load_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and duplicate timestamps per zone, including those caused by daylight saving time."""
    return gap_report(readings(spark, data_dir), LOAD, timedelta(hours=1))


def load_hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one row per zone and hour, averaging duplicates and backfilling missing hours."""
    hourly_df = resample_and_backfill(
        readings(spark, data_dir), LOAD, "reading_count", "load_mean", "load_filled"
    )
    return hourly_df.withColumnRenamed("ts", "hour_start")
