"""Readers, series spec and validation dates for the demand panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.columns import append, drop_nulls
from tidecast.operators.resample import complete_calendar
from tidecast.series import DAILY, SeriesSpec
from tidecast.sources.tables import DEMAND_FUTURE, DEMAND_HISTORY

DEMAND = SeriesSpec(("store", "item"), "sale_date", "units", DAILY)
DAY_KEY = list(DEMAND.row_key)

# Validate on Q1 2017 because the forecast period is Q1 2018.
VALIDATION_START = date(2017, 1, 1)
VALIDATION_END = date(2017, 4, 1)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null store, item or sale date."""
    return drop_nulls(df, DAY_KEY)


def read_demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history and future rows, including duplicates and null keys."""
    return append(
        DEMAND_HISTORY.read(spark, data_dir), DEMAND_FUTURE.read(spark, data_dir)
    )


def read_daily_sales(
    spark: SparkSession, data_dir: str, partition_by_series: bool = False
) -> DataFrame:
    """Read the history, deduplicated to one row per store, item and day by keeping the maximum units.

    With ``partition_by_series``, per-series windows reuse the same shuffle, but one task reads all of a series' duplicates.
    """
    history = drop_null_keys(DEMAND_HISTORY.read(spark, data_dir))
    if partition_by_series:
        history = history.repartition(*DEMAND.keys)
    return history.groupBy(*DAY_KEY).agg(F.max("units").alias("units"))


def read_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`read_daily_sales` rows plus the days to forecast, each with its minimum ``id``."""
    grouped = drop_null_keys(read_demand_rows(spark, data_dir)).groupBy(*DAY_KEY)
    return grouped.agg(F.min("id").alias("id"), F.max("units").alias("units"))


def read_gap_filled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily sales over each series' full date range, filling missing days and null units with 0."""
    return complete_calendar(read_daily_sales(spark, data_dir), DEMAND).fillna(
        {"units": 0}
    )
