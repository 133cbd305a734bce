"""Data profiling for the demand tables: counts, summary statistics, previews and weekly patterns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, month, trunc

from tidecast.operators import ordering, profile
from tidecast.operators.autocorrelation import autocorrelations
from tidecast.operators.columns import drop_nulls
from tidecast.operators.decomposition import decompose
from tidecast.operators.quantiles import approx_quantiles
from tidecast.plans.demand.panel import (
    DEMAND,
    read_demand_rows,
    read_daily_sales,
    read_gap_filled_sales,
    drop_null_keys,
)
from tidecast.sources.tables import DEMAND_HISTORY

# Two years in whole weeks, matching the model's longest lag.
MAX_LAG = 728

_RAW_DEMAND_SPEC = replace(DEMAND, tie_break=("units", "id"))


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, size, nulls, distinct values and range across history and future rows."""
    return profile.profile_columns(read_demand_rows(spark, data_dir))


def store_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items per store to check that the panel is complete."""
    df = drop_nulls(read_demand_rows(spark, data_dir), ["store"])
    return profile.grouped_distinct_count(df, ["store"], "item")


def demand_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean, median and spread of units per store and item, including duplicates."""
    df = drop_nulls(read_demand_rows(spark, data_dir), DEMAND.keys)
    return profile.grouped_stats(df, DEMAND.keys, "units")


def demand_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize units per series and month of the year to show seasonality."""
    df = drop_null_keys(read_demand_rows(spark, data_dir)).withColumn(
        "month", month("sale_date")
    )
    return profile.grouped_stats(df, [*DEMAND.keys, "month"], "units")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly row counts and approximate distinct counts of stores, items and series."""
    df = drop_null_keys(DEMAND_HISTORY.read(spark, data_dir))
    return df.groupBy(trunc("sale_date", "month").alias("month_start")).agg(
        count("*").alias("row_count"),
        profile.approx_distinct_count("store").alias("store_count"),
        profile.approx_distinct_count("item").alias("item_count"),
        profile.approx_distinct_count("store", "item").alias("series_count"),
    )


def approx_store_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of units per store and month of the year, within 1% rank error."""
    df = drop_nulls(
        DEMAND_HISTORY.read(spark, data_dir), ["store", "sale_date", "units"]
    )
    quantiles = approx_quantiles("units", [0.5, 0.95], rank_error=0.01)
    return df.groupBy("store", month("sale_date").alias("month")).agg(
        count("*").alias("value_count"),
        quantiles[0].alias("units_median"),
        quantiles[1].alias("units_p95"),
    )


def demand_sort_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based global and per-series row numbers in panel order."""
    index_cols = ("row_index", "series_index")
    numbered = ordering.number_panel(
        read_demand_rows(spark, data_dir), _RAW_DEMAND_SPEC, *index_cols
    )
    return numbered.select(*index_cols, *_RAW_DEMAND_SPEC.row_key)


def demand_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the sorted panel."""
    sort_cols = _RAW_DEMAND_SPEC.row_key
    return ordering.head_tail(
        read_demand_rows(spark, data_dir).select(*sort_cols), sort_cols
    )


def demand_series_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five days of each series."""
    heads = ordering.series_head(read_daily_sales(spark, data_dir), DEMAND)
    return heads.select("store", "item", "place", "sale_date", "units")


def demand_weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series of at least two weeks into trend, weekly seasonality and residual."""
    return decompose(read_gap_filled_sales(spark, data_dir), DEMAND, period=7)


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at lags up to two years, for choosing lag features and seasonal periods."""
    return autocorrelations(read_daily_sales(spark, data_dir), DEMAND, MAX_LAG)
