"""Data profiling and summary statistics for exploratory analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    month,
    stddev_samp,
    struct,
    xxhash64,
    year,
)

from tidecast.functions import ColumnOrName
from tidecast.operators.quantiles import exact_quantiles
from tidecast.series import SeriesSpec

STATISTICS = ("sum", "mean", "median", "std")
# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def approx_distinct_count(*columns: str) -> Column:
    """Estimate the number of distinct combinations of ``columns`` using a fixed-size HyperLogLog sketch."""
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, row, null and exact distinct counts, and min and max as strings."""
    row_count = count("*")
    summaries = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - count(df[name])).alias("null_count"),
            count_distinct(df[name]).alias("distinct_count"),
            F.min(df[name]).cast("string").alias("min_value"),
            F.max(df[name]).cast("string").alias("max_value"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))


def grouped_distinct_count(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact number of distinct non-null values per group, as ``<value_col>_count``."""
    return df.groupBy(*keys).agg(count_distinct(value_col).alias(f"{value_col}_count"))


def grouped_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the sum, mean, exact median and sample standard deviation per group, as ``<value_col>_<stat>``."""
    aggregates = {
        "sum": total(value_col),
        "mean": avg(value_col),
        "std": stddev_samp(value_col),
    }
    stats = exact_quantiles(df, keys, value_col, [0.5], aggregates)
    stats = stats.withColumn("median", col("quantiles")[0])
    return stats.select(
        *keys, *[col(name).alias(f"{value_col}_{name}") for name in STATISTICS]
    )


def seasonal_profile(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute :func:`grouped_stats` per series, year and month, then average each month across years."""
    keys = spec.keys
    time_col = spec.time
    value_col = spec.value
    year_month_df = df.select(
        *keys, year(time_col).alias("year"), month(time_col).alias("month"), value_col
    )
    monthly_stats = grouped_stats(year_month_df, [*keys, "year", "month"], value_col)
    averages = [avg(f"{value_col}_{name}").alias(f"avg_{name}") for name in STATISTICS]
    return monthly_stats.groupBy(*keys, "month").agg(
        count("*").alias("year_count"), *averages
    )


def yearly_counts(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Count ``rows`` per group and calendar ``year``."""
    return df.groupBy(*keys, year(time_col).alias("year")).agg(count("*").alias("rows"))


def pivot_yearly_counts(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Pivot row counts into one row per group and one column per year. Empty cells are null.

    Year is the pivot column because its cardinality is bounded, while the number of groups grows with the data.
    """
    return yearly_counts(df, keys, time_col).groupBy(*keys).pivot("year").sum("rows")
