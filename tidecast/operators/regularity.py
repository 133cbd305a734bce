"""Data quality checks for series regularity, which row-based lags and models assume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lead,
    lit,
    when,
)

from tidecast.operators.columns import union_with_label
from tidecast.series import SeriesSpec

QUALITY_ISSUES = ("bad_times", "null_values", "repeated_periods", "missing_periods")


def frequency_report(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Report each series' row count, time range, ``QUALITY_ISSUES`` counts and ``is_regular`` flag.

    ``bad_times`` counts null timestamps, which the strict parsers return for malformed input.
    """
    period_counts = df.groupBy(
        *spec.keys, spec.calendar.index(col(spec.time)).alias("period")
    ).agg(count("*").alias("rows"), count(spec.value).alias("values"))
    period, row_count = col("period"), col("rows")
    expected_periods = coalesce(F.max(period) - F.min(period) + 1, lit(0))
    report = period_counts.groupBy(*spec.keys).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(period.isNull(), row_count).otherwise(0)).alias("bad_times"),
        F.sum(row_count - col("values")).alias("null_values"),
        spec.calendar.start(F.min(period)).alias("first_period"),
        spec.calendar.start(F.max(period)).alias("last_period"),
        count_if(period.isNotNull() & (row_count > 1)).alias("repeated_periods"),
        (expected_periods - count(period)).alias("missing_periods"),
    )
    return report.withColumn("is_regular", greatest(*QUALITY_ISSUES) == 0)


def filter_regular_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Keep series with exactly one value per period in their time range, after deduplicating equal rows."""
    value = col(spec.value)
    period = col("_period")
    periods = df.groupBy(
        *spec.keys, spec.calendar.index(col(spec.time)).alias("_period")
    ).agg(
        F.max(value).alias(spec.value),
        ((count(value) == count("*")) & (F.min(value) == F.max(value))).alias(
            "_is_single"
        ),
    )
    series_window = spec.whole_series()
    expected_periods = (
        F.max(period).over(series_window) - F.min(period).over(series_window) + 1
    )
    is_valid = bool_and(col("_is_single") & period.isNotNull()).over(series_window)
    flagged = periods.withColumn(
        "_is_regular", is_valid & (count("*").over(series_window) == expected_periods)
    )
    time = spec.calendar.start(period).alias(spec.time)
    return flagged.filter("_is_regular").select(*spec.keys, time, value)


def gap_report(df: DataFrame, spec: SeriesSpec, step: timedelta) -> DataFrame:
    """Report the gaps and duplicate timestamps that make row offsets differ from time offsets.

    Returns one row per series, timestamp and ``fault``. A ``repeat`` is a timestamp shared by
    ``fault_size`` rows. A ``gap`` is a timestamp whose successor, ``next_<time>``, is more than
    ``step`` later, leaving ``fault_size`` readings missing.

    Timestamps are bucketed by ``step``. A gap cannot fit inside a bucket, so only each bucket's last
    timestamp is compared with the next bucket's first. This bounds the window partition size by the
    number of buckets, regardless of the sampling rate.
    """
    time = col(spec.time)
    next_time_col = f"next_{spec.time}"
    fault_size = col("fault_size")
    time_counts = df.groupBy(*spec.keys, time).agg(count("*").alias("fault_size"))

    def steps_between(start: Column, end: Column) -> Column:
        return (end - start).cast("interval second").cast(
            "bigint"
        ) / step.total_seconds()

    bucket = floor(
        steps_between(lit("1970-01-01").cast(df.schema[spec.time].dataType), time)
    )
    buckets = df.groupBy(*spec.keys, bucket).agg(
        F.min(time).alias("_first"), F.max(time).alias(spec.time)
    )
    gaps = buckets.withColumn(
        next_time_col, lead("_first").over(spec.whole_series().orderBy("_first"))
    )
    gaps = gaps.withColumn(
        "fault_size", ceil(steps_between(time, col(next_time_col))) - 1
    )
    issues = union_with_label(
        {
            "gap": gaps.filter(fault_size > 0),
            "repeat": time_counts.filter(fault_size > 1),
        },
        "fault",
    )
    return issues.select(*spec.keys, time, "fault", next_time_col, fault_size)
