"""Resampling and gap filling on a regular calendar.

:func:`resample` aggregates rows map-side before the shuffle and returns one row per period. Series
length is then bounded by the calendar, so the other operators can process each series in one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tidecast.operators.skew import task_count
from tidecast.series import SeriesSpec

# Maximum number of missing periods generated from a single row at a time.
GAP_BLOCK_SIZE = 10_000


def resample(df: DataFrame, spec: SeriesSpec, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per series and non-empty period, with ``spec.time`` set to the period start."""
    period = spec.calendar.index(col(spec.time)).alias(spec.time)
    periods = df.groupBy(*spec.keys, period).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return periods.withColumn(spec.time, spec.calendar.start(col(spec.time)))


def complete_calendar(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add a row for each missing period between a series' first and last periods.

    ``is_added`` flags the new rows, whose other columns are null. Each row is exploded to cover the
    preceding gap, which avoids building and joining a calendar table.
    """
    exploded = _explode_periods(_explode_gap_blocks(df, spec), spec)
    value_cols = df.drop(*spec.keys, spec.time).columns
    masked_values = [
        when(~col("is_added"), col(name)).alias(name) for name in value_cols
    ]
    return exploded.select(*spec.keys, spec.time, *masked_values, "is_added")


def _explode_gap_blocks(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Explode each row into one row per block of periods, covering its own period and the preceding gap."""
    period = spec.calendar.index(col(spec.time))
    with_gaps = df.withColumn(
        "_gap", zeroifnull(period - lag(period).over(spec.window()) - 1)
    )
    return with_gaps.withColumn(
        "_block", explode(sequence(lit(0), "_gap", lit(GAP_BLOCK_SIZE)))
    )


def _explode_periods(blocks: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Explode :func:`_explode_gap_blocks` output into periods, copying values from the row after each gap."""
    exploded = blocks.withColumn(
        "_back",
        explode(sequence("_block", least(col("_block") + GAP_BLOCK_SIZE - 1, "_gap"))),
    )
    period_cols = {
        spec.time: spec.calendar.advance(col(spec.time), -col("_back")),
        "is_added": col("_back") > 0,
    }
    return exploded.withColumns(period_cols)


def backfill(df: DataFrame, spec: SeriesSpec, into: str | None = None) -> DataFrame:
    """Fill nulls with the series' next non-null value, at any distance. Trailing nulls remain null."""
    # A running frame in descending order is linear; an unbounded-following frame would be quadratic.
    descending_window = spec.whole_series().orderBy(
        *[desc(name) for name in spec.order]
    )
    frame = descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(
        into or spec.value, last(spec.value, ignorenulls=True).over(frame)
    )


def resample_and_backfill(
    df: DataFrame, spec: SeriesSpec, count_col: str, mean_col: str, filled_col: str
) -> DataFrame:
    """Return the value count, mean and backfilled mean for every period of each series.

    Window functions run only on non-empty periods. Gap blocks are then repartitioned across the
    cluster, so an outlier timestamp does not force a single task to write millions of periods.
    """
    means = resample(
        df, spec, **{count_col: count(spec.value), spec.value: avg(spec.value)}
    )
    period_spec = replace(spec, tie_break=())
    blocks = _explode_gap_blocks(
        backfill(means, period_spec, into=filled_col), period_spec
    )
    all_periods = _explode_periods(
        blocks.repartition(task_count(df), *period_spec.row_key, "_block"), period_spec
    )
    is_added = col("is_added")
    value_count = when(is_added, 0).otherwise(col(count_col)).alias(count_col)
    return all_periods.select(
        *spec.keys,
        spec.time,
        value_count,
        when(~is_added, col(spec.value)).alias(mean_col),
        filled_col,
    )
