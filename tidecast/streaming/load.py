"""Streaming jobs for load readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    date_sub,
    element_at,
    explode,
    lit,
    to_date,
    try_element_at,
    when,
)

from tidecast.operators.columns import drop_nulls
from tidecast.plans.load.features import DAY_LAGS, WEEK_MEAN, WEEK_ROWS
from tidecast.plans.load.panel import LOAD, accepted
from tidecast.sources.keyed_table import partition_by_bucket, partition_by_month
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import LOAD_READINGS
from tidecast.streaming.recent import update_recent_rows
from tidecast.streaming.sinks import accumulate_totals, merge_batches

_MEANS_SCHEMA = "zone_id bigint, window_start timestamp_ntz, reading_count bigint, load_sum double, load_mean double"
_LATEST_SCHEMA = (
    "zone_id bigint, reading_id bigint, ts timestamp_ntz, load_mw double, load_lag1 double,"
    " load_lag2 double, load_lag3 double, load_rolling_mean_7d double,"
    " recent array<struct<ts: timestamp_ntz, reading_id: bigint, load_mw: double>>"
)


def stream_load_sliding_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each zone's mean load over 7-day windows, starting every midnight, into ``sliding_means``."""
    loads = drop_nulls(accepted(LOAD_READINGS.stream(spark, data_dir)), ["load_mw"])
    outputs = OutputStore(spark, output_dir, "load-means")
    table = outputs.keyed_table(
        "sliding_means",
        ["zone_id", "window_start"],
        _MEANS_SCHEMA,
        partition_by_month("window_start"),
    )
    mean = col("load_sum") / col("reading_count")
    return accumulate_totals(
        loads, outputs, table, _aggregate_weekly_windows, load_mean=mean
    ).drop("load_sum")


def stream_load_latest_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each zone's latest reading, lags and 7-day rolling mean into ``latest_features``."""
    outputs = OutputStore(spark, output_dir, "load-latest")
    table = outputs.keyed_table(
        "latest_features", LOAD.keys, _LATEST_SCHEMA, partition_by_bucket("zone_id")
    )
    readings = accepted(LOAD_READINGS.stream(spark, data_dir))
    return merge_batches(readings, outputs, table, _update_latest_features).drop(
        "recent"
    )


def _aggregate_weekly_windows(loads: DataFrame) -> DataFrame:
    """Sum and count loads per zone and 7-day window, pre-aggregating by day to explode fewer rows."""
    daily_totals = loads.groupBy("zone_id", to_date("ts").alias("day")).agg(
        count("*").alias("n"), F.sum("load_mw").alias("sum")
    )
    window_start = date_sub("day", "back").cast("timestamp_ntz").alias("window_start")
    by_window = daily_totals.withColumn("back", explode(lit(list(range(7))))).groupBy(
        "zone_id", window_start
    )
    return by_window.agg(
        F.sum("n").alias("reading_count"), F.sum("sum").alias("load_sum")
    )


def _update_latest_features(batch: DataFrame, stored: DataFrame) -> DataFrame:
    loads = col("recent.load_mw")
    latest_reading = element_at("recent", -1)
    # Nulls propagate through the sum on purpose: the mean of an incomplete week must be null.
    week_sum = aggregate(loads, lit(0.0), lambda acc, load: acc + load)
    return update_recent_rows(batch, stored, LOAD, WEEK_ROWS).withColumns(
        {
            **{name: latest_reading[name] for name in ("reading_id", "ts", "load_mw")},
            **{
                name: try_element_at(loads, lit(-1 - lag))
                for name, lag in DAY_LAGS.items()
            },
            WEEK_MEAN: when(array_size(loads) == WEEK_ROWS, week_sum / WEEK_ROWS),
        }
    )
