"""Streaming jobs for sales and sales revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, trunc

from tidecast.functions.metrics import absolute_error, symmetric_percentage_error
from tidecast.operators.columns import drop_nulls
from tidecast.plans.demand.panel import (
    DAY_KEY,
    DEMAND,
    VALIDATION_START,
    drop_null_keys,
)
from tidecast.sources.keyed_table import partition_by_bucket, partition_by_month
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import DEMAND_HISTORY, DEMAND_REVISIONS
from tidecast.streaming.sinks import accumulate_totals, for_each_batch

_LATEST_SCHEMA = (
    "store bigint, item bigint, sale_date date, revision_id bigint, received_at timestamp_ntz,"
    " units bigint, revision_count bigint"
)
_FORECAST_SCHEMA = "store bigint, item bigint, predicted double"
_MONTH_KEY = ["store", "month_start"]
_REVISION_DEDUP_KEY = ["sale_date", "revision_id"]
_ERROR_TOTALS_SCHEMA = "store bigint, month_start date, pair_count bigint, absolute_errors double, percentage_errors double"


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision and the revision count per store, item and day into ``latest_revisions``.

    Redelivered revisions are deduplicated against ``seen_revisions``, however late they arrive. Both
    tables are partitioned by sale month, and each batch reads and writes only the affected partitions.
    """
    outputs = OutputStore(spark, output_dir, "revision-stream")
    month_partition = partition_by_month("sale_date")
    seen_table = outputs.keyed_table(
        "seen_revisions",
        _REVISION_DEDUP_KEY,
        "sale_date date, revision_id bigint",
        month_partition,
    )
    latest_table = outputs.keyed_table(
        "latest_revisions", DAY_KEY, _LATEST_SCHEMA, month_partition
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        seen_partitions = seen_table.around(batch)
        latest_partitions = latest_table.around(batch)
        new_revisions = batch.distinct().join(
            seen_partitions.read(), _REVISION_DEDUP_KEY, "left_anti"
        )
        latest_partitions.upsert(
            _merge_revisions(new_revisions, latest_partitions.read()), batch_id
        )
        seen_partitions.upsert(new_revisions.select(*_REVISION_DEDUP_KEY), batch_id)

    for_each_batch(
        drop_null_keys(DEMAND_REVISIONS.stream(spark, data_dir)), outputs, upsert_batch
    )
    return latest_table.read()


def stream_demand_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track a fixed baseline forecast's MAE and SMAPE per store and month as actual sales arrive.

    The forecast is each series' mean before 2017. The first run saves it to ``standing_forecast``,
    so a restarted job evaluates the same forecast. ``error_totals`` holds the running sums.
    """
    outputs = OutputStore(spark, output_dir, "error-monitor")
    required_columns = [*DAY_KEY, "units"]
    is_training = col("sale_date") < VALIDATION_START
    forecast_table = outputs.keyed_table(
        "standing_forecast",
        DEMAND.keys,
        _FORECAST_SCHEMA,
        partition_by_bucket(*DEMAND.keys),
    )
    if not forecast_table.exists():
        train_df = drop_nulls(
            DEMAND_HISTORY.read(spark, data_dir), required_columns
        ).filter(is_training)
        forecast_table.replace(
            train_df.groupBy(*DEMAND.keys).agg(avg("units").alias("predicted"))
        )

    actuals = drop_nulls(
        DEMAND_HISTORY.stream(spark, data_dir), required_columns
    ).filter(~is_training)
    totals_table = outputs.keyed_table(
        "error_totals",
        _MONTH_KEY,
        _ERROR_TOTALS_SCHEMA,
        partition_by_month("month_start"),
    )
    return accumulate_totals(
        actuals,
        outputs,
        totals_table,
        lambda batch: _aggregate_forecast_errors(batch, forecast_table.read()),
    ).select(
        *_MONTH_KEY,
        "pair_count",
        (col("absolute_errors") / col("pair_count")).alias("mae"),
        (col("percentage_errors") / col("pair_count")).alias("smape"),
    )


def _merge_revisions(new_revisions: DataFrame, stored: DataFrame) -> DataFrame:
    affected_rows = stored.join(
        new_revisions.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi"
    )
    revisions = new_revisions.withColumn("revision_count", lit(1)).unionByName(
        affected_rows
    )
    latest_per_day = revisions.groupBy(*DAY_KEY).agg(
        F.max(struct("received_at", "revision_id", "units")).alias("newest"),
        F.sum("revision_count").alias("revision_count"),
    )
    return latest_per_day.select(*DAY_KEY, "newest.*", "revision_count")


def _aggregate_forecast_errors(actuals: DataFrame, forecast: DataFrame) -> DataFrame:
    # Rows of a series with the same units have the same error, so pre-aggregate them to reduce the join shuffle.
    month_start = trunc("sale_date", "month").alias("month_start")
    pairs = (
        actuals.groupBy(*DEMAND.keys, month_start, "units")
        .count()
        .join(forecast, list(DEMAND.keys))
    )
    weight = col("count")
    return pairs.groupBy(*_MONTH_KEY).agg(
        F.sum(weight).alias("pair_count"),
        F.sum(weight * absolute_error("units", "predicted")).alias("absolute_errors"),
        F.sum(weight * symmetric_percentage_error("units", "predicted")).alias(
            "percentage_errors"
        ),
    )
