"""Streaming jobs for daily merchant records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, element_at, lit

from tidecast.functions.calendar import calendar_features
from tidecast.operators.backtest import smoothed_level
from tidecast.operators.columns import drop_nulls
from tidecast.operators.history import decay_horizon
from tidecast.plans.merchants.panel import MERCHANTS, accepted, rejected
from tidecast.sources.keyed_table import partition_by_bucket
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import MERCHANT_DAYS
from tidecast.streaming.recent import update_recent_rows
from tidecast.streaming.sinks import append_streams, merge_batches

ALPHA = 0.5
# Counts are below 2^63, so all rows beyond this lookback contribute less than 2^-63 to the level in total.
_SES_LOOKBACK_ROWS = decay_horizon(ALPHA, bits=128)
_LEVEL_SCHEMA = (
    "merchant_id bigint, value_count bigint, last_date date, yhat double,"
    " recent array<struct<transaction_date: date, row_id: bigint, total_transaction: bigint>>"
)


def stream_merchant_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid rows with calendar features to ``merchant_days`` and invalid rows to ``quarantine``."""
    raw_stream = MERCHANT_DAYS.stream(spark, data_dir)
    streams = {
        "merchant_days": accepted(raw_stream).withColumns(
            calendar_features(MERCHANTS.time)
        ),
        "quarantine": rejected(raw_stream),
    }
    return append_streams(streams, OutputStore(spark, output_dir, "merchant-stream"))[
        "merchant_days"
    ]


def stream_merchant_ses_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each merchant's next-day simple exponential smoothing (SES) forecast into ``levels``.

    Values are smoothed in date order, not arrival order.
    """
    outputs = OutputStore(spark, output_dir, "merchant-levels")
    table = outputs.keyed_table(
        "levels", MERCHANTS.keys, _LEVEL_SCHEMA, partition_by_bucket("merchant_id")
    )
    valid_days = drop_nulls(
        accepted(MERCHANT_DAYS.stream(spark, data_dir)), [MERCHANTS.value]
    )
    return merge_batches(
        valid_days.drop("total_paid"), outputs, table, _update_ses_levels
    ).drop("recent")


def _update_ses_levels(batch: DataFrame, stored: DataFrame) -> DataFrame:
    stored_counts = stored.select("merchant_id", "value_count")
    counts = (
        batch.groupBy("merchant_id").count().join(stored_counts, "merchant_id", "left")
    )
    merchant_state = update_recent_rows(
        batch, stored, MERCHANTS, _SES_LOOKBACK_ROWS
    ).join(counts, "merchant_id")
    return merchant_state.select(
        "merchant_id",
        (col("count") + coalesce("value_count", lit(0))).alias("value_count"),
        element_at("recent", -1)["transaction_date"].alias("last_date"),
        smoothed_level(
            col("recent.total_transaction").cast("array<double>"), ALPHA
        ).alias("yhat"),
        "recent",
    )
