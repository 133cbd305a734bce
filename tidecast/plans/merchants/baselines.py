"""A weekday-mean baseline for evaluating the merchant model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, weekday

from tidecast.functions import metrics
from tidecast.functions.numeric import to_log_scale
from tidecast.operators.skew import join_lookup
from tidecast.plans.merchants.panel import VALIDATION_START, merchant_days


def merchant_log_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each merchant's mean log transaction count per weekday as a forecast for the last quarter.

    ``log_mae`` is computed on the log scale and ``smape`` on the original scale.
    """
    date_col = col("transaction_date")
    count_col = col("total_transaction")
    daily_df = merchant_days(spark, data_dir).filter(count_col >= 0)
    daily_df = daily_df.withColumns(
        {"weekday": weekday(date_col), "label": to_log_scale(count_col)}
    )
    keys = ["merchant_id", "weekday"]
    baseline_df = (
        daily_df.filter(date_col < VALIDATION_START)
        .groupBy(*keys)
        .agg(avg("label").alias("predicted"))
    )
    predictions_df = join_lookup(
        daily_df.filter(date_col >= VALIDATION_START), baseline_df, keys
    )
    return predictions_df.groupBy("merchant_id").agg(
        count("*").alias("pair_count"),
        metrics.mae("label", "predicted").alias("log_mae"),
        metrics.log_scale_smape("label", "predicted").alias("smape"),
    )
