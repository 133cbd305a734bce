"""Persistence baselines for evaluating the load model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tidecast.functions import metrics
from tidecast.operators.columns import drop_nulls
from tidecast.operators.history import add_history_features, lags
from tidecast.operators.splits import PanelStats
from tidecast.plans.load.features import DAY_LAGS
from tidecast.plans.load.panel import LOAD, readings


def load_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and R2 per zone for one- to three-day persistence forecasts over the last year."""
    readings_df = readings(spark, data_dir)
    panel_stats = PanelStats.of(readings_df, LOAD)
    lagged_df = add_history_features(
        readings_df, LOAD, lags("load_mw", DAY_LAGS), extent=panel_stats
    )
    forecasts = [
        struct(lit(offset).alias("lag_rows"), col(name).alias("predicted"))
        for name, offset in DAY_LAGS.items()
    ]
    test_df = lagged_df.filter(col("ts") >= panel_stats.trailing_cutoff())
    predictions_df = drop_nulls(
        test_df.select("*", inline(array(*forecasts))), ["load_mw", "predicted"]
    )
    return predictions_df.groupBy("zone_id", "lag_rows").agg(
        count("*").alias("pair_count"),
        metrics.mae("load_mw", "predicted").alias("mae"),
        metrics.r2("load_mw", "predicted").alias("r2"),
    )
