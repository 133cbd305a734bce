"""Exponential smoothing models per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tidecast.operators.columns import union_with_label
from tidecast.operators.selection import mark_best
from tidecast.operators.smoothing import HOLT, SIMPLE, holt_winters
from tidecast.plans import grids
from tidecast.plans.routes import panel
from tidecast.plans.routes.panel import HORIZON, ROUTES, SEASONAL_PERIOD

HOLT_WINTERS = holt_winters(SEASONAL_PERIOD)
HOLT_WINTERS_MULTIPLICATIVE = holt_winters(SEASONAL_PERIOD, "mul")
# Ordered by increasing model complexity, which is also the tie-breaking order.
SMOOTHERS = {
    "ses": (SIMPLE, grids.SIMPLE),
    "holt": (HOLT, grids.HOLT),
    "holt_winters": (HOLT_WINTERS, grids.HOLT_WINTERS),
}


def tune_smoothers(series_df: DataFrame) -> DataFrame:
    """Return the best smoothing parameters for each route and ``model``, with their holdout ``mae``."""
    search_results = {
        name: model.search(series_df, ROUTES, grid)
        for name, (model, grid) in SMOOTHERS.items()
    }
    best_df = union_with_label(search_results, "model").filter("is_best")
    return best_df.select(
        "route_id", "model", *HOLT_WINTERS.parameters, "mae", "is_best"
    )


def holt_winters_multiplicative_forecast(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Forecast 24 months with multiplicative trend and seasonality; null unless all counts are positive."""
    model = HOLT_WINTERS_MULTIPLICATIVE
    fitted_df = model.fit(
        panel.trainable(spark, data_dir), ROUTES, alpha=0.3, beta=0.3, gamma=0.5
    )
    return model.forecast(fitted_df, ROUTES, HORIZON)


def holt_winters_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 125 additive Holt-Winters models per route, flagging the lowest holdout MAE."""
    scores_df = HOLT_WINTERS.search(
        panel.load_scorable_series(spark, data_dir), ROUTES, grids.HOLT_WINTERS
    )
    return scores_df.select(
        "route_id", "grid_id", *HOLT_WINTERS.parameters, "mae", "is_best"
    )


def smoothing_family_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's tuned simple, Holt and Holt-Winters models, flagging the best of the three."""
    complexity = array_position(lit(list(SMOOTHERS)), col("model"))
    tuned_df = tune_smoothers(panel.load_scorable_series(spark, data_dir)).withColumn(
        "complexity", complexity
    )
    return mark_best(tuned_df, ROUTES.keys, "mae", rank="complexity").drop("complexity")
