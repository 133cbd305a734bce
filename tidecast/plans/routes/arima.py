"""Seasonal ARIMA models per route."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, get, lit, when

from tidecast.operators.arima import ORDERS, fit_outcome, seasonal_arima
from tidecast.operators.arima_inference import ArimaInference
from tidecast.plans import grids
from tidecast.plans.routes import panel
from tidecast.plans.routes.panel import HORIZON, ROUTES, SEASONAL_PERIOD
from tidecast.sources.outputs import OutputStore

SEASONAL_ARIMA = seasonal_arima(SEASONAL_PERIOD)


def route_seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 24-month SARIMA(0,1,1)(0,1,1) forecast alongside the actuals.

    Routes that are all zeros after first and seasonal differencing have no residuals to model and are
    excluded. Routes whose fit diverges are retained with null forecasts.
    """
    series_df = panel.trainable(spark, data_dir)
    models_df = SEASONAL_ARIMA.fit(series_df, ROUTES, HORIZON, d=1, q=1, sd=1, sq=1)
    coefficients = {"theta": get("ma", 0), "seasonal_theta": get("sma", 0)}
    models_df = models_df.filter(col("status") != "constant").withColumns(coefficients)
    return SEASONAL_ARIMA.forecast(models_df, ROUTES, HORIZON, keep=list(coefficients))


def route_forecast_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the :func:`route_seasonal_arima_forecast` forecast with 95% prediction intervals and coverage flags.

    Writes the result to ``intervals`` and the fraction of actuals covered at each step to ``coverage``.
    """
    outputs = OutputStore(spark, output_dir, "route-intervals")
    fits = ArimaInference.fit(
        SEASONAL_ARIMA,
        panel.trainable(spark, data_dir),
        ROUTES,
        HORIZON,
        d=1,
        q=1,
        sd=1,
        sq=1,
    )
    df = fits.intervals(HORIZON, keep=["status", "ma1", "sma1", "sigma2"]).filter(
        col("status") != "constant"
    )
    interval_cols = ["yhat", "std_error", "yhat_low", "yhat_high", "is_covered"]
    estimate_cols = [
        col("ma1").alias("theta"),
        col("sma1").alias("seasonal_theta"),
        "sigma2",
    ]
    intervals_df = outputs.table(
        "intervals",
        df.select(
            "route_id", "step", "month_start", "actual", *interval_cols, *estimate_cols
        ),
    )
    coverage = avg(col("is_covered").cast("int")).alias("covered_share")
    outputs.table(
        "coverage",
        intervals_df.groupBy("step").agg(
            count("is_covered").alias("actual_count"), coverage
        ),
    )
    return intervals_df


def sarima_search_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 64 SARIMA orders (each 0 or 1) per route, keeping failed fits and flagging the lowest AIC."""
    return _search_sarima_orders(
        panel.trainable(spark, data_dir), "aic", ["sigma2", "loglik", "aic"]
    )


def sarima_search_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 64 SARIMA orders (each 0 or 1) per route, flagging the lowest holdout MAE."""
    return _search_sarima_orders(
        panel.load_scorable_series(spark, data_dir), "mae", ["mae"]
    )


def _search_sarima_orders(
    series_df: DataFrame, metric: Literal["aic", "mae"], score_cols: Sequence[str]
) -> DataFrame:
    models_df = SEASONAL_ARIMA.search(series_df, ROUTES, grids.SEASONAL_ARIMA, metric)
    coefficients = [
        when(col(metric).isNotNull(), coalesce(get(name, 0), lit(0.0))).alias(name)
        for name in ("ar", "ma", "sar", "sma")
    ]
    status = fit_outcome(metric).alias("status")
    return models_df.select(
        "route_id", *ORDERS, status, *coefficients, *score_cols, "is_best"
    )
