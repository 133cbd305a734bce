"""Exponential smoothing models per store and item, as an alternative to the global model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.backtest import backtest_levels
from tidecast.operators.packing import has_history, hold_out_last, pack_series
from tidecast.operators.smoothing import SmoothingSpec
from tidecast.plans import grids
from tidecast.plans.demand.panel import DEMAND, read_daily_sales, read_gap_filled_sales
from tidecast.workspace import materialize

HORIZON = 90
WEEKLY_HOLT_WINTERS = SmoothingSpec(
    trend="add", season="add", period=7, initial_state="simple"
)
# Boundaries of the four quarters of 2017; each start is inclusive and each end is exclusive.
BACKTEST_BOUNDS = (*[date(2017, month, 1) for month in (1, 4, 7, 10)], date(2018, 1, 1))


def demand_weekly_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune weekly Holt-Winters on a 90-day holdout per series, then refit and forecast the next 90 days."""
    model = WEEKLY_HOLT_WINTERS
    packed = pack_series(read_gap_filled_sales(spark, data_dir), DEMAND)
    series = materialize(
        packed.filter(has_history(HORIZON + 2 * model.period)), "demand-series"
    )
    scores = model.search(hold_out_last(series, HORIZON), DEMAND, grids.HOLT_WINTERS)
    final_models = model.refit(scores, series, DEMAND)
    return model.forecast(
        final_models, DEMAND, HORIZON, [*model.parameters, "holdout_mae"]
    ).drop("actual")


def demand_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ten smoothing levels (``alpha``) per series on each quarter of 2017."""
    return backtest_levels(
        read_daily_sales(spark, data_dir),
        DEMAND,
        grids.SIMPLE["alpha"],
        BACKTEST_BOUNDS,
    )
