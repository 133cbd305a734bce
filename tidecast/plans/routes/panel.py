"""The route table as monthly time series. Only routes that pass the frequency check are modelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.parsing import strict_month
from tidecast.operators.packing import has_history, has_holdout, hold_out, pack_series
from tidecast.operators.regularity import filter_regular_series
from tidecast.series import MONTHLY, SeriesSpec
from tidecast.sources.tables import ROUTE_MONTHS

ROUTES = SeriesSpec(("route_id",), "month_start", "total_passengers", MONTHLY)
SEASONAL_PERIOD = 12
# Models are trained on each route's first ten years and evaluated on the remainder.
TRAINING_MONTHS = 120
HORIZON = 24


def dated(raw_df: DataFrame) -> DataFrame:
    """Parse ``travel_month`` into a ``month_start`` column, which is null for malformed values."""
    return raw_df.withColumn("month_start", strict_month("travel_month"))


def load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the routes that have exactly one passenger count for every month in their date range."""
    return filter_regular_series(dated(ROUTE_MONTHS.read(spark, data_dir)), ROUTES)


def trainable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load packed series for routes with at least ten years of history, holding out any later months."""
    packed_df = pack_series(load_monthly_series(spark, data_dir), ROUTES)
    return hold_out(packed_df.filter(has_history(TRAINING_MONTHS)), TRAINING_MONTHS)


def load_scorable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the :func:`trainable` series that have a non-empty holdout."""
    return trainable(spark, data_dir).filter(has_holdout())
