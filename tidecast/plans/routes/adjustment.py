"""Seasonal adjustment of passenger counts per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, when

from tidecast.operators.decomposition import adjust_season
from tidecast.plans.routes.diagnostics import check_routes
from tidecast.plans.routes.panel import ROUTES, SEASONAL_PERIOD
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import ROUTE_MONTHS


def route_seasonal_adjustment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select an additive or multiplicative model for each route and remove the seasonal component.

    Routes that are irregular or shorter than two years are excluded and written to ``skipped_routes`` with a
    ``reason``. Also writes the frequency check tables, each route's model type and twelve seasonal indices to
    ``seasonal_terms``, and the result to ``adjusted``.
    """
    outputs = OutputStore(spark, output_dir, "route-adjustment")
    report_df, series_df = check_routes(ROUTE_MONTHS.read(spark, data_dir), outputs)
    reason = when(~col("is_regular"), "irregular").when(
        col("row_count") < 2 * SEASONAL_PERIOD, "too_short"
    )
    outputs.table(
        "skipped_routes", report_df.withColumn("reason", reason).dropna(subset="reason")
    )

    adjusted_df = outputs.table(
        "adjusted", adjust_season(series_df, ROUTES, SEASONAL_PERIOD)
    )
    by_month = adjusted_df.groupBy(
        "route_id", "model", month("month_start").alias("month")
    )
    outputs.table("seasonal_terms", by_month.agg(F.max("seasonal").alias("seasonal")))
    return adjusted_df
