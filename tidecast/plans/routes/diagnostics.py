"""Validation and diagnostics for route series before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidecast.operators.decomposition import decompose
from tidecast.operators.regularity import frequency_report, filter_regular_series
from tidecast.operators.skew import join_lookup
from tidecast.operators.splits import positional_split
from tidecast.plans.routes.panel import (
    ROUTES,
    TRAINING_MONTHS,
    SEASONAL_PERIOD,
    dated,
    load_monthly_series,
)
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import ROUTE_MONTHS

_MONTHLY_COLUMN_RENAMES = {
    "bad_times": "bad_months",
    "first_period": "first_month",
    "last_period": "last_month",
    "repeated_periods": "repeated_months",
    "missing_periods": "missing_months",
}


def check_routes(
    raw_df: DataFrame, outputs: OutputStore
) -> tuple[DataFrame, DataFrame]:
    """Write ``frequency_report``, ``monthly_routes`` and ``quarantine``; return the first two."""
    report_df = frequency_report(dated(raw_df.distinct()), ROUTES).withColumnsRenamed(
        _MONTHLY_COLUMN_RENAMES
    )
    report_df = outputs.table("frequency_report", report_df)
    irregular_df = report_df.filter(~col("is_regular")).select("route_id")
    outputs.table(
        "quarantine",
        join_lookup(raw_df, irregular_df, ROUTES.keys, size=irregular_df.count()),
    )
    return report_df, outputs.table(
        "monthly_routes", filter_regular_series(dated(raw_df), ROUTES)
    )


def route_frequency_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each route is a regular monthly series, along with any data quality issues.

    Exact duplicates count once. Regular routes are written to a typed table and the rest are quarantined.
    """
    report_df, _ = check_routes(
        ROUTE_MONTHS.read(spark, data_dir),
        OutputStore(spark, output_dir, "route-check"),
    )
    return report_df


def route_positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the models' split to each regular route: 'train' for the first 120 months, then 'test'."""
    return positional_split(
        load_monthly_series(spark, data_dir), ROUTES, TRAINING_MONTHS
    )


def decompose_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each strictly positive route series into trend, seasonal factor and residual factor."""
    return decompose(
        load_monthly_series(spark, data_dir),
        ROUTES,
        SEASONAL_PERIOD,
        multiplicative=True,
    )
