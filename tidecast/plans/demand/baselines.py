"""Seasonal naive baseline forecast: units sold on the same weekday one year earlier."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, date_add, when

from tidecast.functions import metrics
from tidecast.operators.columns import append, drop_nulls
from tidecast.operators.ordering import top_k
from tidecast.operators.skew import join_lookup
from tidecast.plans.demand import panel
from tidecast.plans.demand.panel import (
    DAY_KEY,
    DEMAND,
    VALIDATION_END,
    VALIDATION_START,
)
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import DEMAND_FUTURE, DEMAND_HISTORY

SEASONAL_LAG = timedelta(weeks=52)


def demand_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's MAE, SMAPE and R2 on the validation quarter, per store and item."""
    pairs = _validation_pairs(spark, data_dir)
    return pairs.groupBy(*DEMAND.keys).agg(
        count("*").alias("pair_count"),
        metrics.mae("actual", "predicted").alias("mae"),
        metrics.smape("actual", "predicted").alias("smape"),
        metrics.r2("actual", "predicted").alias("r2"),
    )


def worst_forecast_series(
    spark: SparkSession, data_dir: str, limit: int = 25
) -> DataFrame:
    """Return the series with the highest baseline SMAPE, for manual review."""
    errors = demand_baseline_errors(spark, data_dir).drop("mae", "r2")
    return top_k(errors, [F.round("smape", 6).desc(), *DEMAND.keys], limit)


def demand_baseline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline forecast for every requested id to the ``baseline_forecast`` CSV.

    Falls back to the series mean when the prior-year value is missing.
    """
    requests = DEMAND_FUTURE.read(spark, data_dir)
    history = panel.drop_null_keys(DEMAND_HISTORY.read(spark, data_dir))
    # Shift history forward a year so one aggregation both deduplicates it and matches it to the requested days.
    shifted_history = history.withColumn(
        "sale_date", date_add("sale_date", SEASONAL_LAG.days)
    )
    daily = append(shifted_history, drop_nulls(requests, DEMAND.keys)).groupBy(*DAY_KEY)
    daily = daily.agg(F.max("units").alias("units"), count("id").alias("requests"))
    sales = daily.withColumn(
        "sales", coalesce("units", avg("units").over(DEMAND.whole_series()))
    )
    requested_sales = sales.filter(col("requests") > 0).select(*DAY_KEY, "sales")
    forecast = join_lookup(requests, requested_sales, DAY_KEY, "left").select(
        "id", "sales"
    )
    return OutputStore(spark, output_dir, "demand-baseline").csv(
        "baseline_forecast", forecast
    )


def _validation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each validation day's actual units with the prior-year value.

    Only the two relevant quarters are read. Shifting the earlier one forward lets a single
    aggregation both deduplicate days and pair them.
    """
    sale_date = col("sale_date")
    is_validation = (sale_date >= VALIDATION_START) & (sale_date < VALIDATION_END)
    is_prior_year = (sale_date >= VALIDATION_START - SEASONAL_LAG) & (
        sale_date < VALIDATION_END - SEASONAL_LAG
    )
    target_day = when(is_validation, sale_date).otherwise(
        date_add(sale_date, SEASONAL_LAG.days)
    )
    history = panel.drop_null_keys(DEMAND_HISTORY.read(spark, data_dir)).filter(
        is_validation | is_prior_year
    )
    pairs = history.groupBy(*DEMAND.keys, target_day.alias("target_day")).agg(
        F.max(when(is_validation, col("units"))).alias("actual"),
        F.max(when(is_prior_year, col("units"))).alias("predicted"),
    )
    return pairs.dropna()
