"""End-to-end route jobs that evaluate every classical model family on the same holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
)

from tidecast.operators.arima import ARIMA, ORDERS
from tidecast.operators.columns import append, union_with_label
from tidecast.operators.packing import has_history, hold_out, pack_series
from tidecast.plans.order_search import order_choices, search_orders
from tidecast.plans.routes.arima import SEASONAL_ARIMA
from tidecast.plans.routes.diagnostics import check_routes
from tidecast.plans.routes.panel import (
    ROUTES,
    TRAINING_MONTHS,
    SEASONAL_PERIOD,
    load_monthly_series,
)
from tidecast.plans.routes.smoothing import (
    HOLT_WINTERS,
    HOLT_WINTERS_MULTIPLICATIVE,
    SMOOTHERS,
    tune_smoothers,
)
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import ROUTE_MONTHS
from tidecast.workspace import materialize

FINAL_HORIZON = 6
ARIMA_FAMILIES = {"arima": ARIMA, "sarima": SEASONAL_ARIMA}


def passenger_forecast_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate routes, tune each model family, refit Holt-Winters on all data and forecast six months.

    Writes the frequency check tables, ``short_routes``, ``arima_scores``, ``holdout_report``
    (the best model of each family and its error) and ``forecast``, which is also returned.
    """
    outputs = OutputStore(spark, output_dir, "passenger-forecast")
    _, monthly_df = check_routes(ROUTE_MONTHS.read(spark, data_dir), outputs)
    packed_df = pack_series(monthly_df, ROUTES)
    is_long_enough = has_history(TRAINING_MONTHS + 1)
    month_count = array_size("history").alias("month_count")
    outputs.table(
        "short_routes",
        packed_df.filter(~is_long_enough).select("route_id", month_count),
    )
    full_series_df = packed_df.filter(is_long_enough)
    split_df = hold_out(full_series_df, TRAINING_MONTHS)

    smoothers_df = materialize(tune_smoothers(split_df), "smoothers")
    holt_winters_df = smoothers_df.filter(col("model") == "holt_winters")
    multiplicative_df = HOLT_WINTERS_MULTIPLICATIVE.refit(
        holt_winters_df, split_df, ROUTES
    )
    multiplicative_df = multiplicative_df.withColumn(
        "mae", HOLT_WINTERS_MULTIPLICATIVE.holdout_mae()
    )
    best_orders = order_choices(
        outputs.table("arima_scores", search_orders(split_df, ROUTES, SEASONAL_PERIOD))
    )
    report_df = append(
        smoothers_df,
        union_with_label(
            {"holt_winters_multiplicative": multiplicative_df, **best_orders}, "model"
        ),
    )
    param_cols = HOLT_WINTERS.parameters
    outputs.table(
        "holdout_report",
        report_df.select("route_id", "model", *param_cols, *ORDERS, "mae"),
    )

    refitted_df = HOLT_WINTERS.refit(holt_winters_df, full_series_df, ROUTES)
    forecast_df = HOLT_WINTERS.forecast(
        refitted_df, ROUTES, FINAL_HORIZON, keep=[*param_cols, "holdout_mae"]
    )
    return outputs.table("forecast", forecast_df.drop("actual"))


def classical_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank five tuned model families per route by holdout error and forecast six months with the best.

    Each forecast row includes the selected ``model``, its ``holdout_mae`` and a ``ranking`` of all
    families from best to worst; ties go to the simpler family. Writes the returned ``forecast`` and
    a ``ranking`` table with each family's rank, error and tuned smoothing parameters or ARIMA orders.
    """
    outputs = OutputStore(spark, output_dir, "model-comparison")
    packed_df = pack_series(load_monthly_series(spark, data_dir), ROUTES)
    full_series_df = materialize(
        packed_df.filter(has_history(TRAINING_MONTHS + 1)), "routes"
    )
    ranking_df = outputs.table(
        "ranking", _rank_model_families(hold_out(full_series_df, TRAINING_MONTHS))
    )

    forecasts = {}
    for name, (smoother, _) in SMOOTHERS.items():
        refitted_df = smoother.refit(
            ranking_df.filter(col("model") == name), full_series_df, ROUTES
        )
        forecasts[name] = smoother.forecast(
            refitted_df, ROUTES, FINAL_HORIZON, keep=["holdout_mae"]
        )
    for name, family in ARIMA_FAMILIES.items():
        refitted_df = family.refit(
            ranking_df.filter(col("model") == name),
            full_series_df,
            ROUTES,
            FINAL_HORIZON,
        )
        forecasts[name] = family.forecast(
            refitted_df, ROUTES, FINAL_HORIZON, keep=["holdout_mae"]
        )
    models_by_rank = sort_array(collect_list(struct("place", "model")))["model"]
    route_rankings_df = ranking_df.groupBy("route_id").agg(
        models_by_rank.alias("ranking")
    )
    return outputs.table(
        "forecast",
        union_with_label(forecasts, "model")
        .drop("actual")
        .join(route_rankings_df, "route_id"),
    )


def _rank_model_families(split_df: DataFrame) -> DataFrame:
    best_orders_df = (
        search_orders(split_df, ROUTES, SEASONAL_PERIOD)
        .filter("least_mae")
        .withColumnRenamed("family", "model")
    )
    best_models_df = append(
        tune_smoothers(split_df),
        best_orders_df.select("route_id", "model", *ORDERS, "mae"),
    )
    complexity = array_position(lit([*SMOOTHERS, *ARIMA_FAMILIES]), col("model"))
    rank = row_number().over(
        ROUTES.whole_series().orderBy(F.round("mae", 6), complexity)
    )
    return best_models_df.withColumn("place", rank).withColumn(
        "is_best", col("place") == 1
    )
