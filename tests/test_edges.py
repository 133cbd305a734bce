"""Tests for extreme values, outlier timestamps, failed fits, and presets as plain lists."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit, repeat, transform

from tests.tables import SPEC, collect_column, daily_panel
from tidecast.kernels import newton
from tidecast.operators.history import add_history_features, triangular_means
from tidecast.operators.skew import estimate_lookup_size
from tidecast.plans.routes import arima as routes


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_outlier_outside_window_does_not_affect_triangular_means(spark, kind):
    counts = np.random.default_rng(0).poisson(25, 1826).tolist()
    series = {
        "plain": counts,
        "spike": [10**15, *counts[1:]],
        "worse": [2**62, *counts[1:]],
    }
    df = daily_panel(spark, series).withColumn("y", col("y").cast(kind))
    means = collect_column(
        add_history_features(df, SPEC, triangular_means("y", {"mean": 30})).filter(
            "day > '2020-02-01'"
        ),
        "mean",
    )
    assert means == means[: len(means) // 3] * 3


def test_triangular_means_are_exact_for_large_signed_values(spark):
    values = np.random.default_rng(1).integers(-(2**48), 2**48, 400).tolist()
    window_weights = {"odd": [1, 2, 3, 2, 1], "even": [1, 3, 3, 1]}
    means = triangular_means(
        "y",
        {name: len(weights) for name, weights in window_weights.items()},
        min_values=1,
    )
    result = add_history_features(
        daily_panel(spark, {"large": values}).withColumn("y", col("y").cast("bigint")),
        SPEC,
        means,
    )
    for name, weights in window_weights.items():
        expected = np.convolve(values[:-1], weights, "valid") / sum(weights)
        assert collect_column(result, name)[len(weights) :] == expected.tolist()


def test_minimise_reports_non_convergence_at_iteration_limit():
    initial_points = np.array([[3.0], [5000.0]])
    _, _, converged = newton.minimise(
        lambda points, _: points[0] ** 2, initial_points, np.ones((2, 1), bool), 1e-9
    )
    assert list(converged) == [True, False]


def test_diverged_route_returns_null_forecasts(spark, odd_dir, monkeypatch):
    series_df = routes.panel.trainable(spark, odd_dir).filter("route_id = 1")
    scaled_df = series_df.withColumn(
        "history", transform("history", lambda value: value * 1e200)
    )
    monkeypatch.setattr(routes.panel, "trainable", lambda *_: scaled_df)
    assert [
        row.yhat
        for row in routes.route_seasonal_arima_forecast(spark, odd_dir).collect()
    ] == [None] * 24


def test_wide_rows_count_as_multiple_rows_towards_broadcast_limit(spark):
    assert estimate_lookup_size(spark.range(10)) == 10
    assert (
        estimate_lookup_size(
            spark.range(10).select(array_repeat(repeat(lit("x"), 640), 10))
        )
        > 1000
    )
