from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from tests.brute_force import fit_additive, evaluate_arima, route_series
from tests.tables import collect_by_series, read_output
from tidecast.plans.routes import arima as routes
from tidecast.plans.routes.smoothing import holt_winters_search
from tidecast.plans.routes.studies import (
    classical_model_comparison,
    passenger_forecast_job,
)

COEFFICIENT_GRID = (-0.99, -0.9, -0.6, -0.3, 0, 0.3, 0.6, 0.9, 0.99)


def assert_local_maximum(y, loglik, fixed_params, factors):
    """Assert that perturbing one coefficient, keeping the model stationary and invertible, does not improve ``loglik``."""
    for (name, coefficients), step in itertools.product(factors.items(), (-1e-3, 1e-3)):
        for perturbed in np.asarray(coefficients) + step * np.eye(len(coefficients)):
            if (
                np.abs(
                    np.roots(np.r_[1, -perturbed if name.endswith("ar") else perturbed])
                ).max()
                < 1
            ):
                assert (
                    evaluate_arima(
                        y, 0, **fixed_params, **{**factors, name: perturbed}
                    )[0]
                    < loglik + 0.01
                )


def test_seasonal_route_forecasts_use_global_likelihood_maximum(spark, data_dir):
    forecasts = collect_by_series(
        routes.route_seasonal_arima_forecast(spark, data_dir), "route_id", "step"
    )
    train_series = {
        key: y[:120]
        for key, y in route_series(data_dir).items()
        if len(y) >= 120 and np.ptp(y)
    }
    assert forecasts.keys() == train_series.keys()
    for key, train in train_series.items():
        first_row = forecasts[key].iloc[0]
        loglik, _, expected = evaluate_arima(
            train, 24, 1, 1, ma=[first_row["theta"]], sma=[first_row["seasonal_theta"]]
        )
        assert_allclose(forecasts[key]["yhat"], expected, rtol=1e-7)
        assert all(
            evaluate_arima(train, 0, 1, 1, ma=[m], sma=[s])[0] <= loglik
            for m in COEFFICIENT_GRID
            for s in COEFFICIENT_GRID
        )


def test_passenger_job_refits_holt_winters_on_all_months(spark, odd_dir, tmp_path):
    forecasts = collect_by_series(
        passenger_forecast_job(spark, odd_dir, str(tmp_path)), "route_id", "step"
    )
    for best in holt_winters_search(spark, odd_dir).filter("is_best").collect():
        rows = forecasts.pop(best["route_id"])
        params = [best["alpha"], best["beta"], best["gamma"]]
        assert_allclose(
            rows["yhat"],
            fit_additive(route_series(odd_dir)[best["route_id"]], 6, *params)[0],
        )
        assert_allclose(rows.loc[:, "alpha":], [[*params, best["mae"]]] * 6, atol=1e-9)
    assert not forecasts
    assert set(read_output(spark, tmp_path, "quarantine")["route_id"]) == {
        8,
        9,
        10,
        11,
        12,
    }
    assert set(read_output(spark, tmp_path, "short_routes")["route_id"]) == {3, 4, 5}
    assert (
        read_output(spark, tmp_path, "holdout_report")
        .query("route_id == 1")["mae"]
        .count()
        == 7
    )


def test_model_comparison_forecasts_with_lowest_mae_model(spark, odd_dir, tmp_path):
    forecasts = collect_by_series(
        classical_model_comparison(spark, odd_dir, str(tmp_path)), "route_id", "step"
    )
    for key, ranking in (
        read_output(spark, tmp_path, "ranking").sort_values("place").groupby("route_id")
    ):
        assert ranking["mae"].round(6).is_monotonic_increasing
        assert list(forecasts[key]["step"]) == [1, 2, 3, 4, 5, 6]
        assert list(forecasts[key]["ranking"].iloc[0]) == list(ranking["model"])
        assert set(forecasts[key]["model"]) == {ranking["model"].iloc[0]}
    assert set(forecasts[6]["model"]) == {"ses"}
    steps = np.arange(144, 150)
    expected = (500 + 4 * steps) * (1 + 0.2 * np.sin(steps * math.tau / 12))
    assert_allclose(forecasts[1]["yhat"], expected, rtol=0.05)
