from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.brute_force import (
    fit_additive,
    argmin_with_tolerance,
    fit_multiplicative,
    route_series,
)
from tests.tables import (
    SPEC,
    collect_by_series,
    collect_column,
    daily_panel,
    packed_panel,
)
from tidecast.operators.packing import hold_out_last, pack_series
from tidecast.operators.smoothing import (
    HOLT,
    HOLT_MULTIPLICATIVE,
    SIMPLE,
    SmoothingSpec,
    holt_winters,
)
from tidecast.plans.demand.smoothing import demand_weekly_holt_winters
from tidecast.plans.routes import smoothing as routes


def search(train, test, grid):
    """Run a grid search and return each candidate's smoothing parameters and holdout MAE."""
    candidates = list(itertools.product(*grid.values()))
    return candidates, [
        np.abs(fit_additive(train, len(test), *params)[0] - test).mean()
        for params in candidates
    ]


def test_simple_initial_state_matches_hand_computed_forecasts(spark):
    series = packed_panel(spark, {"a": [12, 14, 13]})
    level_model = SmoothingSpec(initial_state="simple")
    trend_model = SmoothingSpec("add", initial_state="simple")
    assert collect_column(
        level_model.forecast(level_model.fit(series, SPEC, alpha=0.5), SPEC, 2), "yhat"
    ) == [13, 13]
    fitted = trend_model.fit(series, SPEC, alpha=0.5, beta=0.5)
    assert collect_column(trend_model.forecast(fitted, SPEC, 2), "yhat") == [
        15.03125,
        15.75,
    ]


@pytest.mark.parametrize("trend", [None, "add", "mul"])
@pytest.mark.parametrize("season", [None, "add", "mul"])
def test_each_model_type_extrapolates_matching_noiseless_series(spark, trend, season):
    steps = np.arange(26)
    seasonal = np.resize([0.8, 1.3, 1.0, 0.9], 26)
    base = {
        None: np.full(26, 50.0),
        "add": 50 + 2.0 * steps,
        "mul": 50 * 1.03**steps,
    }[trend]
    y = {None: base, "add": base + 10 * seasonal, "mul": base * seasonal}[season]
    model = SmoothingSpec(trend, season, 4 if season else 1)
    fitted = model.fit(
        packed_panel(spark, {"a": y[:19]}), SPEC, **dict.fromkeys(model.parameters, 0.3)
    )
    assert_allclose(
        collect_column(model.forecast(fitted, SPEC, 7), "yhat"), y[19:], rtol=1e-6
    )


def test_large_smoothing_parameters_preserve_precision_on_long_series(spark):
    y = 300 + np.random.default_rng(1).normal(size=600).cumsum()
    model = holt_winters(12)
    fitted = model.fit(
        packed_panel(spark, {"a": y}), SPEC, alpha=0.9, beta=0.9, gamma=0.9
    )
    expected = brute_force.high_precision_holt_winters(y, 24, (0.9, 0.9, 0.9))
    assert_allclose(
        collect_column(model.forecast(fitted, SPEC, 24), "yhat"), expected, rtol=1e-10
    )


def test_invalid_series_gets_error_status_without_affecting_others(spark):
    series = {
        "good": [1, 2, 4],
        "hole": [1, None, 4],
        "short": [1],
        "zero": [1, 0, 4],
        None: [3, 3, 3],
    }
    fitted = HOLT_MULTIPLICATIVE.fit(
        packed_panel(spark, series), SPEC, alpha=0.5, beta=0.5
    )
    assert collect_column(fitted, "status", ["key"]) == [
        "ok",
        "ok",
        "incomplete",
        "too_short",
        "not_positive",
    ]
    forecasts = collect_column(HOLT_MULTIPLICATIVE.forecast(fitted, SPEC, 1), "yhat")
    assert forecasts == pytest.approx([3, 8, None, None, None])


def test_missing_period_marks_series_incomplete(spark):
    df = daily_panel(spark, {"a": [1, 2, 3]}).filter(col("y") != 2)
    assert (
        SIMPLE.fit(pack_series(df, SPEC), SPEC, alpha=0.5).first()["status"]
        == "incomplete"
    )


def test_search_selects_first_candidate_on_tie_and_none_on_failure(spark):
    full_series = packed_panel(spark, {None: [5] * 8, "short": [1, 2, 3]})
    scores = HOLT.search(
        hold_out_last(full_series, 2), SPEC, {"alpha": [0.2, 0.8], "beta": [0.1, 0.9]}
    )
    assert collect_column(scores, "is_best", ["key", "grid_id"]) == [True] + [False] * 7
    assert HOLT.refit(scores, full_series, SPEC).select(
        "key", "alpha", "n_obs"
    ).collect() == [(None, 0.2, 8)]


def test_rejects_invalid_spec_and_missing_parameters(spark):
    with pytest.raises(ValueError, match="period"):
        SmoothingSpec(season="add")
    with pytest.raises(ValueError, match="beta"):
        HOLT.fit(packed_panel(spark, {"a": [1, 2]}), SPEC, alpha=0.5)


def test_multiplicative_route_forecasts(spark, data_dir):
    forecasts = collect_by_series(
        routes.holt_winters_multiplicative_forecast(spark, data_dir), "route_id", "step"
    )
    train_series = {
        key: y[:120] for key, y in route_series(data_dir).items() if len(y) >= 120
    }
    assert forecasts.keys() == train_series.keys()
    for key, train in train_series.items():
        expected = (
            fit_multiplicative(train, 24, 0.3, 0.3, 0.5) if train.min() > 0 else np.nan
        )
        assert_allclose(forecasts[key]["yhat"], expected, rtol=1e-7)


def test_model_family_selection(spark, odd_dir):
    scores = collect_by_series(
        routes.smoothing_family_choice(spark, odd_dir), "route_id"
    )
    assert set(scores) == {1, 2, 6, 7}
    for key, rows in scores.items():
        y, rows = (
            route_series(odd_dir)[key],
            rows.set_index("model").loc[list(routes.SMOOTHERS)],
        )
        errors = [
            min(search(y[:120], y[120:], grid)[1])
            for _, grid in routes.SMOOTHERS.values()
        ]
        assert_allclose(rows["mae"], errors, atol=1e-6)
        assert list(np.flatnonzero(rows["is_best"])) == [argmin_with_tolerance(errors)]
        assert list(rows[["beta", "gamma"]].count(axis=1)) == [0, 1, 2]


@pytest.mark.parametrize(
    ("trend", "season"), [(None, None), ("mul", None), ("add", "mul"), ("mul", "mul")]
)
def test_incremental_update_matches_fit_on_full_series(spark, trend, season):
    model = SmoothingSpec(trend, season, 3 if season else 1, "simple")
    y = [20 + 2 * n + 5 * (n % 3) for n in range(16)]
    params = dict(zip(model.parameters, (0.6, 0.3, 0.2)))
    initial_fit, full_fit = (
        model.fit(packed_panel(spark, {"a": values}), SPEC, **params)
        for values in (y[:8], y)
    )
    updated_fit = model.advance(initial_fit, daily_panel(spark, {"a": y}), SPEC)
    actual, expected = (
        fitted.select(model.path(lit(4))).first()[0]
        for fitted in (updated_fit, full_fit)
    )
    assert actual == pytest.approx(expected)
