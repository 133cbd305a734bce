"""Exponential smoothing for every series of a panel: simple, Holt and Holt-Winters.

Given level l, trend b and the latest seasonal term s for the period's position in the cycle, an
additive model computes the error e = y - (l + b + s) for each observation y and updates

    l' = l + b + alpha e        b' = b + alpha beta e        s' = s + gamma e

A multiplicative trend or season is a factor instead of a term. Each fitted model is one row.
Forecasts and scores are column expressions over that row, so they also work on persisted models.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    get,
    lit,
    log,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tidecast.functions.numeric import finite
from tidecast.kernels.smoothing import ModelSpec, fit_smoothing
from tidecast.operators.columns import null_safe_join
from tidecast.operators.fitting import fit_candidates, repartition_across_cores
from tidecast.operators.packing import explode_forecasts, has_history
from tidecast.operators.selection import holdout_mae, mark_best, parameter_grid
from tidecast.series import SeriesSpec

Component = Literal["add", "mul"] | None
Grid = Mapping[str, Sequence[float]]

_STATE_SCHEMA = (
    "initial_level double, initial_trend double, initial_season array<double>,"
    " final_level double, final_trend double, final_season array<double>, sse double, converged boolean"
)
_ACCUMULATOR_SCHEMA = (
    "struct<final_level: double, final_trend: double, final_season: array<double>,"
    " steps: array<struct<yhat: double, actual: double, trend: double>>>"
)
# Below this SSE a fit is treated as perfect, and its AIC and BIC are not meaningful.
_PERFECT_FIT_SSE = 1e-6


@dataclass(frozen=True)
class SmoothingSpec:
    """Specification of an exponential smoothing model.

    Attributes:
        period: the number of periods in a seasonal cycle.
        initial_state: 'estimated' uses the initial state that minimizes squared one-step error. 'simple'
            derives it from the first two cycles, which is cheaper and as accurate on long series.
    """

    trend: Component = None
    season: Component = None
    period: int = 1
    initial_state: Literal["estimated", "simple"] = "estimated"

    def __post_init__(self) -> None:
        if not {self.trend, self.season} <= {"add", "mul", None}:
            raise ValueError("trend and season must each be 'add', 'mul' or None")
        if (self.season is None) != (self.period == 1) or self.period < 1:
            raise ValueError(
                "a season needs a period above 1, and a period needs a season"
            )
        if self.initial_state not in ("estimated", "simple"):
            raise ValueError("initial_state must be 'estimated' or 'simple'")

    @property
    def parameters(self) -> list[str]:
        """Names of the smoothing parameters used by this model."""
        return ["alpha", *["beta"] * bool(self.trend), *["gamma"] * bool(self.season)]

    def fit(
        self, packed: DataFrame, spec: SeriesSpec, **params: float | Column
    ) -> DataFrame:
        """Fit one model per series. Each smoothing parameter is a constant or a column of ``packed``.

        Each model has its initial and final states, ``sse``, ``aic``, ``bic`` and a ``status``:
        'ok', or 'incomplete', 'too_short' or 'not_positive' with null results.
        ``converged`` is false if initial state estimation reached its iteration limit.
        """
        self._check(params)
        fields = [
            lit(params[name]).cast("double").alias(name) for name in self.parameters
        ]
        return self._fit(packed, spec, array(struct(*fields)))

    def search(self, packed: DataFrame, spec: SeriesSpec, grid: Grid) -> DataFrame:
        """Run a grid search, returning one model per series and ``grid_id`` with holdout ``mae`` and ``is_best``."""
        self._check(grid)
        ranges = {
            name: [float(value) for value in grid[name]] for name in self.parameters
        }
        models = self._fit(packed, spec, parameter_grid(**ranges))
        return mark_best(models.withColumn("mae", self.holdout_mae()), spec.keys, "mae")

    def refit(
        self, scores: DataFrame, packed: DataFrame, spec: SeriesSpec
    ) -> DataFrame:
        """Fit ``packed`` with the best grid search parameters, keeping their score as ``holdout_mae``."""
        best_params = scores.filter("is_best").select(
            *spec.keys, *self.parameters, col("mae").alias("holdout_mae")
        )
        param_cols = {name: col(name) for name in self.parameters}
        return self.fit(
            null_safe_join(packed, best_params, spec.keys), spec, **param_cols
        )

    def advance(
        self, models: DataFrame, observations: DataFrame, spec: SeriesSpec
    ) -> DataFrame:
        """Incrementally update models with ``observations`` after their last period, without refitting.

        ``observations`` must have at most one row per series and period. A missing period advances the
        state with zero error. Returns only the updated models, with their new final states, ``n_obs``
        and ``steps``: each period's time, ``yhat``, ``actual`` and updated ``trend``.
        """
        period_index = spec.calendar.index
        first_period = col("_first")
        values_by_period = map_from_entries(
            collect_list(
                struct(
                    period_index(col(spec.time)), finite(col(spec.value).cast("double"))
                )
            )
        )
        joined = null_safe_join(
            models,
            observations.groupBy(*spec.keys).agg(values_by_period.alias("_values")),
            spec.keys,
        )
        last_period = array_max(map_keys("_values"))
        joined = joined.withColumn(
            "_first", period_index(col("start")) + col("n_obs")
        ).filter(last_period >= first_period)
        actuals = transform(
            sequence(first_period, last_period),
            lambda period: try_element_at("_values", period),
        )
        trend = col("final_trend") if self.trend else lit(0.0)
        season = col("final_season") if self.season else array(lit(0.0))
        updated_state = aggregate(
            actuals,
            struct("final_level", trend, season, array()).cast(_ACCUMULATOR_SCHEMA),
            self._correct,
        )

        def add_timestamp(step: Column, offset: Column) -> Column:
            fields = [step[name].alias(name) for name in ("yhat", "actual", "trend")]
            return struct(
                spec.calendar.start(first_period + offset).alias(spec.time), *fields
            )

        n_obs = (last_period - period_index(col("start")) + 1).alias("n_obs")
        state_cols = [
            f"_moved.{name}"
            for name in ("final_level", "final_trend", "final_season")
            if name in models.columns
        ]
        return joined.withColumn("_moved", updated_state).select(
            *spec.keys,
            "start",
            n_obs,
            *self.parameters,
            *state_cols,
            transform("_moved.steps", add_timestamp).alias("steps"),
        )

    def _correct(self, state: Column, actual: Column) -> Column:
        """Advance the state by one period and record the step, rotating the next seasonal term to the front."""
        level, trend, season = (
            state[f"final_{component}"] for component in ("level", "trend", "season")
        )
        alpha, beta, gamma = (
            col(name) if name in self.parameters else 0.0
            for name in ("alpha", "beta", "gamma")
        )
        base = level * trend if self.trend == "mul" else level + trend
        seasonal_term = season[0]
        yhat = base * seasonal_term if self.season == "mul" else base + seasonal_term
        error = zeroifnull(actual - yhat)
        correction = alpha * (
            try_divide(error, seasonal_term) if self.season == "mul" else error
        )
        trend += beta * (
            try_divide(correction, level) if self.trend == "mul" else correction
        )
        seasonal_term += gamma * (
            try_divide(error, base) if self.season == "mul" else error
        )
        step = struct(yhat.alias("yhat"), actual.alias("actual"), trend.alias("trend"))
        rotated_season = concat(F.slice(season, 2, self.period), array(seasonal_term))
        return struct(
            base + correction,
            trend,
            rotated_season,
            concat(state["steps"], array(step)),
        ).cast(_ACCUMULATOR_SCHEMA)

    def forecast(
        self, models: DataFrame, spec: SeriesSpec, steps: int, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return one forecast row per model and step; see :func:`tidecast.operators.packing.explode_forecasts`."""
        return explode_forecasts(models, spec, self.path(lit(steps)), keep)

    def path(self, steps: Column) -> Column:
        """Return a model's first ``steps`` forecasts as an array."""
        placeholders = array_repeat(lit(0), steps)
        return transform(
            placeholders, lambda _, index: finite(self._forecast_at(index + 1))
        )

    def holdout_mae(self) -> Column:
        """Compute a model's mean absolute error on its holdout values."""
        return holdout_mae(self._forecast_at)

    @property
    def _form(self) -> ModelSpec:
        return ModelSpec(
            bool(self.trend), self.period, self.trend == "mul", self.season == "mul"
        )

    def _forecast_at(self, step: Column) -> Column:
        value = col("final_level")
        trend = col("final_trend")
        if self.trend:
            value = (
                value * F.pow(trend, step)
                if self.trend == "mul"
                else value + trend * step
            )
        if self.season:
            seasonal_term = get("final_season", (step - 1) % self.period)
            value = (
                value * seasonal_term if self.season == "mul" else value + seasonal_term
            )
        return value

    def _check(self, params: Mapping[str, object]) -> None:
        if set(params) != set(self.parameters):
            raise ValueError(f"{self} takes {self.parameters}, not {list(params)}")

    def _fit(
        self, packed: DataFrame, spec: SeriesSpec, candidates: Column
    ) -> DataFrame:
        status = when(
            ~has_history(self.period * (2 if self.trend or self.season else 1)),
            "too_short",
        )
        if "mul" in (self.trend, self.season):
            status = status.when(array_min("history") <= 0, "not_positive")
        kernel = partial(
            fit_smoothing, form=self._form, estimate=self.initial_state == "estimated"
        )
        series = repartition_across_cores(packed, *spec.keys)
        models = fit_candidates(
            series, candidates, status.otherwise("ok"), kernel, _STATE_SCHEMA
        )

        unused_components = [
            component
            for component in ("trend", "season")
            if getattr(self, component) is None
        ]
        unused_cols = [
            f"{prefix}_{component}"
            for prefix in ("initial", "final")
            for component in unused_components
        ]
        # Level and trend each count a smoothing parameter and an initial value; seasonality counts its terms.
        n_params = 2 + 2 * bool(self.trend) + self.period * bool(self.season)
        n_obs = col("n_obs")
        likelihood_term = when(
            col("sse") >= _PERFECT_FIT_SSE, n_obs * log(col("sse") / n_obs)
        )
        criteria = {
            "aic": likelihood_term + 2 * n_params,
            "bic": likelihood_term + log(n_obs) * n_params,
        }
        return models.drop(*unused_cols).withColumns(criteria)


SIMPLE = SmoothingSpec()
HOLT = SmoothingSpec(trend="add")
HOLT_MULTIPLICATIVE = SmoothingSpec(trend="mul")


def holt_winters(period: int, form: Literal["add", "mul"] = "add") -> SmoothingSpec:
    """Create a Holt-Winters spec whose trend and seasonality are both additive or both multiplicative."""
    return SmoothingSpec(trend=form, season=form, period=period)
