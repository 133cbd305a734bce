"""Exponential smoothing. A state array has a level row, a trend row and one row per seasonal term."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidecast.kernels.innovations import compute_innovations
from tidecast.kernels.lanes import (
    differencing_polynomial,
    integrate,
    count_active_lanes,
    multiply_polynomials,
    gather_rows,
)
from tidecast.kernels.newton import minimise

_SSE_TOLERANCE = 1e-12


class ModelSpec(NamedTuple):
    """The trend and seasonal structure of a model. Non-seasonal models have period 1 and one seasonal term of 0."""

    has_trend: bool
    period: int
    trend_multiplies: bool
    season_multiplies: bool


def fit_smoothing(
    y: np.ndarray,
    lengths: np.ndarray,
    settings: dict[str, np.ndarray],
    form: ModelSpec,
    estimate: bool,
) -> dict[str, np.ndarray]:
    """Fit each lane, initialising by least squares if ``estimate`` is set, otherwise from its first two cycles."""
    params = _stack_params(settings, "alpha", "beta", "gamma")
    converged = np.ones(len(lengths), bool)
    if estimate and not (form.trend_multiplies or form.season_multiplies):
        initial_state, final_state, sse = _solve_additive(y, lengths, params, form)
    else:
        initial_state = _heuristic_initial_state(y, form)
        if estimate:
            initial_state, converged = _optimise_initial_state(
                initial_state, y, lengths, params, form
            )
        final_state, sse = _smooth(
            initial_state, y, np.arange(len(lengths)), lengths, params, form
        )
        final_state[2:] = _align_seasonal_terms(final_state, lengths)
    result = {"sse": sse, "converged": converged}
    for prefix, state in (("initial", initial_state), ("final", final_state)):
        components = {"level": state[0], "trend": state[1], "season": state[2:]}
        result |= {
            f"{prefix}_{component}": values for component, values in components.items()
        }
    return result


def _stack_params(settings: dict[str, np.ndarray], *names: str) -> np.ndarray:
    return np.stack(
        [settings.get(name, np.zeros(len(settings["alpha"]))) for name in names]
    )


def _align_seasonal_terms(state: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rotate each lane's seasonal terms to start at the phase after its last observation."""
    period = len(state) - 2
    return gather_rows(np.tile(state[2:], (2, 1)), lengths % period, period)


def _update_state(
    state: np.ndarray, t: int, values: np.ndarray, params: np.ndarray, form: ModelSpec
) -> np.ndarray:
    """Update the active lanes' states in place from ``values``; return the forecasts made before the update."""
    n_active = len(values)
    level = state[0, :n_active]
    trend = state[1, :n_active]
    seasonal = state[2 + t % form.period, :n_active]
    base = level * trend if form.trend_multiplies else level + trend
    forecast = base * seasonal if form.season_multiplies else base + seasonal
    error = values - forecast
    correction = params[0, :n_active] * (
        error / seasonal if form.season_multiplies else error
    )
    trend += params[1, :n_active] * (
        correction / level if form.trend_multiplies else correction
    )
    seasonal += params[2, :n_active] * (
        error / base if form.season_multiplies else error
    )
    np.add(base, correction, out=level)
    return forecast


def _smooth(
    state: np.ndarray,
    y: np.ndarray,
    columns: np.ndarray,
    lengths: np.ndarray,
    params: np.ndarray,
    form: ModelSpec,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the error-correction recursion; return the final state and the sum of squared errors (SSE)."""
    state, sse = state.copy(), np.zeros(len(columns))
    for t, n_active in enumerate(count_active_lanes(lengths)):
        values = y[t].take(columns[:n_active])
        sse[:n_active] += np.square(
            values - _update_state(state, t, values, params, form)
        )
    return state, sse


def _heuristic_initial_state(y: np.ndarray, form: ModelSpec) -> np.ndarray:
    """Estimate level and seasonality from the first cycle, and trend from the means of the first two cycles."""
    first_cycle = y[: form.period]
    level = first_cycle.mean(axis=0)
    next_level = (
        y[form.period : 2 * form.period].mean(axis=0) if form.has_trend else level
    )
    if form.trend_multiplies:
        trend = (next_level / level) ** (1 / form.period)
    else:
        trend = (next_level - level) / form.period
    return np.vstack(
        [
            level,
            trend,
            first_cycle / level if form.season_multiplies else first_cycle - level,
        ]
    )


def _optimise_initial_state(
    initial_guess: np.ndarray,
    y: np.ndarray,
    lengths: np.ndarray,
    params: np.ndarray,
    form: ModelSpec,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-SSE initial state and convergence flags. Level and multiplicative terms use a log scale."""
    is_log_scale = np.array(
        [True, form.trend_multiplies] + [form.season_multiplies] * form.period
    )
    # The level makes the last seasonal term redundant, except with multiplicative trend and additive seasonality.
    last_is_free = (
        form.trend_multiplies and not form.season_multiplies and form.period > 1
    )
    free_mask = np.array(
        [True, form.has_trend] + [True] * (form.period - 1) + [last_is_free]
    )

    def apply_offsets(offsets: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        base_state = initial_guess[:, lanes]
        return np.where(
            is_log_scale[:, None],
            base_state * np.exp(offsets),
            base_state + base_state[0] * offsets,
        )

    def relative_sse(offsets: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        _, sse = _smooth(
            apply_offsets(offsets, lanes),
            y,
            lanes,
            lengths[lanes],
            params.take(lanes, 1),
            form,
        )
        return sse / baseline_sse[lanes]

    all_lanes = np.arange(len(lengths))
    x0 = np.zeros(initial_guess.shape[::-1])
    _, baseline_sse = _smooth(initial_guess, y, all_lanes, lengths, params, form)
    offsets, _, converged = minimise(
        relative_sse, x0, np.broadcast_to(free_mask, x0.shape), _SSE_TOLERANCE
    )
    return apply_offsets(offsets.T, all_lanes), converged


def _solve_additive(
    y: np.ndarray, lengths: np.ndarray, params: np.ndarray, form: ModelSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the least-squares initial and final states of an additive model, and its SSE.

    Differencing removes the initial state and leaves a moving average of the errors. The minimum-norm
    errors consistent with those differences are their expected values, so exact forecasting gives the
    final state and backcasting gives the initial state. Unlike the recursion itself, this stays accurate
    for large smoothing parameters, where Holt-Winters amplifies rounding errors exponentially.
    """
    alpha, beta, gamma = params
    ones = np.ones_like(lengths)
    delta = differencing_polynomial(ones * form.has_trend, ones, form.period)
    n_lags = len(delta) - 1
    horizons = np.arange(1, n_lags + 1)[:, None]
    impulse_response = alpha * (1 + beta * horizons) + gamma * (
        horizons % form.period == 0
    )
    ma = multiply_polynomials(delta, np.vstack([ones, impulse_response]))[: n_lags + 1]
    differenced = multiply_polynomials(delta, y)
    bidirectional = np.stack(
        [differenced[n_lags:], gather_rows(differenced, lengths - 1, len(y), -1)],
        axis=1,
    )
    result = compute_innovations(
        ones[None], ma, bidirectional, np.arange(len(lengths)), lengths - n_lags
    )
    initial_forecasts = y[:n_lags] - integrate(
        delta, np.zeros_like(delta[1:]), result.pending[::-1, 1]
    )
    final_forecasts = integrate(
        delta, gather_rows(y, lengths - 1, n_lags, -1), result.pending[:, 0]
    )
    return (
        _state_from_forecasts(initial_forecasts, form),
        _state_from_forecasts(final_forecasts, form),
        result.products[0, 0],
    )


def _state_from_forecasts(forecasts: np.ndarray, form: ModelSpec) -> np.ndarray:
    """Recover the additive state that produces ``forecasts``, with seasonal terms that sum to 0."""
    trend = (forecasts[-1] - forecasts[0]) / form.period * form.has_trend
    detrended = (
        forecasts[: form.period] - trend * np.arange(1, form.period + 1)[:, None]
    )
    level = detrended.mean(axis=0)
    return np.vstack([level, trend, detrended - level])
