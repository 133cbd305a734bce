"""Unoptimized reference implementations of the per-series models, written from their definitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd


def station_series(data_dir: str) -> dict[int, pd.Series]:
    samples = pd.read_parquet(f"{data_dir}/station_readings.parquet")
    samples = samples[np.isfinite(samples["co2"])]
    samples.index = pd.to_datetime(samples["sampled_on"])
    return {
        key: rows["co2"].resample("MS").mean().bfill()
        for key, rows in samples.groupby("station_id")
    }


def split_stations(data_dir: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the training and holdout values for stations with at least 24 training months."""
    splits = {
        key: (y[:"1997"], y["1998":"2001"])
        for key, y in station_series(data_dir).items()
    }
    return {
        key: (train.values, test.values)
        for key, (train, test) in splits.items()
        if len(train) >= 24
    }


def route_series(data_dir: str) -> dict[int, np.ndarray]:
    """Return the passenger series for routes with valid, consecutive months and no nulls."""
    rows = pd.read_parquet(f"{data_dir}/route_months.parquet").drop_duplicates()
    series_by_route = {}
    for key, route in rows.sort_values("travel_month").groupby("route_id"):
        months = route["travel_month"]
        if (
            route.notna().all(axis=None)
            and months.str.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])").all()
        ):
            if list(months) == list(
                pd.period_range(months.min(), months.max(), freq="M").astype(str)
            ):
                series_by_route[key] = route["total_passengers"].to_numpy(float)
    return series_by_route


def months_after(month: pd.Timestamp, count: int) -> list[date]:
    return list(pd.date_range(month, periods=count + 1, freq="MS")[1:].date)


def run_additive_smoothing(y, state, alpha, beta, gamma, steps):
    """Run additive exponential smoothing from ``state`` and return the one-step errors and forecasts."""
    level, trend, *season = state
    errors = []
    for t, value in enumerate(y):
        season_idx = t % len(season)
        errors.append(value - (level + trend + season[season_idx]))
        level, trend = (
            level + trend + alpha * errors[-1],
            trend + alpha * beta * errors[-1],
        )
        season[season_idx] = season[season_idx] + gamma * errors[-1]
    return errors, [
        level + h * trend + season[(len(y) + h - 1) % len(season)]
        for h in range(1, steps + 1)
    ]


def fit_additive(y, steps, alpha, beta=None, gamma=None, period=12):
    """Return the forecasts, fitted initial state and SSE.

    The errors are linear in the initial state, so it is fitted by linear least squares.
    """
    state_size = 2 + (period if gamma else 1)
    free_indices = [0, *([1] if beta else []), *range(2, state_size - 1)]
    params = (alpha, beta or 0, gamma or 0)
    zero_state_errors, _ = run_additive_smoothing(y, np.zeros(state_size), *params, 0)
    jacobian, _ = run_additive_smoothing(
        np.zeros(len(y)), np.eye(state_size)[:, free_indices], *params, 0
    )
    state = np.zeros(state_size)
    state[free_indices] = np.linalg.lstsq(
        np.array(jacobian), -np.array(zero_state_errors), rcond=0
    )[0]
    errors, forecasts = run_additive_smoothing(y, state, *params, steps)
    return np.array(forecasts), state, float(np.square(errors).sum())


def high_precision_holt_winters(y, steps, params, period=12) -> np.ndarray:
    """Compute the forecasts of :func:`fit_additive` with 80-digit precision."""
    with localcontext(prec=80):
        y, params = [Decimal(value) for value in y], [
            Decimal(param) for param in params
        ]
        basis = np.array(
            [
                [Decimal(int(i == j)) for j in range(period + 1)]
                for i in range(period + 2)
            ]
        )
        zero_state_errors = np.array(
            run_additive_smoothing(y, basis[-1, :1].repeat(period + 2), *params, 0)[0]
        )
        jacobian = np.array(run_additive_smoothing([0] * len(y), basis, *params, 0)[0])
        system = jacobian.T @ np.column_stack([jacobian, -zero_state_errors])
        for row in range(period + 1):
            pivot = system[row] / system[row, row]
            system -= np.outer(system[:, row], pivot)
            system[row] = pivot
        return np.array(
            run_additive_smoothing(y, basis @ system[:, -1], *params, steps)[1], float
        )


def fit_multiplicative(y, steps, alpha, beta, gamma=None, period=12) -> np.ndarray:
    """Forecast with a multiplicative trend and, if ``gamma`` is set, seasonality, fitted by Gauss-Newton."""
    period, gamma = (period, gamma) if gamma else (1, 0)

    def run_smoothing(log_state):
        level, growth, *season = *np.exp(log_state), 1.0
        errors = []
        for t, value in enumerate(y):
            base, factor = level * growth, season[t % period]
            errors.append(value - base * factor)
            new_level = alpha * value / factor + (1 - alpha) * base
            level, growth = new_level, beta * new_level / level + (1 - beta) * growth
            season[t % period] = gamma * value / base + (1 - gamma) * factor
        forecasts = [
            level * growth**h * season[(len(y) + h - 1) % period]
            for h in range(1, steps + 1)
        ]
        return np.array(errors), np.array(forecasts)

    log_state = np.log([y[period - 1], 1, *(y[: period - 1] / y[period - 1])])
    for _ in range(40):
        jacobian = (
            run_smoothing(log_state[:, None] + 1e-20j * np.eye(len(log_state)))[0].imag
            / 1e-20
        )
        log_state = (
            log_state - np.linalg.lstsq(jacobian, run_smoothing(log_state)[0])[0]
        )
    return run_smoothing(log_state)[1]


def argmin_with_tolerance(scores: Sequence[float]) -> int:
    return next(
        index for index, score in enumerate(scores) if score <= min(scores) + 1e-6
    )


def evaluate_arima(
    y, steps, d=0, sd=0, ar=(), ma=(), sar=(), sma=(), mu=0.0, period=12
):
    """Return the log-likelihood, error variance and forecasts for fixed coefficients, using a dense covariance matrix."""

    def seasonal_poly(coefficients):
        return np.r_[1, np.kron(coefficients, np.eye(period)[-1])]

    ar_poly = np.convolve(np.r_[1, -np.array(ar)], seasonal_poly(-np.array(sar)))
    ma_poly = np.convolve(np.r_[1, ma], seasonal_poly(sma))
    diff_poly = np.ones(1)
    for factor in [[1, -1]] * d + [seasonal_poly([-1])] * sd:
        diff_poly = np.convolve(diff_poly, factor)
    w = np.convolve(y, diff_poly, "valid") - mu
    num_obs, lags = len(w), np.arange(len(w) + steps)
    covariance = _autocovariances(ar_poly, ma_poly, len(lags))[
        np.abs(lags[:, None] - lags)
    ]
    weights = np.linalg.solve(covariance[:num_obs, :num_obs], w)
    variance = w @ weights / num_obs
    log_determinant = np.linalg.slogdet(covariance[:num_obs, :num_obs])[1]
    extended_y = list(y)
    for diff_forecast in covariance[num_obs:, :num_obs] @ weights + mu:
        extended_y.append(
            diff_forecast - np.dot(diff_poly[1:], extended_y[: -len(diff_poly) : -1])
        )
    loglik = -(num_obs * (math.log(math.tau * variance) + 1) + log_determinant) / 2
    return loglik, variance, np.array(extended_y[len(y) :])


def _autocovariances(
    ar_poly: np.ndarray, ma_poly: np.ndarray, num_lags: int
) -> np.ndarray:
    impulse = np.zeros(len(ma_poly))
    for lag in range(len(ma_poly)):
        impulse[lag] = ma_poly[lag] - sum(
            ar_poly[i] * impulse[lag - i] for i in range(1, min(lag + 1, len(ar_poly)))
        )
    num_lags = max(num_lags, len(ar_poly), len(ma_poly))
    equations = np.zeros((num_lags, num_lags))
    constants = np.zeros(num_lags)
    for ar_lag, coefficient in enumerate(ar_poly):
        equations[
            np.arange(num_lags), np.abs(np.arange(num_lags) - ar_lag)
        ] += coefficient
    constants[: len(ma_poly)] = np.correlate(ma_poly, impulse, "full")[
        len(ma_poly) - 1 :
    ]
    return np.linalg.solve(equations, constants)


def dickey_fuller(y: np.ndarray) -> tuple[float, int]:
    """Return the augmented Dickey-Fuller statistic and lag order, fitting one regression per order."""
    diffs = np.diff(y)

    def regress(lags: int, start: int):
        rows = np.arange(start, len(diffs))
        x = np.column_stack(
            [
                y[rows],
                np.ones(len(rows)),
                *[diffs[rows - k] for k in range(1, lags + 1)],
            ]
        )
        coefficients, (sse,), *_ = np.linalg.lstsq(x, diffs[rows])
        std_error = math.sqrt(sse / (len(rows) - lags - 2)) * np.linalg.norm(
            np.linalg.pinv(x)[0]
        )
        return (
            len(rows) * math.log(sse / len(rows)) + 2 * lags,
            coefficients[0] / std_error,
        )

    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    lags = min(range(max_lags + 1), key=lambda order: regress(order, max_lags)[0])
    return regress(lags, lags)[1], lags
