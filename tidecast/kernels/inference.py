"""Exact one-step errors, log-likelihood gradients and forecast variances for fitted ARIMA models.

``settings`` holds each lane's parameters by name: ``sigma2``, ``mu`` and the coefficients ``ar1``, ``ma1``, etc.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from tidecast.kernels.arima import FACTORS, polynomials
from tidecast.kernels.innovations import compute_innovations
from tidecast.kernels.lanes import (
    differencing_polynomial,
    integrate,
    multiply_polynomials,
    pad_rows,
)

ModelParams = dict[str, np.ndarray]
Orders = Mapping[str, int]

_FINITE_DIFF_STEP = 1e-6


def term_names(orders: Orders) -> list[str]:
    """Return the coefficient names for the given model orders, followed by ``sigma2``."""
    return [
        f"{name}{lag + 1}"
        for name, order in FACTORS.items()
        for lag in range(orders[order])
    ] + ["sigma2"]


def _build_polynomials(
    settings: ModelParams, orders: Orders, period: int
) -> list[np.ndarray]:
    """Build the differencing, autoregressive and moving-average polynomials."""
    ones = np.ones(len(settings["sigma2"]), int)
    factors = {
        name: np.vstack(
            [
                1.0 * ones,
                *[settings[f"{name}{lag + 1}"] for lag in range(orders[order])],
            ]
        )
        for name, order in FACTORS.items()
    }
    for name in ("ar", "sar"):
        factors[name][1:] *= -1
    return [
        differencing_polynomial(ones * orders["d"], ones * orders["sd"], period),
        *polynomials(factors, period),
    ]


def _standardised_residuals(
    y: np.ndarray,
    lengths: np.ndarray,
    settings: ModelParams,
    orders: Orders,
    period: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the differenced series' standardised one-step errors and prediction variances, padded with NaN."""
    delta, ar, ma = _build_polynomials(settings, orders, period)
    differenced = (
        multiply_polynomials(delta, y)[len(delta) - 1 : len(y)] - settings["mu"]
    )
    errors, variances = np.full((2, *differenced.shape), np.nan)

    def record_step(t: int, error: np.ndarray, covariance: np.ndarray) -> None:
        errors[t, : error.shape[1]], variances[t, : error.shape[1]] = (
            error[0],
            covariance[0],
        )

    compute_innovations(
        ar,
        ma,
        differenced[:, None],
        np.arange(len(lengths)),
        lengths - len(delta) + 1,
        record_step,
    )
    variances *= settings["sigma2"]
    return errors / np.sqrt(variances), variances


def gradients(
    y: np.ndarray,
    lengths: np.ndarray,
    settings: ModelParams,
    orders: Orders,
    period: int,
) -> ModelParams:
    """Return the gradient of each differenced value's log-density with respect to each model term."""

    def log_densities(name: str, perturbation: float) -> np.ndarray:
        residuals, variances = _standardised_residuals(
            y, lengths, settings | {name: settings[name] + perturbation}, orders, period
        )
        return -(np.log(variances) + residuals**2) / 2

    names = term_names(orders)
    grads = [
        (log_densities(n, _FINITE_DIFF_STEP) - log_densities(n, -_FINITE_DIFF_STEP))
        / (2 * _FINITE_DIFF_STEP)
        for n in names[:-1]
    ]
    grads.append(
        (_standardised_residuals(y, lengths, settings, orders, period)[0] ** 2 - 1)
        / (2 * settings["sigma2"])
    )
    return {f"{name}_slope": grad for name, grad in zip(names, grads)}


def one_step_errors(
    y: np.ndarray,
    lengths: np.ndarray,
    settings: ModelParams,
    orders: Orders,
    period: int,
) -> ModelParams:
    """Return the standardised one-step error of each differenced value."""
    return {"error": _standardised_residuals(y, lengths, settings, orders, period)[0]}


def forecast_errors(
    y: np.ndarray,
    lengths: np.ndarray,
    settings: ModelParams,
    orders: Orders,
    period: int,
    steps: int,
) -> ModelParams:
    """Return the exact standard error at each forecast horizon by summing the variance due to future innovations."""
    delta, ar, ma = _build_polynomials(settings, orders, period)
    n_obs = lengths - len(delta) + 1
    size = max(len(ar), len(ma), 2)
    covariances = np.zeros((steps, len(lengths), size))

    def record_step(t: int, _: np.ndarray, covariance: np.ndarray) -> None:
        forecast_lanes = np.flatnonzero(n_obs[: covariance.shape[1]] <= t)
        covariances[t - n_obs[forecast_lanes], forecast_lanes] = covariance[
            :, forecast_lanes
        ].T

    compute_innovations(
        ar,
        ma,
        np.zeros((len(y) + steps, 1, 1)),
        np.zeros_like(n_obs),
        n_obs + steps,
        record_step,
    )
    integrated_ar = multiply_polynomials(delta, ar)
    variances = np.zeros((steps, len(lengths)))
    for step, covariance in enumerate(covariances):
        responses = integrate(
            integrated_ar,
            np.zeros_like(integrated_ar[1:]),
            pad_rows(covariance.T, size + steps)[: steps - step],
        )
        variances[step:] += responses**2 / covariance[:, 0]
    return {"std_errors": np.sqrt(variances * settings["sigma2"])}
