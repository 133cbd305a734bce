"""Exact finite-sample one-step prediction of a stationary ARMA process.

The Schur recursion factors the covariance matrix one column at a time, at a cost per observation
that is linear in the number of lags (Morf, Sidhu and Kailath 1974). It needs only the autocovariances,
so it is equally accurate for invertible and non-invertible moving averages.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tidecast.kernels.lanes import count_active_lanes, pad_rows


class Innovations(NamedTuple):
    """The result of one pass over the data, assuming unit error variance.

    Attributes:
        products: sums of cross-products of the channels' standardised prediction errors.
        log_determinant: log-determinant of the data's covariance matrix.
        pending: contribution of the observed data to each future value of each channel. Integrating
            it by the autoregressive polynomial, with zero initial conditions, gives the forecasts.
    """

    products: np.ndarray
    log_determinant: np.ndarray
    pending: np.ndarray


def compute_innovations(
    ar: np.ndarray,
    ma: np.ndarray,
    data: np.ndarray,
    columns: np.ndarray,
    lengths: np.ndarray,
    callback: Callable[[int, np.ndarray, np.ndarray], None] | None = None,
) -> Innovations:
    """Run one-step prediction of ``data[time, channel, columns[lane]]`` under the model ar(B) x = ma(B) e.

    ``callback`` receives each time index, its errors, and their covariances with ar(B) x from that time on.
    """
    size = max(len(ar), len(ma), 2)
    ar, ma = pad_rows(ar, size), pad_rows(ma, size)
    half_spectrum = _half_spectrum(ar, ma)
    forward = half_spectrum + half_spectrum[0] * ar
    backward = (half_spectrum - half_spectrum[0] * ar)[1:]
    n_channels, n_lanes = data.shape[1], len(columns)
    result = Innovations(
        np.zeros((n_channels, n_channels, n_lanes)),
        np.zeros(n_lanes),
        np.zeros((size - 1, n_channels, n_lanes)),
    )
    # Seasonal polynomials are sparse, so apply only the runs of nonzero coefficients.
    nonzero_runs = (
        np.flatnonzero(np.diff(ar[1:].any(axis=1), prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    lagged_ar, prev_active = ar[1:, None], n_lanes
    products, log_determinant, pending = result
    for t, n_active in enumerate(count_active_lanes(lengths)):
        if n_active < prev_active:
            result.pending[..., n_active:prev_active] = pending[..., n_active:]
            arrays = (
                forward,
                backward,
                lagged_ar,
                columns,
                products,
                log_determinant,
                pending,
            )
            (
                forward,
                backward,
                lagged_ar,
                columns,
                products,
                log_determinant,
                pending,
            ) = (array[..., :n_active] for array in arrays)
            prev_active = n_active
        value = data[t].take(columns, axis=1, mode="clip")
        error = value - pending[0]
        if callback:
            callback(t, error, forward)
        variance = forward[0]
        weighted_error = error / variance
        products += weighted_error * error[:, None]
        log_determinant += np.log(variance)
        update = forward[1:, None] * weighted_error
        for start, end in nonzero_runs:
            update[start:end] -= lagged_ar[start:end] * value
        update[:-1] += pending[1:]
        pending = update.astype(pending.dtype, copy=False)

        reflection = backward[0] / -variance
        next_backward = reflection * forward[1:]
        next_backward[:-1] += backward[1:]
        backward *= reflection
        forward[:-1] += backward
        backward = next_backward
    result.pending[..., :prev_active] = pending
    return result


def _half_spectrum(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Compute ar(B) times (g0 / 2 + g1 B + g2 B^2 + ...) for autocovariances g (Wilson 1979).

    This is the polynomial n with n(B) ar(1/B) + n(1/B) ar(B) = ma(B) ma(1/B), found by lowering the
    degree of ``ar`` one reflection at a time and undoing the reflections on the solution.
    """
    size = len(ar)
    coeffs = np.stack(
        [(ma[lag:] * ma[: size - lag]).sum(axis=0) for lag in range(size)]
    )
    reflections = np.zeros_like(ar)
    for degree in range(size - 1, 0, -1):
        reflections[degree] = ar[degree] / ar[0]
        ar = (ar - reflections[degree] * ar[::-1])[:degree]
        coeffs[degree] /= ar[0]
        coeffs[1:degree] -= coeffs[degree] * ar[:0:-1]
    coeffs[0] /= 2 * ar[0]
    for degree in range(1, size):
        coeffs[: degree + 1] -= reflections[degree] * coeffs[degree::-1]
    return coeffs
