"""Lag polynomials, one per lane, with the coefficient of lag ``k`` in row ``k``."""

from __future__ import annotations

import numpy as np


def count_active_lanes(lengths: np.ndarray) -> list[int]:
    """Count the lanes that still have data at each time step. ``lengths`` must be in descending order."""
    steps = np.arange(lengths.max(initial=0))
    return np.searchsorted(-lengths, -steps).tolist()


def pad_rows(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Pad with trailing zero rows to a total of ``n_rows``."""
    return np.concatenate([rows, np.zeros((n_rows - len(rows), *rows.shape[1:]))])


def gather_rows(
    rows: np.ndarray, starts: np.ndarray, n_rows: int, step: int = 1
) -> np.ndarray:
    """Gather ``n_rows`` rows per lane, from its index in ``starts``. Out-of-range indices are clipped."""
    indices = starts + step * np.arange(n_rows)[:, None]
    return np.take_along_axis(rows, indices.clip(0, len(rows) - 1), axis=0)


def multiply_polynomials(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two polynomials or, equivalently, apply ``left`` as a filter to the series ``right``."""
    product = np.zeros((len(left) + len(right) - 1, right.shape[1]), left.dtype)
    for lag in np.flatnonzero(left.any(axis=1)):
        product[lag : lag + len(right)] += left[lag] * right
    return product


def differencing_polynomial(
    regular_order: np.ndarray, seasonal_order: np.ndarray, period: int
) -> np.ndarray:
    """Build the polynomial (1 - B)^regular_order (1 - B^period)^seasonal_order."""
    polynomial = np.ones((1, len(regular_order)))
    for lag, order in ((1, regular_order), (period, seasonal_order)):
        for i in range(order.max()):
            factor = pad_rows(np.ones((1, len(order))), lag + 1)
            factor[lag] = np.where(order > i, -1.0, 0.0)
            polynomial = multiply_polynomials(factor, polynomial)
    return polynomial


def integrate(
    polynomial: np.ndarray, history: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Apply the inverse filter: extend a series so that filtering it by ``polynomial`` gives ``steps``.

    ``history`` holds one previous value per lag of the polynomial, most recent first.
    """
    n_lags = len(polynomial) - 1
    values = np.concatenate([history[::-1], steps])
    for t in range(n_lags, len(values)):
        values[t] -= (polynomial[:0:-1] * values[t - n_lags : t]).sum(axis=0)
    return values[n_lags:]
