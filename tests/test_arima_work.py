"""Tests for the computational cost of the ARIMA kernel on mixed model orders."""

from __future__ import annotations

import numpy as np

from tidecast.kernels import newton


def test_step_within_multiple_trust_radii_is_evaluated_once():
    duplicate_counts = []

    def quadratic_objective(points, _):
        duplicate_counts.append(points.shape[1] - np.unique(points, axis=1).shape[1])
        return np.square(points - [[0.011], [-0.017]]).sum(axis=0)

    solution, _, converged = newton.minimise(
        quadratic_objective, np.zeros((1, 2)), np.ones((1, 2), bool), 1e-10
    )
    np.testing.assert_allclose(solution, [[0.011, -0.017]])
    assert converged.all() and not any(duplicate_counts)
