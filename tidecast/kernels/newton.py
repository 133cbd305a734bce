"""Batched trust-region Newton solver for many small, independent minimisation problems."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray, np.ndarray], np.ndarray]

_FINITE_DIFF_STEP = 1e-4
_TRUST_RADII = np.array([1.0, 0.3, 0.08, 0.02, 3e-3, 3e-4])
_PROBE_LENGTHS = np.array([0.3, 0.14, 0.045, 0.01, 1e-3])
_MAX_STEPS = 200
# Large enough for the objective to group similar problems into big batches.
_POINTS_PER_CALL = 1 << 15


def minimise(
    objective: Objective, x0: np.ndarray, free_mask: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise from each row of ``x0``; return the solutions, their losses and convergence flags.

    ``objective(points, problem_ids)`` evaluates one point per column for the corresponding problem,
    and receives problem IDs in ascending order. Coordinates not set in ``free_mask`` stay fixed. A problem
    converges when neither a Newton step nor a probe along any axis improves the loss by more than ``tolerance``.
    """
    x, n_dims = x0.copy(), x0.shape[1]
    probes = np.kron(
        np.concatenate([_PROBE_LENGTHS, -_PROBE_LENGTHS])[:, None], np.eye(n_dims)
    )
    stencil = _stencil(n_dims)

    def evaluate_offsets(
        problem_ids: np.ndarray, offsets: np.ndarray, eval_mask: np.ndarray
    ) -> np.ndarray:
        losses = np.full(eval_mask.shape, np.inf)
        points = (x[problem_ids, None] + offsets)[eval_mask]
        point_problem_ids = problem_ids[eval_mask.nonzero()[0]]
        batches = [
            slice(start, start + _POINTS_PER_CALL)
            for start in range(0, len(points), _POINTS_PER_CALL)
        ]
        losses[eval_mask] = np.concatenate(
            [objective(points[b].T.copy(), point_problem_ids[b]) for b in batches]
        )
        return np.where(np.isfinite(losses), losses, np.inf)

    def is_feasible(problem_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return ~free_mask[problem_ids] @ np.abs(offsets).T == 0

    best_loss = evaluate_offsets(
        np.arange(len(x)), np.zeros(n_dims), np.ones((len(x), 1), bool)
    )[:, 0]
    active = np.flatnonzero(free_mask.any(axis=1) & np.isfinite(best_loss))
    stalled = np.zeros(len(active), bool)
    for _ in range(_MAX_STEPS):
        if not len(active):
            break
        loss_deltas = (
            evaluate_offsets(active, stencil, is_feasible(active, stencil))
            - best_loss[active, None]
        )
        steps = _newton_steps(np.nan_to_num(loss_deltas, posinf=0), free_mask[active])
        offsets = np.hstack(
            [steps, np.broadcast_to(probes, (len(active), *probes.shape))]
        )
        # Skip duplicates: all trust radii that do not clip a step give the same point.
        is_distinct = np.diff(steps, axis=1, prepend=np.inf).any(axis=2)
        eval_masks = [is_distinct, is_feasible(active, probes) & stalled[:, None]]
        losses = evaluate_offsets(active, offsets, np.hstack(eval_masks))
        improvement = best_loss[active] - losses.min(axis=1)
        improved = improvement > 0
        x[active[improved]] += offsets[improved, losses.argmin(axis=1)[improved]]
        best_loss[active[improved]] = losses.min(axis=1)[improved]
        within_tolerance = improvement <= tolerance
        active = active[~(within_tolerance & stalled)]
        stalled = within_tolerance[~(within_tolerance & stalled)]
    converged = np.ones(len(x), bool)
    converged[active] = False
    return x, best_loss, converged


def _stencil(n_dims: int) -> np.ndarray:
    """Build forward and backward finite-difference offsets along each axis and each diagonal between two axes."""
    axes = np.eye(n_dims)
    row, column = np.triu_indices(n_dims, 1)
    directions = np.concatenate([axes, axes[row] + axes[column]])
    return _FINITE_DIFF_STEP * np.concatenate([directions, -directions])


def _newton_steps(loss_deltas: np.ndarray, free_mask: np.ndarray) -> np.ndarray:
    """Return the best step for each trust radius, using a quadratic model of the loss changes on the stencil.

    Directions of negative curvature are followed to the trust-region boundary to escape saddle points.
    """
    n_dims = free_mask.shape[1]
    row, column = np.triu_indices(n_dims, 1)
    forward, backward = np.split(loss_deltas, 2, axis=1)
    second_derivs = (forward + backward) / _FINITE_DIFF_STEP**2
    hessian = (
        np.eye(n_dims) * np.where(free_mask, second_derivs[:, :n_dims], 1)[:, None]
    )
    mixed_partials = (
        second_derivs[:, n_dims:] - second_derivs[:, row] - second_derivs[:, column]
    ) / 2
    hessian[:, row, column] = hessian[:, column, row] = (
        mixed_partials * free_mask[:, row] * free_mask[:, column]
    )

    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    gradient = np.einsum(
        "pij,pi->pj",
        eigenvectors,
        (forward - backward)[:, :n_dims] / (2 * _FINITE_DIFF_STEP),
    )
    unclipped_step = np.where(
        eigenvalues > 0, -gradient / eigenvalues, np.copysign(np.inf, -gradient)
    )
    clipped_steps = unclipped_step[:, None].clip(
        -_TRUST_RADII[:, None], _TRUST_RADII[:, None]
    )
    return np.einsum("pij,prj->pri", eigenvectors, clipped_steps) * free_mask[:, None]
