"""Parameter grids, holdout scoring and per-series model selection."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    transform,
    try_divide,
    when,
)

from tidecast.functions.numeric import finite

# Scores within this tolerance are tied, so floating-point error does not affect model selection.
TIE_TOLERANCE = 1e-6


def decimal_range(first: float, last: float, step: float) -> tuple[float, ...]:
    """Return values from ``first`` to ``last`` inclusive, without accumulating floating-point error."""
    return tuple(
        round(first + i * step, 12) for i in range(round((last - first) / step) + 1)
    )


def parameter_grid(**ranges: Sequence[float]) -> Column:
    """Build a literal array of structs with every parameter combination, the last varying fastest.

    ``grid_id`` is the zero-based index. The grid is inlined in the query plan, so it needs no join or broadcast.
    """

    def format_field(name: str, value: float) -> str:
        return f"{value}{'D' if isinstance(value, float) else ''} AS `{name}`"

    candidates = [
        f"struct({', '.join(map(format_field, ['grid_id', *ranges], [grid_id, *values]))})"
        for grid_id, values in enumerate(itertools.product(*ranges.values()))
    ]
    return expr(f"array({', '.join(candidates)})")


def holdout_mae(forecast_at: Callable[[Column], Column]) -> Column:
    """Compute the MAE of each step-h forecast against the h-th holdout value; null if any is missing."""
    errors = transform(
        "holdout", lambda actual, index: F.abs(actual - forecast_at(index + 1))
    )
    total = aggregate(errors, lit(0.0), lambda acc, error: acc + error)
    return try_divide(total, array_size("holdout"))


def mark_best(
    scores: DataFrame,
    keys: Sequence[str],
    score_col: str,
    rank: str = "grid_id",
    tolerance: float = TIE_TOLERANCE,
    output_col: str = "is_best",
) -> DataFrame:
    """Flag the best candidate per group: the lowest ``rank`` within ``tolerance`` of the minimum score.

    Null and non-finite scores are never selected, so no row is flagged in a group where every fit
    failed. Each window partition has one row per grid candidate.
    """
    window = Window.partitionBy(*keys)
    is_tied = finite(score_col) <= F.min(finite(score_col)).over(window) + tolerance
    ranked = scores.withColumn(output_col, when(is_tied, col(rank)))
    is_best = col(output_col) == F.min(output_col).over(window)
    return ranked.withColumn(output_col, coalesce(is_best, lit(False)))
