"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. Rates stay as close to 1 as the targets
allow: they minimise the relative entropy, the sum of ``r log r - r + 1``, subject to each source's word
count matching its target and no rate exceeding a cap. The solution is an exponential tilt,
``r = min(cap, exp(tilt * size))``, with one dual variable ``tilt`` per source, solved by Newton's method.
A source is therefore resampled mostly through its long documents, which affects the fewest documents.

Documents with the same source and size share a rate, so all steps operate on (source, size) groups, called
*cells*. A source of ``n`` words has at most sqrt(2n) cells. Sources are also held in a DataFrame, so their
number is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nullifzero,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tidecast.llm.text import word_count
from tidecast.operators.columns import null_safe_join
from tidecast.operators.ordering import number_rows, number_within_groups
from tidecast.operators.skew import join_lookup, estimate_lookup_size
from tidecast.workspace import materialize

# Adds a ``weight`` column to a DataFrame of sources.
Weighting = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-9
_MAX_NEWTON_STEPS = 200
# Steps in one job share a single shuffle of the cells.
_STEPS_PER_JOB = 6


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. A None key matches the null source, and unlisted sources get ``default``."""

    def add_weight(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weight


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""

    def add_weight(sources: DataFrame) -> DataFrame:
        weight = lit([float(weight) for weight in weights])[
            (col("weight") % len(weights)).cast("int")
        ]
        return number_rows(sources, ["source"], "weight").withColumn("weight", weight)

    return add_weight


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``budget_share`` times the total word count.

    Targets are capped at ``max_copies`` times the ``source_size``. The excess is redistributed among the
    remaining sources, again by weight, until none exceeds its cap.
    """
    cap = col("source_size").cast("double") * max_copies
    weight = col("weight")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (allocated or 0)) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def balance_rates(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add ``source_size``, ``target`` and the tilted ``rate`` to cells with ``source``, ``size`` and ``docs``.

    Args:
        targets: one row per ``source``, with its ``source_size``, ``target`` and ``smallest`` non-zero size.
    """
    ratio = try_divide("target", "source_size")
    # This safely brackets the root: at half this tilt, even the shortest document has the source's mean rate.
    tilt_bound = 2 * log(ratio) / col("smallest")
    initial_state = {
        "tilt": when(ratio >= max_copies, math.inf)
        .when(ratio > 0, 0.0)
        .otherwise(-math.inf),
        "low": least(tilt_bound, lit(0.0)),
        "high": greatest(tilt_bound, lit(0.0)),
    }
    size = col("size")
    rate = when(
        size > 0, least(exp(col("tilt") * size), lit(float(max_copies)))
    ).otherwise(0.0)
    state = (
        null_safe_join(cells, targets, ["source"])
        .withColumns(initial_state)
        .select(*cells.columns, "source_size", "target", *initial_state)
    )
    for _ in range(0, _MAX_NEWTON_STEPS, _STEPS_PER_JOB):
        for _ in range(_STEPS_PER_JOB):
            state = _newton_step(state, rate, max_copies)
        state = materialize(state, "tilts")
        if state.filter("NOT solved").isEmpty():
            return state.select(
                *cells.columns, "source_size", "target", rate.alias("rate")
            )
    raise RuntimeError(
        f"entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _newton_step(cells: DataFrame, rate: Column, max_copies: int) -> DataFrame:
    """Sum the dual's gradient and curvature over each source's cells, and update its tilt.

    The rate cap makes the gradient non-smooth, so plain Newton steps can cycle. The root is therefore
    bracketed by ``low`` and ``high``, and a step that would leave the bracket falls back to bisection.
    """
    source_window = Window.partitionBy("source")
    words = rate * col("docs") * col("size")
    derivatives = {
        "gradient": F.sum(words).over(source_window) - col("target"),
        "curvature": F.sum(when(rate < max_copies, words * col("size"))).over(
            source_window
        ),
    }
    tilt, gradient = col("tilt"), col("gradient")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, col("curvature"))
    converged = F.abs(gradient) <= _TOLERANCE * col("target")
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    return (
        cells.withColumns(derivatives)
        .withColumns({"tilt": next_tilt, "low": low, "high": high, "solved": converged})
        .drop(*derivatives)
    )


def _round_source_copies(cells: pa.Table) -> pa.Table:
    """Add each cell's integer copy count, carrying the rounding error over to shorter documents."""
    cells = cells.sort_by([("size", "descending")])
    copies, carry = [], 0.0
    for size, doc_count, rate in zip(
        *[cells[name].to_pylist() for name in ("size", "docs", "rate")]
    ):
        # Round to 4 decimals first, so floating-point noise between runs does not change the result.
        rounded = round(round(doc_count * rate + carry / max(size, 1), 4))
        copies.append(
            min(max(rounded, doc_count * math.floor(rate)), doc_count * math.ceil(rate))
        )
        carry += (doc_count * rate - copies[-1]) * size
    return cells.append_column("cell_copies", pa.array(np.array(copies, np.int64)))


def _assign_copies(
    docs: DataFrame, weighting: Weighting, budget_share: float, max_copies: int
) -> DataFrame:
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "budget_share must not be negative, and max_copies must be 1 or more"
        )
    doc_sizes = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        "source",
        word_count().alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    cells = materialize(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("docs")), "cells"
    )
    sources = cells.groupBy("source").agg(
        F.sum(col("size") * col("docs")).alias("source_size"),
        F.min(nullifzero("size")).alias("smallest"),
    )
    targets = compute_source_targets(
        weighting(materialize(sources, "sources")), budget_share, max_copies
    )
    rates = balance_rates(cells, targets, max_copies)
    cell_copies = rates.groupBy("source").applyInArrow(
        _round_source_copies, f"{rates.schema.toDDL()}, cell_copies bigint"
    )

    # Distribute each cell's copies round-robin over its documents, in a deterministic pseudo-random order.
    order = [xxhash64("doc_id", "version"), "doc_id"]
    rows = join_lookup(
        number_within_groups(doc_sizes, ["source", "size"], order, "place"),
        cell_copies,
        ["source", "size"],
    )
    copies = expr("cell_copies div docs") + (
        col("place") < col("cell_copies") % col("docs")
    ).cast("int")
    return rows.withColumn("copies", copies).drop("place", "docs", "cell_copies")


def plan_mix(
    docs: DataFrame, weighting: Weighting, budget_share: float, max_copies: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    Sizes are word counts of the full text. ``copies`` is the rate rounded up or down, such that a
    source deviates from its target by at most half its longest document, and usually by a few words.

    A null source is treated as a separate source. Null and empty texts have size 0 and get no copies.
    Duplicate rows count as separate documents. Ties are broken by a hash of id and text, so the result
    is deterministic. Empty input returns no rows.
    """
    return _assign_copies(docs, weighting, budget_share, max_copies).drop("version")


def mix_corpus(
    docs: DataFrame, weighting: Weighting, budget_share: float, max_copies: int
) -> DataFrame:
    """Return the mixed corpus: each row, with all its columns, repeated according to :func:`plan_mix`."""
    join_keys = ["doc_id", "version", "source"]
    plan = _assign_copies(docs, weighting, budget_share, max_copies).groupBy(*join_keys)
    selected = plan.agg(
        F.sum("copies").alias("copies"), count("*").alias("rows")
    ).filter("copies > 0")
    selected = materialize(selected, "taken")
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), "source", struct("*").alias("row")
    )
    rows = join_lookup(rows, selected, join_keys, size=estimate_lookup_size(selected))
    if not selected.filter("rows > 1").isEmpty():
        # Split copies evenly among rows with the same join key. Only these duplicates are shuffled.
        duplicates = number_within_groups(
            rows.filter("rows > 1"), join_keys, [xxhash64(to_json("row"))], "place"
        )
        row_copies = expr("copies div rows") + (
            col("place") < col("copies") % col("rows")
        ).cast("int")
        rows = rows.filter("rows = 1").unionByName(
            duplicates.withColumn("copies", row_copies).drop("place")
        )
    return rows.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")
