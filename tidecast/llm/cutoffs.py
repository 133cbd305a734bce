"""The exact best rows of a table, however many are wanted, without sorting the others."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, when

from tidecast.operators.ordering import number_rows

# One job counts at every midpoint that so many halvings in a row could ask about.
_BISECTIONS_PER_JOB = 4
_MAX_ID = 2**63 - 1


def bisect_cutoff(rows: DataFrame, key: Column, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th least value of an integer ``key``, and how many rows lie below that value.

    The range of the keys is halved by exact counts until one value is left. ``rows`` should be stored,
    and must number ``wanted`` or more. Each job reads one column, and a task sends on only its counts.
    """
    (low, high), below, parts = (
        rows.agg(F.min(key), F.max(key)).first(),
        0,
        1 << _BISECTIONS_PER_JOB,
    )
    while low < high:
        midpoints = sorted(
            {low + (high - low) * part // parts for part in range(1, parts)}
        )
        counts = rows.agg(
            *[count_if(key <= midpoint) for midpoint in midpoints]
        ).first()
        enough = bisect_left(counts, wanted)
        if enough < len(midpoints):
            high = midpoints[enough]
        if enough > 0:
            low, below = midpoints[enough - 1] + 1, counts[enough - 1]
    return low, below


def rank_top_k(rows: DataFrame, is_eligible: Column, wanted: int) -> DataFrame:
    """Add a ``rank`` from 1 to the ``wanted`` eligible rows of highest integer ``score``, and null to all others.

    Ties go to the smaller ``doc_id``, null last. One bisection finds the last score that is drawn, and a
    second the last id among the rows with that score. Only the rows up to there are range-partitioned.
    """
    unranked = lit(None).cast("bigint")
    if wanted == 0:
        return rows.withColumn("rank", unranked)
    worse = -col("score")
    later = coalesce("doc_id", lit(_MAX_ID))
    cutoff, better = bisect_cutoff(rows.filter(is_eligible), worse, wanted)
    last_id, _ = bisect_cutoff(
        rows.filter(is_eligible & (col("score") == -cutoff)), later, wanted - better
    )
    is_drawn = is_eligible & ((worse < cutoff) | (worse == cutoff) & (later <= last_id))
    drawn = number_rows(rows.filter(is_drawn), [desc("score"), "doc_id"], "rank")
    # Copies of the last row share its score and id, and only so many of them are drawn.
    drawn = drawn.withColumn("rank", when(col("rank") < wanted, col("rank") + 1))
    return drawn.unionByName(rows.filter(~is_drawn).withColumn("rank", unranked))
