"""Distributed sorting, row numbering and top-k selection that avoid single-partition sorts of a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from tidecast.functions import ColumnOrName
from tidecast.operators.skew import has_skewed_group, join_lookup, task_count
from tidecast.series import SeriesSpec
from tidecast.workspace import materialize

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def _ascending(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def sort_in_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally using range partitioning. Columns given by name sort ascending, with nulls last.

    Ties are broken by source partition ID, so heavily duplicated keys are also spread across partitions.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        task_count(df), *_ascending(order_by), "_origin"
    ).drop("_origin")
    return partitioned.sortWithinPartitions(*_ascending(order_by))


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based global row number, ordered by ``order_by``.

    The sorted table is materialized because range boundaries are sampled and would change on
    recomputation. Only one count per partition is collected to the driver.
    """
    sorted_df = sort_in_ranges(df, order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    materialized = materialize(sorted_df, "sorted")
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return materialized.withColumn(
        output_col, partition_offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def _add_group_row_numbers(
    numbered: DataFrame, keys: Sequence[str], global_col: str, output_col: str
) -> DataFrame:
    group_offsets = numbered.groupBy(*keys).agg(F.min(global_col).alias(output_col))
    return join_lookup(numbered, group_offsets, keys).withColumn(
        output_col, col(global_col) - col(output_col)
    )


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by ``order_by``. A group may span many partitions."""
    numbered = number_rows(df, [*keys, *order_by], "_overall")
    return _add_group_row_numbers(numbered, keys, "_overall", output_col).drop(
        "_overall"
    )


def number_panel(
    df: DataFrame, spec: SeriesSpec, global_col: str, local_col: str
) -> DataFrame:
    """Add 0-based row numbers in panel order, both globally and within each series."""
    return _add_group_row_numbers(
        number_rows(df, spec.row_key, global_col), spec.keys, global_col, local_col
    )


def number_within_series(df: DataFrame, spec: SeriesSpec, output_col: str) -> DataFrame:
    """Add a 0-based row number within each series, in time order."""
    if not spec.is_calendar_bounded and has_skewed_group(df, spec.keys):
        return number_panel(df, spec, "_overall", output_col).drop("_overall")
    window = spec.whole_series().orderBy(*_ascending(spec.order))
    return df.withColumn(output_col, row_number().over(window).cast("bigint") - 1)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a leading 1-based rank column ``place``."""
    top_rows = df.orderBy(*_ascending(order_by)).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*_ascending(order_by))).alias("place"), "*"
    )


def head_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, labeled by ``side`` and each in ascending order."""
    tail = df.orderBy(*[desc_nulls_first(name) for name in order_by]).limit(n)
    head = top_k(df, order_by, n).select(lit("head").alias("side"), "*")
    return head.union(top_k(tail, order_by, n).select(lit("tail"), "*"))


def series_head(df: DataFrame, spec: SeriesSpec, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` rows of each series, ranked from 1 in ``place``."""
    return _top_k_per_series(df, spec, _ascending(spec.order), n)


def series_tail(df: DataFrame, spec: SeriesSpec, n: int = 5) -> DataFrame:
    """Return the latest ``n`` rows of each series, with ``place`` 1 for the most recent."""
    return _top_k_per_series(
        df, spec, [desc_nulls_first(name) for name in spec.order], n
    )


def _top_k_per_series(
    df: DataFrame, spec: SeriesSpec, order_by: list[Column], k: int
) -> DataFrame:
    # Spark also applies a row_number limit before the shuffle, so a skewed series shuffles few rows.
    rank = row_number().over(spec.whole_series().orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)
