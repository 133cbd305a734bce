"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    percentile,
    percentile_approx,
    spark_partition_id,
    when,
)

from tidecast.operators.columns import null_safe_join
from tidecast.operators.skew import has_skewed_group, join_lookup
from tidecast.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with a ``quantiles`` array and any ``extra_aggs``.

    The quantile for probability p is at position (n - 1) * p of the n sorted non-null values,
    with linear interpolation. The array is null for a group with no non-null values.

    Spark's ``percentile`` holds each group in memory, so it is used only when every group is known
    to be small. Otherwise the values are ranked across the cluster.
    """
    agg_exprs = [column.alias(name) for name, column in (extra_aggs or {}).items()]
    grouped = df.groupBy(*keys)
    if not has_skewed_group(df, keys):
        return grouped.agg(
            percentile(value_col, list(probabilities)).alias("quantiles"), *agg_exprs
        )
    groups_df = grouped.agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    return null_safe_join(
        groups_df,
        range_partitioned_quantiles(df, keys, value_col, probabilities).drop(
            "value_count"
        ),
        keys,
        "left",
    )


def range_partitioned_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact ``quantiles`` and ``value_count`` for each group with non-null values, in a single scan.

    Distinct values are counted and range-partitioned. The partition sizes identify the few partitions
    that contain a target rank, and only those are sorted.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    partitioned = counts.repartitionByRange(*keys, value_col).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "value-counts")

    group_window = Window.partitionBy(*keys)
    partition_sizes = partitioned.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
    partition_sizes = partition_sizes.withColumns(
        {
            "_start": F.sum("_n").over(group_window.orderBy("_range")) - col("_n"),
            "_total": F.sum("_n").over(group_window),
        }
    )
    positions = [(col("_total") - 1) * p for p in probabilities]

    def contains_rank(rank: Column) -> Column:
        return (col("_start") <= rank) & (rank < col("_start") + col("_n"))

    has_target_rank = greatest(
        *[
            contains_rank(round_fn(pos))
            for pos in positions
            for round_fn in (floor, ceil)
        ]
    )
    target_partitions = partition_sizes.filter(has_target_rank).drop("_n")
    preceding_count = F.sum("_n").over(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    ) - col("_n")
    ranked = join_lookup(partitioned, target_partitions, [*keys, "_range"])
    ranked = ranked.withColumn("_start", col("_start") + preceding_count).filter(
        has_target_rank
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(
                when(contains_rank(round_fn(position)), col(value_col).cast("double"))
            )
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * F.max(position - floor(position))

    quantiles = array(*map(interpolate, positions)).alias("quantiles")
    return ranked.groupBy(*keys).agg(quantiles, F.max("_total").alias("value_count"))


def approx_quantiles(
    value_col: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate of approximate quantiles, each within ``rank_error`` * n of its exact rank.

    The sketch has a fixed size and is merged across tasks. Probabilities 0 and 1 are exact.
    """
    # Merging sketches can double their nominal error, so request a quarter of the allowed error.
    return percentile_approx(value_col, list(probabilities), round(4 / rank_error))
