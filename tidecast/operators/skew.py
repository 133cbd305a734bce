"""Data skew detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tidecast.operators.columns import null_safe_join
from tidecast.workspace import materialize

GROUP_LIMIT_SETTING = "spark.tidecast.maxGroupRows"
BROADCAST_LIMIT_SETTING = "spark.tidecast.maxBroadcastRows"
_DEFAULT_LIMITS = {GROUP_LIMIT_SETTING: 250_000, BROADCAST_LIMIT_SETTING: 1_000_000}
# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_NARROW_ROW_BYTES = 64


def _get_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per group that an operator assigns to a single task."""
    return _get_limit(df, GROUP_LIMIT_SETTING)


def fits_broadcast(df: DataFrame, size: int) -> bool:
    """Check whether ``size``, from :func:`estimate_lookup_size`, is within the session's broadcast limit."""
    return size <= _get_limit(df, BROADCAST_LIMIT_SETTING)


def task_count(df: DataFrame) -> int:
    """Return the partition count to use where Spark, sizing by compressed bytes, would create too few."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_local_mode = spark.conf.get("spark.master", "").partition("[")[0] == "local"
    return (
        cores
        if is_local_mode
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > get_max_group_rows(df))
    )


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any group exceeds :func:`get_max_group_rows`. Triggers a scan but shuffles only counts."""
    return _find_skewed_groups(df, keys).count() > 0


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    word_size = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            word_size,
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(word_size + octet_length(value), word_size)
    return word_size


def estimate_lookup_size(lookup: DataFrame) -> int:
    """Estimate a table's size in rows of at most 64 bytes, so wide rows count as multiple rows."""
    row_bytes = sum(
        _estimate_bytes(lookup[index], field.dataType)
        for index, field in enumerate(lookup.schema)
    )
    row_count, total_bytes = lookup.agg(count("*"), F.sum(row_bytes)).first()
    return max(row_count, (total_bytes or 0) // _NARROW_ROW_BYTES)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, handling key skew in ``df``.

    The lookup is materialized and measured, unless the caller has already materialized it and passes
    ``size`` from :func:`estimate_lookup_size`. A small lookup is broadcast, which avoids shuffling
    ``df``. Otherwise each hot key is salted in proportion to its row count, and only the lookup rows
    for those keys are replicated.
    """
    if size is None:
        lookup = materialize(lookup, "lookup")
        size = estimate_lookup_size(lookup)
    if fits_broadcast(df, size):
        return null_safe_join(df, broadcast(lookup), keys, how)

    largest_groups = (
        _find_skewed_groups(df, keys).orderBy(desc("_rows")).limit(_MAX_SALTED_KEYS)
    )
    required_buckets = ceil(col("_rows") / get_max_group_rows(df)).alias("_parts")
    hot_keys = broadcast(
        materialize(largest_groups.select(*keys, required_buckets), "hot-keys")
    )
    salt_buckets = coalesce("_parts", lit(1))
    # Salting by partition ID spreads even exact duplicates and, unlike a random salt, is stable across retries.
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn(
        "_salt", spark_partition_id() % salt_buckets
    )
    replicated = null_safe_join(lookup, hot_keys, keys, "left")
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return null_safe_join(
        salted.drop("_parts"), replicated.drop("_parts"), [*keys, "_salt"], how
    ).drop("_salt")
