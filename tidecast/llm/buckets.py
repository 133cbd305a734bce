"""Skew-tolerant pairwise comparison within hash buckets of any size.

Each bucket is split into blocks of bounded size, and each pair of blocks forms a *tile*. Tiles are
distributed across the cluster, and each is compared as one matrix. Hot buckets are never truncated,
a task holds at most two blocks of a bucket, and pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.llm.arrays import run_starts
from tidecast.operators.skew import join_lookup, task_count
from tidecast.workspace import ScratchTables

# Takes two blocks and a boolean mask of the pairs to compare, and yields result columns.
Comparison = Callable[
    [pa.RecordBatch, pa.RecordBatch, np.ndarray], Iterable[Sequence[object]]
]

BLOCK_ROWS = 1024
TILE_KEYS = ("bucket", "low_block", "high_block")
_RESULTS_PER_BATCH = 256


def filter_comparable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that belong to at least one candidate pair, and add their ``bucket_size``.

    Each entry has a ``bucket`` and an ``indexed`` flag, which is false for probe-only entries. Two
    entries are compared if they share a bucket and at least one of them is indexed.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("bucket_size"), F.max("indexed").alias("used")
    )
    return join_lookup(
        entries,
        bucket_stats.filter("used AND bucket_size > 1").drop("used"),
        ["bucket"],
    )


def merge_nested_buckets(
    entries: DataFrame, member: str, scratch: ScratchTables
) -> DataFrame:
    """Merge each bucket whose members all have the same minimum bucket ID into that bucket, and store the result.

    No bucket grows and no pair is lost, but near-duplicates are no longer compared again in every merged bucket.
    Any additional columns must be functionally dependent on ``member``.
    """
    min_buckets = scratch.store(
        entries.groupBy(member).agg(F.min("bucket").alias("least"))
    )
    by_bucket = join_lookup(
        entries, min_buckets, [member], size=min_buckets.count()
    ).groupBy("bucket")
    merge_targets = by_bucket.agg(
        F.min("least").alias("host"), F.max("least").alias("last")
    )
    merge_targets = scratch.store(
        merge_targets.filter("host = last AND host != bucket").drop("last")
    )
    remapped = join_lookup(
        entries, merge_targets, ["bucket"], "left", merge_targets.count()
    )
    remapped = remapped.withColumn("bucket", coalesce("host", "bucket"))
    return scratch.store(
        remapped.groupBy(*entries.drop("indexed").columns).agg(
            F.max("indexed").alias("indexed")
        )
    )


def tile_copies(
    shared: DataFrame, member: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replicate each row from :func:`filter_comparable_entries` to every tile that includes its ``block``."""
    num_blocks = ceil(col("bucket_size") / block_rows)
    replicated = shared.withColumn("block", pmod(xxhash64(member), num_blocks))
    replicated = replicated.withColumn(
        "partner", explode(sequence(lit(0), num_blocks - 1))
    )
    return replicated.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    ).drop("partner", "bucket_size")


def partition_by_tile(
    shared: DataFrame, member: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repartition the output of :func:`tile_copies` by ``TILE_KEYS``, so each tile is processed by one task."""
    return tile_copies(shared, member, block_rows).repartition(
        task_count(shared), *TILE_KEYS
    )


def compare_in_tiles(
    shared: DataFrame,
    member: str,
    compare: Comparison,
    result_schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pass each candidate pair from :func:`filter_comparable_entries` to ``compare`` once, and return its results.

    ``result_schema`` is the DDL schema of the columns that ``compare`` yields. The ``member`` column
    identifies an entry within its bucket, and each block is sorted by it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(result_schema))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for tile in iter_tiles(batches):
            buffer += [
                pa.record_batch(list(columns), schema=arrow_schema)
                for columns in compare(*_split_tile(tile))
            ]
            if len(buffer) >= _RESULTS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    sorted_df = partition_by_tile(shared, member, block_rows).sortWithinPartitions(
        *TILE_KEYS, "block", member
    )
    return sorted_df.mapInArrow(compare_tiles, result_schema)


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles with their start offsets. The input must be sorted by ``TILE_KEYS``."""
    rows, starts = None, []
    for batch in batches:
        if rows is not None:
            last_start = starts[-1]
            if last_start:
                yield rows[:last_start], starts[:-1]
            batch = pa.concat_batches([rows[last_start:], batch])
        rows = batch
        starts = run_starts(*[batch[name].to_numpy() for name in TILE_KEYS])
    if rows is not None:
        yield rows, starts


def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input must be sorted by ``TILE_KEYS``."""
    for rows, starts in iter_tile_batches(batches):
        yield from (
            rows.slice(start, end - start)
            for start, end in pairwise([*starts.tolist(), len(rows)])
        )


def _split_tile(
    tile: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    indexed = tile["indexed"].to_numpy(zero_copy_only=False)
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    if low_block == high_block:
        positions = np.arange(len(tile))
        return (
            tile,
            tile,
            (positions[:, None] < positions) & (indexed[:, None] | indexed),
        )
    boundary = int(np.searchsorted(tile["block"].to_numpy(), high_block))
    return (
        tile.slice(0, boundary),
        tile.slice(boundary),
        indexed[:boundary, None] | indexed[boundary:],
    )
