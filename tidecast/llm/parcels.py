"""Aggregations and lookups by 64-bit key, for tables with about as many entries as a corpus has words.

Shuffling one row per entry would move several times the size of the corpus. Instead, entries are batched
into *encoded blocks* (parcels): one row holds, as one compressed value per column, all the entries that
one input block (its ``origin``) sends to one ``shard``. A shard is a key range, and keys are hashes, so
they are evenly distributed. Input blocks deduplicate their keys, so a hot key that makes up a third of the
corpus costs no more than any other common key. Its shard still receives a request from every input block,
and is replicated across as many tasks as those requests need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidecast.llm.arrays import (
    distinct,
    find_in_sorted,
    argsort_hashes,
    dense_rank_hashes,
    run_starts,
)
from tidecast.operators.columns import append
from tidecast.operators.skew import get_max_group_rows, join_lookup
from tidecast.workspace import ScratchTables

ColumnArrays = dict[str, np.ndarray]
Row = Mapping[str, object]

_BLOCK_KEY_COLUMNS = ("shard", "origin")
_ENTRIES_PER_STORED_BLOCK = 1 << 19


def schema(*columns: str) -> str:
    """Return the DDL schema of encoded blocks with the given columns."""
    return ", ".join(
        ["shard bigint", "origin bigint", *[f"{name} binary" for name in columns]]
    )


def compress_array(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers. Small or ascending values are split into byte planes, which compress better."""
    bits = np.ascontiguousarray(values).view("<u8")
    byte_width = max(1, (int(bits.max(initial=0)).bit_length() + 7) // 8)
    num_planes = byte_width if byte_width < 8 or (bits[:-1] < bits[1:]).all() else 0
    data = bits.view(np.uint8).reshape(-1, 8)[:, :num_planes].T if num_planes else bits
    return bytes([ord(values.dtype.kind), num_planes]) + zstandard.compress(
        data.tobytes(), 1
    )


def unpack(cell: bytes) -> np.ndarray:
    """Decompress an array produced by :func:`compress_array`."""
    kind = chr(cell[0])
    num_planes = cell[1]
    data = np.frombuffer(zstandard.decompress(cell[2:]), np.uint8)
    if num_planes:
        byte_matrix = np.zeros((len(data) // num_planes, 8), np.uint8)
        for plane_idx, plane in enumerate(data.reshape(num_planes, -1)):
            byte_matrix[:, plane_idx] = plane
        data = byte_matrix.ravel()
    return data.view(f"<{kind}8")


def sum_by_key(
    keys: np.ndarray,
    sum_columns: ColumnArrays,
    constant_columns: ColumnArrays | None = None,
) -> ColumnArrays:
    """Group by ``key`` in ascending order, summing ``sum_columns`` and taking the first of ``constant_columns``."""
    order = argsort_hashes(keys)
    starts = run_starts(keys[order])
    first_values = {
        name: values[order[starts]]
        for name, values in {"key": keys, **(constant_columns or {})}.items()
    }
    return first_values | {
        name: np.add.reduceat(values[order], starts)
        for name, values in sum_columns.items()
    }


def _build_block_table(
    shard_ids: Sequence[int],
    origins: Sequence[int],
    entries: ColumnArrays,
    starts: Sequence[int],
) -> pa.Table:
    spans = list(pairwise([*starts, None]))
    compressed = {
        name: pa.array(
            [compress_array(values[start:end]) for start, end in spans], pa.binary()
        )
        for name, values in entries.items()
    }
    return pa.table(
        {
            "shard": pa.array(shard_ids, pa.int64()),
            "origin": pa.array(origins, pa.int64()),
            **compressed,
        }
    )


def partition_entries(
    entries: ColumnArrays, num_shards: int, origin: int = 0
) -> pa.Table:
    """Range-partition entries, already sorted by ``key``, into one encoded block per non-empty shard."""
    shard_ids = ((entries["key"] >> 32) * num_shards >> 32).astype(np.int64)
    starts = run_starts(shard_ids)
    return _build_block_table(
        shard_ids[starts], [origin] * len(starts), entries, starts
    )


def to_storage_blocks(shard: int, entries: ColumnArrays) -> pa.Table:
    """Split all of a shard's entries into encoded blocks for storage, numbered in order by ``origin``."""
    starts = range(0, len(entries["key"]), _ENTRIES_PER_STORED_BLOCK)
    return _build_block_table(
        [shard] * len(starts),
        [shard << 20 | n for n in range(len(starts))],
        entries,
        starts,
    )


def decode_blocks(blocks: pa.Table, *columns: str) -> ColumnArrays:
    """Decompress and concatenate the given columns of one or more encoded blocks, ordered by ``origin``."""
    ordered = blocks.sort_by("origin")
    return {
        name: np.concatenate([unpack(cell) for cell in ordered[name].to_pylist()])
        for name in columns
    }


@dataclass(frozen=True)
class ShardedTable:
    """Stored encoded blocks (``parcels``) with one entry per ``key``, partitioned into ``shards`` key ranges."""

    parcels: DataFrame
    shards: int

    @property
    def values(self) -> list[str]:
        """The columns that a lookup returns."""
        return [
            name
            for name in self.parcels.columns
            if name not in (*_BLOCK_KEY_COLUMNS, "key")
        ]

    def replicated_for(
        self, scratch: ScratchTables, requests: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``requests`` and the stored blocks salted by ``replica``, one replica per task's worth of requests."""
        requests = scratch.store(requests)
        replicas_needed = ceil(count("*") / get_max_group_rows(requests)).alias(
            "replicas"
        )
        replica_counts = scratch.store(requests.groupBy("shard").agg(replicas_needed))
        lookup_size = replica_counts.count()
        replicas = col("replicas")

        def add_replica(df: DataFrame, replica: Column) -> DataFrame:
            return (
                join_lookup(df, replica_counts, ["shard"], size=lookup_size)
                .withColumn("replica", replica)
                .drop("replicas")
            )

        return (
            add_replica(requests, pmod(xxhash64("origin"), replicas)),
            add_replica(self.parcels, explode(sequence(lit(0), replicas - 1))),
        )


@dataclass(frozen=True)
class LookupSpec:
    """A lookup ``table``, and a function deriving its ``keys`` (duplicates allowed) from an input block's ``columns``."""

    table: ShardedTable
    columns: Sequence[str]
    keys: Callable[..., np.ndarray]

    @property
    def keys_of(self) -> Callable[[Row], np.ndarray]:
        """``keys`` as a function of a stored input block. It does not capture the table, so it can be serialized."""
        columns, key_fn = self.columns, self.keys
        return lambda block: key_fn(*[unpack(block[name]) for name in columns])

    def answers(
        self, scratch: ScratchTables, blocks: DataFrame, block_count: int
    ) -> DataFrame:
        """Look up each input block's distinct keys in their shards, returning values in the same order.

        A shard receives at most one request per block, so replicas are only needed when ``block_count``
        exceeds what one task can handle.
        """
        num_shards = self.table.shards
        value_columns = self.table.values
        get_keys = self.keys_of

        def build_requests(block: Row) -> pa.Table:
            return partition_entries(
                {"key": distinct(get_keys(block))}, num_shards, block["origin"]
            )

        def serve_requests(requests: pa.Table, shard_blocks: pa.Table) -> pa.Table:
            empty = dict.fromkeys(["key", *value_columns], np.zeros(0, np.int64))
            entries = (
                decode_blocks(shard_blocks, "key", *value_columns)
                if len(shard_blocks) and len(requests)
                else empty
            )
            responses = []
            for request in requests["key"].to_pylist():
                found, positions = find_in_sorted(entries["key"], unpack(request))
                responses.append(
                    [
                        compress_array(_scatter_values(entries[name][positions], found))
                        for name in value_columns
                    ]
                )
            return requests.select(_BLOCK_KEY_COLUMNS).append_column(
                "cells", pa.array(responses, pa.list_(pa.binary()))
            )

        requests_df = blocks.select("origin", *self.columns).mapInArrow(
            partial(_map_blocks, build_requests), schema("key")
        )
        stored_df = self.table.parcels
        group_keys = ["shard"]
        if block_count > get_max_group_rows(blocks):
            (requests_df, stored_df), group_keys = self.table.replicated_for(
                scratch, requests_df
            ), ["shard", "replica"]
        cogrouped = requests_df.groupBy(*group_keys).cogroup(
            stored_df.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            serve_requests, f"{schema()}, cells array<binary>"
        )


def _map_blocks(
    work: Callable[[Row], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from work(batch.slice(row_idx, 1).to_pylist()[0]).to_batches()


def _scatter_values(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    result = np.zeros(len(found), values.dtype)
    result[found] = values
    return result


def map_with_lookups(
    scratch: ScratchTables,
    blocks: DataFrame,
    lookups: Sequence[LookupSpec],
    map_fn: Callable[[Row, list[ColumnArrays]], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Call ``map_fn`` with each input block and, for each lookup, the values of the block's keys (0 if missing).

    Args:
        scratch: stores the lookup responses, so it must stay open until the result has been computed.
        blocks: a materialized table with a unique ``origin`` per row.
    """
    readers = [(lookup.table.values, lookup.keys_of) for lookup in lookups]

    def process_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        (block,), responses = block_rows.to_pylist(), responses.sort_by("shard")
        lookup_values = []
        for lookup_idx, (value_columns, get_keys) in enumerate(readers):
            positions = dense_rank_hashes(get_keys(block))
            by_column = zip(
                *responses["cells"]
                .filter(responses["lookup"].to_numpy() == lookup_idx)
                .to_pylist()
            )
            lookup_values.append(
                {
                    name: np.concatenate([*map(unpack, cells)])[positions]
                    for name, cells in zip(value_columns, by_column)
                }
            )
        return map_fn(block, lookup_values)

    if not lookups:
        return blocks.mapInArrow(
            partial(_map_blocks, lambda block: map_fn(block, [])), output_schema
        )
    block_count = blocks.count()
    response_dfs = [
        scratch.store(lookup.answers(scratch, blocks, block_count)).withColumn(
            "lookup", lit(lookup_idx)
        )
        for lookup_idx, lookup in enumerate(lookups)
    ]
    return (
        blocks.groupBy("origin")
        .cogroup(append(*response_dfs).groupBy("origin"))
        .applyInArrow(process_block, output_schema)
    )
