"""Vectors materialized once in task-sized shards, with queries routed to the shards they need.

A shard and its requests are shuffled to the same partition and sorted with the shard's vectors first. The
task keeps the vectors in memory and streams the requests. A hot shard, such as one containing a hub vector,
is replicated across several tasks, and its requests are split among the replicas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidecast.llm.arrays import to_list_array, parent_indices, run_starts
from tidecast.operators.skew import get_max_group_rows, join_lookup, task_count
from tidecast.workspace import materialize

# About 64 MB per shard in double precision.
_COMPONENTS_PER_SHARD = 8 << 20
# The odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_SCHEMA = "owner bigint, floor double, code binary, shard bigint, ids array<bigint>"
_GROUP_KEYS = ("shard", "replica", "asks")


@dataclass(frozen=True)
class VectorShards:
    """Indexed points, each stored as an id (``owner``) and a ``code``, hash-partitioned into ``count`` shards."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, encoded: DataFrame, total_components: int) -> VectorShards:
        """Shard rows of ``point`` and ``code``, given the total number of components across all vectors.

        A query is copied to every shard it reads, so use only as many shards as data size and parallelism require.
        """
        num_shards = max(
            encoded.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_components / _COMPONENTS_PER_SHARD),
        )
        id_lists = encoded.selectExpr(
            "point AS owner", "double(NULL) AS floor", "code", "array(point) AS ids"
        )
        return cls(
            materialize(
                _split_ids_by_shard(id_lists, num_shards).select(
                    "shard", "owner", "code"
                ),
                "vector-shards",
            ),
            num_shards,
        )

    def beside(
        self,
        queries: DataFrame,
        max_queries: int,
        requested_points: DataFrame | None = None,
    ) -> DataFrame:
        """Co-partition the shards with their requests, sorted for :func:`iter_shard_requests`.

        Args:
            queries: one row per query, with its ``owner``, ``floor``, ``code`` and the indexed ``ids`` it requests.
            max_queries: upper bound on the query count. Requests are counted only if they could overload a task.
            requested_points: a broadcastable table with every requested ``point``. If given, only these are shuffled.
        """
        vectors, requests, max_rows = (
            self.table,
            _split_ids_by_shard(queries, self.count),
            get_max_group_rows(queries),
        )
        if requested_points is not None:
            vectors = vectors.join(
                broadcast(requested_points.toDF("owner")), "owner", "semi"
            )
        num_replicas = lit(1)
        num_partitions = self.count
        if max_queries > max_rows:
            replica_counts = requests.groupBy("shard").agg(
                ceil(F.count("*") / max_rows).alias("replicas")
            )
            replica_counts, num_replicas = materialize(
                replica_counts, "shard-loads"
            ), col("replicas")
            num_partitions = max(num_partitions, task_count(queries))
            vectors, requests = (
                join_lookup(df, replica_counts, ["shard"], size=self.count)
                for df in (vectors, requests)
            )
        vectors = vectors.withColumn(
            "replica", explode(sequence(lit(0), num_replicas - 1))
        )
        requests = requests.withColumn("replica", pmod(xxhash64("owner"), num_replicas))
        rows = requests.unionByName(vectors, allowMissingColumns=True).drop("replicas")
        rows = rows.repartitionById(
            num_partitions,
            ((col("shard") + col("replica")) % num_partitions).cast("int"),
        )
        return rows.withColumn("asks", col("ids").isNotNull()).sortWithinPartitions(
            *_GROUP_KEYS, "owner"
        )


def iter_shard_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Yield each requested shard of a :meth:`VectorShards.beside` partition, sorted by ``owner``, and its requests."""
    shard_vectors = None
    for (*_, is_request), group in groupby(_iter_groups(batches), itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        if is_request:
            yield shard_vectors, group_batches
        else:
            shard_vectors = pa.concat_batches(list(group_batches))


def _iter_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy(zero_copy_only=False) for name in _GROUP_KEYS]
        for start, end in pairwise([*run_starts(*keys).tolist(), len(batch)]):
            yield tuple(key[start] for key in keys), batch[start:end]


def _split_ids_by_shard(id_lists: DataFrame, num_shards: int) -> DataFrame:
    """Split each row into one row per ``shard`` that its ``ids`` hash to, keeping only that shard's ids."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            shard_ids = (ids.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).view(
                np.int64
            ) % num_shards
            group_keys = (
                parent_indices(batch["ids"].value_lengths().to_numpy()) * num_shards
                + shard_ids
            )
            order = np.argsort(group_keys)
            starts = run_starts(group_keys[order])
            rows, shard_ids = np.divmod(group_keys[order[starts]], num_shards)
            sharded = (
                batch.select(["owner", "floor", "code"])
                .take(rows)
                .append_column("shard", pa.array(shard_ids))
            )
            yield sharded.append_column(
                "ids", to_list_array(ids[order], np.diff(starts, append=len(ids)))
            )

    return id_lists.mapInArrow(split_batches, _ROW_SCHEMA)
