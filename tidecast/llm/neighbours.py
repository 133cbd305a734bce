"""Approximate maximum inner product search on a neighbour graph built by NN-descent (Dong et al., 2011).

The graph is initialised with the best neighbours within random groups. Each iteration joins every point's
neighbours and reverse neighbours, scores them pairwise, and keeps the best candidates for each point.
Queries use beam search: each keeps the best points found so far, and expands their neighbourhoods until
the beam stops improving.

The index stores each vector once, in a shard, and neighbourhoods contain only ids. In each search
iteration, a query sends one request to each shard that holds any of its candidates.

The graph and the beams are both tables of *neighbour lists*: an ``owner``, the ``ids`` and ``scores`` of
its best points, whether each is ``fresh`` (not yet expanded), and the ``floor`` score that a new candidate
must exceed. Each iteration is materialized, and no task holds more than one shard and one batch of lists.
All scores are computed in double precision from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from tidecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from tidecast.llm.text import limit_batch_bytes, utf8_buffers
from tidecast.llm.vector_shards import VectorShards, iter_shard_requests
from tidecast.llm.vectors import DistinctVectors, filter_valid_vectors, resize_vector
from tidecast.operators.skew import (
    fits_broadcast,
    join_lookup,
    estimate_lookup_size,
    task_count,
)
from tidecast.workspace import ScratchTables, materialize

DEGREE = 32
# Candidates kept per query. This is independent of the index size, so the work per query is too.
BEAM_WIDTH = 160

_NEIGHBOUR_LIST_SCHEMA = "owner bigint, ids array<bigint>, scores array<double>, fresh array<boolean>, floor double"
_GRID_KEYS = ("query_block", "row_block")
_INITIAL_GROUP_SIZE = 256
_INITIAL_GROUPS_PER_POINT = 2
_POINTS_PER_ENTRY_POINT = 64
_CANDIDATES_PER_MERGE = 400_000
_BATCH_BYTES = 3 << 20
_COMPONENTS_PER_STEP = 1 << 15


class _ScoredEdges(NamedTuple):
    """Neighbour list entries, flattened into parallel arrays."""

    owner: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _ScoredEdges:
        owner = np.repeat(
            batch["owner"].to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        return cls(
            owner,
            *[
                batch[name].flatten().to_numpy(zero_copy_only=False)
                for name in cls._fields[1:]
            ],
        )

    @classmethod
    def joined(cls, parts: list[_ScoredEdges]) -> _ScoredEdges:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray) -> _ScoredEdges:
        return _ScoredEdges(*[column[rows] for column in self])

    def best(self, k: int) -> pa.RecordBatch:
        """Return each owner's top ``k`` distinct points. A duplicate is fresh only if all its occurrences are."""
        edges = self.take(np.lexsort((self.fresh, self.ids, self.owner)))
        edges = edges.take(run_starts(edges.owner, edges.ids))
        starts = run_starts(edges.owner)
        sizes = np.minimum(np.diff(starts, append=len(edges.owner)), k)
        top_edges = edges.take(
            np.lexsort((-edges.scores, edges.owner))[concat_ranges(starts, sizes)]
        )
        floor = np.where(
            sizes == k, top_edges.scores[lengths_to_offsets(sizes)[1:] - 1], -np.inf
        )
        columns = [
            edges.owner[starts],
            *[to_list_array(column, sizes) for column in top_edges[1:]],
            floor,
        ]
        return pa.record_batch(columns, [*self._fields, "floor"])


def _merge_neighbour_lists(lists: DataFrame, k: int) -> DataFrame:
    """Merge into one top-``k`` list per owner. The merge is streaming, which bounds memory for hub points."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            merged = _ScoredEdges.joined(
                [_ScoredEdges.of(part) for part in [*pending, batch]]
            ).best(k)
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    return (
        lists.repartition(task_count(lists), "owner")
        .sortWithinPartitions("owner")
        .mapInArrow(merge, _NEIGHBOUR_LIST_SCHEMA)
    )


def _candidates_to_lists(
    candidates: Iterator[_ScoredEdges], k: int
) -> Iterator[pa.RecordBatch]:
    """Combine candidates into neighbour lists, keeping only each owner's top ``k`` before the shuffle."""
    buffer, count = [], 0
    for part in candidates:
        buffer.append(part)
        count += len(part.owner)
        if count >= _CANDIDATES_PER_MERGE:
            yield _ScoredEdges.joined(buffer).best(k)
            buffer, count = [], 0
    if count:
        yield _ScoredEdges.joined(buffer).best(k)


def _encode_vector(vector_col: str, dtype: np.dtype) -> Column:
    """Encode a vector column as the raw bytes of its components."""

    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = vectors.flatten().to_numpy().astype(dtype["vector"].base).view(dtype)
        return pa.array([code.tobytes() for code in codes], pa.binary())

    return encode(vector_col).alias("code")


def _layout(df: DataFrame, vector_col: str, dimension: int) -> np.dtype:
    """Return a dtype that encodes the column's vectors losslessly. Rounding would conflate near-duplicates."""
    is_float32 = df.schema[vector_col].dataType.elementType == FloatType()
    return np.dtype([("vector", "<f4" if is_float32 else "<f8", (dimension,))])


def _view_codes(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return utf8_buffers(column)[0].view(dtype)


def _decode_vectors(codes: np.ndarray) -> np.ndarray:
    return codes["vector"].astype(np.float64)


def _iter_groups(
    members: pa.ListArray, dtype: np.dtype
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each list in ``members`` as a dict of arrays, keyed by struct field."""
    flat = members.flatten()
    fields = {field.name: flat.field(field.name) for field in flat.type}
    arrays = {"code": _view_codes(fields.pop("code"), dtype)}
    arrays |= {
        name: column.to_numpy(zero_copy_only=False) for name, column in fields.items()
    }
    offsets = lengths_to_offsets(members.value_lengths().to_numpy()).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield {name: values[start:end] for name, values in arrays.items()}


def _local_join(
    dtype: np.dtype, degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_ScoredEdges]:
    """Score each group's members pairwise, dropping pairs in which neither member is fresh."""
    for batch in batches:
        for group in _iter_groups(batch["members"], dtype):
            vectors = _decode_vectors(group["code"])
            fresh = group["fresh"]
            points = group["point"]
            scores = vectors @ vectors.T
            np.fill_diagonal(scores, -np.inf)
            is_candidate = (scores > group["floor"][:, None]) & (fresh[:, None] | fresh)
            if len(points) > 2 * degree + 1:
                is_candidate &= (
                    scores >= np.partition(scores, -degree, axis=1)[:, -degree, None]
                )
            rows, columns = np.nonzero(is_candidate)
            yield _ScoredEdges(
                points[rows],
                points[columns],
                scores[rows, columns],
                np.ones(len(rows), bool),
            )


def _score_queries(
    query_dtype: np.dtype, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[_ScoredEdges]:
    """Score each query against the points that it requests from a shard."""
    chunk_size = 1 + _COMPONENTS_PER_STEP // dtype["vector"].shape[0]
    for shard, request_batches in iter_shard_requests(batches):
        points, vectors = shard["owner"].to_numpy(), _decode_vectors(
            _view_codes(shard["code"], dtype)
        )
        for requests in request_batches:
            queries, ids = (
                _decode_vectors(_view_codes(requests["code"], query_dtype)),
                requests["ids"].flatten().to_numpy(),
            )
            rows, positions = parent_indices(
                requests["ids"].value_lengths().to_numpy()
            ), np.searchsorted(points, ids)
            chunks = [
                slice(start, start + chunk_size)
                for start in range(0, len(ids), chunk_size)
            ]
            scores = np.concatenate(
                [
                    np.einsum(
                        "ij,ij->i", queries[rows[chunk]], vectors[positions[chunk]]
                    )
                    for chunk in chunks
                ]
            )
            edges = _ScoredEdges(
                requests["owner"].to_numpy()[rows], ids, scores, np.ones(len(ids), bool)
            )
            yield edges.take(scores > requests["floor"].to_numpy()[rows])


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return a (``group``, ``point``) row for each owner's neighbours and nearest reverse neighbours."""
    edges = graph.select("owner", inline(arrays_zip("ids", "scores", "fresh")))
    # Spark also applies the row_number limit before the shuffle, so hub points shuffle few rows.
    rank = row_number().over(Window.partitionBy("ids").orderBy(desc("scores"), "owner"))
    reverse_edges = (
        edges.withColumn("place", rank)
        .filter(col("place") <= degree)
        .select("ids", "owner", "fresh")
    )
    all_edges = (
        edges.select("owner", "ids", "fresh")
        .union(reverse_edges)
        .toDF("group", "point", "fresh")
    )
    return (
        all_edges.repartition(task_count(graph), "group")
        .groupBy("group", "point")
        .agg(F.min("fresh").alias("fresh"))
    )


def _count_new_entries(lists: DataFrame) -> int:
    return lists.agg(F.sum(array_size(array_remove("fresh", False)))).first()[0] or 0


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour graph over the distinct valid vectors of a table.

    Attributes:
        neighbourhoods: for each ``point``, the ``ids`` of the point itself and its adjacent points.
        widest: the maximum number of ids in a neighbourhood.
    """

    points: DistinctVectors
    shards: VectorShards
    neighbourhoods: DataFrame
    widest: int

    @classmethod
    def build(
        cls, vectors: DataFrame, degree: int = DEGREE, tolerance: float = 0.1
    ) -> NeighbourIndex:
        """Index all rows, iterating until the fraction of edges updated is at most ``tolerance``.

        Rows are skipped if the id is null, or if the vector is null, empty, zero, or has a null or
        non-finite component. Rows are deduplicated by id, and identical vectors share one point.
        """
        points = DistinctVectors.of(vectors)
        dtype = _layout(points.table, "vector", points.dimension)

        def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _candidates_to_lists(_local_join(dtype, degree, batches), degree)

        with ScratchTables("nn-descent") as scratch, limit_batch_bytes(
            vectors.sparkSession, _BATCH_BYTES
        ):
            encoded = scratch.store(
                points.table.select("point", _encode_vector("vector", dtype))
            )
            lookup_size = estimate_lookup_size(encoded)

            def generate_candidates(
                memberships: DataFrame, point_lookup: DataFrame
            ) -> DataFrame:
                member = struct("point", "fresh", "floor", "code")
                groups = join_lookup(
                    memberships, point_lookup, ["point"], size=lookup_size
                ).groupBy("group")
                return groups.agg(collect_list(member).alias("members")).mapInArrow(
                    score_groups, _NEIGHBOUR_LIST_SCHEMA
                )

            initial = generate_candidates(
                _assign_random_groups(encoded, points.count),
                encoded.withColumn("floor", lit(-math.inf)),
            )
            graph = scratch.store(_merge_neighbour_lists(initial, degree))
            while _count_new_entries(graph) > tolerance * degree * points.count:
                floors = graph.select(col("owner").alias("point"), "floor")
                point_lookup = join_lookup(
                    encoded, floors, ["point"], size=points.count
                )
                expanded = graph.withColumn(
                    "fresh", array_repeat(lit(False), array_size("ids"))
                )
                candidates = generate_candidates(
                    _build_neighbourhoods(graph, degree), point_lookup
                )
                graph = scratch.store(
                    _merge_neighbour_lists(expanded.union(candidates), degree), graph
                )

            self_loops = encoded.select(col("point").alias("group"), "point")
            members = (
                _build_neighbourhoods(graph, degree).drop("fresh").union(self_loops)
            )
            neighbourhoods = (
                members.groupBy("group").agg(collect_list("point")).toDF("point", "ids")
            )
            shards = VectorShards.of(encoded, points.count * points.dimension)
            return cls(
                points,
                shards,
                materialize(neighbourhoods, "neighbourhoods"),
                2 * degree + 1,
            )

    def search(
        self, queries: DataFrame, k: int, beam_width: int = BEAM_WIDTH
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the inner product in double precision, and ties are broken by the smaller id. The
        row with the query's own ``vec_id`` is excluded. Invalid query vectors return no rows, as does
        any query against an empty index. Other columns are dropped.

        Args:
            beam_width: larger values are slower but improve recall. Measure with :func:`recall_at_k`,
                and use :func:`exact_search` for queries that need exact results.
        """
        dimension = self.points.dimension
        query_dtype = _layout(queries, "embedding", dimension)
        dtype = _layout(self.points.table, "vector", dimension)
        beam_width = max(k + 1, beam_width)

        def score_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _candidates_to_lists(
                _score_queries(query_dtype, dtype, batches), beam_width
            )

        with ScratchTables("graph-search") as scratch, limit_batch_bytes(
            queries.sparkSession, _BATCH_BYTES
        ):
            valid_queries = filter_valid_vectors(queries).select(
                col("vec_id").alias("owner"),
                resize_vector(col("vector"), dimension).alias("query"),
            )
            valid_queries = scratch.store(
                valid_queries.select("owner", _encode_vector("query", query_dtype))
            )
            query_count = valid_queries.count()

            def expand_frontier(frontier: DataFrame, max_rows: int) -> DataFrame:
                neighbourhoods = self._around(frontier, max_rows)
                visits = frontier.join(neighbourhoods, "point").repartition(
                    task_count(frontier), "owner"
                )
                ids = array_distinct(flatten(collect_list("ids"))).alias("ids")
                requests = (
                    visits.groupBy("owner")
                    .agg(F.min("floor").alias("floor"), ids)
                    .join(valid_queries, "owner")
                )
                max_ids = max_rows * self.widest
                can_prune = max_ids < self.points.count and fits_broadcast(
                    frontier, max_ids
                )
                point_filter = (
                    neighbourhoods.select(explode("ids").alias("point"))
                    if can_prune
                    else None
                )
                return self.shards.beside(
                    requests, min(query_count, max_rows), point_filter
                ).mapInArrow(score_requests, _NEIGHBOUR_LIST_SCHEMA)

            entry_points = self._entrances(valid_queries.select("owner")).withColumn(
                "floor", lit(-math.inf)
            )
            beams = scratch.store(
                _merge_neighbour_lists(
                    expand_frontier(entry_points, 2 * query_count), beam_width
                )
            )
            while frontier_size := _count_new_entries(beams):
                entries = beams.select(
                    "owner", "floor", inline(arrays_zip("ids", "fresh"))
                )
                frontier = entries.filter("fresh").select(
                    "owner", col("ids").alias("point"), "floor"
                )
                expanded = beams.withColumn(
                    "fresh", array_repeat(lit(False), array_size("ids"))
                )
                beams = scratch.store(
                    _merge_neighbour_lists(
                        expanded.union(expand_frontier(frontier, frontier_size)),
                        beam_width,
                    ),
                    beams,
                )
            return materialize(self._ranked(beams, k), "nearest")

    def _around(self, frontier: DataFrame, max_rows: int) -> DataFrame:
        """Return the neighbourhoods to join with a frontier, pruned before the shuffle if it can be broadcast."""
        if not fits_broadcast(frontier, min(max_rows, self.points.count)):
            return self.neighbourhoods
        return self.neighbourhoods.join(
            broadcast(frontier.select("point").distinct()), "point", "semi"
        )

    def _entrances(self, owners: DataFrame) -> DataFrame:
        """Return each query's entry points: a random point, and the indexed row with the same id, if any."""
        num_buckets = max(1, self.points.count // _POINTS_PER_ENTRY_POINT)
        by_bucket = self.points.table.groupBy(
            pmod(xxhash64("point"), num_buckets).alias("door")
        )
        random_entries = owners.withColumn("door", pmod(xxhash64("owner"), num_buckets))
        random_entries = random_entries.join(
            by_bucket.agg(F.min("point").alias("point")), "door"
        ).drop("door")
        return random_entries.union(
            owners.join(
                self.points.members.withColumnRenamed("vec_id", "owner"), "owner"
            )
        )

    def _ranked(self, beams: DataFrame, k: int) -> DataFrame:
        """Return each beam's top ``k`` rows. Its best ``k + 1`` points plus ties suffice, as one may be a self-match."""
        cutoff = get("scores", least(lit(k), array_size("scores") - 1)).alias("last")
        entries = beams.select(
            "owner", cutoff, inline(arrays_zip("ids", "scores"))
        ).filter("scores >= last")
        scored = entries.select(
            "owner", col("ids").alias("point"), col("scores").alias("score")
        )
        first_ids = _first(
            self.points.members, Window.partitionBy("point").orderBy("vec_id"), k + 1
        )
        return _top_k_neighbours(scored.join(first_ids.drop("rank"), "point"), k)


def _assign_random_groups(points: DataFrame, point_count: int) -> DataFrame:
    draws = points.select(
        "point", explode(lit(list(range(_INITIAL_GROUPS_PER_POINT)))).alias("draw")
    )
    bucket = pmod(xxhash64("point", "draw"), max(1, point_count // _INITIAL_GROUP_SIZE))
    group = (bucket * _INITIAL_GROUPS_PER_POINT + col("draw")).alias("group")
    return draws.select(group, "point", lit(True).alias("fresh")).repartition(
        task_count(points), "group"
    )


def _first(df: DataFrame, window: Window, n: int) -> DataFrame:
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


def _top_k_neighbours(scored: DataFrame, k: int) -> DataFrame:
    candidates = scored.filter(col("owner") != col("vec_id"))
    ranked = _first(
        candidates, Window.partitionBy("owner").orderBy(desc("score"), "vec_id"), k
    )
    return ranked.select(col("owner").alias("query_id"), "rank", "vec_id", "score")


def exact_search(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 2048
) -> DataFrame:
    """Find the exact ``k`` nearest rows by brute force, with the same semantics as :meth:`NeighbourIndex.search`.

    Each pair of a query block and a row block is scored independently, and only its top results are kept.
    """
    with ScratchTables("exact-search") as scratch:
        sides = [
            scratch.store(filter_valid_vectors(side)) for side in (queries, vectors)
        ]
        block_counts = [1 + side.count() // block_rows for side in sides]
        dimension = sides[1].agg(F.max(array_size("vector"))).first()[0] or 1

        def group_by_block_pair(side_idx: int) -> GroupedData:
            block_ids = [
                explode(sequence(lit(0), lit(count - 1))) for count in block_counts
            ]
            block_ids[side_idx] = pmod(xxhash64("vec_id"), block_counts[side_idx]).cast(
                "int"
            )
            vector = resize_vector(col("vector"), dimension).cast("array<double>")
            return (
                sides[side_idx]
                .select(*block_ids, "vec_id", vector)
                .toDF(*_GRID_KEYS, "vec_id", "vector")
                .groupBy(*_GRID_KEYS)
            )

        def score_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _block_top_k(
                query_block, row_block.sort_by("vec_id"), dimension, k + 1
            )

        scored = (
            group_by_block_pair(0)
            .cogroup(group_by_block_pair(1))
            .applyInArrow(score_block_pair, "owner bigint, vec_id bigint, score double")
        )
        return materialize(_top_k_neighbours(scored, k), "exactly-nearest")


def _block_top_k(queries: pa.Table, rows: pa.Table, dimension: int, k: int) -> pa.Table:
    matrices = [
        side["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
        for side in (queries, rows)
    ]
    scores = np.einsum("qd,nd->qn", *matrices)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    columns = [
        np.repeat(queries["vec_id"].to_numpy(), top_indices.shape[1]),
        rows["vec_id"].to_numpy()[top_indices].ravel(),
    ]
    return pa.table(
        [*columns, np.take_along_axis(scores, top_indices, 1).ravel()],
        ["owner", "vec_id", "score"],
    )


def recall_at_k(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    sample_size: int = 500,
) -> float:
    """Return the fraction of the true ``k`` nearest neighbours in ``results``, over at most ``sample_size`` queries.

    Returns 1 if there are no true neighbours.
    """
    sampled_queries = (
        filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toDF("vec_id", "embedding")
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    recall = (
        exact_search(vectors, sampled_queries, k)
        .join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("hit")))
    )
    return recall.toDF("share").fillna(1.0).first().share
