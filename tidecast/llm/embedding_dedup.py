"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine similarity of ``c`` equals a distance of sqrt(2 - 2c). Each hash table projects the
unit vectors onto a few Gaussian directions and quantises every projection into fixed-width cells; vectors that
match in all cells share a bucket. Candidate pairs in a bucket are then verified by exact cosine similarity.

Tables are organised into *groups* that share their first projections. Only these shared projections determine
the partition key, so one shuffled copy serves all tables in a group, and each task applies the remaining ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode_outer,
    zeroifnull,
)

from tidecast.llm.arrays import to_list_array, run_starts
from tidecast.llm.buckets import (
    TILE_KEYS,
    partition_by_tile,
    filter_comparable_entries,
    iter_tiles,
)
from tidecast.llm.components import connected_components, union_roots
from tidecast.llm.vectors import DistinctVectors, row_norms, to_scaled_matrix
from tidecast.operators.columns import append
from tidecast.operators.skew import join_lookup
from tidecast.workspace import ScratchTables, materialize

MIN_COSINE = 0.9
TARGET_RECALL = 0.995

# A cell width of four times the distance threshold is close to optimal for separating near and far pairs.
_WIDTH_PER_DISTANCE = 4.0
# Each table gets enough projections that a vector collides with about this many unrelated vectors.
_FALSE_POSITIVES_PER_BUCKET = 128
_MIN_PROJECTIONS = 4
_MIN_COMMON_PROJECTIONS = 3
# Probability that at least one table in a group finds a pair at the threshold, given both vectors are in one task.
_RECALL_IN_GROUP = 0.95
# Size of a block of vectors. Each task holds two blocks.
_BLOCK_BYTES = 8 << 20
_MAX_BLOCK_ROWS = 16_384
# Per-task limits on the rows in each matrix multiplication operand and the pairs buffered before a flush.
_SLAB_ROWS = 512
_MAX_BUFFERED_PAIRS = 250_000


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points ``distance`` apart to the same cell."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


def rows_per_block(dimension: int) -> int:
    """Return the number of vectors per block for the given dimension."""
    return max(_SLAB_ROWS, min(_MAX_BLOCK_ROWS, _BLOCK_BYTES // (8 * dimension)))


def _required_trials(p_success: float, p_target: float) -> int:
    """Return the number of independent trials needed for at least one success with probability ``p_target``."""
    return (
        1
        if p_success >= p_target
        else math.ceil(math.log1p(-p_target) / math.log1p(-p_success))
    )


@dataclass(frozen=True)
class Projections:
    """Quantised random projections for groups of hash tables.

    Attributes:
        directions: Gaussian directions in units of the cell width, indexed by group, table, component and projection.
        shifts: random offsets of the cell boundaries.
        mixers: random odd integers that combine a table's identity and its cell indices into one 64-bit hash.
    """

    directions: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, shape: tuple[int, int, int, int], width: float
    ) -> Projections:
        """Sample random projections with the given ``shape`` and cell ``width``."""
        num_groups, num_tables, _, num_projections = shape
        return cls(
            rng.standard_normal(shape) / width,
            rng.random((num_groups, num_tables, 1, num_projections)),
            rng.integers(
                -(2**63), 2**63, (num_groups, num_tables, 1, num_projections + 1)
            )
            | 1,
        )

    def hashes(self, unit_vectors: np.ndarray, groups: slice) -> np.ndarray:
        """Hash each unit vector's cells for the given ``groups``. The result is indexed by group, table and row."""
        cells = np.floor(
            unit_vectors @ self.directions[groups] + self.shifts[groups]
        ).astype(np.int64)
        mixers = self.mixers[groups]
        return (cells * mixers[..., 1:]).sum(axis=-1) + mixers[..., 0]


@dataclass(frozen=True)
class PStableLSH:
    """A family of LSH tables, with projections shared within a group (``common``) and specific to a table (``own``)."""

    common: Projections
    own: Projections

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dimension: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> PStableLSH:
        """Build enough tables to find a pair at exactly ``min_cosine`` with probability ``recall``.

        The numbers of projections and groups grow with the number of vectors, so that recall holds at any scale.
        Uses the fewest common projections that leave about half a block of vectors per partition key.
        """
        distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _WIDTH_PER_DISTANCE * distance
        p_near = collision_probability(distance, width)
        p_far = collision_probability(math.sqrt(2), width)

        def required_projections(false_positives: float) -> int:
            return math.ceil(math.log(false_positives / max(num_vectors, 1), p_far))

        num_common = max(
            _MIN_COMMON_PROJECTIONS, required_projections(rows_per_block(dimension) / 2)
        )
        num_own = (
            max(_MIN_PROJECTIONS, required_projections(_FALSE_POSITIVES_PER_BUCKET))
            - num_common
        )
        num_tables = _required_trials(p_near**num_own, _RECALL_IN_GROUP)
        num_groups = _required_trials(
            p_near**num_common * (1 - (1 - p_near**num_own) ** num_tables), recall
        )
        rng = np.random.default_rng(seed)
        return cls(
            Projections.draw(rng, (num_groups, 1, dimension, num_common), width),
            Projections.draw(rng, (num_groups, num_tables, dimension, num_own), width),
        )

    @property
    def groups(self) -> int:
        """The number of groups, which is also the number of shuffled copies of each vector."""
        return len(self.common.directions)

    def destinations(self, matrix: np.ndarray, groups: slice) -> np.ndarray:
        """Return partition keys (hashes of the common projections) for ``groups``, indexed by group and row."""
        return self.common.hashes(_l2_normalise(matrix), groups)[:, 0]

    def buckets(self, matrix: np.ndarray, groups: slice) -> np.ndarray:
        """Return the bucket of each row of ``matrix`` in every table of ``groups``, indexed by table and row."""
        unit_vectors = _l2_normalise(matrix)
        return np.concatenate(
            self.common.hashes(unit_vectors, groups)
            + self.own.hashes(unit_vectors, groups)
        )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / row_norms(matrix)[:, None]


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    seed: int = 0,
    groups_per_pass: int = 4,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they share a bucket and their double-precision cosine similarity is at least
    ``min_cosine``. Each connected component is identified by its minimum id, and that vector is the one kept.

    Exact duplicates are always linked. Vectors that are null, empty, zero, or contain a null or non-finite
    element are never linked, nor are rows with a null id. Rows with the same id count as one vector.
    Empty input returns no rows. All other columns are dropped.

    Args:
        recall: the probability of finding a pair at exactly ``min_cosine``. Recall is higher for more similar pairs.
        groups_per_pass: the number of copies of the vectors shuffled per pass, which bounds disk usage.
        block_rows: partition keys with more vectors than this are split across tasks. Does not affect the result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    points = DistinctVectors.of(vectors)
    lsh = PStableLSH.design(points.count, points.dimension, min_cosine, recall, seed)
    block_rows = block_rows or rows_per_block(points.dimension)
    with ScratchTables("cosine-links") as scratch:
        pass_results = []
        for first_group in range(0, lsh.groups, groups_per_pass):
            entries = filter_comparable_entries(
                _assign_buckets(
                    points, lsh, slice(first_group, first_group + groups_per_pass)
                )
            )
            pass_results.append(
                scratch.store(
                    _find_links(
                        partition_by_tile(entries, "point", block_rows), lsh, min_cosine
                    )
                )
            )
        edges = append(*pass_results)
        roots = connected_components(edges).withColumnRenamed("node", "point")
        link_counts = edges.groupBy("point").agg(F.sum("links").alias("links"))
        linked_points = (
            points.table.join(link_counts, "point", "left")
            .join(roots, "point", "left")
            .select(
                "point",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                coalesce("root", "point").alias("component_id"),
            )
        )
        linked_points = materialize(
            linked_points.filter("n_links > 0"), "linked-points"
        )

    members = join_lookup(
        points.members, linked_points, ["point"], size=linked_points.count()
    )
    ids = vectors.select(col("vec_id").cast("bigint")).distinct()
    component_id = coalesce("component_id", "vec_id")
    return ids.join(members, "vec_id", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_buckets(
    points: DistinctVectors, lsh: PStableLSH, groups: slice
) -> DataFrame:
    """Explode each point into one row per ``group`` in ``groups``, with that group's partition key as ``bucket``."""
    dimension = points.dimension

    @arrow_udf("array<bigint>")
    def stable_hashes(vectors: pa.Array) -> pa.Array:
        hashes = lsh.destinations(to_scaled_matrix(vectors, dimension)[0], groups)
        return to_list_array(hashes.T.ravel(), np.full(len(vectors), len(hashes)))

    entries = points.table.select(
        "*", posexplode_outer(stable_hashes("vector")).alias("group", "bucket")
    )
    return entries.withColumns(
        {"group": col("group") + groups.start, "indexed": lit(True)}
    )


def _find_links(tiles: DataFrame, lsh: PStableLSH, min_cosine: float) -> DataFrame:
    """Return each linked ``point`` per tile, with its ``root`` (the minimum connected point) and ``links`` count."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            links
            for tile in iter_tiles(batches)
            if len(links := _find_tile_links(tile, lsh, min_cosine))
        )

    return tiles.sortWithinPartitions(*TILE_KEYS, "point").mapInArrow(
        link_tiles, "point bigint, root bigint, links bigint"
    )


def _find_tile_links(
    tile: pa.RecordBatch, lsh: PStableLSH, min_cosine: float
) -> pa.RecordBatch:
    """Find links using all tables of a group. A pair counts only at its first collision, so pairs need no storage."""
    group = tile["group"][0].as_py()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    points, copies, blocks = (
        tile[name].to_numpy() for name in ("point", "copies", "block")
    )
    matrix = to_scaled_matrix(tile["vector"], len(tile["vector"][0]))[0]
    unit_vectors = _l2_normalise(matrix)
    tables = lsh.buckets(matrix, slice(group, group + 1))
    first_table = lsh.buckets(matrix, slice(1))[0] if group else tables[0]
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for table_index, buckets in enumerate(tables):
        prior_buckets = first_table if group or table_index else points
        for pairs in _iter_similar_pairs(
            unit_vectors, buckets, prior_buckets, min_cosine
        ):
            pairs = _filter_non_colliding(
                pairs,
                (
                    tables[:table_index]
                    if is_single_block
                    else [blocks, *tables[:table_index]]
                ),
            )
            pairs = _filter_non_colliding_in_groups(pairs, matrix, lsh, group)
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            roots = union_roots(roots, pairs)
    is_linked = link_counts > 0
    return pa.record_batch(
        [points[is_linked], points[roots[is_linked]], link_counts[is_linked]],
        ["point", "root", "links"],
    )


def _iter_similar_pairs(
    unit_vectors: np.ndarray,
    buckets: np.ndarray,
    prior_buckets: np.ndarray,
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row index pairs that share a bucket and have a cosine of at least ``min_cosine``.

    Rows with the same ``prior_buckets`` value have already been compared. Slab pairs containing only such rows
    are skipped, so a large cluster of near-duplicates is not compared again in every table.
    """
    order = np.lexsort((prior_buckets, buckets))
    unit_vectors = unit_vectors[order]
    prior_buckets = prior_buckets[order].tolist()
    buffer = []
    num_buffered = 0
    for left, right in _slab_pairs(buckets[order]):
        if prior_buckets[left.start] == prior_buckets[right.stop - 1]:
            continue
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if left == right:
            np.fill_diagonal(is_similar, False)
        if is_similar.any():
            pairs = np.add(np.nonzero(is_similar), [[left.start], [right.start]])
            buffer.append(pairs[:, pairs[0] < pairs[1]])
            num_buffered += buffer[-1].shape[1]
        if num_buffered >= _MAX_BUFFERED_PAIRS:
            yield order[np.hstack(buffer)]
            buffer, num_buffered = [], 0
    if num_buffered:
        yield order[np.hstack(buffer)]


def _slab_pairs(buckets: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Split sorted buckets of two or more rows into slabs (row slices), pairing each with itself and later ones."""
    for start, end in pairwise([*run_starts(buckets).tolist(), len(buckets)]):
        if end - start > 1:
            slabs = [
                slice(offset, min(offset + _SLAB_ROWS, end))
                for offset in range(start, end, _SLAB_ROWS)
            ]
            yield from combinations_with_replacement(slabs, 2)


def _filter_non_colliding(
    pairs: np.ndarray, tables: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the pairs that do not share a bucket in any of the tables."""
    for buckets in tables:
        pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
    return pairs


def _filter_non_colliding_in_groups(
    pairs: np.ndarray, matrix: np.ndarray, lsh: PStableLSH, num_groups: int
) -> np.ndarray:
    """Return the pairs with no collision in the first ``num_groups`` groups. Hashes only rows in remaining pairs."""
    for group in range(num_groups):
        if not pairs.size:
            break
        is_endpoint = np.bincount(pairs.ravel(), minlength=len(matrix)) > 0
        rows = np.flatnonzero(is_endpoint)
        local_indices = is_endpoint.cumsum() - 1
        pairs = rows[
            _filter_non_colliding(
                local_indices[pairs], lsh.buckets(matrix[rows], slice(group, group + 1))
            )
        ]
    return pairs
