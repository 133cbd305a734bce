"""Near-duplicate document detection using SimHash and an anchor-point join (Afrati et al., 2014).

The anchors are the codewords of a covering code, so every bit string has a *home* anchor within the
covering radius. Each string is replicated to all anchors within that radius plus the distance threshold.
By the triangle inequality these include the home anchor of every string within the threshold, so
comparing strings per anchor finds every matching pair.

A code over all 64 bits would need about ten thousand replicas per fingerprint for a threshold of 3.
However, two fingerprints within Hamming distance ``d`` are within ``d // 2`` on at least one half. Each
half is therefore covered separately, which takes at most 17 replicas per half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tidecast.llm.arrays import lengths_to_offsets, concat_ranges
from tidecast.llm.buckets import BLOCK_ROWS, compare_in_tiles, filter_comparable_entries
from tidecast.llm.components import connected_components, spanning_edges
from tidecast.llm.text import (
    limit_batch_bytes,
    slices,
    split_words,
    utf8_buffers,
    clean_text,
)
from tidecast.operators.skew import join_lookup, estimate_lookup_size
from tidecast.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The covering code is the length-31 Hamming code plus one free bit: the 2^27 32-bit codewords whose
# set bit positions XOR to 0. That XOR is the syndrome, and flipping the bit it indexes gives an anchor.
_HALF_BITS = 32
_COVERING_RADIUS = 1
_MAX_SUPPORTED_DISTANCE = 5
_BATCH_BYTES = 3 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit that is set in over half of its shingles' XXH64 hashes.

    A-Z is lowercased. A shingle is ``shingle_words`` consecutive words joined by spaces, and duplicates count.
    A text with fewer words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _simhash(texts[rows], shingle_words)
                    for rows in slices(texts, 1 << 20)
                ]
            )
        )

    return simhash(clean_text(text))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = utf8_buffers(pc.binary_join_element_wise(words, "", " "))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    spans = zip(
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    data = word_bytes.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    hash_offsets = lengths_to_offsets(shingle_counts)[non_empty]
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, hash_offsets)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _syndrome(half: Column) -> Column:
    parity_masks = [
        sum(1 << position for position in range(_HALF_BITS) if position >> bit & 1)
        for bit in range(5)
    ]
    return sum(
        bit_count(half.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(parity_masks)
    )


def _flips_by_syndrome(radius: int) -> Column:
    """For each syndrome, list the XOR masks of at most ``radius`` bits that give an anchor, home anchor first."""
    flip_masks: list[list[str]] = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                f"{sum(1 << position for position in positions)}L"
            )
    return array(*[expr(f"array({', '.join(masks)})") for masks in flip_masks])


def explode_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to the anchors near its two halves. ``indexed`` marks its home anchors."""
    fingerprint_col = col("fingerprint")
    halves_array = array(
        shiftrightunsigned(fingerprint_col, _HALF_BITS),
        fingerprint_col.bitwiseAND(2**_HALF_BITS - 1),
    )
    halves = fingerprints.select(
        fingerprint_col, posexplode(halves_array).alias("side", "half")
    )
    flip_masks = _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2)[
        _syndrome(col("half"))
    ]
    return halves.select("*", posexplode(flip_masks).alias("place", "flip")).select(
        fingerprint_col,
        (col("half").bitwiseXOR(col("flip")) * 2 + col("side")).alias("bucket"),
        (col("place") == 0).alias("indexed"),
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``root``, the minimum ``fingerprint`` in each connected component at Hamming distance <= ``max_distance``.

    Other columns are preserved, and an existing ``root`` column is replaced.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}: more needs thousands of anchors"
        )

    def find_edges(
        left: pa.RecordBatch, right: pa.RecordBatch, candidate_mask: np.ndarray
    ) -> Iterator[tuple]:
        left_hashes = left["fingerprint"].to_numpy()
        right_hashes = right["fingerprint"].to_numpy()
        is_match = candidate_mask & (
            np.bitwise_count((left_hashes[:, None] ^ right_hashes).view(np.uint64))
            <= max_distance
        )
        if is_match.any():
            yield spanning_edges(left_hashes, right_hashes, is_match)

    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    entries = filter_comparable_entries(
        explode_to_anchors(distinct_fingerprints, max_distance)
    )
    edges = compare_in_tiles(
        entries, "fingerprint", find_edges, "one bigint, other bigint", block_rows
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = join_lookup(
        fingerprints.drop("root"), roots, ["fingerprint"], "left", roots.count()
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    with limit_batch_bytes(docs.sparkSession, _BATCH_BYTES):
        fingerprints = materialize(
            docs.select("doc_id", xxhash64("text").alias("version"), fingerprint_col),
            "fingerprints",
        )
    return cluster_fingerprints(fingerprints, max_distance)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts
    share fingerprint 0, and long texts are not truncated. Duplicate rows are kept. ``component_id`` is
    null only if every id in the component is null. Empty input returns no rows.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    components = clustered.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("rows")
    )
    joined = join_lookup(
        clustered, components.filter("rows > 1").drop("rows"), ["root"], "left"
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicates` component, keeping the smallest id.

    All columns are preserved. Rows with the same id but different text count as different documents.
    """
    key_cols = ["doc_id", "version"]
    row_counts = (
        _cluster_documents(docs, shingle_words, max_distance)
        .groupBy("root", *key_cols)
        .count()
    )
    min_key = F.min(
        struct(col("doc_id").isNull().alias("nameless"), *key_cols, "count")
    ).alias("first")
    retained_keys = materialize(
        row_counts.groupBy("root").agg(min_key).select("first.*").drop("nameless"),
        "kept",
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    rows = join_lookup(
        rows, retained_keys, key_cols, size=estimate_lookup_size(retained_keys)
    )
    if retained_keys.filter("count > 1").isEmpty():
        return rows.select("row.*")
    # Only rows with a duplicate key need a shuffle to be deduplicated.
    deduplicated = (
        rows.filter("count > 1")
        .groupBy(*key_cols)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return rows.filter("count = 1").select("row.*").union(deduplicated.select("row.*"))
