"""Corpus-wide removal of near-duplicate lines using a segment-partition similarity join.

Exact duplicates are removed first. Distinct lines that share a segment are then grouped into buckets
(:mod:`tidecast.llm.line_candidates`), where their edit distance is verified. There are no false negatives.

Lines are split on line feeds and compared with surrounding whitespace trimmed. They are ordered by
``doc_id`` (nulls first), then by position. A line is removed if an earlier line is within tolerance, even if
that line is itself removed. Blank lines are always kept. Rows with the same id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidecast.llm.arrays import lengths_to_offsets, parent_indices
from tidecast.llm.buckets import BLOCK_ROWS
from tidecast.llm.line_candidates import FILTER_BYTES, candidate_buckets
from tidecast.llm.line_matches import LINE_POSITION_TYPE, find_near_matches
from tidecast.llm.segments import EditTolerance
from tidecast.llm.text import limit_batch_bytes, slices, clean_text
from tidecast.operators.bitmaps import Bitmap
from tidecast.operators.columns import append
from tidecast.operators.skew import fits_broadcast, join_lookup, estimate_lookup_size
from tidecast.tasks import freeze_imports
from tidecast.workspace import ScratchTables, materialize, setting

_WHITE_SPACE = " \t\r\x0b\x0c"
_DOCUMENT_KEYS = ("doc_id", "version")
_BATCH_BYTES = 4 << 20
_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


def _select_versioned_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("version"), *columns
    )


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each non-blank ``line`` with its position (``place``), 128-bit digest and ``length``."""
    freeze_imports()
    for batch in batches:
        for rows in slices(batch["text"], 1 << 19):
            doc_lines = pc.split_pattern(batch["text"][rows], "\n")
            lines = pc.ascii_trim(doc_lines.flatten(), _WHITE_SPACE)
            line_counts = doc_lines.value_lengths().to_numpy()
            non_blank = np.flatnonzero(pc.binary_length(lines).to_numpy())
            lines = lines.take(non_blank)
            doc_indices = parent_indices(line_counts)[non_blank]
            line_numbers = pa.array(
                non_blank - lengths_to_offsets(line_counts)[doc_indices], pa.int32()
            )
            positions = (
                batch[rows]
                .select(_DOCUMENT_KEYS)
                .take(doc_indices)
                .append_column("line_no", line_numbers)
                .to_struct_array()
            )
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
                )
            )
            columns = [
                positions,
                *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
                pc.utf8_length(lines),
                lines,
            ]
            yield pa.record_batch(columns, ["place", "high", "low", "length", "line"])


def _materialise_lines(lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Store lines with LZ4 (the fastest to read) and no dictionary encoding, since most values are distinct."""
    spark = lines.sparkSession
    with setting(spark, _CODEC_CONF_KEY, "lz4"), setting(
        spark, "parquet.enable.dictionary", "false"
    ):
        return scratch.store(lines)


def repeated_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_rows: int = BLOCK_ROWS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return each duplicate line's position (``place``), its earlier ``source`` and their edit distance (``edits``).

    The source of an exact duplicate is the line's first occurrence; otherwise it is the earliest line within
    ``tolerance``. ``block_rows`` and ``filter_bytes`` limit memory use and do not affect the result.
    """
    with ScratchTables("lines") as scratch, limit_batch_bytes(
        docs.sparkSession, _BATCH_BYTES
    ):
        texts = _select_versioned_documents(docs, clean_text().alias("text"))
        lines = texts.mapInArrow(
            _extract_lines,
            f"place {LINE_POSITION_TYPE}, high bigint, low bigint, length int, line string",
        )
        # Sort by length so that each pass can skip the Parquet pages outside its length range.
        lines = lines.sortWithinPartitions("length")
        lines = _materialise_lines(
            lines.withColumn("number", monotonically_increasing_id()), scratch
        )
        # Counting by half of the digest needs no sort, and leaves few lines whose first occurrence must be found.
        repeated_prefixes = scratch.store(
            lines.groupBy("high").count().filter("count > 1").select("high")
        )
        digests = scratch.store(
            join_lookup(
                lines.drop("length", "line"),
                repeated_prefixes,
                ["high"],
                size=repeated_prefixes.count(),
            )
        )
        # Duplicate rows yield the same first occurrence several times, so ``number`` breaks the tie.
        first_occurrence = F.min(
            struct(col("place").alias("source"), col("number").alias("source_number"))
        )
        sources = digests.groupBy("high", "low").agg(
            first_occurrence.alias("first"), count("*").alias("copies")
        )
        sources = scratch.store(
            sources.filter("copies > 1").select("high", "low", "first.*")
        )
        with_source = join_lookup(
            digests, sources, ["high", "low"], size=estimate_lookup_size(sources)
        )
        duplicates = scratch.store(
            with_source.filter("source_number != number").select(
                "number", "place", "source"
            )
        )
        exact_matches = duplicates.filter("source != place").select(
            "place", "source", lit(0).alias("edits")
        )

        _, distinct_lines = Bitmap.of(duplicates, col("number"), scratch).split(lines)
        entries = candidate_buckets(distinct_lines, tolerance, scratch, filter_bytes)
        near_matches = find_near_matches(entries, lines, tolerance, scratch, block_rows)
        earliest_matches = near_matches.groupBy("place").agg(
            F.min(struct("source", "edits")).alias("match")
        )
        return materialize(
            exact_matches.union(earliest_matches.select("place", "match.*")),
            "repeated-lines",
        )


def _join_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Left-join documents to their removals. If those are too large to broadcast, unaffected ones skip the shuffle."""
    removals = materialize(removals, "removals")
    lookup_size = estimate_lookup_size(removals)
    unaffected_dfs = []
    if not fits_broadcast(docs, lookup_size):
        docs, *unaffected_dfs = Bitmap.of_keys(removals, _DOCUMENT_KEYS).split(docs)
    return append(
        join_lookup(docs, removals, _DOCUMENT_KEYS, "left", lookup_size),
        *unaffected_dfs,
    )


def _apply_removals(
    docs: DataFrame, duplicates: DataFrame, *columns: Column
) -> DataFrame:
    removal = struct(
        "place.line_no",
        col("source.doc_id").alias("source_doc_id"),
        col("source.line_no").alias("source_line_no"),
        "edits",
    )
    by_document = duplicates.groupBy("place.doc_id", "place.version")
    removals = by_document.agg(sort_array(collect_list(removal)).alias("removed"))
    joined = _join_removals(
        _select_versioned_documents(docs, "text", *columns), removals
    )
    has_removals = col("removed").isNotNull()
    lines = col("lines")
    joined = joined.withColumn("lines", when(has_removals, split("text", "\n")))
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), col("removed.line_no")
    )
    text = when(
        has_removals, array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    ).otherwise(col("text"))
    return joined.withColumns({"text": text, "removed": coalesce("removed", array())})


def line_report(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_rows: int = BLOCK_ROWS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text`` and the list of ``removed`` lines.

    Each removal has a zero-based ``line_no``, the ``source_doc_id`` and ``source_line_no`` of the line it
    duplicates, and their edit distance in ``edits``. Null and empty texts are returned unchanged, lines are
    never truncated for comparison, and duplicate rows all get the same result. Other columns are dropped,
    and empty input returns no rows.
    """
    duplicates = repeated_lines(docs, tolerance, block_rows, filter_bytes)
    return _apply_removals(docs, duplicates).select("doc_id", "text", "removed")


def drop_repeated_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Deduplicate lines as in :func:`line_report`, keeping all columns. Drop rows that the removals leave blank."""
    duplicates = repeated_lines(docs, tolerance)
    deduplicated = _apply_removals(
        docs, duplicates, struct("*").withField("text", lit("")).alias("row")
    )
    should_keep = (array_size("removed") == 0) | (
        btrim("text", lit(_WHITE_SPACE + "\n")) != ""
    )
    return (
        deduplicated.filter(should_keep)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )
