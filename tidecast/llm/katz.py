"""A word n-gram language model with Katz backoff (Katz, 1987).

    P(w | h) = discounted(count(h w)) / total(h)     if ``h w`` was seen
             = backoff(h) * P(w | h without its first word)     otherwise

Good-Turing discounting reserves part of each context's probability mass, and ``backoff(h)`` redistributes
exactly that mass to the words not seen after ``h``. The mass reserved from unigrams goes to out-of-vocabulary
(OOV) words, so each context's probabilities sum to 1 over known words, the end token and OOV words. OOV words
share their mass uniformly, and are assumed numerous enough that none is more likely than a word seen once.

A text is tokenized into words with A-Z lower-cased, followed by one end token. N-grams are not pruned, and
are keyed by a 64-bit hash. Counts and backoff weights are stored in tables partitioned by order and by
hash range; neither these tables nor the vocabulary are ever collected on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from tidecast.llm import parcels
from tidecast.llm.arrays import lengths_to_offsets, concat_ranges
from tidecast.llm.parcels import (
    ColumnArrays,
    LookupSpec,
    Row,
    ShardedTable,
    compress_array,
    unpack,
)
from tidecast.llm.text import limit_batch_bytes, hash_words, slices, clean_text
from tidecast.workspace import (
    ScratchTables,
    materialize,
    create_scratch_dir,
    write_table,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Bytes of input text per processing block and per table shard.
BLOCK_BYTES = 8 << 20

# Hashes of the start and end tokens, at indices 0 and 1 of a block's vocabulary.
_BOUNDARY_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(marker) for marker in (b"start", b"end")], np.uint64
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# During counting, an n-gram also carries the keys of its context (last word dropped) and middle (both ends dropped).
_NGRAM_COLUMNS = ("key", "context", "middle", "count")
_COUNT_COLUMNS = ("key", "count")
_CONTEXT_COLUMNS = ("key", "total", "backoff")
_SUMMARY_SCHEMA = (
    "order int, shards bigint, types bigint, tokens bigint, discounts array<double>"
)
_BLOCK_SCHEMA = "doc_id array<bigint>, lengths binary, vocabulary binary, places binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return discount factors for counts of 1, 2, ..., given how many n-grams occur once, twice and so on.

    If the data is too sparse or irregular to give factors in (0, 1), fewer counts are discounted.
    As a last resort, only singletons are discounted, by 0.5.
    """
    for cutoff in range(len(count_of_counts) - 1, 1, -1):
        if (
            not all(count_of_counts[:cutoff])
            or (
                correction := (cutoff + 1)
                * count_of_counts[cutoff]
                / count_of_counts[0]
            )
            >= 1
        ):
            continue
        ratios = [
            (r + 1) * count_of_counts[r] / (r * count_of_counts[r - 1])
            for r in range(1, cutoff + 1)
        ]
        discounts = [(ratio - correction) / (1 - correction) for ratio in ratios]
        if all(0 < discount < 1 for discount in discounts):
            return discounts
    return [0.5]


@dataclass(frozen=True)
class NgramStats:
    """Summary statistics for the n-grams of one ``order``, kept alongside the count and context tables."""

    order: int
    shards: int
    types: int
    tokens: int
    discounts: Sequence[float]

    @property
    def unseen_types(self) -> int:
        """Assumed number of unseen n-grams, large enough that none gets more mass than a discounted singleton."""
        return max(1, math.ceil(self.types / self.discounts[0]))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply the Good-Turing discounts to ``counts``."""
        factors = np.array([0.0, *self.discounts, 1.0])
        return counts * factors[np.minimum(counts, len(factors) - 1).astype(np.intp)]


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model whose tables are stored in ``folder``."""

    spark: SparkSession
    folder: str
    levels: Sequence[NgramStats]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int,
        folder: str | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> KatzModel:
        """Fit a model on each row's full ``text``. Nulls are treated as empty, and duplicate rows all count.

        Tables are written to ``folder``, which must not exist yet. If it is omitted, they last for the lifetime
        of the application. A model fitted on no rows has a single OOV word, so it scores every text 0.
        """
        if order < 1:
            raise ValueError("order must be 1 or more")
        spark = docs.sparkSession
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
        shards_by_order = {
            n: math.ceil(total_bytes / block_bytes / (4 if n == 1 else 1))
            for n in range(1, order + 1)
        }
        with ScratchTables("n-grams") as scratch, limit_batch_bytes(spark, block_bytes):
            grams = scratch.store(
                _count_ngrams(
                    docs.select(clean_text().alias("text")),
                    shards_by_order,
                    block_bytes,
                )
            )
            model = cls(
                spark,
                folder or f"{create_scratch_dir(spark, 'katz')}/model",
                _summarise_ngrams(grams, shards_by_order),
            )
            for level in model.levels:
                level_grams = grams.filter(col("order") == level.order)
                write_table(
                    level_grams.select("shard", "origin", *_COUNT_COLUMNS),
                    model._path("counts", level),
                )
                write_table(
                    model._backoff_weights(scratch, level_grams, level),
                    model._path("contexts", level),
                )
        summary = spark.createDataFrame(
            [vars(level) for level in model.levels], _SUMMARY_SCHEMA
        )
        write_table(summary.coalesce(1), f"{model.folder}/summary")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model written by :meth:`fit`."""
        summary = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").collect()
        )
        return cls(spark, folder, [NgramStats(*row) for row in sorted(summary)])

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the full text under this model, and ``base_score`` is the same under
        an add-one unigram baseline. Both are always finite. A null or empty text is scored as just the end
        token. Duplicate rows and null ids are preserved, other columns are dropped, and empty input
        returns no rows.
        """
        texts = docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))
        encoded = texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
        lookups = []
        for level in self.levels:
            lookups.append(_ngram_lookup(self._counts(level), level.order, back=0))
            lookups.append(
                _ngram_lookup(self._contexts(level), level.order - 1, back=1)
            )
        with ScratchTables("scoring") as scratch, limit_batch_bytes(
            self.spark, block_bytes
        ):
            blocks = scratch.store(
                encoded.withColumn("origin", monotonically_increasing_id())
            )
            scores = parcels.map_with_lookups(
                scratch,
                blocks,
                lookups,
                partial(_score_block, self.levels),
                _SCORES_SCHEMA,
            )
            return materialize(scores, "scores")

    def _path(self, table: str, level: NgramStats) -> str:
        return f"{self.folder}/{table}/order={level.order}"

    def _read(
        self, table: str, level: NgramStats, columns: Sequence[str]
    ) -> ShardedTable:
        reader = self.spark.read.schema(parcels.schema(*columns))
        return ShardedTable(reader.parquet(self._path(table, level)), level.shards)

    def _counts(self, level: NgramStats) -> ShardedTable:
        return self._read("counts", level, _COUNT_COLUMNS)

    def _contexts(self, level: NgramStats) -> ShardedTable:
        return self._read("contexts", level, _CONTEXT_COLUMNS)

    def _backoff_weights(
        self, scratch: ScratchTables, grams: DataFrame, level: NgramStats
    ) -> DataFrame:
        """Compute each context's ``total`` and ``backoff``. The next lower order must already be written."""
        lower = self.levels[level.order - 2] if level.order > 1 else None
        lookups = []
        if lower:
            lookups.append(
                LookupSpec(self._counts(lower), ("key", "context"), _suffix_keys)
            )
            lookups.append(
                LookupSpec(self._contexts(lower), ("middle",), lambda middle: middle)
            )
        partial_sums = parcels.map_with_lookups(
            scratch,
            grams.select("origin", *_NGRAM_COLUMNS),
            lookups,
            partial(_aggregate_by_context, level, lower),
            parcels.schema("key", "count", "freed", "covered"),
        )
        return partial_sums.groupBy("shard").applyInArrow(
            _compute_backoff_weights, parcels.schema(*_CONTEXT_COLUMNS)
        )


class _TokenBlock(NamedTuple):
    """Dictionary-encoded texts: each text's token count, the distinct token hashes, and each token's index into them."""

    lengths: np.ndarray
    vocabulary: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBlock:
        hashed = [
            hash_words(pc.ascii_lower(texts[rows])) for rows in slices(texts, 1 << 18)
        ]
        word_hashes, word_counts = map(np.concatenate, zip(*hashed))
        token_ids, vocabulary = pd.factorize(
            word_hashes, size_hint=len(word_hashes) // 8
        )
        return cls(
            word_counts + 1,
            np.append(_BOUNDARY_HASHES, vocabulary),
            np.insert(
                token_ids + len(_BOUNDARY_HASHES),
                lengths_to_offsets(word_counts)[1:],
                1,
            ),
        )

    @classmethod
    def stored(cls, block: Row) -> _TokenBlock:
        return cls(*[unpack(block[name]) for name in cls._fields])

    def grams(self, length: int, back: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram keys and, for each token, the key index of the n-gram ending ``back`` tokens before it."""
        if length == 0:
            return np.zeros(1, np.uint64), np.zeros(len(self.places), np.intp)
        if length == 1:
            token_ids = np.roll(self.places, back)
            token_ids[
                concat_ranges(
                    lengths_to_offsets(self.lengths)[:-1],
                    np.minimum(self.lengths, back),
                )
            ] = 0
            return self.vocabulary, token_ids
        keys = self.keys(length - 1, back + 1) * _HASH_MULTIPLIER + self.keys(
            length - 1, back
        )
        return keys, np.arange(len(keys))

    def keys(self, length: int, back: int = 0) -> np.ndarray:
        return np.take(*self.grams(length, back))

    def counted(self, order: int) -> ColumnArrays:
        """Return the distinct n-grams with their ``count``."""
        if order == 1:
            counts = np.bincount(self.places)[1:]
            empty_context_keys = dict.fromkeys(
                ("context", "middle"), np.zeros(len(counts), np.uint64)
            )
            return parcels.sum_by_key(
                self.vocabulary[1:], {"count": counts}, empty_context_keys
            )
        context_keys = {
            "context": self.keys(order - 1, 1),
            "middle": self.keys(order - 2, 1),
        }
        return parcels.sum_by_key(
            self.keys(order),
            {"count": np.ones(len(self.places), np.int64)},
            context_keys,
        )


def _suffix_keys(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram with its first word dropped."""
    return keys - contexts * _HASH_MULTIPLIER


def _count_ngrams(
    texts: DataFrame, shards_by_order: dict[int, int], block_bytes: int
) -> DataFrame:
    """Count the n-grams of each order into encoded blocks, each with its count-of-counts histogram in ``spectrum``."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"], block_bytes):
                tokens = _TokenBlock.of(batch["text"][rows])
                for order, shard_count in shards_by_order.items():
                    partitioned = parcels.partition_entries(
                        tokens.counted(order), shard_count
                    )
                    yield from partitioned.append_column(
                        "order", [np.full(len(partitioned), order)]
                    ).to_batches()

    def count_shard(dealt: pa.Table) -> pa.Table:
        columns = parcels.decode_blocks(dealt, *_NGRAM_COLUMNS)
        ngram_counts = parcels.sum_by_key(
            columns.pop("key"), {"count": columns.pop("count")}, columns
        )
        blocks = parcels.to_storage_blocks(dealt["shard"][0].as_py(), ngram_counts)
        block_counts = [unpack(cell) for cell in blocks["count"].to_pylist()]
        overflow_bin = MAX_DISCOUNTED_COUNT + 2
        histograms = [
            np.bincount(np.minimum(counts, overflow_bin), minlength=overflow_bin + 1)[
                1:
            ]
            for counts in block_counts
        ]
        blocks = blocks.append_column(
            "order", pa.repeat(dealt["order"][0], len(blocks))
        )
        blocks = blocks.append_column(
            "tokens", pa.array([counts.sum() for counts in block_counts])
        )
        return blocks.append_column("spectrum", pa.array(histograms))

    partial_counts = texts.mapInArrow(
        count_blocks, f"{parcels.schema(*_NGRAM_COLUMNS)}, order bigint"
    )
    output_schema = f"{parcels.schema(*_NGRAM_COLUMNS)}, order bigint, tokens bigint, spectrum array<bigint>"
    return partial_counts.groupBy("order", "shard").applyInArrow(
        count_shard, output_schema
    )


def _summarise_ngrams(
    grams: DataFrame, shards_by_order: dict[int, int]
) -> list[NgramStats]:
    agg_exprs = [
        F.sum("tokens"),
        *[F.sum(col("spectrum")[i]) for i in range(MAX_DISCOUNTED_COUNT + 2)],
    ]
    totals = {
        order: rest for order, *rest in grams.groupBy("order").agg(*agg_exprs).collect()
    }
    levels = []
    for order, shard_count in shards_by_order.items():
        num_tokens, *count_of_counts, num_frequent = totals.get(
            order, [0] * len(agg_exprs)
        )
        levels.append(
            NgramStats(
                order,
                shard_count,
                sum(count_of_counts) + num_frequent,
                num_tokens,
                good_turing_discounts(count_of_counts),
            )
        )
    return levels


def _aggregate_by_context(
    level: NgramStats, lower: NgramStats | None, grams: Row, found: list[ColumnArrays]
) -> pa.Table:
    """Sum per context the n-gram ``count``, the mass ``freed`` by discounting and the lower-order mass ``covered``."""
    counts = unpack(grams["count"])
    lower_order_probs = (
        lower.discounted(found[0]["count"]) / found[1]["total"]
        if lower
        else np.zeros(len(counts))
    )
    terms = {
        "count": counts,
        "freed": counts - level.discounted(counts),
        "covered": lower_order_probs,
    }
    sums = parcels.sum_by_key(unpack(grams["context"]), terms)
    return parcels.partition_entries(sums, level.shards, grams["origin"])


def _compute_backoff_weights(dealt: pa.Table) -> pa.Table:
    terms = parcels.decode_blocks(dealt, "key", "count", "freed", "covered")
    sums = parcels.sum_by_key(terms.pop("key"), terms)
    # If none of a context's n-grams is discounted, add one to its total so unseen words keep a nonzero probability.
    pseudocount = sums["freed"] == 0
    total = sums["count"] + pseudocount
    backoff = (sums["freed"] + pseudocount) / total / (1 - sums["covered"])
    return parcels.to_storage_blocks(
        dealt["shard"][0].as_py(),
        {"key": sums["key"], "total": total, "backoff": backoff},
    )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"], block_bytes):
            doc_ids = batch["doc_id"][rows]
            compressed = [
                pa.array([compress_array(values)])
                for values in _TokenBlock.of(batch["text"][rows])
            ]
            columns = [
                pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                *compressed,
            ]
            yield pa.record_batch(columns, ["doc_id", *_TokenBlock._fields])


def _ngram_lookup(table: ShardedTable, length: int, back: int) -> LookupSpec:
    """Build a lookup for the keys of :meth:`_TokenBlock.grams`, reading only the block columns they depend on."""
    if length == 0:
        return LookupSpec(table, (), lambda: np.zeros(1, np.uint64))
    if length == 1:
        return LookupSpec(table, ("vocabulary",), lambda vocabulary: vocabulary)
    return LookupSpec(
        table,
        _TokenBlock._fields,
        lambda *columns: _TokenBlock(*columns).grams(length, back)[0],
    )


def _token_probabilities(
    levels: Sequence[NgramStats],
    found: list[ColumnArrays],
    tokens: _TokenBlock,
    positions: np.ndarray,
) -> np.ndarray:
    """Return token probabilities at ``positions`` under the highest of ``levels``. Unigrams back off to OOV words."""
    *lower_results, grams, contexts = found
    level = levels[-1]
    counts = grams["count"][tokens.grams(level.order)[1][positions]]
    context_idx = tokens.grams(level.order - 1, 1)[1][positions]
    probs = level.discounted(counts) / np.maximum(contexts["total"], 1)[context_idx]
    is_unseen = counts == 0
    backoff = np.where(contexts["total"] > 0, contexts["backoff"], 1.0)[
        context_idx[is_unseen]
    ]
    lower_order_probs = (
        _token_probabilities(levels[:-1], lower_results, tokens, positions[is_unseen])
        if lower_results
        else 1 / level.unseen_types
    )
    probs[is_unseen] = backoff * lower_order_probs
    return probs


def _score_block(
    levels: Sequence[NgramStats], block: Row, found: list[ColumnArrays]
) -> pa.Table:
    tokens = _TokenBlock.stored(block)
    unigram_counts = found[0]["count"]
    token_metrics = {
        "n_known": np.minimum(unigram_counts, 1)[tokens.places],
        "base_score": np.log10(
            (unigram_counts + 1) / (levels[0].tokens + levels[0].types + 1)
        )[tokens.places],
        "score": np.log10(
            _token_probabilities(levels, found, tokens, np.arange(len(tokens.places)))
        ),
    }
    doc_metrics = {
        name: np.add.reduceat(values, lengths_to_offsets(tokens.lengths)[:-1])
        for name, values in token_metrics.items()
    }
    return pa.table(
        {
            "doc_id": pa.array(block["doc_id"], pa.int64()),
            "n_tokens": tokens.lengths,
            **doc_metrics,
        }
    )
