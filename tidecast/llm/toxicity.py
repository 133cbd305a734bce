"""Toxicity scoring for documents, applied after deobfuscation.

Texts are deobfuscated by :mod:`tidecast.llm.deobfuscation`, then scored by a noisy-OR model over n-gram
features (``cues``). A feature is a whole word of any length, or a prefix: the first 4 to 16 bytes of a word
including its trailing space. Each prefix has an unanchored (``loose``) variant, which matches anywhere in a
word and is weighted separately, so a prefix that also occurs inside non-toxic words still counts at the start
of a word. Each distinct word containing a feature makes its text toxic with that feature's probability, learned
from labels. A slur therefore has the same weight in a long text as in a short one, and no word list is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, sqrt, struct, xxhash64

from tidecast.llm.arrays import (
    to_list_array,
    distinct,
    find_in_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tidecast.llm.deobfuscation import CharacterModel, Decoder, Spans
from tidecast.llm.text import (
    limit_batch_bytes,
    digest,
    hash_words,
    slices,
    split_words,
    utf8_buffers,
    clean_text,
)
from tidecast.operators.bitmaps import Bitmap
from tidecast.operators.columns import append
from tidecast.operators.skew import fits_broadcast, join_lookup, task_count
from tidecast.tasks import releasing
from tidecast.workspace import ScratchTables, materialize

MAX_EXAMPLES = 30_000
MAX_EXAMPLE_BYTES = 256 << 20
THRESHOLD = 0.5

_BATCH_BYTES = 3 << 20
_NGRAM_LENGTHS = range(4, 17)
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
# Additive smoothing: extra non-toxic occurrences assumed for each feature, to suppress spurious correlations.
_NEGATIVE_PSEUDOCOUNT = 2.0
# Critical value for a one-sided z-test at the 5% significance level.
_Z_THRESHOLD = 1.645
_EM_STEPS = 300
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR toxicity classifier.

    Attributes:
        cues: feature hashes in ascending order. The lowest bit flags an unanchored feature.
        chances: for each feature, the probability that it alone makes a text toxic.
        base_rate: the score of a text that matches no features.
    """

    characters: CharacterModel
    cues: np.ndarray
    chances: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs``, and the features on those with ``toxic`` 0 or 1 in ``labels``.

        Null labels and null ids are ignored. Examples are deduplicated by id and by text, and are toxic
        if any of their labels is. If there are no toxic examples, every score is 0.

        Args:
            max_examples: maximum number of labeled documents to train on, sampled by a hash of their id.
            max_bytes: maximum total size of their text. This bounds the features fitted on the driver.
        """
        with ScratchTables("examples") as scratch, limit_batch_bytes(
            docs.sparkSession, _BATCH_BYTES
        ):
            char_model = CharacterModel.fit(docs)
            sampled = scratch.store(
                _sample_examples(docs, labels, char_model, max_examples)
            )
            examples, total, num_toxic = _limit_examples_by_bytes(
                sampled.withColumn("example", xxhash64("text")), max_bytes
            )
            cues, occurrences = _select_significant_ngrams(examples, total, num_toxic)
            map_args = (
                partial(_extract_ngram_features, cues),
                "example bigint, cues array<int>, times array<int>",
            )
            toxic_features = (
                examples.filter("toxic")
                .mapInArrow(*map_args)
                .toArrow()
                .sort_by("example")
            )
        probs, base_rate = _fit_noisy_or(toxic_features, occurrences, num_toxic, total)
        pa.default_memory_pool().release_unused()
        return cls(char_model, cues[probs > 0], probs[probs > 0], base_rate)

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts get the base rate."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.characters)
            for texts in releasing(batches):
                yield pa.array(
                    np.concatenate(
                        [
                            self._score(decoder.restore(texts[rows]))
                            for rows in slices(texts)
                        ]
                    )
                )

        return toxicity(clean_text(text))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return only ``doc_id`` and ``score`` for every row, including duplicates and rows with null ids."""
        return docs.select("doc_id", self.score(col("text")).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns.

        Texts are scored eagerly in bounded batches, and only the digests of toxic texts are materialized.
        If those are too many to broadcast, a bitmap prefilter lets rows that cannot match skip the shuffle.
        """
        toxic_texts = docs.select("text").filter(self.score(col("text")) >= threshold)
        with limit_batch_bytes(docs.sparkSession, _BATCH_BYTES):
            toxic_digests = materialize(
                toxic_texts.select(digest("text").alias("digest")).distinct(), "toxic"
            )
        rows = docs.select(struct("*").alias("row"), digest("text").alias("digest"))
        num_digests = toxic_digests.count()
        non_toxic_dfs = []
        if not fits_broadcast(rows, num_digests):
            rows, *non_toxic_dfs = Bitmap.of_keys(toxic_digests, ("digest",)).split(
                rows
            )
        return append(
            join_lookup(rows, toxic_digests, ["digest"], "anti", num_digests),
            *non_toxic_dfs,
        ).select("row.*")

    def _score(self, spans: Spans) -> np.ndarray:
        rows, cue_indices, match_counts = _match_ngrams(spans, self.cues)
        non_toxic_probs = np.exp(
            np.bincount(
                rows,
                match_counts * np.log1p(-self.chances[cue_indices]),
                len(spans.counts),
            )
        )
        return 1 - (1 - self.base_rate) * non_toxic_probs


def _sample_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct deobfuscated texts with their labels."""
    valid_labels = labels.filter(col("toxic").isNotNull()).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    labeled = join_lookup(
        docs.select("doc_id", "text"),
        labels_by_id.orderBy(xxhash64("doc_id")).limit(max_examples),
        ["doc_id"],
    )
    texts = labeled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    deobfuscated = texts.select(char_model.restore(col("text")).alias("text"), "toxic")
    return deobfuscated.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _limit_examples_by_bytes(
    examples: DataFrame, max_bytes: int
) -> tuple[DataFrame, int, int]:
    """Take whole examples in hash order up to ``max_bytes``, and return them with their total and toxic counts."""
    within_limit = examples.withColumn("bytes", octet_length("text")).filter(
        col("bytes") <= max_bytes
    )
    metadata = within_limit.drop("text").toArrow().sort_by("example")
    selected = metadata[
        : int(
            np.searchsorted(metadata["bytes"].to_numpy().cumsum(), max_bytes, "right")
        )
    ]
    if len(selected) < len(metadata):
        within_limit = within_limit.filter(
            col("example") < metadata["example"][len(selected)].as_py()
        )
    return (
        within_limit.drop("bytes"),
        len(selected),
        int(selected["toxic"].to_numpy().sum()),
    )


def _hash_ngrams(
    spans: pa.Array, loose: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature hashes of deobfuscated spans with their span indices, one n-gram length at a time."""
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(spans.cast(pa.string()), "", " ")
    )
    positions = np.flatnonzero(
        data != ord(" ") if loose else np.roll(data, 1) == ord(" ")
    )
    hashes = np.zeros(len(positions), np.int64)
    span_indices = parent_indices(np.diff(offsets))[positions]
    for length in range(1, _NGRAM_LENGTHS.stop):
        hashes = (hashes + data[positions]) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            yield hashes & ~1 | loose, span_indices
        in_word = data[positions] != ord(" ")
        positions = positions[in_word] + 1
        hashes = hashes[in_word]
        span_indices = span_indices[in_word]
    if not loose:
        words, counts = split_words(spans.cast(pa.string()))
        needs_word_hash = ~np.isin(
            pc.binary_length(words).to_numpy() + 1, _NGRAM_LENGTHS
        )
        if needs_word_hash.any():
            yield hash_words(words.filter(needs_word_hash))[0].view(
                np.int64
            ) & ~1, parent_indices(counts)[needs_word_hash]


def _match_ngrams(
    spans: Spans, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, index into ``cues``, and count of the text's distinct matching words."""
    matches = []
    for loose in (False, True) if (cues & 1).any() else (False,):
        for hashes, word_indices in _hash_ngrams(spans.distinct, loose):
            found, cue_indices = find_in_sorted(cues, hashes)
            matches.append((word_indices[found], cue_indices))
    word_indices, cue_indices, _ = _count_pairs(*map(np.concatenate, zip(*matches)))
    counts = np.bincount(word_indices, minlength=len(spans.distinct))
    has_cues = (counts > 0)[spans.places]
    rows, span_indices, _ = _count_pairs(
        parent_indices(spans.counts)[has_cues], spans.places[has_cues]
    )
    return _count_pairs(
        np.repeat(rows, counts[span_indices]),
        cue_indices[
            concat_ranges(
                lengths_to_offsets(counts)[span_indices], counts[span_indices]
            )
        ],
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _normalize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Spans]]:
    for batch in releasing(batches):
        for rows in slices(batch["text"], 2 << 20):
            words, counts = split_words(batch["text"][rows])
            encoded = words.dictionary_encode()
            yield batch[rows], Spans(
                encoded.dictionary, encoded.indices.to_numpy(), counts
            )


def _extract_ngram_features(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, spans in _normalize_batches(batches):
        rows, cue_indices, match_counts = _match_ngrams(spans, cues)
        lengths = np.bincount(rows, minlength=len(batch))
        list_arrays = [
            to_list_array(values.astype(np.int32), lengths)
            for values in (cue_indices, match_counts)
        ]
        yield pa.record_batch(
            [batch["example"], *list_arrays], ["example", "cues", "times"]
        )


def _count_ngrams(
    wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, spans in _normalize_batches(batches):
        cues = wanted
        if cues is None:
            cues = distinct(
                np.concatenate(
                    [hashes for hashes, _ in _hash_ngrams(spans.distinct, loose=False)]
                )
            )
        rows, cue_indices, match_counts = _match_ngrams(spans, cues)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        counts = [
            np.bincount(cue_indices, weights, len(cues)).astype(np.int64)
            for weights in (match_counts, match_counts * is_toxic)
        ]
        yield pa.record_batch([cues, *counts], ["cue", "words", "toxic"])


def _select_significant_ngrams(
    examples: DataFrame, total: int, num_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly associated with the toxic label, and their counts across all examples."""
    repartitioned = examples.repartition(task_count(examples), xxhash64("text"))
    toxic_rate = num_toxic / (total + 1)
    critical_count = col("words") * toxic_rate + _Z_THRESHOLD * sqrt(
        col("words") * toxic_rate * (1 - toxic_rate)
    )

    def collect_significant(wanted: np.ndarray | None) -> pa.Table:
        counts = repartitioned.mapInArrow(
            partial(_count_ngrams, wanted), "cue bigint, words bigint, toxic bigint"
        )
        counts = counts.groupBy("cue").agg(
            F.sum("words").alias("words"), F.sum("toxic").alias("toxic")
        )
        return counts.filter(
            (col("toxic") > critical_count) & (col("toxic") > 1)
        ).toArrow()

    anchored = collect_significant(None)
    table = pa.concat_tables(
        [anchored, collect_significant(np.sort(anchored["cue"].to_numpy() | 1))]
    ).sort_by("cue")
    return table["cue"].to_numpy(), table["words"].to_numpy()


def _fit_noisy_or(
    toxic_features: pa.Table, occurrences: np.ndarray, num_toxic: int, total: int
) -> tuple[np.ndarray, float]:
    """Estimate the feature probabilities and the base rate by expectation-maximization.

    Each iteration distributes responsibility for a toxic example among its features. Non-toxic examples
    assign none, so only the total feature counts and the features of the toxic examples are needed.
    """
    cue_indices, match_counts = (
        pc.list_flatten(toxic_features[name]).to_numpy() for name in ("cues", "times")
    )
    rows, trials = (
        pc.list_parent_indices(toxic_features["cues"]).to_numpy(),
        occurrences + _NEGATIVE_PSEUDOCOUNT,
    )
    probs, base_rate = (
        0.1 * np.square(np.bincount(cue_indices, match_counts, len(trials)) / trials),
        0.01,
    )
    for _ in range(_EM_STEPS):
        likelihoods = 1 - (1 - base_rate) * np.exp(
            np.bincount(rows, match_counts * np.log1p(-probs)[cue_indices], num_toxic)
        )
        probs *= (
            np.bincount(cue_indices, match_counts / likelihoods[rows], len(trials))
            / trials
        )
        base_rate *= np.sum(1 / likelihoods) / (total + _NEGATIVE_PSEUDOCOUNT)
        probs[probs < _MIN_PROBABILITY] = 0
        rows, cue_indices, match_counts = [
            column[probs[cue_indices] > 0]
            for column in (rows, cue_indices, match_counts)
        ]
    return probs, float(base_rate)
