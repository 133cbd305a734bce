"""Importance resampling to select the documents most similar to a target corpus (Xie et al., 2023).

The n-grams of both corpora are hashed into a fixed number of buckets. The log ratios of the target to
source bucket frequencies form one small array (``gains``), used to weight each document during the scan.
Adding Gumbel noise and taking the top scores samples without replacement, in proportion to those weights.
Log ratios and noise are fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, floor, lit, ln, sha2, substring

from tidecast.llm.arrays import lengths_to_offsets, concat_ranges
from tidecast.llm.cutoffs import rank_top_k
from tidecast.llm.text import slices, split_words, utf8_buffers, clean_text
from tidecast.workspace import materialize

FIXED_POINT_SCALE = 1000

_SLICE_BYTES = 1 << 22
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of up to ``longest_run`` words by their CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    longest_run: int = 1
    buckets: int = 10_000

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket over all untruncated texts. Each task pre-aggregates to one count per bucket."""

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for rows in slices(batch["text"], _SLICE_BYTES):
                    for buckets, _ in self.by_length(batch["text"][rows]):
                        counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
            count_batches, "bucket bigint, features bigint"
        )
        bucket_ids, bucket_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("features")).toArrow().columns
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_ids.to_numpy()] = bucket_counts.to_numpy()
        return totals

    def by_length(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened n-gram bucket ids and the n-gram count per text, for each n starting at 1."""
        data, offsets = utf8_buffers(texts)
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
            data.tobytes().translate(_NORMALIZATION_TABLE)
        )
        words, word_counts = split_words(
            pa.StringArray.from_buffers(len(texts), *buffers)
        )
        yield self._buckets_of(words), word_counts
        for n in range(2, self.longest_run + 1):
            ngram_counts = np.maximum(word_counts - n + 1, 0)
            starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts)
            ngrams = pc.binary_join_element_wise(
                *[words.take(starts + i) for i in range(n)], " "
            )
            yield self._buckets_of(ngrams), ngram_counts

    def _buckets_of(self, features: pa.Array) -> np.ndarray:
        dict_encoded = features.cast(pa.binary()).dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return (checksums % self.buckets)[dict_encoded.indices.to_numpy()]


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. ``gains`` holds each bucket's fixed-point log ratio of target to source frequency."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        source: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
    ) -> ImportanceModel:
        """Fit on every ``text`` in both tables, including duplicates. Add-one smoothing allows either to be empty."""
        source_counts, target_counts = (
            features.count(docs) + 1 for docs in (source, target)
        )
        ratios = (
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
        return cls(
            features,
            np.array(
                [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
            ),
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (its summed feature log ratios)."""
        column_names = ["doc_id", "n_words", "n_features", "weight"]

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch["text"], _SLICE_BYTES):
                    ngrams = list(self.features.by_length(batch["text"][rows]))
                    ngram_counts = [counts for _, counts in ngrams]
                    weights = [
                        np.diff(
                            lengths_to_offsets(self.gains[buckets])[
                                lengths_to_offsets(counts)
                            ]
                        )
                        for buckets, counts in ngrams
                    ]
                    yield pa.record_batch(
                        [
                            batch["doc_id"][rows],
                            ngram_counts[0],
                            sum(ngram_counts),
                            sum(weights),
                        ],
                        column_names,
                    )

        texts = docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))
        return texts.mapInArrow(
            compute_weights, ", ".join(f"{name} bigint" for name in column_names)
        )

    def resample(
        self, docs: DataFrame, percent: int, min_words: int = 0, seed: int = 0
    ) -> DataFrame:
        """Return the output of :meth:`weigh` with a noisy ``score`` and, for sampled rows, a 1-based ``rank``.

        Samples the top ``percent`` by score, rounded down, of the rows with at least ``min_words`` words.
        Ties are broken by ascending id, nulls last. Null and empty texts have no features and a weight of 0,
        and long texts are not truncated. Duplicate rows are kept and get consecutive ranks. Other
        columns are dropped, and empty input returns no rows.
        """
        if not 0 <= percent <= 100:
            raise ValueError("percent must lie between 0 and 100")
        scored = materialize(
            self.weigh(docs).withColumn("score", col("weight") + gumbel_noise(seed)),
            "scores",
        )
        is_eligible = col("n_words") >= min_words
        return rank_top_k(
            scored, is_eligible, percent * scored.filter(is_eligible).count() // 100
        )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in integer thousandths, determined only by the seed and ``doc_id``."""
    digest = sha2(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))
