"""Text deobfuscation with a noisy-channel model.

The model assumes that plain words were obfuscated by substituting homoglyphs ("w0rd", "wörd"),
inserting separators ("w.o.r.d", "w o r d") or repeating letters ("wooord"). Each ambiguous position becomes
a set of candidates in a lattice, with a cost for the obfuscation. The Viterbi algorithm finds the most
likely decoding under those costs and a character language model trained on the corpus.

The unit of work is a *span*: a word, or a run of three or more space-separated single characters. Each
distinct span is decoded once per batch. Restored text is lowercased, stripped of
punctuation, and has single spaces between words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from tidecast.llm.text import slices, split_words, utf8_buffers, clean_text
from tidecast.tasks import releasing

# Maps each commonly substituted character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "€": "e",
    "£": "l",
    "#": "h",
    "*": "aeiou",
}
# Cost of each obfuscation type, as a negative natural log probability.
HOMOGLYPH_COST = 1.5
SEPARATOR_COST = 1.0
DOUBLING_COST = 6.0
ELONGATION_COST = 2.0
# Cost of interpreting a non-letter literally, as a digit or a word boundary.
LITERAL_COST = 2.5

# The model's alphabet is a word boundary, a to z, one symbol for all digits, and one for all other letters.
_ORDER, _SYMBOL_BITS = 4, 5
_BOUNDARY, _DIGIT, _OTHER_LETTER = 0, 27, 28
_SYMBOLS = {
    " ": _BOUNDARY,
    **dict.fromkeys(digits, _DIGIT),
    **dict(zip(ascii_lowercase, range(1, 27))),
}
_CONTEXT_MASK = (1 << _SYMBOL_BITS * (_ORDER - 1)) - 1

_OPENING = "\"'[{“‘«¿¡"
_CLOSING = ".,;:!?\"')]}”’»"
_MIN_SPACED_RUN_LENGTH = 3
_UNACCENTED = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]) in ascii_lowercase
}
_ACCENTED = "".join(_UNACCENTED)
_AMBIGUOUS_PATTERN = "|".join(
    [r"[^\p{L}]", f"[{_ACCENTED}]", *[letter * 2 for letter in ascii_lowercase]]
)
_CHOICE_PATTERN = re.compile(rf"([a-z])\1+|([\W\d_{_ACCENTED}])\2*")
_SPAN_CACHE_SIZE = 100_000

Candidates = list[tuple[str, tuple[int, ...], float]]


class Spans(NamedTuple):
    """Dictionary-encoded spans: ``distinct`` values, indices into them (``places``), and span ``counts`` per text."""

    distinct: pa.Array
    places: np.ndarray
    counts: np.ndarray


def _normalise_strings(strings: pa.Array) -> pa.Array:
    """Lowercase strings, normalise styled letters, and strip invisible characters and surrounding punctuation."""
    needs_nfkc = pc.match_substring_regex(strings, r"[^\x00-\x{17F}]")
    visible = pc.replace_substring_regex(
        strings.filter(needs_nfkc), r"\p{Cf}", ""
    ).to_pylist()
    normalised = pa.array(
        [unicodedata.normalize("NFKC", string) for string in visible], strings.type
    )
    lowered = pc.utf8_lower(pc.replace_with_mask(strings, needs_nfkc, normalised))
    return pc.utf8_rtrim(pc.utf8_ltrim(lowered, _OPENING), _CLOSING)


def _words(texts: pa.Array) -> tuple[Spans, pa.Array]:
    words, counts = split_words(texts)
    raw = words.dictionary_encode()
    normalised = _normalise_strings(raw.dictionary).dictionary_encode()
    return (
        Spans(
            normalised.dictionary,
            normalised.indices.to_numpy()[raw.indices.to_numpy()],
            counts,
        ),
        words,
    )


def split_into_spans(texts: pa.Array) -> Spans:
    """Split non-null texts into normalised spans."""
    (distinct, indices, counts), words = _words(texts)
    text_ids = parent_indices(counts)
    single_chars = np.flatnonzero((pc.utf8_length(distinct).to_numpy() <= 1)[indices])
    starts = run_starts(
        single_chars - np.arange(len(single_chars)), text_ids[single_chars]
    )
    lengths = np.diff(starts, append=len(single_chars))
    is_long = lengths >= _MIN_SPACED_RUN_LENGTH
    members = single_chars[np.repeat(is_long, lengths)]
    heads = single_chars[starts[is_long]]
    runs = _normalise_strings(
        pc.binary_join(
            to_list_array(words.take(members), lengths[is_long]),
            pa.scalar(" ", words.type),
        )
    )
    keep = np.ones(len(indices), bool)
    keep[members], keep[heads], indices[heads] = (
        False,
        True,
        len(distinct) + np.arange(len(heads)),
    )
    return Spans(
        pa.concat_arrays([distinct, runs]),
        indices[keep],
        np.bincount(text_ids[keep], minlength=len(counts)),
    )


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram language model of words, with Witten-Bell smoothing.

    Attributes:
        costs: the negative log probability of each symbol given the previous three; 4 MB regardless of corpus size.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on the words in the ``text`` column. An empty corpus gives a uniform distribution."""
        size = 1 << _SYMBOL_BITS * _ORDER

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size)
            for batch in releasing(batches):
                for rows in slices(batch["text"]):
                    counts += np.bincount(
                        *_count_char_ngrams(_words(batch["text"][rows])[0]),
                        minlength=size,
                    )
            seen = np.flatnonzero(counts)
            yield pa.record_batch({"gram": seen, "count": counts[seen]})

        partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
            count_ngrams, "gram bigint, count double"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.bincount(
            totals["gram"].to_numpy(), totals["count"].to_numpy(), size
        )
        probabilities = _witten_bell_smooth(
            counts.reshape([1 << _SYMBOL_BITS] * _ORDER)
        )
        return cls(-np.log(probabilities).astype(np.float32).ravel())

    def restore(self, text: Column) -> Column:
        """Return the most likely deobfuscated text, or an empty string for null."""

        @arrow_udf("string")
        def restore_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self)
            for texts in releasing(batches):
                yield pa.concat_arrays(
                    [
                        _join_spans(decoder.restore(texts[rows]))
                        for rows in slices(texts)
                    ]
                )

        return restore_texts(clean_text(text))


def _count_char_ngrams(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams of the distinct words and their weights, which are the word frequencies."""
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(words.distinct.cast(pa.string()), "", " ")
    )
    weights = np.repeat(
        np.bincount(words.places, minlength=len(words.distinct)), np.diff(offsets)
    )
    symbol_table = np.array(
        [
            _SYMBOLS.get(chr(byte), _BOUNDARY if byte < 0x80 else _OTHER_LETTER)
            for byte in range(256)
        ]
    )
    is_char_start = (data & 0xC0) != 0x80
    ngrams = lagged = symbols = symbol_table[data[is_char_start]]
    for lag in range(1, _ORDER):
        lagged = np.roll(symbols, lag) * ((lagged != _BOUNDARY) | (lag == 1))
        ngrams = ngrams | lagged << _SYMBOL_BITS * lag
    return ngrams, weights[is_char_start] * (ngrams != 0)


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    lower_order = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    num_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )


def _join_spans(spans: Spans) -> pa.Array:
    has_words = (pc.binary_length(spans.distinct).to_numpy() > 0)[spans.places]
    counts = np.diff(lengths_to_offsets(has_words)[lengths_to_offsets(spans.counts)])
    return pc.binary_join(
        to_list_array(
            spans.distinct.cast(pa.string()).take(spans.places[has_words]), counts
        ),
        " ",
    )


def _make_candidate(text: str, cost: float) -> tuple[str, tuple[int, ...], float]:
    return (
        text,
        tuple([_SYMBOLS.get(character, _OTHER_LETTER) for character in text]),
        cost,
    )


def readings(run: str) -> Candidates:
    """Return the candidate decodings of a run of one character, as (text, symbols, cost) tuples."""
    character, length = run[0], len(run)
    if character in _UNACCENTED:
        letters, base_cost, candidates = (
            _UNACCENTED[character],
            HOMOGLYPH_COST,
            [_make_candidate(run, 0.0)],
        )
    elif character.isalpha():
        letters, base_cost, candidates = character, 0.0, []
    else:
        letters, base_cost = HOMOGLYPHS.get(character, ""), HOMOGLYPH_COST
        if character.isdigit():
            candidates = [_make_candidate(run, LITERAL_COST * length)]
        else:
            candidates = [
                _make_candidate(" ", LITERAL_COST),
                _make_candidate("", SEPARATOR_COST),
            ]
    repeat_cost = DOUBLING_COST if length == 2 else ELONGATION_COST
    for letter in letters:
        candidates += [
            _make_candidate(letter * n, base_cost + repeat_cost * (n < length))
            for n in sorted({1, min(2, length), length})
        ]
    return candidates


class Decoder:
    """Viterbi decoder that deobfuscates spans within a single task."""

    def __init__(self, model: CharacterModel) -> None:
        self._costs = memoryview(np.ascontiguousarray(model.costs)).cast("B").cast("f")
        self._readings = lru_cache(1024)(readings)
        self._decode = lru_cache(_SPAN_CACHE_SIZE)(self.decode)

    def restore(self, texts: pa.Array) -> Spans:
        """Return the deobfuscated spans of non-null texts. Only ambiguous spans need decoding."""
        spans = split_into_spans(texts)
        is_ambiguous = pc.match_substring_regex(spans.distinct, _AMBIGUOUS_PATTERN)
        decoded = [
            *map(
                self._decode,
                spans.distinct.filter(is_ambiguous).to_numpy(zero_copy_only=False),
            )
        ]
        restored = pc.replace_with_mask(
            spans.distinct, is_ambiguous, pa.array(decoded, spans.distinct.type)
        )
        return spans._replace(distinct=restored)

    def lattice(self, span: str) -> Iterator[Candidates]:
        """Yield the candidates for each segment of a normalised span, left to right, ending with a word boundary."""
        position = 0
        for run in _CHOICE_PATTERN.finditer(span):
            if run.start() > position:
                yield [_make_candidate(span[position : run.start()], 0.0)]
            yield self._readings(run[0])
            position = run.end()
        yield [_make_candidate(span[position:] + " ", 0.0)]

    def decode(self, span: str) -> str:
        """Decode the minimum-cost path through a span's lattice. A state is the current word's last three symbols."""
        costs, best = self._costs, {_BOUNDARY: (0.0, ())}
        for candidates in self.lattice(span):
            next_best: dict[int, tuple[float, tuple]] = {}
            for prev_state, (path_cost, path) in best.items():
                for text, symbols, cost in candidates:
                    state, cost = prev_state, cost + path_cost
                    for symbol in symbols:
                        if ngram := state << _SYMBOL_BITS | symbol:
                            cost += costs[ngram]
                            state = ngram & _CONTEXT_MASK if symbol else _BOUNDARY
                    if state not in next_best or cost < next_best[state][0]:
                        next_best[state] = cost, (path, text)
            best = next_best
        parts, (_, path) = [], best[_BOUNDARY]
        while path:
            path, text = path
            parts.append(text)
        return " ".join("".join(reversed(parts)).split())
