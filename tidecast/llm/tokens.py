"""Token encoding with the ``tokenizers`` library, caching the ids of each distinct word.

A byte-level tokenizer splits text at fixed boundaries before applying merges. Pre-splitting at those
boundaries does not change the ids, and the segments repeat so often that most are cache hits. Other
tokenizer types receive whole texts.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidecast.llm.arrays import to_list_array, lengths_to_offsets
from tidecast.llm.text import utf8_buffers

_SPACES, _PUNCTUATION = " \n", ".,;:!?"
# A segment that the byte-level pre-tokenizer never splits: an optional space, then Latin or Cyrillic letters.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
_MAX_CACHE_BYTES = 48 << 20


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition to ship with tasks. ``directory`` defaults to TOKENIZER_DIR."""
    return (Path(directory or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which the byte-level pre-tokenizer is guaranteed to split."""
    is_letter = _byte_mask(data, ascii_letters)
    # Lead byte 0xC3 covers U+00C0 to U+00FF, which are all letters except U+00D7 and U+00F7.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    splits = np.zeros(len(data), bool)
    splits[1:] = is_visible[:-1] & _byte_mask(data[1:], _SPACES) | is_letter[
        :-1
    ] & _byte_mask(data[1:], _PUNCTUATION)
    splits[1:] |= splits[:-1] & (data[:-1] == ord("\n")) & is_letter[1:]
    return splits


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                added_token.content.startswith("<")
                and not set(added_token.content) & set(_SPACES + _PUNCTUATION)
                and not (
                    added_token.lstrip or added_token.rstrip or added_token.single_word
                )
                for added_token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # In the byte-level alphabet, printable bytes map to themselves and the rest to code points from U+0100.
        alphabet = sorted(ByteLevel.alphabet())
        substitutes = (symbol for symbol in alphabet if ord(symbol) > 0xFF)
        self._symbols = "".join(
            chr(byte) if chr(byte) in alphabet else next(substitutes)
            for byte in range(256)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and the token count of each text."""
        data, text_offsets = utf8_buffers(texts)
        splits = np.append(
            find_safe_splits(data) if self._may_cut else np.zeros(len(data), bool), True
        )
        splits[text_offsets] = True
        offsets = np.flatnonzero(splits)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = segments.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return ids.flatten().to_numpy(), np.diff(
            id_offsets[np.searchsorted(offsets, text_offsets)]
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[pc.index_in(self._known, segments).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known))
        )
        cache_indices = cache_indices[:-1]
        misses = np.flatnonzero(cache_indices < 0)
        is_word = (
            pc.match_substring_regex(
                segments.take(misses), _SINGLE_WORD_PATTERN
            ).to_numpy(zero_copy_only=False)
            & self._may_cut
        )
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_others),
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            ids = _to_list_array(
                encode(segments.take(indices).to_numpy(zero_copy_only=False))
                if len(indices)
                else []
            )
            self._known = pa.concat_arrays([self._known, segments.take(indices)])
            self._known_ids = pa.concat_arrays([self._known_ids, ids])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: np.ndarray) -> Iterator[list[int]]:
        byte_level_text, _ = codecs.charmap_decode(
            "\n".join(words).encode(), "strict", self._symbols
        )
        tokenize = self._tokenizer.model.tokenize
        return (
            [token.id for token in tokenize(word)]
            for word in byte_level_text.split(self._symbols[ord("\n")])
        )

    def _encode_others(self, segments: np.ndarray) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in segments
        )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, lengths = [], []
    for segment_ids in id_lists:
        ids += segment_ids
        lengths.append(len(segment_ids))
    return to_list_array(pa.array(ids, pa.uint32()), lengths)
