"""Byte-pair encoding (BPE) tokenization by left-to-right backtracking.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenation yields the same two tokens. Each prefix of a text therefore has exactly
one such sequence. The search takes the longest token at the current position, tries shorter ones if
that is incompatible, and backtracks when none fits. Positions it has backtracked from are marked in a
bitfield and never revisited, which keeps the running time linear in the text length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_MISSING_PIECE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 18


def bpe_merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """Split text into characters and repeatedly merge the highest-scoring adjacent pair, leftmost first on ties."""
    tokens = list(text)
    pair_scores = [
        scores.get(left + right, _MISSING_PIECE_SCORE) for left, right in pairwise(text)
    ]
    while pair_scores and (best_score := max(pair_scores)) > _MISSING_PIECE_SCORE:
        index = pair_scores.index(best_score)
        tokens[index] += tokens.pop(index + 1)
        del pair_scores[index]
        if index > 0:
            pair_scores[index - 1] = scores.get(
                tokens[index - 1] + tokens[index], _MISSING_PIECE_SCORE
            )
        if index < len(pair_scores):
            pair_scores[index] = scores.get(
                tokens[index] + tokens[index + 1], _MISSING_PIECE_SCORE
            )
    return tokens


def find_reachable_pieces(scores: Mapping[str, float]) -> dict[str, float]:
    """Return the multi-character pieces that BPE can produce. No others occur, even as intermediate merges."""
    return {
        piece: score
        for piece, score in scores.items()
        if len(piece) > 1 and bpe_merge(piece, scores) == [piece]
    }


class Segmenter:
    """Tokenizer equivalent to :func:`bpe_merge`, built from the output of :func:`find_reachable_pieces`.

    Any single character is also a valid token.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._matcher = ahocorasick.Automaton()
        for piece in scores:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: bpe_merge(left + right, scores) == [left, right]
        )

    def split(self, text: str) -> list[str]:
        """Split text into tokens."""
        longest_matches = list(text)
        if len(text) < 2 or not self._scores:
            return longest_matches
        # Matches are ordered by end index, so the last match for each start position is the longest.
        for last_index, piece in self._matcher.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_positions = bytearray(len(text) // 8 + 1)
        tokens, start, token = [], 0, longest_matches[0]
        while True:
            end = start + len(token)
            if not failed_positions[end >> 3] >> (end & 7) & 1 and (
                not tokens or self._is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(text):
                    return tokens
                start, token = end, longest_matches[end]
                continue
            while len(token) == 1:
                failed_positions[start >> 3] |= 1 << (start & 7)
                token = tokens.pop()
                start -= len(token)
            token = token[:-1]
            while len(token) > 1 and token not in self._scores:
                token = token[:-1]
