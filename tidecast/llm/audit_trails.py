"""Minimum-cost paths through a small automaton, with ties broken lexicographically.

Storing each candidate path as a string would make extension and comparison linear in its length. Paths
are instead linked nodes with shared prefixes. Each node stores its power-of-two ancestors (binary lifting)
and a rolling hash of its letters, so the longest common prefix of two paths is found in O(log n) steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_HASH_BASE = 1_000_003
_MODULUS = 2**61 - 1


class Transition(NamedTuple):
    """A state transition. One without a ``letter`` is an epsilon transition: it adds no cost and no path node."""

    source: int
    target: int
    letter: str = ""
    cost: int = 0


class PathNode:
    """An immutable path node holding the last ``letter``, the cumulative ``cost`` and links to its ancestors."""

    __slots__ = ("ancestors", "cost", "digest", "length", "letter")

    def __init__(
        self, before: PathNode | None = None, letter: str = "", cost: int = 0
    ) -> None:
        self.letter = letter
        self.cost = cost
        self.length = 0
        self.digest = 0
        self.ancestors: list[PathNode] = []
        if before is not None:
            self.length = before.length + 1
            self.digest = (before.digest * _HASH_BASE + ord(letter)) % _MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def spelled(self) -> str:
        """Return the path's letters as a string, from first to last."""
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))

    def prefix(self, length: int) -> PathNode:
        """Return the ancestor of the given length, or this node if the path is no longer than that."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def precedes(self, other: PathNode) -> bool:
        """Return whether this path sorts lexicographically before ``other``.

        Hashes guide the search for the longest common prefix, which is then verified by node identity.
        If a hash collision makes that check fail, the full strings are compared instead.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left is right:
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        if left.ancestors[0] is right.ancestors[0] and left.letter != right.letter:
            return left.letter < right.letter
        return self.spelled() < other.spelled()


def find_min_cost_paths(
    start: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, PathNode]:
    """Return the minimum-cost path to each state reachable by taking one transition per step.

    Ties are broken lexicographically. Of two equal-cost paths into a state, neither may be a prefix of
    the other, so that their order is preserved when they are extended.
    """
    best_paths = {start: PathNode()}
    for transitions in steps:
        next_paths: dict[int, PathNode] = {}
        for source, target, letter, cost in transitions:
            parent = best_paths.get(source)
            current_best = next_paths.get(target)
            if (
                parent is None
                or current_best is not None
                and current_best.cost < parent.cost + cost
            ):
                continue
            candidate = (
                PathNode(parent, letter, parent.cost + cost) if letter else parent
            )
            if (
                current_best is None
                or candidate.cost < current_best.cost
                or candidate.precedes(current_best)
            ):
                next_paths[target] = candidate
        best_paths = next_paths
    return best_paths
