"""The state machine for well-formed conversations, and the edits that make rows conform to it.

A valid conversation is empty, or has an optional system turn followed by user/assistant turn pairs.
Roles are identified by their initial. An edit script (*audit*) has one letter per edit: K (keep), R (reassign
the role of) or D (delete) the next row, or I (insert) a turn without text. The state machine determines every
assigned role, so an edit script fully specifies the repair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

from tidecast.llm.audit_trails import Transition, PathNode, find_min_cost_paths

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
NON_TERMINAL_STATES = range(END)
DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# The state machine's input for a row: (role initial, defect type). The defect type may be empty.
TurnLabel = tuple[str, str]


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state that follows it."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but truncated rows add the ``truncated`` penalty unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert <= 0:
            raise ValueError("an insertion must cost something")

    def audits(
        self, labels: Iterable[TurnLabel], start_state: int, is_last: bool
    ) -> dict[int, PathNode]:
        """Find the minimum-cost edit script for consecutive rows, from ``start_state`` to each reachable state.

        The last rows of a conversation lead only to ``END``. Any other script ends with an edit that consumes
        a row, so none is a prefix of another and they sort in the same order as the full scripts they start.
        """
        insertions = self._insertions()
        steps = chain.from_iterable(
            [*insertions, self._edits(*label)] for label in labels
        )
        final_steps = (
            [*insertions, [Transition(START, END), Transition(AFTER_ASSISTANT, END)]]
            if is_last
            else []
        )
        return find_min_cost_paths(start_state, chain(steps, final_steps))

    def _insertions(self) -> list[list[Transition]]:
        """Return two steps that optionally insert a user turn, then an assistant turn. Longer runs are never optimal."""
        self_loops = [Transition(state, state) for state in NON_TERMINAL_STATES]
        inserts = [
            Transition(state, _next_role_and_state(state)[1], "I", self.insert)
            for state in NON_TERMINAL_STATES
        ]
        return [
            self_loops + [edge for edge in inserts if edge.target == target]
            for target in (AFTER_USER, AFTER_ASSISTANT)
        ]

    def _edits(self, role_initial: str, defect: str) -> Iterator[Transition]:
        if defect not in (BLANK, DUPLICATE):
            penalty = self.truncated if defect == TRUNCATED else 0
            if role_initial == "s":
                yield Transition(START, AFTER_SYSTEM, "K", penalty)
            for state in NON_TERMINAL_STATES:
                role, next_state = _next_role_and_state(state)
                yield Transition(
                    state,
                    next_state,
                    *(
                        ("K", penalty)
                        if role_initial == role[0]
                        else ("R", self.rerole + penalty)
                    ),
                )
        yield from (
            Transition(state, state, "D", self.delete) for state in NON_TERMINAL_STATES
        )


def replay_edits(
    edit_script: str, labels: Iterable[TurnLabel], state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script, yielding each output turn's row index (None if inserted) and new role (None if kept)."""
    rows = enumerate(labels)
    for op in edit_script:
        row_index, (role_initial, _) = (None, ("", "")) if op == "I" else next(rows)
        if op != "D":
            role, state = (
                (None, AFTER_SYSTEM)
                if (op, role_initial) == ("K", "s")
                else _next_role_and_state(state)
            )
            yield row_index, None if op == "K" else role
