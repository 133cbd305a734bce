"""Tests for conversation repair. All chat turns are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import pairwise

import pytest

from tests.llm.corpora import table
from tidecast.llm.audit_trails import PathNode
from tidecast.llm.conversation_repair import repair_conversations, repair_report
from tidecast.llm.turn_edits import END, START, EditCosts

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "agent", None]
TEXTS = ["Yes.", "No!", "Why? \n", "Cut of", "灯 🎉", "", " \t\x0b", None, " "]


def classify_fault(turn, previous_turns):
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", turn[1])
    if not non_whitespace:
        return "blank"
    return (
        "duplicate"
        if turn in previous_turns
        else "truncated" if non_whitespace[-1] not in ".!?" else None
    )


def brute_force_repair(turns, faults):
    """Find the minimum-cost repair by trying every edit at every position, breaking ties on the full audit string."""

    @cache
    def repair_suffix(idx, role_prefix, num_inserted):
        candidates = (
            [(0, "", ())]
            if idx == len(turns) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else []
        )
        edits = [
            ("I", 2, (role, "")) for role in ("user", "assistant") if num_inserted < 3
        ]
        if idx < len(turns):
            edits.append(("D", 3, None))
            if faults[idx] not in ("blank", "duplicate"):
                penalty = faults[idx] == "truncated"
                edits += [
                    ("R", 2 + penalty, (role, turns[idx][1]))
                    for role in ("user", "assistant")
                ]
                edits.append(("K", penalty, turns[idx]))
        for op, cost, turn in edits:
            next_prefix = (
                role_prefix + (turn[0][:1] or "?") if turn else role_prefix
            ).replace("uaua", "ua")
            if re.fullmatch("s?(ua)*u?", next_prefix):
                suffix = (
                    repair_suffix(idx, next_prefix, num_inserted + 1)
                    if op == "I"
                    else repair_suffix(idx + 1, next_prefix, 0)
                )
                if suffix:
                    candidates.append(
                        (
                            cost + suffix[0],
                            op + suffix[1],
                            (turn, *suffix[2]) if turn else suffix[2],
                        )
                    )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def expected_report(rows):
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {row[1] for row in sorted_rows if row[0]}
    faults = [classify_fault(turn, turns[:idx]) for idx, turn in enumerate(turns)]
    cost, audit, repaired = brute_force_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "modulus", [2**61 - 1, 3, 1], ids=["sound", "colliding", "constant"]
)
def test_edit_paths_sort_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr("tidecast.llm.audit_trails._MODULUS", modulus)
    rng, paths = random.Random(0), [(PathNode(), "")]
    for _ in range(600):
        (parent, parent_ops), op = rng.choice(paths[-6:]), rng.choice("DIKR")
        paths.append((PathNode(parent, op), parent_ops + op))
    for _ in range(5000):
        (left, left_ops), (right, right_ops) = rng.choices(paths, k=2)
        assert left.precedes(right) == (left_ops < right_ops)


def test_breaks_long_ties_without_materializing_audit_strings(monkeypatch):
    monkeypatch.delattr(PathNode, "spelled")
    path = EditCosts().audits([("u", "")] * 5000, START, is_last=True)[END]
    monkeypatch.undo()
    assert (path.cost, path.spelled()) == (5000, "KR" * 2500)


def test_repairs_example_conversation(spark):
    turns = [
        ("system", "Be kind."),
        ("assistant", "Hello."),
        ("user", " "),
        ("user", "Rain?"),
        ("user", "It may"),
    ]
    turns_df = table(
        spark, [(1, 2 * turn, *row) for turn, row in enumerate(turns)], SCHEMA
    )
    repaired_df = repair_conversations(turns_df)
    assert repaired_df.first().turns == [
        turns[0],
        ("user", ""),
        turns[1],
        turns[3],
        ("assistant", "It may"),
    ]
    assert repair_report(repaired_df).first()[:8] == (1, 4, 1, 0, 1, 3, 8, "KIKDKR")


@pytest.mark.parametrize("part_rows", [1024, 3], ids=["whole", "cut"])
def test_reports_match_brute_force_regardless_of_chunk_size(
    spark, hot_groups, part_rows
):
    rng = random.Random(part_rows)

    def random_turn(length):
        text = rng.choice([rng.choice(TEXTS), f"Line {rng.randrange(30)}."])
        return rng.choice([None, *range(-2, length)]), rng.choice(ROLES), text

    conversations = {
        conv_id: [random_turn(conv_id % 12) for _ in range(conv_id % 12)]
        for conv_id in range(400)
    }
    conversations |= {
        None: [random_turn(90) for _ in range(90)],
        -1: [(0, "user", "Same.")] * 70,
        -2: [(0, "user", "long " * 300_000)],
    }
    turns_df = table(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
        SCHEMA,
    )
    conv_ids_df = table(
        spark, [(conv_id,) for conv_id in conversations] * 2, "conv_id bigint"
    )
    report = repair_report(
        repair_conversations(turns_df, part_rows=part_rows), conv_ids_df
    ).collect()
    assert len(report) == len(conversations)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: expected_report(rows) for conv_id, rows in conversations.items()
    }


def test_empty_input(spark):
    assert repair_report(repair_conversations(table(spark, [], SCHEMA))).isEmpty()
