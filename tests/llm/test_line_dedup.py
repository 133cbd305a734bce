from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents_df,
    levenshtein,
    edge_case_documents,
    random_text,
)
from tidecast.llm.edit_distance import (
    PackedStrings,
    _diagonal_distance_batch,
    bounded_distance,
)
from tidecast.llm.line_dedup import drop_repeated_lines, line_report


def apply_random_edits(rng, line, num_edits, alphabet="abé🎉"):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randrange(2) :]
    return line


def test_bounded_distance_matches_levenshtein_up_to_bound():
    rng = random.Random(0)
    for _ in range(5000):
        left = "".join(rng.choices("ab", k=rng.randrange(14)))
        bound = rng.randrange(5)
        right = apply_random_edits(rng, left, rng.randrange(7), "ab")
        assert bounded_distance(left, right, bound) == min(
            levenshtein(left, right), bound + 1
        )


def test_batched_distances_match_levenshtein_up_to_bound():
    rng = random.Random(1)
    left_texts = [
        "".join(rng.choices("abé🎉\0", k=rng.randrange(rng.choice([9, 300]))))
        for _ in range(1500)
    ]
    right_texts = [
        apply_random_edits(rng, text, rng.randrange(rng.choice([4, 70])))
        for text in left_texts
    ]
    bounds = np.array([rng.randrange(rng.choice([5, 60])) for _ in left_texts])
    indices = np.arange(len(left_texts))
    actual = PackedStrings(pa.array(left_texts + right_texts)).distances(
        indices, indices + len(left_texts), bounds
    )
    assert list(actual) == list(
        np.minimum([*map(levenshtein, left_texts, right_texts)], bounds + 1)
    )


@pytest.mark.parametrize("letters", ["ab", "abcdefghé🎉\0"])
def test_pairs_with_large_edit_distances_are_batched(monkeypatch, letters):
    rng, fallback_calls = random.Random(2), []
    left_texts = [
        "".join(rng.choices(letters, k=rng.choice([0, 3, 90, 1500])))
        for _ in range(200)
    ]
    right_texts = [
        apply_random_edits(rng, text, rng.randrange(60, 160), letters)
        for text in left_texts
    ]
    left_texts, right_texts = left_texts + right_texts, right_texts + left_texts
    bounds = [rng.randrange(64, 130) for _ in left_texts]
    indices = np.arange(len(left_texts))
    monkeypatch.setattr(
        "tidecast.llm.edit_distance.bounded_distance",
        lambda *args: fallback_calls.append(args) or bounded_distance(*args),
    )
    strings = PackedStrings(pa.array(left_texts + right_texts))
    pairs = np.add.outer([0, len(left_texts)], indices)
    bounds = np.array(bounds)
    expected = np.array(
        [*map(bounded_distance, left_texts, right_texts, bounds.tolist())]
    )
    is_long = strings.lengths[indices] > 1000
    assert list(strings.distances(*pairs[:, is_long], bounds[is_long])) == list(
        expected[is_long]
    )
    assert len(fallback_calls) < 16
    assert list(strings.distances(*pairs, bounds)) == list(expected)
    diagonal_distances = _diagonal_distance_batch(
        strings.letters, strings.offsets[pairs], strings.lengths[pairs], bounds
    )
    assert (diagonal_distances < 0).sum() < 8 and list(
        diagonal_distances[diagonal_distances >= 0]
    ) == list(expected[diagonal_distances >= 0])


def is_near_duplicate(left, right):
    min_length = min(len(left), len(right))
    max_edits = max(min(2, min_length // 10), min_length // 20)
    return (
        abs(len(left) - len(right)) <= max_edits
        and levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8], ids=["roomy", "overfull"])
def test_removals_match_brute_force_with_skewed_buckets(
    spark, hot_groups, monkeypatch, filter_bytes
):
    monkeypatch.setattr("tidecast.llm.line_candidates._MOST_PASSES", 2)
    rng = random.Random(10)
    base_lines = [
        "".join(rng.choices("abcé🎉", k=length)) for length in range(7, 32)
    ] + ["a" * 24]
    all_lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(260)
    ] + ["", " ", "ok", "ok\r", "oh"] * 4
    all_lines += [
        f"posted on page {rng.randrange(10**5, 10**5 + 3000)}" for _ in range(70)
    ]
    template = random_text(rng, 25) + " {} " + random_text(rng, 5)
    all_lines += [
        template.format("".join(rng.choices("0123456", k=11))) for _ in range(40)
    ]
    rng.shuffle(all_lines)
    doc_lines = [all_lines[start : start + 7] for start in range(0, len(all_lines), 7)]

    first_seen, expected = {}, []
    for id_, lines in enumerate(doc_lines):
        removed = {}
        for line_number, line in enumerate(map(str.strip, lines)):
            source = (
                line
                if line in first_seen
                else next(
                    (seen for seen in first_seen if is_near_duplicate(seen, line)), None
                )
            )
            if source:
                removed[line_number] = (
                    line_number,
                    *first_seen[source],
                    levenshtein(source, line),
                )
            first_seen.setdefault(line, (id_, line_number))
        expected.append(
            (
                id_,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                [*removed.values()],
            )
        )
    docs_df = make_documents_df(
        spark, [(id_, "\n".join(lines)) for id_, lines in enumerate(doc_lines)]
    )
    assert (
        sorted(line_report(docs_df, block_rows=8, filter_bytes=filter_bytes).collect())
        == expected
    )


def test_removes_long_line_differing_by_one_word(spark):
    words = random_text(random.Random(2), 100).split()
    original, variant = (
        " ".join([*words[:40], word, *words[40:]]) for word in ("bbbbbbbb", "xxxxxx")
    )
    report_df = line_report(
        make_documents_df(spark, [(1, original), (2, f"{variant}\nits own line")])
    )
    assert sorted(report_df.collect()) == [
        (1, original, []),
        (2, "its own line", [(0, 1, 0, 8)]),
    ]


def test_edit_tolerance_scales_with_shorter_line_regardless_of_edit_position(spark):
    rng, rows, expected = random.Random(3), [], {}
    for id_, length in enumerate(
        [*range(22, 700), 2000, 2001, 2002, 2003, 2004, 7000, 7001, 7002]
    ):
        line, num_edits = "".join(rng.choices("cdefghij", k=length)), max(
            2, length // 20
        ) + (id_ % 7 == 0)
        step = rng.randint(
            length // (num_edits + 1) * 5 // 6, length // (num_edits + 1)
        )
        interleaved = "".join(
            "x" * (pos % step == 1 and pos < num_edits * step) + char
            for pos, char in enumerate(line)
        )
        shifted = line[num_edits // 2 :] + "x" * (num_edits - num_edits // 2)
        variant = [
            interleaved,
            shifted,
            "x" * num_edits + line,
            line + "x" * num_edits,
            apply_random_edits(rng, line, num_edits),
        ][id_ % 5]
        rows.append((id_, "\n".join(rng.sample([line, variant], 2))))
        distance = levenshtein(line, variant)
        expected[id_] = [(1, id_, 0, distance)] * (
            distance <= max(2, min(length, len(variant)) // 20)
        )
    assert (
        dict(
            line_report(make_documents_df(spark, rows), filter_bytes=10_000)
            .drop("text")
            .collect()
        )
        == expected
    )


def test_preserves_columns_and_drops_only_emptied_documents(spark):
    edge_case_rows = edge_case_documents(random.Random(1))
    long_line = dict(edge_case_rows)[-7]
    docs_df = make_documents_df(
        spark, [*edge_case_rows, (9, f"x{long_line[:-1]}\nits own line")]
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [row for row in edge_case_rows if row[0] != 2**62] + [
        (9, "its own line")
    ]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_empty_input(spark):
    assert line_report(make_documents_df(spark, [])).isEmpty()


def test_bit_parallel_path_resolves_distances_up_to_twice_its_band(monkeypatch):
    rng, fallback_calls = random.Random(4), []
    monkeypatch.setattr("tidecast.llm.edit_distance._LEAST_PAIRS_AT_ONCE", 1)
    monkeypatch.setattr(
        "tidecast.llm.edit_distance.bounded_distance",
        lambda *args: fallback_calls.append(args) or bounded_distance(*args),
    )
    line = "".join(rng.choices("abcdefgh", k=150))
    affix_lengths = [
        (prefix_len, suffix_len)
        for prefix_len in range(24, 35)
        for suffix_len in (1, 20, 30, 31, 32)
    ]
    pairs = [
        ("x" * prefix_len + line, line + "y" * suffix_len)[::step]
        for prefix_len, suffix_len in affix_lengths
        for step in (1, -1)
    ]
    indices = 2 * np.arange(len(pairs))
    strings = PackedStrings(pa.array([text for pair in pairs for text in pair]))
    actual = strings.distances(indices, indices + 1, np.full(len(pairs), 70))
    assert list(actual) == [levenshtein(*pair) for pair in pairs]
    assert len(fallback_calls) == 2 * sum(
        max(lengths) > 31 for lengths in affix_lengths
    )
