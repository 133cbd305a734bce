"""Tests that line deduplication avoids redundant work. All lines are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df
from tidecast.llm import buckets, key_filter, line_matches
from tidecast.llm.edit_distance import PackedStrings
from tidecast.llm.line_dedup import line_report
from tidecast.llm.segments import EditTolerance
from tidecast.workspace import ScratchTables


def test_chained_near_duplicates_are_each_verified_in_one_bucket(spark, monkeypatch):
    row_counts = []
    original_tile_copies = line_matches.tile_copies
    rng = random.Random(0)
    monkeypatch.setattr(
        line_matches,
        "tile_copies",
        lambda shared_df, *args: row_counts.append(shared_df.count())
        or original_tile_copies(shared_df, *args),
    )
    lines = ["".join(rng.choices("abcdefgh", k=400))]
    for pos in range(30, 300, 40):
        lines.append(f"{lines[-1][:pos]}x{lines[-1][pos + 1 :]}")
    report_df = line_report(make_documents_df(spark, list(enumerate(lines))))
    assert dict(report_df.drop("text").collect()) == {
        0: [],
        **{n: [(0, 0, 0, n)] for n in range(1, len(lines))},
    }
    assert row_counts[-1] == len(lines)


def test_bucket_merges_only_into_a_superset(spark, hot_groups):
    members_by_bucket = {1: [1, 2, 3], 2: [2, 3], 3: [3, 4, 5], 4: [4, 5]}
    rows = [
        (bucket, member, member == bucket)
        for bucket, members in members_by_bucket.items()
        for member in members
    ]
    with ScratchTables("test") as scratch:
        entries_df = spark.createDataFrame(
            rows * 2, "bucket bigint, member bigint, indexed boolean"
        )
        merged = sorted(
            buckets.merge_nested_buckets(entries_df, "member", scratch).collect()
        )
    assert merged == [
        (1, 1, True),
        (1, 2, True),
        (1, 3, False),
        (3, 3, True),
        (3, 4, True),
        (3, 5, False),
    ]


@pytest.mark.parametrize("size", [1, 30_001])
def test_each_bloom_filter_slice_contains_its_keys(spark, size):
    rng = np.random.default_rng(0)
    counts = [1, 9000, 2, 500]
    key_sets = [rng.integers(2**64, size=n, dtype=np.uint64) for n in counts]
    filter_slices = key_filter.allocate_filter_slices(size, counts)
    mapped_keys = np.concatenate(
        [
            key_filter.map_keys_to_slice(keys, filter_slice, filter_slices[-1].stop)
            for keys, filter_slice in zip(key_sets, filter_slices)
        ]
    )
    words = key_filter.build_filter(
        spark.createDataFrame(key_filter.partition_keys(mapped_keys, 3)), size
    ).words
    assert all(
        key_filter.BloomFilter(words[filter_slice]).holds(keys).all()
        for keys, filter_slice in zip(key_sets, filter_slices)
    )


def test_line_probes_are_independent_of_other_lines_in_batch():
    def collect_probes(band, lines):
        probe_batches = band.probes(
            pa.array(lines), lambda keys: np.ones(len(keys), bool)
        )
        return sorted(
            (lines[row], key, is_own)
            for batch in probe_batches
            for key, row, is_own in zip(*batch)
        )

    rng = random.Random(1)
    for band in EditTolerance().bands(1500):
        lines = [
            "".join(rng.choices("abé🎉", k=n))
            for n in (band.least, band.longest_probing, band.most)
        ]
        assert collect_probes(band, lines) == sorted(
            probe for line in lines for probe in collect_probes(band, [line])
        )


def test_edit_distance_handles_more_than_256_distinct_characters():
    lines = [
        "".join(map(chr, range(start, start + 32)))
        for start in range(0x4E00, 0x5000, 32)
    ]
    assert (
        list(
            PackedStrings(pa.array(lines)).distances(
                np.arange(8), 8 + np.arange(8), np.full(8, 40)
            )
        )
        == [32] * 8
    )
