"""Tests that line text is shuffled only for near-duplicate candidates. All lines are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import make_documents_df
from tests.llm.test_line_dedup import apply_random_edits
from tests.tables import physical_plan
from tidecast.llm.line_dedup import line_report
from tidecast.llm.line_sketches import plausible_entries, sketch_lines
from tidecast.llm.segments import EditTolerance
from tidecast.workspace import ScratchTables

LETTERS = "abcdefghijklmnopqrstuvwxyzé🎉"


def make_colliding_lines(rng, num_lines):
    """Return lines that share only their leading segments, followed by two near-duplicates of each of the first ten."""
    lines = [
        "the same opening words in every line " + "".join(rng.choices(LETTERS, k=200))
        for _ in range(num_lines)
    ]
    return lines + [
        apply_random_edits(rng, line, 11, LETTERS).strip() for line in lines[:10] * 2
    ]


def test_sketch_filter_keeps_exactly_the_near_duplicates_in_a_bucket():
    lines = make_colliding_lines(random.Random(0), 300)
    table = pa.table(
        {"number": range(320), "length": [*map(len, lines)], "line": lines}
    ).sort_by("length")
    sketches = pa.Table.from_batches(sketch_lines(table.to_batches(70))).to_pydict()
    tile_columns = dict.fromkeys(
        ["bucket", "low_block", "high_block", "block"], np.zeros(320, int)
    )
    entries = pa.table({**sketches, **tile_columns, "indexed": [True] * 320})
    candidates = pa.Table.from_batches(
        plausible_entries(EditTolerance(), entries.to_batches(90))
    )
    assert sorted(candidates["number"].to_pylist()) == [*range(10), *range(300, 320)]


def test_tiles_exceeding_corpus_size_run_in_batches_without_losing_matches(
    spark, monkeypatch
):
    plans, original_store = [], ScratchTables.store
    monkeypatch.setattr(
        ScratchTables,
        "store",
        lambda self, df: plans.append(physical_plan(df)) or original_store(self, df),
    )
    monkeypatch.setattr("tidecast.llm.line_matches._LEAST_WAVE_BYTES", 6000)
    report_df = line_report(
        make_documents_df(
            spark, list(enumerate(make_colliding_lines(random.Random(1), 20)))
        )
    )
    source_doc_ids = {
        row.doc_id: row.removed[0].source_doc_id
        for row in report_df.collect()
        if row.removed
    }
    assert source_doc_ids == {
        duplicate_id: duplicate_id % 10 for duplicate_id in range(20, 40)
    }
    assert sum("edits#" in plan and "MapInArrow" in plan for plan in plans) > 1
