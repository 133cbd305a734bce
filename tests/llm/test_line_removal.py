from __future__ import annotations

from tests.llm.corpora import make_documents_df
from tidecast.llm import line_dedup


def test_unchanged_documents_bypass_shuffle_join(spark, hot_groups, monkeypatch):
    joined_row_counts = []
    original_join = line_dedup.join_lookup

    def count_and_join(df, *args, **kwargs):
        if "text" in df.columns:
            joined_row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "join_lookup", count_and_join)
    rows = [(doc_id, str(doc_id)) for doc_id in range(200)]
    deduped_df = line_dedup.drop_repeated_lines(
        make_documents_df(spark, [*rows, (200, "7\nnew"), (201, "8")])
    )
    assert sorted(row[:2] for row in deduped_df.collect()) == [*rows, (200, "new")]
    assert 2 <= sum(joined_row_counts) < 30
