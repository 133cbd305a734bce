"""Tests that toxicity filtering runs in bounded memory. All texts and insults are synthetic test data."""

from __future__ import annotations

from collections import Counter

from tidecast.llm import deobfuscation, text, toxicity
from tidecast.llm.toxicity import ToxicityModel


def test_fit_and_drop_toxic_never_load_a_full_partition_of_text(spark, monkeypatch):
    def size_checked_slices(texts, *args):
        if texts.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return original_slices(texts, *args)

    original_slices = text.slices
    for module in (deobfuscation, toxicity):
        monkeypatch.setattr(module, "slices", size_checked_slices)
    ids_df = spark.range(0, 400, 1, 1).toDF("doc_id")
    docs_df = ids_df.selectExpr(
        "*",
        "concat(repeat('pleasant ', 2000), doc_id, if(doc_id % 10 = 0, ' idiot', '')) AS text",
    )
    model = ToxicityModel.fit(
        docs_df, ids_df.selectExpr("*", "int(doc_id % 10 = 0) AS toxic")
    )
    assert sorted(model.drop_toxic(docs_df).select("doc_id").collect()) == [
        (n,) for n in range(400) if n % 10
    ]


def test_drops_toxic_texts_when_too_many_to_broadcast(spark, hot_groups):
    rows = [(n, f"note {n}" + " idiot" * (n % 4 == 0), n, None) for n in range(80)]
    rows += [*rows[:2], (81, None, None, 1), (82, "", 2, 2)]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, row int, digest int"
    )
    filtered_df = ToxicityModel.fit(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    ).drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        row for row in rows if row[0] % 4
    )
