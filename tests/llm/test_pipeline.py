from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import make_documents_df, edge_case_documents, random_text, table
from tidecast.llm.queries import build_sequence_packer


def run_pipeline_on_rows(spark, data_dir, rows, labels):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df, corpus_pipeline.run_pipeline(
        spark, str(data_dir), str(data_dir / "out")
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(11)
    footer = "All rights reserved by the invented publisher."
    texts = {id_: random_text(rng, rng.randrange(50, 400), 5000) for id_ in range(200)}
    # The insult and its obfuscated spelling are synthetic test data.
    texts |= {id_: f"{texts[id_]} idiot" for id_ in range(10, 200, 10)} | {
        201: f"{random_text(rng, 50)} 1d10t"
    }
    texts |= {
        1: f"{texts[1]}\n{footer}",
        2: f"{footer.replace('.', '!')}\n{texts[2]}",
        202: texts[3],
    }
    texts[4] = random_text(rng, 5000, 5000)
    texts[203] = f"{texts[4]} appended"
    # Insert a line break so this near-duplicate survives line deduplication and reaches SimHash.
    split_pos = texts[203].index(" ", len(texts[203]) // 2)
    texts[204] = f"{texts[203][:split_pos]}\n{texts[203][split_pos + 1 :]}"
    rows = [
        (id_, text, "abbc"[id_ % 4]) for id_, text in texts.items()
    ] + edge_case_documents(rng)
    docs_df, pieces_df = run_pipeline_on_rows(
        spark,
        tmp_path,
        rows,
        [(id_, int(texts[id_].endswith("idiot"))) for id_ in range(200)],
    )

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(output[0]) == docs_df.columns for output in stage_outputs)
    non_toxic_ids, line_deduped_ids, doc_deduped_ids, mixed_ids = (
        Counter(row["doc_id"] for row in output) for output in stage_outputs
    )
    assert set(Counter(row[0] for row in rows) - non_toxic_ids) == {
        *range(10, 200, 10),
        201,
    }
    assert set(non_toxic_ids - line_deduped_ids) == {202, 203, 2**62}
    assert [
        row["doc_id"] for row in stage_outputs[1] if "All rights" in (row["text"] or "")
    ] == [1]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs[1] if row["text"]
    )
    assert line_deduped_ids - doc_deduped_ids == Counter([204, -6, -1, -2])
    assert set(mixed_ids) <= set(doc_deduped_ids) and set(mixed_ids.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in pieces_df.filter("start = 0").collect())
        == mixed_ids
    )

    tokenizer = Tokenizer.from_str(build_sequence_packer().tokenizer)
    pieces = pieces_df.collect()
    token_ids = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for row in stage_outputs[3]
    }
    assert all(
        piece.ids == token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        for piece in pieces
    )
    assert sum(len(piece.ids) for piece in pieces) == sum(
        len(token_ids[id_]) for id_ in mixed_ids.elements()
    )


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, [], [])[1].isEmpty()
