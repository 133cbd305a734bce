from __future__ import annotations

import hashlib
import json
import random
import re

import pytest
from pyspark.sql.functions import array, col, lit, repeat, struct

from tests.llm.corpora import table
from tests.tables import physical_plan
from tidecast.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    to_json_records,
)
from tidecast.llm.chat_layouts import normalise_turns

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# All chat turns in this module are synthetic test data.
QA_TURNS = [("user", "q"), ("assistant", "a")]
LAYOUT_CASES = [
    (
        {"completion": "a", "prompt": "q", "meta": {"id": 1}},
        "prompt_completion",
        QA_TURNS,
    ),
    (
        {"system": "s", "prompt": "q", "response": "a"},
        "prompt_response",
        [("system", "s"), *QA_TURNS],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction_output", QA_TURNS),
    (
        {"instruction": "q", "input": "i", "output": None},
        "instruction_output",
        [("user", "q\n\ni"), ("assistant", "")],
    ),
    (
        {"messages": [{"role": role, "content": text} for role, text in QA_TURNS]},
        "messages",
        QA_TURNS,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "q"}, {"text": ""}]},
                {"role": "assistant", "content": "a"},
            ],
        },
        "messages_in_parts",
        QA_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        QA_TURNS,
    ),
    ({"role": None, "text": "t"}, "single_turn", [("", "t")]),
    ({"prompt": {"nested": "q"}, "completion": "a"}, None, None),
    ([1, 2], None, None),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layouts_from_fields_and_counts_unparsed_records(spark):
    records = [json.dumps(record) for record, _, _ in LAYOUT_CASES] + ["{broken", None]
    records_df = table(
        spark,
        [(1, position, record) for position, record in enumerate(records)]
        + [(2, 99, "{}")],
        RECORDS_SCHEMA,
    )
    actual = (
        normalise_turns(records_df)
        .orderBy("position")
        .select("layout", "turns")
        .collect()
    )
    assert actual == [case[1:] for case in LAYOUT_CASES] + [(None, None)] * 3
    expected_text = "".join(
        f"<s>{role}<|says|>{text}</s>"
        for _, _, turns in LAYOUT_CASES
        for role, text in turns or []
    )
    assert sorted(format_conversations(records_df).drop("loss_spans").collect()) == [
        (1, expected_text, 4),
        (2, "", 1),
    ]


def test_adversarial_and_edge_case_turns_round_trip_without_python_udfs(spark):
    rng, template = random.Random(9), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "/s>",
        "<\\/s>",
        "\n",
        "\0",
        '"',
        "$1",
        "é🎉",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", None, "</s>tool"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=5)),
        )
        for _ in range(300)
    ]
    rows += rows[:9] + [
        (1, 3, "assistant", None),
        (2, 0, "assistant", "long\\ " * 200_000),
    ]
    rows += [(99, turn, "assistant", "é" * 50) for turn in range(3000)]
    audit_df = audit_conversations(
        format_conversations(
            to_json_records(table(spark, rows, TURNS_SCHEMA), "turn", ["role", "text"])
        )
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(audit_df))

    actual = audit_df.collect()
    assert len(actual) == len({row[0] for row in rows})
    for conversation in actual:
        conv_rows = [
            (idx is None, idx, role or "", text or "")
            for id_, idx, role, text in rows
            if id_ == conversation.conv_id
        ]
        turns = [turn[2:] for turn in sorted(conv_rows)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert conversation[1:6] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(conversation.formatted),
        )
        assert [
            conversation.formatted.count(control) for control in template.controls
        ] == [len(turns)] * 3 + [0] * 5


@pytest.mark.parametrize("fields", [["role", "content"], ["messages"]])
def test_preserves_turn_exceeding_json_parser_limit(spark, fields):
    content = repeat(lit("x"), (col("id") + 20_100_000).cast("int")).alias("content")
    turns_df = spark.range(0, 1, 1, 1).select(
        "id", lit(1).alias("conv_id"), lit("assistant").alias("role"), content
    )
    turns_df = turns_df.withColumn("messages", array(struct("role", "content")))
    audit_df = audit_conversations(
        format_conversations(to_json_records(turns_df, "id", fields))
    )
    assert audit_df.select("n_turns", "loss_chars", "loss_sha256").collect() == [
        (1, 20_100_000, sha256("x" * 20_100_000))
    ]


def test_audit_reports_unparsed_records(spark):
    audit_df = audit_conversations(
        format_conversations(table(spark, [(1, 0, "{broken")], RECORDS_SCHEMA))
    )
    assert audit_df.select("n_turns", "unread_records").collect() == [(0, 1)]


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(closing="##")


def test_empty_input(spark):
    assert audit_conversations(
        format_conversations(table(spark, [], RECORDS_SCHEMA))
    ).isEmpty()
