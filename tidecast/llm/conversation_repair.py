"""Detect defects in conversations and repair their role order with minimum-cost edits.

Rows have a ``conv_id``, ``turn``, ``role`` and ``text``, and are ordered by turn (nulls first), role and text.
Each row is labelled with the first defect that applies: *blank* if it has only ASCII whitespace,
*duplicate* if an earlier row has the same role and text, or *truncated* if it doesn't end in one of ``.!?``.

Conversations are repaired in *parts* of bounded length, and nearly all fit in one part. Longer ones are
numbered across tasks and split. Each part is solved from every entry state of the role grammar, a shortest-path
search over those per-part costs selects the boundary states, and the parts are then repaired independently.
The result is identical to repairing the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    arrow_udf,
    asc_nulls_first,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tidecast.llm.audit_trails import Transition, find_min_cost_paths
from tidecast.llm.text import digest, clean_text
from tidecast.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END,
    DEFECT_TYPES,
    VALID_ROLE_TRANSITIONS,
    NON_TERMINAL_STATES,
    START,
    TRUNCATED,
    EditCosts,
    TurnLabel,
    replay_edits,
)
from tidecast.operators.columns import null_safe_join
from tidecast.operators.ordering import number_within_groups
from tidecast.operators.skew import join_lookup
from tidecast.workspace import materialize

PART_ROWS = 1024

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SUM_COLUMNS = (*DEFECT_TYPES, "illegal", "cost")
_PLAN_TYPE = "struct<cost: bigint, audit: string, turns: array<struct<source: int, role: string>>>"
_TRANSITIONS_TYPE = (
    "array<struct<source: int, target: int, letter: string, cost: bigint>>"
)
_BOUNDARIES_SCHEMA = "conv_id bigint, part bigint, entry int, exit int"
_REPORT_SCHEMA = ", ".join(
    [
        *[f"{n} bigint" for n in ("conv_id", "gaps", *_SUM_COLUMNS)],
        "audit string",
        "repaired_sha256 string",
    ]
)
_ROWS_PER_BATCH = 256
_SHAPE_CACHE_SIZE = 1024


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Return one row per conversation ``part``, with its repaired ``turns``, edit script (``audit``) and ``cost``.

    Blank and duplicate rows are always deleted. Cost ties go to the lexicographically smallest edit script.
    Each part also has pre-repair statistics: counts of defects and ``illegal`` role transitions, its turn
    ``numbers``, and the ``initials`` of its first and last roles.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation.
    Repeated rows count as duplicates. Texts are preserved at any length, provided ``part_rows`` of them fit
    in a task. Other columns are dropped, and empty input returns no rows.
    """
    key_cols = [col(name).cast("bigint") for name in ("conv_id", "turn")]
    df = df.select(
        *key_cols, clean_text("role").alias("role"), clean_text().alias("text")
    )
    parts = _collect_part_rows(_split_into_parts(df, costs, part_rows), "entry", "exit")
    planned = parts.withColumns(
        {"plan": _plan_repair(costs), "initials": col("marks.initial")}
    )
    input_rows = col("rows")
    initials = col("initials")

    def build_repaired_turn(turn: Column) -> Column:
        source = get(input_rows, turn["source"])
        role = coalesce(turn["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def is_invalid_transition(initial: Column, index: Column) -> Column:
        return ~concat(get(initials, index - 1), initial).isin(*VALID_ROLE_TRANSITIONS)

    return planned.select(
        "conv_id",
        "part",
        ((col("part") == 0) & (col("exit") == END)).alias("is_whole"),
        transform("plan.turns", build_repaired_turn).alias("turns"),
        "plan.audit",
        "plan.cost",
        *[
            (size(input_rows) - size(array_remove("marks.fault", defect))).alias(defect)
            for defect in DEFECT_TYPES
        ],
        size(F.filter(initials, is_invalid_transition)).alias("illegal"),
        array_distinct(array_compact("rows.turn")).alias("numbers"),
        array(initials[0], element_at(initials, -1)).alias("initials"),
    )


def repair_report(
    parts: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` to one row per ``conv_id``.

    ``gaps`` counts the missing turn numbers between the minimum and maximum. ``repaired_sha256`` hashes
    the ``role:text`` lines of the repaired turns incrementally, one part at a time. Any ``conv_id`` that
    appears only in ``conversations`` is reported as an empty conversation.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    parts = parts.withColumn("turns", array_join(lines, "\n").cast("binary"))
    ordered_parts = parts.filter("is_whole").union(
        _partition_by_conversation(parts.filter("NOT is_whole"))
    )
    report = ordered_parts.mapInArrow(
        partial(_summarise_conversations, _arrow_schema(_REPORT_SCHEMA)), _REPORT_SCHEMA
    )
    if conversations is None:
        return report
    expected_ids = conversations.select(
        col("conv_id").cast("bigint").alias("named")
    ).distinct()
    joined = report.join(expected_ids, col("conv_id").eqNullSafe(col("named")), "full")
    defaults = dict.fromkeys(("gaps", *_SUM_COLUMNS), 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", coalesce("conv_id", "named"))
        .drop("named")
        .fillna(defaults)
    )


def _split_into_parts(df: DataFrame, costs: EditCosts, part_rows: int) -> DataFrame:
    """Add each row's ``part``, that part's ``entry`` and ``exit`` states, and a ``seen`` flag.

    ``seen`` is true if the same role and text occur in an earlier part.
    """
    single_part_cols = {
        "part": lit(0),
        "entry": lit(START),
        "exit": lit(END),
        "seen": lit(False),
    }
    part_counts = df.groupBy("conv_id").agg(ceil(count("*") / part_rows).alias("parts"))
    long_conversations = materialize(
        part_counts.filter("parts > 1"), "long-conversations"
    )
    if not (long_count := long_conversations.count()):
        return df.withColumns(single_part_cols)
    df = join_lookup(df, long_conversations, ["conv_id"], "left", long_count)
    sort_keys = [asc_nulls_first("turn"), "role", "text"]
    long_df = number_within_groups(
        df.filter("parts > 1"), ["conv_id"], sort_keys, "place"
    )
    long_df = long_df.withColumns(
        {
            "part": floor(col("place") / part_rows),
            "digest": digest(struct("role", "text")),
        }
    )
    part_ranges = long_df.groupBy("conv_id", "digest").agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    long_df = join_lookup(
        long_df,
        part_ranges.filter("first_part < last_part"),
        ["conv_id", "digest"],
        "left",
    )
    long_df = long_df.withColumn(
        "seen", coalesce(col("first_part") < col("part"), lit(False))
    )

    transitions = _collect_part_rows(long_df, "parts").select(
        "conv_id", "part", _part_transitions(costs).alias("moves")
    )
    states = _partition_by_conversation(transitions).mapInArrow(
        partial(_choose_boundary_states, _arrow_schema(_BOUNDARIES_SCHEMA)),
        _BOUNDARIES_SCHEMA,
    )
    short_df = df.filter("parts IS NULL").drop("parts").withColumns(single_part_cols)
    return short_df.union(
        null_safe_join(
            long_df, materialize(states, "cuts"), ["conv_id", "part"]
        ).select(*short_df.columns)
    )


def _collect_part_rows(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect each part's sorted ``rows`` and their labels (``marks``). Rows with no defect get an empty ``fault``."""
    sorted_rows = sort_array(
        collect_list(struct("turn", "role", "text", "seen"))
    ).alias("rows")
    parts = df.groupBy("conv_id", "part", *extra_keys).agg(sorted_rows)

    def dedup_key(row: Column) -> Column:
        return array(row["role"], row["text"])

    def label_row(row: Column, index: Column) -> Column:
        trimmed = btrim(row["text"], lit(_WHITE_SPACE))
        defect = (
            when(trimmed == "", BLANK)
            .when(
                row["seen"] | (array_position("sayings", dedup_key(row)) <= index),
                DUPLICATE,
            )
            .when(
                trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?"),
                "",
            )
            .otherwise(TRUNCATED)
        )
        return struct(
            substring(row["role"], 1, 1).alias("initial"), defect.alias("fault")
        )

    return parts.withColumn("sayings", transform("rows", dedup_key)).withColumn(
        "marks", transform("rows", label_row)
    )


def _iter_mark_sequences(label_lists: pa.ListArray) -> Iterator[tuple[TurnLabel, ...]]:
    flat_labels = zip(
        *[
            field.to_numpy(zero_copy_only=False)
            for field in label_lists.flatten().flatten()
        ]
    )
    return (
        tuple(next(flat_labels) for _ in range(length))
        for length in label_lists.value_lengths().to_numpy()
    )


def _plan_repair(costs: EditCosts) -> Column:
    """Compute a part's minimum-cost edit script from its entry state to its exit state.

    Only the labels are sent to Python, never the texts.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_PLAN_TYPE))

    def solve(
        labels: tuple[TurnLabel, ...], entry_state: int, exit_state: int
    ) -> tuple:
        path = costs.audits(labels, entry_state, exit_state == END)[exit_state]
        return (
            path.cost,
            (edit_script := path.spelled()),
            list(replay_edits(edit_script, labels, entry_state)),
        )

    @arrow_udf(_PLAN_TYPE)
    def plan_udf(
        label_lists: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        cached_solve = lru_cache(_SHAPE_CACHE_SIZE)(solve)
        return pa.array(
            list(
                map(
                    cached_solve,
                    _iter_mark_sequences(label_lists),
                    entry_states.to_pylist(),
                    exit_states.to_pylist(),
                )
            ),
            arrow_type,
        )

    return plan_udf("marks", "entry", "exit")


def _part_transitions(costs: EditCosts) -> Column:
    """Summarise a part as one search step, with a transition for each reachable pair of entry and exit states.

    A transition's letter is the lexicographic rank of its edit script among those with the same entry state.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_TYPE))

    def iter_transitions(
        labels: tuple[TurnLabel, ...], is_last: bool
    ) -> Iterator[tuple]:
        for entry_state in NON_TERMINAL_STATES:
            paths = sorted(
                costs.audits(labels, entry_state, is_last).items(),
                key=lambda item: item[1].spelled(),
            )
            yield from (
                (entry_state, exit_state, str(rank), path.cost)
                for rank, (exit_state, path) in enumerate(paths)
            )

    @arrow_udf(_TRANSITIONS_TYPE)
    def transitions_udf(label_lists: pa.Array, is_last: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(iter_transitions(*part))
                for part in zip(_iter_mark_sequences(label_lists), is_last.to_pylist())
            ],
            arrow_type,
        )

    return transitions_udf("marks", col("part") == col("parts") - 1)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def _partition_by_conversation(parts: DataFrame) -> DataFrame:
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
    )
    return groupby(
        (part for chunk in chunks for part in chunk.to_pylist()), itemgetter("conv_id")
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _choose_boundary_states(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in _group_by_conversation(batches):
        steps, states = [
            [Transition(**fields) for fields in part["moves"]] for part in parts
        ], [START]
        for transitions, letter in zip(
            steps, find_min_cost_paths(START, steps)[END].spelled()
        ):
            states += [
                t.target
                for t in transitions
                if (t.source, t.letter) == (states[-1], letter)
            ]
        yield from _to_record_batches(
            (
                (conv_id, part, *boundaries)
                for part, boundaries in enumerate(pairwise(states))
            ),
            schema,
        )


def _summarise_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            (conv_id, *_aggregate_parts(parts))
            for conv_id, parts in _group_by_conversation(batches)
        ),
        schema,
    )


def _aggregate_parts(parts: Iterator[dict]) -> tuple:
    totals = dict.fromkeys(_SUM_COLUMNS, 0)
    gaps = 0
    edit_scripts = []
    hasher = hashlib.sha256()
    last_turn_number = []
    last_initial = None
    separator = b""
    for part in parts:
        for name in _SUM_COLUMNS:
            totals[name] += part[name]
        totals["illegal"] += (
            last_initial is not None
            and last_initial + part["initials"][0] not in VALID_ROLE_TRANSITIONS
        )
        turn_numbers = last_turn_number + part["numbers"]
        gaps += sum(
            max(current - previous - 1, 0)
            for previous, current in pairwise(turn_numbers)
        )
        last_turn_number = turn_numbers[-1:]
        last_initial = part["initials"][1]
        edit_scripts.append(part["audit"])
        if part["turns"]:
            hasher.update(separator + part["turns"])
            separator = b"\n"
    return (
        min(gaps, 2**63 - 1),
        *totals.values(),
        "".join(edit_scripts),
        hasher.hexdigest(),
    )
