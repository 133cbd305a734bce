"""Normalise chat records with different layouts into canonical turns, using schema fingerprints.

Chat datasets often mix prompt/completion pairs, instructions and message lists.
A record's *fingerprint* is a hash of its nested field paths, such as
``messages[].content``. It selects a :class:`Layout`, a declarative mapping from fields to turns.
Paths that no layout reads are excluded from the hash, so metadata fields don't affect layout detection.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    map_from_arrays,
    md5,
    nullif,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_TURNS_TYPE = "array<struct<role: string, text: string>>"


def _get_field(value: Column, path: str, data_type: str = "string") -> Column:
    extracted = try_variant_get(value, f"$.{path}", data_type)
    return (
        coalesce(try_element_at("long_texts", extracted), extracted)
        if data_type == "string"
        else extracted
    )


def _get_text(value: Column, path: str) -> Column:
    """Return the string at ``path``. If the path traverses an array, concatenate the strings of its elements."""
    head, is_list, rest = path.partition("[].")
    if not is_list:
        return _get_field(value, path)
    return array_join(
        transform(
            _get_field(value, head, "array<variant>"),
            lambda item: _get_text(item, rest),
        ),
        "",
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """Maps the non-empty fields in ``texts``, joined by blank lines, to one turn with a fixed ``role``.

    The turn is omitted if the record has none of these fields.
    """

    role: str
    texts: tuple[str, ...]

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that the mapping reads."""
        return self.texts

    def turns(self, record: Column, paths: Column) -> Column:
        """Extract an array of zero or one turns from ``record``, given the field ``paths`` present in it."""
        text = concat_ws(
            "\n\n", *[nullif(_get_text(record, path), lit("")) for path in self.texts]
        )
        is_present = arrays_overlap(paths, lit(list(self.texts)))
        return array_repeat(_make_turn(lit(self.role), text), is_present.cast("int"))


@dataclass(frozen=True)
class MessageList:
    """Maps messages with a role field to turns, reading the array at ``under`` or, if unset, the record itself."""

    role: str
    text: str
    under: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that the mapping reads."""
        return tuple(
            f"{self.under}[].{path}" if self.under else path
            for path in (self.role, self.text)
        )

    def turns(self, record: Column, paths: Column) -> Column:
        """Extract an array of turns from ``record``, one per message."""

        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role)
            mapped_roles = [
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            ]
            fallback_text = _get_field(message, self.text.partition("[].")[0])
            return _make_turn(
                coalesce(*mapped_roles, role),
                coalesce(_get_text(message, self.text), fallback_text),
            )

        return (
            transform(_get_field(record, self.under, "array<variant>"), to_turn)
            if self.under
            else array(to_turn(record))
        )


@dataclass(frozen=True)
class Layout:
    """The field-to-turn mapping for one record format. All paths are required except those in ``optional``."""

    name: str
    parts: tuple[FixedRoleTurn | MessageList, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        """All required and optional field paths of this layout."""
        return {*chain.from_iterable(part.paths for part in self.parts), *self.optional}

    @property
    def fingerprints(self) -> list[str]:
        """The fingerprints this layout accepts, one per combination of optional paths."""
        optional_subsets = chain.from_iterable(
            combinations(self.optional, n) for n in range(len(self.optional) + 1)
        )
        return [
            hashlib.md5("\n".join(sorted(self.paths - {*omitted})).encode()).hexdigest()
            for omitted in optional_subsets
        ]


def _single_exchange_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    parts = (
        FixedRoleTurn("system", ("system",)),
        FixedRoleTurn("user", prompt_fields),
        FixedRoleTurn("assistant", (response_field,)),
    )
    return Layout(name, parts, ("system", *prompt_fields[1:]))


_SYSTEM_TURN = FixedRoleTurn("system", ("system",))
LAYOUTS = (
    _single_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _single_exchange_layout("prompt_response", ("prompt",), "response"),
    _single_exchange_layout("question_answer", ("question", "context"), "answer"),
    _single_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _single_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    Layout(
        "messages",
        (_SYSTEM_TURN, MessageList("role", "content", "messages")),
        ("system",),
    ),
    Layout(
        "messages_in_parts",
        (_SYSTEM_TURN, MessageList("role", "content[].text", "messages")),
        ("system", "messages[].content"),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageList(
                "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    Layout("single_turn", (MessageList("role", "text"),)),
    Layout("single_message", (MessageList("role", "content"),)),
)


def find_field_paths(value: Column, candidate_paths: Iterable[str]) -> Column:
    """Return a sorted array of the ``candidate_paths`` that resolve to a scalar or null in a variant."""

    def has_scalar(node: Column, path: str) -> Column:
        head, is_list, rest = path.partition("[].")
        if is_list:
            return exists(
                _get_field(node, head, "array<variant>"),
                lambda item: has_scalar(item, rest),
            )
        return ~schema_of_variant(_get_field(node, path, "variant")).rlike(
            "^(ARRAY|OBJECT)"
        )

    return array_compact(
        array(
            *[when(has_scalar(value, path), path) for path in sorted(candidate_paths)]
        )
    )


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column into ``fingerprint``, ``layout`` and ``turns`` columns.

    The input also needs a ``conv_id`` and a ``position`` that orders records within a conversation; other
    columns are dropped. Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings.
    Records that are null, are invalid JSON or match no known layout are kept with null ``layout`` and
    ``turns``, so they can be counted and inspected.

    The same applies to records that Spark's JSON parser rejects, such as those with a string of over 20 million
    characters. Texts can bypass the parser through an optional ``long_texts`` column, which maps placeholders
    in the record to their full text. That column is ignored unless its type is ``map<string,string>``.
    """
    layout_names = {
        fingerprint: layout.name
        for layout in layouts
        for fingerprint in layout.fingerprints
    }
    if len(layout_names) < sum(len(layout.fingerprints) for layout in layouts):
        raise ValueError("two layouts accept the same fields")
    record, paths = col("record"), col("paths")
    if ("long_texts", "map<string,string>") not in records.dtypes:
        records = records.withColumn(
            "long_texts", lit(None).cast("map<string, string>")
        )
    parsed = records.select(
        "conv_id", "position", "long_texts", try_parse_json("record").alias("record")
    )
    parsed = parsed.withColumn(
        "paths",
        find_field_paths(record, set().union(*[layout.paths for layout in layouts])),
    )
    parsed = parsed.withColumn("fingerprint", md5(array_join(paths, "\n")))
    layout_lookup = map_from_arrays(
        lit(list(layout_names)), lit(list(layout_names.values()))
    )
    parsed = parsed.withColumn("layout", try_element_at(layout_lookup, "fingerprint"))
    turns = [
        when(
            col("layout") == layout.name,
            concat(*[part.turns(record, paths) for part in layout.parts]),
        )
        for layout in layouts
    ]
    return parsed.select(
        "conv_id",
        "position",
        "fingerprint",
        "layout",
        coalesce(*turns).cast(_TURNS_TYPE).alias("turns"),
    )
