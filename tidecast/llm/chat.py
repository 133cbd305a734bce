"""Format conversations for training with a loss mask, and parse them back into turns.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lit,
    make_valid_utf8,
    map_from_entries,
    map_values,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tidecast.llm.chat_layouts import LAYOUTS, Layout, normalise_turns

_ESCAPE = "\\"
# Every string at least as long as a hex digest is hashed, so an unhashed string can't be mistaken for a digest.
_DIGEST_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``divider``, text and ``closing``.

    In roles and texts, backslashes are doubled and a backslash is inserted after the first character
    of each control string. This prevents content from being parsed as a delimiter, and is reversible.

    Attributes:
        reserved: additional strings that a tokenizer or another template would treat as control strings.
        trained_role: the role whose texts the loss mask covers.
    """

    opening: str = "<s>"
    divider: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for control in self.controls:
            for other in self.controls:
                overlaps = any(
                    other.startswith(control[offset:])
                    for offset in range(1, len(control))
                )
                if (
                    overlaps
                    or self.controls.count(control) > 1
                    or (control != other and control in other)
                ):
                    raise ValueError(
                        f"control strings must not overlap, as {control!r} and {other!r} do"
                    )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that need escaping."""
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit(_ESCAPE), lit(_ESCAPE * 2))
        for control in self.controls:
            text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with ``role`` and ``text`` fields."""
        opening, divider, closing = map(
            re.escape, (self.opening, self.divider, self.closing)
        )
        pattern = lit(f"(?s){opening}(.*?){divider}(.*?){closing}")
        return zip_with(
            regexp_extract_all(formatted, pattern, 1),
            regexp_extract_all(formatted, pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by the loss mask, concatenated without separators."""

        def concat_spans(data: Column) -> Column:
            parts = transform(
                loss_spans,
                lambda s: substring(data, s["start"] + 1, s["length"]).cast("string"),
            )
            return array_join(parts, "")

        # Pass the bytes as a lambda argument so Spark copies them once rather than once per span.
        return self.unescape(
            transform(array(formatted.cast("binary")), concat_spans)[0]
        )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text, ``loss_spans`` and ``unread_records`` count.

    The input schema is the same as for :func:`normalise_turns`. Each span holds the zero-based ``start``
    and the ``length`` of one text of the trained role, in UTF-8 bytes.

    Records are ordered by ``position``, nulls last, with ties broken by their turns. Duplicate rows produce
    duplicate turns. Null roles and texts become empty strings, and a null ID is a regular grouping key.
    Texts from :func:`to_json_records` are preserved at any length. Records that cannot be parsed or match no
    known layout add no turns and are counted in ``unread_records``. Empty input returns no rows. Each
    conversation becomes one string, which is the only value that must fit in a single task.
    """
    normalised = normalise_turns(records, layouts)
    turns = normalised.select(
        "conv_id",
        "position",
        col("layout").isNull().alias("is_unread"),
        when(array_size("turns") > 1, xxhash64("turns")).alias("content"),
        posexplode_outer("turns").alias("number", "turn"),
    )
    sort_keys = [asc_nulls_last("position"), "content", "number", "turn"]
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = concat(
        lit(template.opening), template.escape(col("turn.role")), lit(template.divider)
    )
    turns = turns.repartition("conv_id").withColumn(
        "body", template.escape(col("turn.text"))
    )
    turns = turns.withColumn("written", concat(header, "body", lit(template.closing)))
    turns = turns.withColumn(
        "end", F.sum(octet_length("written")).over(running_window).cast("int")
    )
    length = octet_length("body")
    span = struct(
        (col("end") - len(template.closing.encode()) - length).alias("start"),
        length.alias("length"),
    )
    return turns.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("end", "written")))["written"], ""
        ).alias("formatted"),
        sort_array(
            collect_list(when(col("turn.role") == template.trained_role, span))
        ).alias("loss_spans"),
        count_if("is_unread").alias("unread_records"),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums and counts for conversations, using only their formatted text and loss mask.

    ``turns_sha256`` hashes the role and text of each of the ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss mask, and ``formatted_chars`` the full text.
    ``unread_records`` counts the records that are excluded from all of these.
    """
    text = col("formatted")
    parsed = formatted.withColumns(
        {
            "turns": template.parse(text),
            "loss": template.loss_text(text, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        F.length(text).cast("bigint").alias("formatted_chars"),
        text,
        "loss_spans",
        "unread_records",
    )


def _hash_long_strings(value: Column, data_type: DataType) -> Column:
    """Recursively replace each long string in ``value`` with its SHA-256 digest."""
    if isinstance(data_type, StringType):
        return when(octet_length(value) >= _DIGEST_BYTES, sha2(value, 256)).otherwise(
            value
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _hash_long_strings(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: _hash_long_strings(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _hash_long_strings(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def _collect_long_strings(value: Column, data_type: DataType) -> Column:
    """Return a non-null array of the strings that :func:`_hash_long_strings` replaces."""
    empty = array().cast("array<string>")
    if isinstance(data_type, StringType):
        return when(octet_length(value) >= _DIGEST_BYTES, array(value)).otherwise(empty)
    if isinstance(data_type, ArrayType):
        return coalesce(
            flatten(
                transform(
                    value,
                    lambda item: _collect_long_strings(item, data_type.elementType),
                )
            ),
            empty,
        )
    if isinstance(data_type, MapType):
        return _collect_long_strings(map_values(value), ArrayType(data_type.valueType))
    if isinstance(data_type, StructType):
        return concat(
            empty,
            *[
                _collect_long_strings(value[field.name], field.dataType)
                for field in data_type
            ],
        )
    return empty


def extract_long_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move long strings from ``columns`` into a ``long_texts`` map to bypass the JSON parser's length limit."""
    schema = df.select(*columns).schema
    texts = array_distinct(_collect_long_strings(struct(*columns), schema))
    entries = transform(
        texts, lambda text: struct(sha2(text, 256), make_valid_utf8(text))
    )
    hashed_cols = {
        field.name: _hash_long_strings(col(name), field.dataType)
        for name, field in zip(columns, schema)
    }
    return df.withColumns({"long_texts": map_from_entries(entries), **hashed_cols})


def to_json_records(
    df: DataFrame, position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Serialize ``columns``, including nested ones, to JSON records for :func:`format_conversations`."""
    struct_df = df.select(
        "conv_id", col(position_col).alias("position"), struct(*columns).alias("record")
    )
    json_record = to_json("record", {"ignoreNullFields": "false"})
    return extract_long_texts(struct_df, ["record"]).withColumn("record", json_record)
