"""Small synthetic edge-case datasets and plain-Python reference implementations for checking results."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Hashable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "size",
    "score",
    "count",
    "copies",
    "place",
    "bucket",
    "lines",
    "removed",
    "point",
)
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns that collide with internal column names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return table(spark, rows, "doc_id bigint, text string, source string")


def make_embeddings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, "vec_id bigint, embedding array<double>")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 300) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    word_ids = rng.choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=num_words
    )
    syllables = ["ka", "lo", "mi", "ne", "ré", "su", "ta", "vo", "an", "el"]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_documents(rng: random.Random) -> list[tuple]:
    """Return rows with null, empty, blank, duplicate and very long texts, and null, negative, duplicate or huge IDs."""
    duplicate_text = random_text(rng, 40)
    rows = [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "ÉCOLE Word word\tWORD 灯 🎉\0"),
        (-5, "one"),
    ]
    return [
        *rows,
        (-6, duplicate_text),
        (-6, duplicate_text),
        (2**62, duplicate_text),
        (None, random_text(rng, 9)),
        (-7, random_text(rng, 60_000)),
    ]


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(one: str, other: str) -> int:
    """Compute the edit distance from the full DP matrix, row by row. A cumulative minimum handles insertions."""
    other_codepoints = np.array([*map(ord, other)])
    positions = np.arange(len(other) + 1)
    row = positions
    for i, char in enumerate(one, 1):
        from_prev_row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (other_codepoints != ord(char)))]
        )
        row = np.minimum.accumulate(from_prev_row - positions) + positions
    return int(row[-1])
