"""Validation and deduplication of embedding vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    zeroifnull,
)

from tidecast.llm.text import digest
from tidecast.operators.skew import join_lookup
from tidecast.workspace import ScratchTables, materialize


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row of ``vec_id`` and ``vector`` for each id that has a valid ``embedding``.

    A valid embedding is not null, not all zeros, and has no null, NaN or infinite component. Rows with
    a null id are dropped. If an id has several valid vectors, the smallest is kept.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def resize_vector(vector: Column, dimension: int) -> Column:
    """Truncate or zero-pad a vector to ``dimension`` components."""
    zeros = array_repeat(zeroifnull(get(vector, -1)), dimension - array_size(vector))
    return F.slice(concat(vector, zeros), 1, dimension)


@dataclass(frozen=True)
class DistinctVectors:
    """The distinct valid vectors of a table, zero-padded to the length of the longest.

    Attributes:
        table: each distinct ``vector``, with its smallest id as ``point`` and its number of ``copies``.
        members: mapping from each valid ``vec_id`` to its ``point``.
    """

    table: DataFrame
    members: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(cls, vectors: DataFrame) -> DistinctVectors:
        """Deduplicate identical vectors so that downstream steps process each only once."""
        with ScratchTables("vectors") as scratch:
            rows = scratch.store(filter_valid_vectors(vectors))
            min_dimension, dimension = rows.agg(
                F.min(array_size("vector")), F.max(array_size("vector"))
            ).first()
            if min_dimension != dimension:
                rows = rows.withColumn(
                    "vector", resize_vector(col("vector"), dimension)
                )
            rows = rows.withColumn("digest", digest("vector"))
            groups = rows.groupBy("digest", "vector")
            table = materialize(
                groups.agg(
                    F.min("vec_id").alias("point"), F.count("*").alias("copies")
                ),
                "points",
            )
            joined = join_lookup(
                rows,
                table.filter("copies > 1").select("digest", "point"),
                ["digest"],
                "left",
            )
            members = materialize(
                joined.select("vec_id", coalesce("point", "vec_id").alias("point")),
                "members",
            )
        return cls(table.drop("digest"), members, table.count(), dimension or 1)


def to_scaled_matrix(
    vectors: pa.ListArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors as float64 rows scaled to about unit magnitude, and the base-2 exponent of each row's divisor.

    Dividing by a power of two is exact, and prevents overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    return np.ldexp(matrix, -exponents[:, None]), exponents


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
