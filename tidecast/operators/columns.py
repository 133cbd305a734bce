"""Helpers for selecting, renaming and casting columns and for combining DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from tidecast.functions.names import safe_name


def feature_columns(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names not in ``exclude``, which typically lists the ID, time and label columns."""
    return [name for name in df.columns if name not in exclude]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``."""
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_names if name not in exclude]


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types, preserving column order."""
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def sanitize_names(df: DataFrame) -> DataFrame:
    """Restrict column names to ASCII letters, digits and underscores; raise on empty or duplicate names."""
    names = [safe_name(name) for name in df.columns]
    # Spark resolves column names case-insensitively.
    name_counts = Counter(name.lower() for name in names)
    invalid_names = [
        old
        for old, new in zip(df.columns, names)
        if not new or name_counts[new.lower()] > 1
    ]
    if invalid_names:
        raise ValueError(
            f"these columns have no safe name of their own: {invalid_names}"
        )
    return df.toDF(*names)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null or NaN, such as those whose lags precede the start of the series."""
    return df.dropna(how="any")


def append(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, recording each row's source table name in ``label_col``."""
    return append(
        *[table.withColumn(label_col, lit(name)) for name, table in tables.items()]
    )


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over the whole DataFrame as columns on every row."""
    return df.withColumns(
        {name: df.agg(agg_expr).scalar() for name, agg_expr in aggregates.items()}
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
