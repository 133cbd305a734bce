"""Read and write CSV files with a header row, preserving string values exactly."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructType

from tidecast.operators.columns import cast_columns
from tidecast.operators.regularity import frequency_report
from tidecast.series import SeriesSpec

# RFC 4180 quoting, with whitespace preserved and timestamps written without a time zone.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Empty fields are read as null with any nullValue. The default would also turn quoted empty strings into null.
_NULL_MARKER = "\0"
# Candidate types in priority order: a column gets the first one that all its values can be cast to.
_NUMERIC_TYPES = ("bigint", "double")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers and no index column. Nulls become empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    index: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers. Fails if any file's header differs from the first.

    Args:
        schema: the columns to read and their types. Columns are matched by name, regardless of
            header order; a missing column or a malformed value fails the read.
            Without a schema, every column is read as a string.
        index: the name to give a column whose header is empty.
        multiline: allow line breaks inside quoted values. Each file is then read by a single task.
    """

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            **_CSV_OPTIONS, nullValue=_NULL_MARKER, multiLine=multiline
        )

    header = create_reader().option("header", "false").csv(path).first()
    if header is None:
        return create_reader().csv(path, schema=schema)
    column_names = [name or index or "_c0" for name in header]
    column_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    if missing_cols := [name for name in column_types if name not in column_names]:
        raise ValueError(
            f"{path} lacks the columns {missing_cols}; its header has {column_names}"
        )
    file_schema = StructType()
    for raw_name, name in zip(header, column_names):
        file_schema.add(
            _NULL_MARKER if raw_name is None else raw_name,
            column_types.get(name, StringType()),
        )
    df = (
        create_reader()
        .options(mode="FAILFAST", enforceSchema="false")
        .csv(path, schema=file_schema)
        .toDF(*column_names)
    )
    return df.select(*column_types) if schema else df


def infer_numeric_types(df: DataFrame, *, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Cast each string column whose non-null values are all numeric to ``bigint`` or ``double``.

    Spark's schema inference would also leniently parse time-like strings as timestamps, hiding
    the malformed values that strict parsing must reject.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep_text
    ]
    candidate_casts = [
        (name, dtype) for name in string_cols for dtype in _NUMERIC_TYPES
    ]
    if not candidate_casts:
        return df
    castable_flags = df.agg(
        *[
            count(df[name].try_cast(dtype)) == count(df[name])
            for name, dtype in candidate_casts
        ]
    ).first()
    inferred_types: dict[str, str] = {}
    for (name, dtype), is_castable in zip(candidate_casts, castable_flags):
        if is_castable:
            inferred_types.setdefault(name, dtype)
    return cast_columns(df, inferred_types)


def read_series_csv(
    spark: SparkSession,
    path: str,
    spec: SeriesSpec,
    parse_time: Callable[[str], Column],
) -> DataFrame:
    """Read time series from CSV, raising ``ValueError`` if any does not follow ``spec.frequency``.

    Missing key columns are added as constants, so a single-series file is also read as a panel.
    """
    df = infer_numeric_types(read_csv(spark, path), keep_text=(spec.time,))
    key_cols = [
        key if key in df.columns else lit(spec.value).alias(key) for key in spec.keys
    ]
    series_df = df.select(*key_cols, parse_time(spec.time).alias(spec.time), spec.value)
    violation = frequency_report(series_df, spec).filter(~col("is_regular")).first()
    if violation is not None:
        raise ValueError(
            f"{path} does not hold one value per {spec.calendar.name}: {violation}"
        )
    return series_df
