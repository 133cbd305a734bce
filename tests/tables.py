"""Test helpers for building small panels and comparing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidecast import DAILY, SeriesSpec
from tidecast.operators.packing import pack_series

SPEC = SeriesSpec(("key",), "day", "y", DAILY)
FIRST_DAY = date(2020, 1, 1)
SeriesValues = Mapping[str | None, Sequence[float | None]]


def daily_panel(spark: SparkSession, series: SeriesValues) -> DataFrame:
    """Build a panel matching ``SPEC``, in reverse row order, with every series starting on ``FIRST_DAY``."""
    rows = [
        (key, FIRST_DAY + timedelta(step), None if value is None else float(value))
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    return spark.createDataFrame(rows[::-1], "key string, day date, y double")


def packed_panel(spark: SparkSession, series: SeriesValues) -> DataFrame:
    return pack_series(daily_panel(spark, series), SPEC)


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("key", "day")
) -> list:
    return [row[column] for row in df.orderBy(*order_by).collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    sort_fields = [
        field for field in actual_table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sort_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        assert (
            actual_table[name].is_null().equals(expected_table[name].is_null())
        ), f"nulls of {name}"
        if pa.types.is_floating(actual_table[name].type):
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(expected_table[name]), name


def collect_by_series(
    df: DataFrame, key: str, *order_by: str
) -> dict[object, pd.DataFrame]:
    """Collect one pandas DataFrame per value of ``key``, sorted by ``order_by``."""
    return dict(list(df.toPandas().sort_values([key, *order_by]).groupby(key)))


def read_output(spark: SparkSession, output_dir: Path, name: str) -> pd.DataFrame:
    return spark.read.parquet(str(output_dir / name)).toPandas()
