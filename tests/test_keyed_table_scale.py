"""Tests for upserts into tables that are too large for a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.tables import physical_plan
from tidecast.operators.skew import GROUP_LIMIT_SETTING
from tidecast.sources.keyed_table import KeyedTable
from tidecast.workspace import ScratchTables, setting


def test_upsert_avoids_full_table_shuffle(spark, tmp_path, monkeypatch):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path)

    table = KeyedTable(
        spark, str(tmp_path / "table"), ("id",), "id bigint, batch int", col("id") % 5
    )
    table.replace(spark.range(5000).withColumn("batch", lit(0)))
    updates_df = spark.range(4900, 5100).selectExpr("int(id) AS id", "1 AS batch")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with setting(spark, GROUP_LIMIT_SETTING, "50"), ScratchTables("test") as scratch:
        table.upsert(updates_df)
        assert "Exchange" not in plans[table.path]
        assert 200 <= table.split(updates_df, scratch)[0].count() < 500
    assert sorted(table.read().collect()) == [
        (key, int(key >= 4900)) for key in range(5100)
    ]
