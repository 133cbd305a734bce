"""Streaming results match the batch results, regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import build_edge_case_tables
from tests.tables import assert_same_rows, run_sql
from tidecast.sources.keyed_table import KeyedTable
from tidecast.streaming import demand, load, merchants, sql, stations

UPSERT_STREAMS = [
    (
        stations.stream_station_monthly_means,
        "station_readings",
        sql.STREAM_STATION_MONTHLY_MEANS,
    ),
    (
        merchants.stream_merchant_ses_level,
        "merchant_days",
        sql.STREAM_MERCHANT_SES_LEVEL,
    ),
    (demand.stream_revision_upsert, "demand_revisions", sql.STREAM_REVISION_UPSERT),
    (
        demand.stream_demand_error_monitor,
        "demand_history",
        sql.STREAM_DEMAND_ERROR_MONITOR,
    ),
    (load.stream_load_sliding_means, "load_readings", sql.STREAM_LOAD_SLIDING_MEANS),
    (
        load.stream_load_latest_features,
        "load_readings",
        sql.STREAM_LOAD_LATEST_FEATURES,
    ),
]
STREAMS = [
    *UPSERT_STREAMS,
    (merchants.stream_merchant_ingest, "merchant_days", sql.STREAM_MERCHANT_INGEST),
]


def parametrize_streams(streams):
    names = [job.__name__ for job, _, _ in streams]
    return pytest.mark.parametrize(("job", "table", "statement"), streams, ids=names)


def write_input_batch(input_dir: Path, table: str, batch_id: int) -> None:
    """Write one of three out-of-order input files. Pre-2017 sales go in the first, as forecasts depend on them."""
    rows = build_edge_case_tables()[table]
    batch_ids = [index % 3 for index in range(len(rows))]
    if table == "demand_history":
        batch_ids = [
            b if day and day.year >= 2017 else 0
            for b, day in zip(batch_ids, rows["sale_date"].to_pylist())
        ]
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.filter([b == batch_id for b in batch_ids]),
        input_dir / f"{table}.parquet" / f"{batch_id}.parquet",
    )


@parametrize_streams(STREAMS)
def test_single_batch_matches_sql(spark, small_dir, job, table, statement):
    assert_same_rows(job(spark, small_dir), run_sql(statement, small_dir))


@parametrize_streams(STREAMS)
def test_empty_input_matches_sql(spark, empty_dir, job, table, statement):
    assert_same_rows(job(spark, empty_dir), run_sql(statement, empty_dir))


@parametrize_streams(UPSERT_STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch, job, table, statement
):
    input_dir = tmp_path / "inbox"
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped for the test")

    def run_job():
        return job(spark, str(input_dir), str(tmp_path / "out"))

    write_input_batch(input_dir, table, 0)
    run_job()
    write_input_batch(input_dir, table, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_job()
    write_input_batch(input_dir, table, 2)
    assert_same_rows(run_job(), run_sql(statement, str(input_dir)))


def test_ingest_appends_valid_rows_once_and_quarantines_invalid_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for batch_id in range(3):
        write_input_batch(input_dir, "merchant_days", batch_id)
        merchants.stream_merchant_ingest(spark, str(input_dir), str(output_dir))
    ingested_df = merchants.stream_merchant_ingest(
        spark, str(input_dir), str(output_dir)
    )
    assert_same_rows(ingested_df, run_sql(sql.STREAM_MERCHANT_INGEST, str(input_dir)))
    status_counts_df = (
        spark.read.parquet(str(output_dir / "quarantine")).groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {"bad_date": 10, "no_merchant": 1}


def test_upsert_reads_and_writes_only_affected_partition(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    write_input_batch(input_dir, "demand_revisions", 0)
    demand.stream_revision_upsert(spark, str(input_dir), str(output_dir))
    single_day_rows = build_edge_case_tables()["demand_revisions"].filter(
        pc.field("sale_date") == date(2016, 1, 5)
    )
    pq.write_table(
        single_day_rows, input_dir / "demand_revisions.parquet" / "small.parquet"
    )
    other_files = {
        path: path.read_bytes()
        for path in output_dir.glob("*/part=*/*.parquet")
        if path.parent.name != "part=201601"
    }
    # Corrupt the other monthly partitions so that reading any of them would fail.
    for path in other_files:
        path.write_bytes(b"unreadable")
    demand.stream_revision_upsert(spark, str(input_dir), str(output_dir))
    assert {path.read_bytes() for path in other_files} == {b"unreadable"}
    for path, content in other_files.items():
        path.write_bytes(content)
    latest_df = demand.stream_revision_upsert(spark, str(input_dir), str(output_dir))
    assert_same_rows(latest_df, run_sql(sql.STREAM_REVISION_UPSERT, str(input_dir)))
