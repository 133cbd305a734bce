from __future__ import annotations

from collections import Counter

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, spark_partition_id

from tidecast.llm.vector_shards import VectorShards, iter_shard_requests
from tidecast.operators.skew import GROUP_LIMIT_SETTING
from tidecast.workspace import setting

HUB_ID = -7


@pytest.fixture(scope="module")
def shards(spark):
    return VectorShards.of(
        spark.range(-200, 200).selectExpr("id AS point", "binary(string(id)) AS code"),
        400,
    )


def make_requests_df(spark, num_queries, ids_expr):
    return spark.range(num_queries).selectExpr(
        "id AS owner", "0D AS floor", "binary('query') AS code", f"{ids_expr} AS ids"
    )


def collect_responses(df):
    """Yield (task, query, point, code) for each response, reading each task's rows in small batches."""
    table = df.withColumn("task", spark_partition_id()).toArrow()
    for task in table["task"].unique().to_pylist():
        for shard_vectors, request_batches in iter_shard_requests(
            table.filter(pc.equal(table["task"], task)).to_batches(7)
        ):
            assert shard_vectors["owner"].to_pylist() == sorted(
                set(shard_vectors["owner"].to_pylist())
            )
            codes = {row["owner"]: row["code"] for row in shard_vectors.to_pylist()}
            for request in (
                row for batch in request_batches for row in batch.to_pylist()
            ):
                yield from (
                    (task, request["owner"], point, codes[point])
                    for point in request["ids"]
                )


def test_requests_are_colocated_with_vectors_and_hot_key_is_spread_across_tasks(
    spark, shards
):
    with setting(spark, GROUP_LIMIT_SETTING, "50"):
        responses = list(
            collect_responses(
                shards.beside(make_requests_df(spark, 200, f"array(id, {HUB_ID})"), 200)
            )
        )
    expected = [
        (query, point, str(point).encode())
        for query in range(200)
        for point in (HUB_ID, query)
    ]
    assert sorted(response[1:] for response in responses) == expected
    assert (
        max(
            Counter(task for task, _, point, _ in responses if point == HUB_ID).values()
        )
        < 80
    )


def test_small_request_set_shuffles_only_requested_vectors(spark, shards):
    colocated_df = shards.beside(
        make_requests_df(spark, 3, "array(id, id + 1)"), 3, spark.range(4).toDF("point")
    )
    assert sorted(row.owner for row in colocated_df.collect() if not row.asks) == [
        0,
        1,
        2,
        3,
    ]


def test_query_replication_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr("tidecast.llm.vector_shards.task_count", lambda _: 100)
    shards = VectorShards.of(
        spark.range(400).selectExpr("id AS point", "binary(string(id)) AS code"), 400
    )
    colocated_df = shards.beside(make_requests_df(spark, 5, "sequence(0L, 399L)"), 5)
    num_cores = spark.sparkContext.defaultParallelism
    assert colocated_df.filter("asks").agg(
        count("*"), F.sum(array_size("ids"))
    ).first() == (5 * num_cores, 5 * 400)
    assert colocated_df.rdd.getNumPartitions() == num_cores
