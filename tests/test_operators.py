from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.tables import SPEC, collect_column, daily_panel
from tidecast import SeriesSpec
from tidecast.operators import columns, ordering, splits
from tidecast.operators.encoding import OneHotEncoding
from tidecast.operators.packing import pack_series
from tidecast.operators.quantiles import exact_quantiles
from tidecast.operators.resample import backfill
from tidecast.operators.selection import decimal_range, mark_best, parameter_grid
from tidecast.operators.skew import join_lookup


def test_spec_validates_keys_and_packing_requires_one_row_per_period(spark):
    with pytest.raises(ValueError, match="keys"):
        SeriesSpec("key", "day", "y")
    with pytest.raises(ValueError, match="resample"):
        pack_series(daily_panel(spark, {"a": [1]}), replace(SPEC, tie_break=("y",)))


def test_column_casting_selection_and_name_sanitization(spark):
    df = spark.createDataFrame([(7.0, True, "x")], ["row id", "is-open", "Größe"])
    cast_df = columns.cast_columns(
        columns.sanitize_names(df), {"rowid": "bigint", "isopen": "int"}
    )
    assert cast_df.first().asDict() == {"rowid": 7, "isopen": 1, "Gre": "x"}
    assert columns.numeric_columns(cast_df, exclude=["rowid"]) == ["isopen"]
    with pytest.raises(ValueError, match="is open"):
        columns.sanitize_names(df.withColumn("is open", lit(1)))


def test_backfill_leaves_trailing_nulls(spark):
    df = daily_panel(spark, {"a": [None, 1, None, None, 4, None], "b": [9]})
    assert collect_column(backfill(df, SPEC), "y") == [1, 1, 4, 4, 4, None, 9]


@pytest.mark.parametrize(
    ("first", "last", "days"),
    [
        (None, "2020", 366),
        ("2021", None, 34),
        ("2020-02", "2020-02", 29),
        ("2020-01-05", "2020-01-06", 2),
    ],
)
def test_time_slice_bounds_are_inclusive(spark, first, last, days):
    assert (
        splits.time_slice(
            daily_panel(spark, {"a": range(400)}), "day", first, last
        ).count()
        == days
    )


def test_positional_split_counts_rows_per_series(spark, hot_groups):
    df = daily_panel(spark, {"a": range(130), None: range(5)})
    for spec in (SPEC, replace(SPEC, frequency=None)):
        split_df = splits.positional_split(df, spec, 120)
        assert collect_column(split_df, "split_name") == ["train"] * 125 + ["test"] * 10


def test_sort_distributes_duplicate_keys_across_partitions(spark, hot_groups):
    skewed_df = spark.range(0, 16_000, 1, 16).select((col("id") * 0).alias("key"))
    partition_sizes = (
        ordering.sort_in_ranges(skewed_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] <= 5000


def test_join_distributes_hot_key_across_partitions(spark, hot_groups):
    skewed_df = spark.range(0, 16_000, 1, 16).select((col("id") * 0).alias("key"))
    lookup_df = spark.range(5).select(
        col("id").alias("key"), (col("id") + 7).alias("found")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"]).filter("found = 7")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 8000


@pytest.mark.parametrize("size", [40, 5000])
def test_exact_quantiles_for_small_and_skewed_groups(spark, hot_groups, size):
    rng = np.random.default_rng(4)
    probabilities = [0, 0.05, 0.5, 0.99, 1]
    series = {
        None: [1, 2, 4, 10],
        "distinct": rng.normal(size=size),
        "tied": rng.integers(0, 4, size),
    }
    result = exact_quantiles(
        daily_panel(spark, {**series, "void": [None]}), ["key"], "y", probabilities
    )
    *quantiles, all_null_quantiles = collect_column(result, "quantiles", ["key"])
    assert_allclose(
        quantiles, [np.quantile(values, probabilities) for values in series.values()]
    )
    assert all_null_quantiles is None


def test_dense_encoding_sorts_numerically_and_ignores_unseen_categories(spark):
    train_df = spark.createDataFrame(
        [(10, "b"), (9, "a"), (2, None)], "store int, kind string"
    )
    test_df = spark.createDataFrame(
        [(1, 10, "a"), (2, 77, None)], "id int, store int, kind string"
    )
    encoded_df = OneHotEncoding.fit(train_df, ["store", "kind"]).dense(test_df)
    assert encoded_df.columns == [
        "id",
        "store_2",
        "store_9",
        "store_10",
        "kind_a",
        "kind_b",
    ]
    assert sorted(encoded_df.collect()) == [(1, 0, 0, 1, 1, 0), (2, 0, 0, 0, 0, 0)]
    drop_first_df = OneHotEncoding.fit(
        train_df, ["store", "kind"], drop_first=True
    ).dense(test_df)
    assert drop_first_df.columns == ["id", "store_9", "store_10", "kind_b"]


def test_high_cardinality_column_requires_sparse_encoding(spark):
    df = spark.range(20_000)
    encoding = OneHotEncoding.fit(df, ["id"])
    matching_df = encoding.sparse(df).filter(
        "hot_positions[0] = id AND hot_names[0] = 'id_' || id"
    )
    assert matching_df.count() == 20_000
    with pytest.raises(ValueError, match="sparse"):
        encoding.dense(df)


def test_parameter_grid_varies_last_parameter_fastest(spark):
    grid = spark.tvf.inline(
        parameter_grid(alpha=decimal_range(0.1, 0.3, 0.2), order=range(2))
    )
    assert grid.collect() == [(0, 0.1, 0), (1, 0.1, 1), (2, 0.3, 0), (3, 0.3, 1)]


def test_mark_best_breaks_ties_by_rank_and_ignores_non_finite_scores(spark):
    df = daily_panel(
        spark, {"a": [None, np.nan, 2, 1 + 1e-7, 1], "b": [np.nan, None, -np.inf]}
    )
    best_df = mark_best(df, ["key"], "y", rank="day").filter("is_best")
    assert best_df.select("key", "day").collect() == [("a", date(2020, 1, 4))]
