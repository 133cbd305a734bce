"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.tables import physical_plan
from tidecast.plans.demand.baselines import demand_baseline_errors
from tidecast.plans.demand.profile import demand_weekly_decomposition, store_item_counts
from tidecast.plans.demand.smoothing import demand_rolling_backtest
from tidecast.plans.load.quality import load_hourly_backfill


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (demand_weekly_decomposition, 2),
        (demand_rolling_backtest, 2),
    ],
)
def test_native_queries_shuffle_once_to_aggregate_and_once_by_series(
    spark, small_dir, query, shuffles
):
    plan = physical_plan(query(spark, small_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Join|SinglePartition", plan)


def test_gap_rows_are_generated_after_last_window_and_shuffle(spark, small_dir):
    plan = physical_plan(load_hourly_backfill(spark, small_dir))
    assert plan.index("Generate") < plan.index("Exchange ") < plan.index("Window")
    assert plan.count("Exchange ") == 3 and not re.search(
        "Python|Arrow|Join|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    errors_df = demand_baseline_errors(spark, small_dir)
    counts_df = store_item_counts(spark, small_dir)
    assert "GreaterThanOrEqual(sale_date,2016-01-03)" in physical_plan(errors_df)
    assert "ReadSchema: struct<store:bigint,item:bigint>" in physical_plan(counts_df)
