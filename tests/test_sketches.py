"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tidecast.plans.demand.profile import approx_distinct_counts, approx_store_medians
from tidecast.plans.measures import (
    MEASURES,
    approx_measure_quantiles,
    measure_quantiles,
)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def assert_rank_near(
    values: np.ndarray, estimate: float, probability: float, relative_error: float
) -> None:
    ranks = 1 + np.flatnonzero(np.sort(values) == estimate)
    assert (
        np.abs(ranks - probability * len(values)).min()
        <= relative_error * len(values) + 1
    )


def test_measure_quantiles(spark, data_dir):
    rows = approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 24
    for measure, percent, quantile, count in rows:
        values = read(data_dir, MEASURES[measure].name)[measure].to_numpy(float)
        values = values[np.isfinite(values)]
        assert count == len(values)
        assert_rank_near(values, quantile, percent / 100, 0.001)
        assert quantile == {0: values.min(), 100: values.max()}.get(percent, quantile)


def test_empty_measures_return_null_quantiles(spark, empty_dir):
    for query in (measure_quantiles, approx_measure_quantiles):
        assert (
            query(spark, empty_dir).select("quantile_value", "value_count").collect()
            == [(None, 0)] * 24
        )


def test_store_medians(spark, data_dir):
    sales = read(data_dir, "demand_history").dropna(
        subset=["store", "sale_date", "units"]
    )
    groups = dict(
        list(
            sales.groupby(["store", pd.to_datetime(sales["sale_date"]).dt.month])[
                "units"
            ]
        )
    )
    for store, month, count, median, p95 in approx_store_medians(
        spark, data_dir
    ).collect():
        values = groups.pop((store, month)).to_numpy(int)
        assert count == len(values)
        assert_rank_near(values, median, 0.5, 0.01)
        assert_rank_near(values, p95, 0.95, 0.01)
    assert not groups


def test_distinct_counts(spark, data_dir):
    sales = read(data_dir, "demand_history").dropna(
        subset=["store", "item", "sale_date"]
    )
    sales_by_month = dict(
        list(sales.groupby(sales["sale_date"].map(lambda day: day.replace(day=1))))
    )
    for month, count, *estimates in approx_distinct_counts(spark, data_dir).collect():
        rows = sales_by_month.pop(month)
        exact_counts = [
            len(rows.drop_duplicates(keys))
            for keys in (["store"], ["item"], ["store", "item"])
        ]
        assert count == len(rows)
        np.testing.assert_allclose(estimates, exact_counts, rtol=0.05)
    assert not sales_by_month
