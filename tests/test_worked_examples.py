"""End-to-end query tests against hand-computed results. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pytest import approx

from tidecast.plans.demand.baselines import (
    demand_baseline_errors,
    worst_forecast_series,
)
from tidecast.plans.demand.profile import (
    demand_head_tail,
    demand_series_heads,
    demand_series_stats,
    store_item_counts,
)
from tidecast.plans.load.quality import load_gap_report, load_hourly_backfill
from tidecast.plans.merchants.profile import merchant_totals, merchant_year_pivot
from tidecast.plans.stations.diagnostics import (
    decomposition_summary,
    station_monthly_resample,
)
from tidecast.sources import tables


@pytest.fixture
def given(spark, tmp_path) -> Callable[..., str]:
    """Provide a function that writes rows to an input table and returns the data directory."""

    def write_table(table: tables.Table, *rows: tuple) -> str:
        spark.createDataFrame(list(rows), table.schema).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
        return str(tmp_path)

    return write_table


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def january_date(day: int) -> date:
    return date(2017, 1, day)


def test_demand_stats_include_duplicates_null_dates_and_future_items(spark, given):
    sales = [
        (january_date(1), 1, 1, 2),
        (january_date(1), 1, 1, 2),
        (None, 1, 1, 4),
        (january_date(2), 1, 1, 12),
    ]
    given(
        tables.DEMAND_HISTORY,
        *sales,
        (january_date(1), 1, 2, -3),
        (january_date(1), 2, None, 5),
        (january_date(1), None, 1, 5),
    )
    data_dir = given(tables.DEMAND_FUTURE, (0, date(2018, 1, 1), 1, 3))
    assert collect_sorted_rows(store_item_counts(spark, data_dir)) == [(1, 3), (2, 0)]
    assert collect_sorted_rows(demand_series_stats(spark, data_dir)) == [
        (1, 1, 20, 5.0, 3.0, approx(math.sqrt((9 + 9 + 1 + 49) / 3))),
        (1, 2, -3, -3.0, -3.0, None),
        (1, 3, 0, None, None, None),
    ]


def test_demand_baseline_uses_same_weekday_of_previous_year(spark, given):
    last_year_sales = [
        (date(2016, 1, day), 1, 1, units)
        for day, units in [(1, 99), (3, 1), (3, 6), (4, 20), (5, 7)]
    ]
    data_dir = given(
        tables.DEMAND_HISTORY,
        *last_year_sales,
        (january_date(1), 1, 1, 10),
        (january_date(2), 1, 1, 20),
    )
    # The (actual, forecast) pairs are (10, 6) and (20, 20).
    assert collect_sorted_rows(demand_baseline_errors(spark, data_dir)) == [
        (1, 1, 2, 2.0, approx(25.0), approx(1 - 16 / 50))
    ]


def test_merchant_totals_and_yearly_counts_skip_only_invalid_rows(spark, given):
    data_dir = given(
        tables.MERCHANT_DAYS,
        (1, "2018-12-31", 1, 3, 10.5),
        (2, "2020-02-29", 1, 4, -2.0),
        (3, "2020-02-29", 1, None, math.nan),
        (4, "2019-02-29", 1, 100, 100.0),
        (5, "2020-06-01", 2, None, math.inf),
        (6, "2019-06-01", None, 100, 100.0),
    )
    assert collect_sorted_rows(merchant_totals(spark, data_dir)) == [
        (1, date(2018, 12, 31), date(2020, 2, 29), 7, 8.5),
        (2, date(2020, 6, 1), date(2020, 6, 1), 0, 0.0),
    ]
    assert collect_sorted_rows(merchant_year_pivot(spark, data_dir)) == [
        (2018, 1, 1),
        (2018, 2, None),
        (2020, 1, 2),
        (2020, 2, 1),
    ]


def test_dst_gap_is_reported_and_backfilled(spark, given):
    def timestamp_at(hour: int, minute: int = 0) -> datetime:
        return datetime(2021, 3, 14, hour, minute)

    loads = [
        ("01:00", 10.0),
        ("01:00", 20.0),
        ("03:30", 40.0),
        ("04:00", math.nan),
        ("24:00", 1.0),
    ]
    readings = [
        (row_id, 1, f"2021-03-14 {time}:00", load)
        for row_id, (time, load) in enumerate(loads)
    ]
    data_dir = given(tables.LOAD_READINGS, *readings)
    assert collect_sorted_rows(load_gap_report(spark, data_dir)) == [
        (1, timestamp_at(1), "gap", timestamp_at(3, 30), 2),
        (1, timestamp_at(1), "repeat", None, 2),
    ]
    assert collect_sorted_rows(load_hourly_backfill(spark, data_dir)) == [
        (1, timestamp_at(1), 2, 15.0, 15.0),
        (1, timestamp_at(2), 0, None, 40.0),
        (1, timestamp_at(3), 1, 40.0, 40.0),
        (1, timestamp_at(4), 0, None, None),
    ]


def test_missing_months_are_backfilled_per_station(spark, given):
    samples = [
        (1, 1, 300.0),
        (1, 1, 300.0),
        (1, 1, 330.0),
        (1, 3, 320.0),
        (1, 4, math.nan),
        (2, 5, 400.0),
    ]
    data_dir = given(
        tables.STATION_READINGS,
        *[(station, date(1990, month, 9), co2) for station, month, co2 in samples],
    )
    assert collect_sorted_rows(station_monthly_resample(spark, data_dir)) == [
        (1, date(1990, 1, 1), 3, 310.0, 310.0),
        (1, date(1990, 2, 1), 0, None, 320.0),
        (1, date(1990, 3, 1), 1, 320.0, 320.0),
        (1, date(1990, 4, 1), 0, None, None),
        (2, date(1990, 5, 1), 1, 400.0, 400.0),
    ]


def test_previews_sort_nulls_last_and_series_heads_deduplicate_dates(spark, given):
    sales = [
        (january_date(day), 1, 1, units)
        for day, units in [(3, 7), (1, 4), (1, 2), (2, None)]
    ]
    given(tables.DEMAND_HISTORY, *sales, (january_date(1), None, 1, 9))
    data_dir = given(tables.DEMAND_FUTURE, (8, date(2018, 1, 1), 1, 1))
    sorted_rows = [
        (1, 1, january_date(1), 2, None),
        (1, 1, january_date(1), 4, None),
        (1, 1, january_date(2), None, None),
        (1, 1, january_date(3), 7, None),
        (1, 1, date(2018, 1, 1), None, 8),
        (None, 1, january_date(1), 9, None),
    ]
    expected_by_side = {"head": sorted_rows[:5], "tail": sorted_rows[1:]}
    assert collect_sorted_rows(demand_head_tail(spark, data_dir)) == [
        (side, position, *row)
        for side, rows in expected_by_side.items()
        for position, row in enumerate(rows, 1)
    ]
    assert collect_sorted_rows(demand_series_heads(spark, data_dir)) == [
        (1, 1, 1, january_date(1), 4),
        (1, 1, 2, january_date(2), None),
        (1, 1, 3, january_date(3), 7),
    ]


def test_worst_forecasts_break_ties_by_key_and_exclude_unmatched_series(spark, given):
    units_by_item = {1: (0, 0), 2: (30, 10), 3: (0, 5), 4: (1, 3), 5: (None, 8)}
    days = date(2016, 1, 3), january_date(1)
    sales = [
        (day, 1, item, units)
        for item, pair in units_by_item.items()
        for day, units in zip(days, pair)
    ]
    assert collect_sorted_rows(
        worst_forecast_series(spark, given(tables.DEMAND_HISTORY, *sales))
    ) == [
        (1, 1, 3, 1, 200.0),
        (2, 1, 2, 1, 100.0),
        (3, 1, 4, 1, 100.0),
        (4, 1, 1, 1, 0.0),
    ]


def monthly_rows(station: int, first_year: int, values: list[float]) -> list[tuple]:
    return [
        (station, date(first_year + n // 12, n % 12 + 1, 1), value)
        for n, value in enumerate(values)
    ]


def test_linear_trend_plus_seasonality_has_zero_residual(spark, given):
    # January is 11 above the trend and all other months are 1 below, so only the 25th month shifts the seasonal mean.
    values = [300.0 + n + (-1 if n % 12 else 11) for n in range(25)]
    data_dir = given(
        tables.STATION_READINGS,
        *monthly_rows(1, 1990, values),
        *monthly_rows(2, 1990, values[:23]),
    )
    assert collect_sorted_rows(decomposition_summary(spark, data_dir)) == [
        (1, 25, approx(11 / 25), approx(0, abs=1e-9))
    ]
