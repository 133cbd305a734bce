from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col
from tests.tables import SPEC, daily_panel, read_output
from tidecast.operators.autocorrelation import autocorrelations
from tidecast.plans.routes.adjustment import route_seasonal_adjustment_job
from tidecast.plans.stations.diagnostics import stationarity_test


def test_every_route_has_twelve_seasonal_terms_or_is_reported_as_skipped(
    spark, odd_dir, tmp_path
):
    route_seasonal_adjustment_job(spark, odd_dir, str(tmp_path))
    adjusted_ids, skipped_ids, checked_ids = (
        read_output(spark, tmp_path, name)["route_id"]
        for name in ("seasonal_terms", "skipped_routes", "frequency_report")
    )
    assert set(adjusted_ids.value_counts()) == {12} and sorted(
        [*adjusted_ids.unique(), *skipped_ids]
    ) == sorted(checked_ids)


@pytest.mark.parametrize("level", [0, 2**62])
def test_autocorrelation_counts_null_rows_in_lags_and_is_level_invariant(spark, level):
    panel = daily_panel(
        spark,
        {"a": [1, None, 2, 6, None], "flat": [7, 7], "lone": [3], "none": [None, None]},
    )
    result = autocorrelations(
        panel.withColumn("y", col("y").cast("bigint") + level), SPEC, longest_lag=4
    )
    expected = [
        ("a", 1, 1, -3 / 14),
        ("a", 2, 1, 2 / 14),
        ("a", 3, 1, -6 / 14),
        ("flat", 1, 1, None),
    ]
    assert sorted(result.collect()) == expected
