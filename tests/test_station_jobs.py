"""Tests for the analysis of an unkeyed series and for incremental model updates without refitting."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from tests.brute_force import fit_additive
from tests.odd_tables import build_edge_case_tables
from tests.tables import assert_same_rows
from tidecast.plans.stations import panel
from tidecast.plans.stations.updates import StationModelStore, station_model_update_job
from tidecast.sources.outputs import OutputStore


def test_updates_match_holt_winters_recursion_regardless_of_batching(
    spark, odd_dir, tmp_path
):
    update_log = station_model_update_job(spark, odd_dir, str(tmp_path)).toArrow()
    samples = (
        build_edge_case_tables()["station_readings"].to_pandas().query("abs(co2) < inf")
    )
    for station_id, rows in (
        update_log.to_pandas().sort_values("month_start").groupby("station_id")
    ):
        station_samples = samples[samples["station_id"] == station_id]
        monthly_means = (
            station_samples.set_index(pd.to_datetime(station_samples["sampled_on"]))[
                "co2"
            ]
            .resample("MS")
            .mean()
        )
        train = monthly_means[: monthly_means[:"1997"].last_valid_index()].bfill()
        assert_allclose(rows["actual"], monthly_means[len(train) :])
        # Each forecast error propagates to all later forecasts via the level, the trend and,
        # every twelfth month, the seasonal component.
        expected = fit_additive(train.to_numpy(), len(rows), 0.5, 0.5, 0.5)[0]
        horizons = np.arange(1, len(rows))
        for step, actual in enumerate(rows["actual"]):
            error_weights = 0.5 + 0.25 * horizons + 0.5 * (horizons % 12 == 0)
            expected[step + 1 :] += (
                np.nan_to_num(actual - expected[step])
                * error_weights[: len(rows) - step - 1]
            )
        assert_allclose(rows["yhat"], expected, atol=1e-4)
        assert_allclose(
            np.diff(rows["trend"]),
            0.25 * (rows["actual"] - rows["yhat"]).fillna(0)[1:],
            atol=1e-9,
        )
    assert set(update_log["station_id"].to_pylist()) == {1, 2, 6, 7}

    store = StationModelStore(OutputStore(spark, str(tmp_path), "repeat"))
    store.update(panel.load_samples(spark, odd_dir))
    assert_same_rows(store.log.read(), update_log)
    assert_same_rows(
        station_model_update_job(spark, odd_dir, str(tmp_path), [date(1998, 1, 1)]),
        update_log,
    )
