from __future__ import annotations

import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tests.tables import (
    SPEC,
    assert_same_rows,
    collect_by_series,
    collect_column,
    daily_panel,
)
from tidecast.operators import blocks
from tidecast.operators.history import (
    add_history_features,
    add_noise,
    exponential_means,
    lags,
    rolling_means,
    triangular_means,
)

NO_FREQUENCY_SPEC = replace(SPEC, frequency=None)
VALUE_RUNS = st.tuples(st.none() | st.floats(-1e3, 1e3), st.integers(1, 3)) | st.just(
    (None, 90)
)


def features():
    return [
        lags("y", {"lag": 7}),
        rolling_means("y", {"short": 3, "long": 21}, shift=1),
        triangular_means("y", {"odd": 15, "even": 16}, min_values=3),
        exponential_means(
            "y", {"quick": (0.95, 1), "slow": (0.4, 9), "latest": (1.0, 2)}
        ),
    ]


def pandas_reference_features(y: pd.Series) -> dict[str, pd.Series]:
    def weighted_rolling_mean(weights: list[int]) -> pd.Series:
        lagged = pd.concat(
            [y.shift(offset + 1) for offset in range(len(weights))],
            axis=1,
            ignore_index=True,
        )
        return (lagged.fillna(0) @ weights / (lagged.notna() @ weights)).where(
            lagged.count(axis=1) >= 3
        )

    return {
        "lag": y.shift(7),
        "short": y.shift(1).rolling(3).mean(),
        "long": y.shift(1).rolling(21).mean(),
        "odd": weighted_rolling_mean([*range(1, 9), *range(7, 0, -1)]),
        "even": weighted_rolling_mean([*range(1, 16, 2), *range(15, 0, -2)]),
        "quick": y.shift(1).ewm(alpha=0.95).mean(),
        "slow": y.shift(9).ewm(alpha=0.4).mean(),
        "latest": y.shift(2).ffill(),
    }


def assert_matches_pandas(df):
    for rows in collect_by_series(df, "key", "day").values():
        for name, expected in pandas_reference_features(rows["y"]).items():
            assert_allclose(rows[name], expected, atol=1e-8, err_msg=name)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(VALUE_RUNS, min_size=1, max_size=40), min_size=1, max_size=4))
def test_features_match_pandas(spark, panel):
    series = {
        str(key): [v for v, run_length in runs for _ in range(run_length)]
        for key, runs in enumerate(panel)
    }
    assert_matches_pandas(
        add_history_features(daily_panel(spark, series), SPEC, *features())
    )


def test_blocks_propagate_values_across_null_runs_of_any_length(spark, hot_groups):
    values = np.random.default_rng(2).normal(50, 20, 90).tolist()
    with_gaps = [
        value
        for gap_length in (1, 49, 97, 98, 150, 195, 700)
        for value in values + [None] * gap_length
    ]
    df = daily_panel(
        spark,
        {
            "a": values,
            "gappy": with_gaps + values,
            "late": [None] * 400 + values,
            "z": [1],
        },
    )
    result = add_history_features(df, NO_FREQUENCY_SPEC, *features())
    assert result.count() == df.count()
    assert_matches_pandas(result)


def test_block_row_count_is_bounded_by_block_size_plus_lookback(spark, hot_groups):
    blocks_df = blocks.split(
        daily_panel(spark, {"hot": range(2000)}), NO_FREQUENCY_SPEC, lookback=7
    )
    assert blocks_df.select(row_number().over(blocks.window(SPEC)).alias("n")).agg(
        F.max("n")
    ).first() == (57,)


def test_triangular_window_is_truncated_at_series_start(spark):
    means = triangular_means("y", {"mean": 4}, shift=0, min_values=1)
    result = add_history_features(
        daily_panel(spark, {"a": [10, 20, 30, 40, 50]}), SPEC, means
    )
    assert collect_column(result, "mean") == pytest.approx([10, 12.5, 120 / 7, 25, 35])


def test_features_do_not_leak_current_or_future_values(spark):
    values = list(range(60))
    panel = daily_panel(
        spark, {"before": values, "after": [*values[:40], -999, *values[41:]]}
    )
    modified, original = collect_by_series(
        add_history_features(panel, SPEC, *features()), "key", "day"
    ).values()
    assert_allclose(modified.loc[:, "lag":][:41], original.loc[:, "lag":][:41])


def test_noise_depends_on_seed_but_not_partitioning(spark):
    df = daily_panel(spark, {"a": [0] * 50, None: [0, None]})
    noisy_df = add_noise(df, SPEC, ["y"], 1.6, seed=1)
    assert_same_rows(add_noise(df.repartition(7), SPEC, ["y"], 1.6, seed=1), noisy_df)
    assert add_noise(df, SPEC, ["y"], 1.6, seed=2).intersect(noisy_df).select(
        "y"
    ).collect() == [(None,)]
