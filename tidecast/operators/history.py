"""Lag features and simple, triangular and exponentially weighted moving averages.

Define the features, then add them in a single call::

    add_history_features(df, spec, lags("units", {"last_week": 7}), rolling_means("units", {"month": 28}))

Offsets are measured in rows, not time. All features use native window functions and share one
shuffle and one sort. A series too long for one task is split into overlapping blocks.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    last,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tidecast.functions.noise import gaussian_noise
from tidecast.operators import blocks
from tidecast.operators.skew import has_skewed_group
from tidecast.operators.splits import PanelStats
from tidecast.series import SeriesSpec

Layer = Callable[[WindowSpec], dict[str, Column]]

# Relative to a weight of 1, a weight of 2^-64 is below double precision.
_NEGLIGIBLE_BITS = 64
# Number of partial sums combined by each layer of an exponential mean.
_FAN_IN = 8
# Exact sums are split into high and low limbs in this base, so their second differences still fit in a double.
_LIMB_BASE = 2**50


@dataclass(frozen=True)
class HistoryFeatures:
    """A definition of feature columns computed from preceding rows.

    Attributes:
        names: the output columns of the last layer.
        layers: steps that each add columns, using the window and the columns from previous steps.
        lookback: the maximum number of preceding rows that a result depends on.
        carried: a column whose last non-null value is carried forward through any number of nulls.
    """

    names: Sequence[str]
    layers: Sequence[Layer]
    lookback: int
    carried: str | None = None


def add_history_features(
    df: DataFrame,
    spec: SeriesSpec,
    *features: HistoryFeatures,
    extent: PanelStats | None = None,
) -> DataFrame:
    """Add the columns of all ``features`` to ``df``. Pass precomputed panel stats as ``extent`` to avoid a scan."""
    names = [name for feature in features for name in feature.names]
    if spec.is_calendar_bounded or not (
        extent.has_hot_series if extent else has_skewed_group(df, spec.keys)
    ):
        return _apply_layers(df, spec.window(), features).select(*df.columns, *names)
    lookback = max(feature.lookback for feature in features)
    ffill_columns = sorted({feature.carried for feature in features if feature.carried})
    blocks_df = _apply_layers(
        blocks.split(df, spec, lookback, ffill_columns), blocks.window(spec), features
    )
    return blocks_df.filter(blocks.IS_CORE_ROW).select(*df.columns, *names)


def _apply_layers(
    df: DataFrame, window: WindowSpec, features: Sequence[HistoryFeatures]
) -> DataFrame:
    """Apply all features' layers together, aligned on the last layer to keep rows narrow as long as possible."""
    for remaining in range(max(len(feature.layers) for feature in features), 0, -1):
        columns: dict[str, Column] = {}
        for feature in features:
            if len(feature.layers) >= remaining:
                columns |= feature.layers[-remaining](window)
        df = df.withColumns(columns)
    return df


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _value_and_weight(value_col: str) -> dict[str, Column]:
    """Return the numerator and denominator terms of a weighted mean. Nulls contribute 0 to both."""
    value = col(value_col).cast("double")
    return {
        "value": coalesce(value, lit(0.0)),
        "weight": value.isNotNull().cast("double"),
    }


def lags(value_col: str, offsets: Mapping[str, int]) -> HistoryFeatures:
    """Define a lag feature for each name and row offset. The result is null if there is no such row."""

    def compute_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(value_col, offset).over(window)
            for name, offset in offsets.items()
        }

    return HistoryFeatures(list(offsets), [compute_lags], max(offsets.values()))


def rolling_means(
    value_col: str, window_sizes: Mapping[str, int], shift: int = 0
) -> HistoryFeatures:
    """Define a rolling mean for each name and window size, null unless the window is full and has no nulls.

    The window ends ``shift`` rows before the current row. With ``shift=0`` it includes the current
    value, which causes target leakage in a model that predicts this value.

    Spark recomputes a sliding frame's sum for every row. Summing short chunks and then adding the
    chunk sums takes only about 2 * sqrt(window size) steps. Any null makes a sum null.
    """
    value = col(value_col).cast("double")
    chunk_sum_col = f"_{next(iter(window_sizes))}_run"
    chunk_size = math.isqrt(max(window_sizes.values()))

    def build_lags(
        column: Column | str, offsets: range, window: WindowSpec
    ) -> list[Column]:
        return [F.lag(column, offset).over(window) for offset in offsets]

    def compute_chunk_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            chunk_sum_col: reduce(
                operator.add, build_lags(value, range(1, chunk_size), window), value
            )
        }

    def compute_means(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for name, size in window_sizes.items():
            tail = range(shift + size - size % chunk_size, shift + size)
            terms = build_lags(
                chunk_sum_col, range(shift, tail.start, chunk_size), window
            ) + build_lags(value, tail, window)
            columns[name] = reduce(operator.add, terms) / size
        return columns

    return HistoryFeatures(
        list(window_sizes),
        [compute_chunk_sums, compute_means],
        max(window_sizes.values()) + shift - 1,
    )


def triangular_means(
    value_col: str,
    window_sizes: Mapping[str, int],
    shift: int = 1,
    min_values: int = 10,
) -> HistoryFeatures:
    """Define a triangular moving average for each name and window size, with weights like 1 2 3 2 1 or 1 3 3 1.

    The window ends ``shift`` rows before the current row; set it to the forecast horizon if validation
    rows must not use values that are unavailable at prediction time. Nulls and rows before the start of
    the series get zero weight. The mean is null with fewer than ``min_values`` non-null values.

    A triangular sum is the second difference of a double cumulative sum, so the cost per row does not
    depend on window size. Integer parts are summed exactly, so an outlier below 2^63 leaves no rounding
    error once it is outside the window. Only fractional parts lose precision, by a factor of
    (series rows / window size)^2. Decimal arithmetic is slow, so each row's exact sums are split into
    two integer limbs once and reused for all window sizes.
    """
    prefix = f"_{next(iter(window_sizes))}"
    integer_part = zeroifnull(col(value_col).try_cast("bigint"))
    parts = {
        "whole": integer_part.cast("decimal(20, 0)"),
        "rest": zeroifnull((col(value_col) - integer_part).cast("double")),
        "weight": col(value_col).isNotNull().cast("double"),
    }

    def compute_cumsums(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}_{p}_once": F.sum(term).over(_cumulative_window(window))
            for p, term in parts.items()
        }

    def compute_double_cumsums(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for part in parts:
            cumsum = col(f"{prefix}_{part}_once")
            double_cumsum = F.sum(cumsum).over(_cumulative_window(window))
            # An even-length triangular window is an odd-length one plus the same window lagged by one row.
            columns |= {
                f"{prefix}_{part}_1": double_cumsum,
                f"{prefix}_{part}_0": 2 * double_cumsum - cumsum,
            }
        for parity in (0, 1):
            exact_sum = columns.pop(f"{prefix}_whole_{parity}")
            columns[f"{prefix}_high_{parity}"] = call_function(
                "div", exact_sum, lit(_LIMB_BASE)
            )
            columns[f"{prefix}_low_{parity}"] = (exact_sum % _LIMB_BASE).cast("bigint")
        return columns

    def compute_means(window: WindowSpec) -> dict[str, Column]:
        @cache
        def get_lag(column: str, offset: int) -> Column:
            return F.lag(f"{prefix}_{column}", shift + offset, 0).over(window)

        def triangular_sum(part: str, size: int) -> Column:
            column = f"{part}_{size % 2}"
            half = (size + 1) // 2
            return (
                get_lag(column, 0)
                - 2 * get_lag(column, half)
                + get_lag(column, 2 * half)
            )

        def weighted_sum(size: int) -> Column:
            return (
                triangular_sum("high", size) * float(_LIMB_BASE)
                + triangular_sum("low", size)
                + triangular_sum("rest", size)
            )

        return {
            name: when(
                get_lag("weight_once", 0) - get_lag("weight_once", size)
                >= max(min_values, 1),
                weighted_sum(size) / triangular_sum("weight", size),
            )
            for name, size in window_sizes.items()
        }

    return HistoryFeatures(
        list(window_sizes),
        [compute_cumsums, compute_double_cumsums, compute_means],
        max(window_sizes.values()) + shift - 1,
    )


def decay_horizon(alpha: float, bits: int = _NEGLIGIBLE_BITS) -> int:
    """Return the number of rows for a weight to decay to 2^-bits, at a factor of 1 - alpha per row."""
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
    return 1 if alpha == 1 else math.ceil(-bits / math.log2(1 - alpha))


def exponential_means(
    value_col: str, params: Mapping[str, tuple[float, int]]
) -> HistoryFeatures:
    """Define an exponentially weighted mean for each name and (alpha, lag), over values at least ``lag`` rows back.

    Weights decay by a factor of 1 - alpha per row, including null rows. The mean is null until the
    first non-null value, and is forward-filled through nulls after that.

    Each layer adds eight partial sums from the previous layer, so three layers cover 512 rows. The
    mean is computed once per alpha and reused for all of its lags.
    """
    prefix = f"_{next(iter(params))}"
    parts = _value_and_weight(value_col)
    horizons = {alpha: decay_horizon(alpha) for alpha, _ in params.values()}
    ewm_cols = {alpha: f"{prefix}_{index}" for index, alpha in enumerate(horizons)}

    def combine_partial_sums(stride: int, window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for alpha, horizon in horizons.items():
            offsets = range(stride, min(horizon, _FAN_IN * stride), stride)
            for part, term in parts.items():
                name = f"{ewm_cols[alpha]}_{part}"
                current = term if stride == 1 else col(name)
                decayed = [
                    F.lag(current, offset, 0.0).over(window) * (1 - alpha) ** offset
                    for offset in offsets
                ]
                columns[name] = reduce(operator.add, decayed, current)
        return columns

    def forward_fill_means(window: WindowSpec) -> dict[str, Column]:
        def mean(name: str) -> Column:
            return when(
                col(value_col).isNotNull(), col(f"{name}_value") / col(f"{name}_weight")
            )

        return {
            n: last(mean(n), ignorenulls=True).over(_cumulative_window(window))
            for n in ewm_cols.values()
        }

    def compute_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(ewm_cols[alpha], lag).over(window)
            for name, (alpha, lag) in params.items()
        }

    strides = [1]
    while strides[-1] * _FAN_IN < max(horizons.values()):
        strides.append(strides[-1] * _FAN_IN)
    layers = [
        *[partial(combine_partial_sums, stride) for stride in strides],
        forward_fill_means,
        compute_lags,
    ]
    lookback = max(horizons[alpha] + lag for alpha, lag in params.values())
    return HistoryFeatures(list(params), layers, lookback, carried=value_col)


def masked_shifts(
    df: DataFrame,
    spec: SeriesSpec,
    columns: Sequence[str],
    cutoff: Column,
    long_lag: int = 24,
    extent: PanelStats | None = None,
) -> DataFrame:
    """Add lags of one row and ``long_lag`` rows for each column, named ``<column>_rol<offset>``.

    The long lag is set to null on rows whose time is at or after ``cutoff``. For ``extent``, see
    :func:`add_history_features`.
    """
    lag_features = [
        lags(c, {f"{c}_rol{offset}": offset for offset in (1, long_lag)})
        for c in columns
    ]
    long_lag_names = [f"{column}_rol{long_lag}" for column in columns]
    masked_cols = {
        name: when(col(spec.time) < cutoff, col(name)) for name in long_lag_names
    }
    return add_history_features(df, spec, *lag_features, extent=extent).withColumns(
        masked_cols
    )


def add_noise(
    df: DataFrame, spec: SeriesSpec, columns: Sequence[str], stddev: float, seed: int
) -> DataFrame:
    """Add independent Gaussian noise to each value in ``columns`` to reduce overfitting.

    The noise is deterministic: it depends only on the seed, the row key and the column name.
    """
    hashed = df.withColumn("_row_hash", xxhash64(lit(seed), *spec.row_key))
    noisy_cols = {
        name: col(name) + gaussian_noise("_row_hash", lit(name), deviation=stddev)
        for name in columns
    }
    return hashed.withColumns(noisy_cols).drop("_row_hash")
