"""Packed series: the array-based input and output format of per-series models.

A packed table has one row per series, with its keys and these columns:

``start``
    the first period.
``history``
    the training values, one per period beginning at ``start``.
``holdout``
    the subsequent values, held out to evaluate forecasts.

Only series with one row per period are packed, so row size is bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tidecast.series import SeriesSpec


def pack_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Collect each series into a ``history`` array, which is null if the series has gaps or nulls."""
    if not spec.is_calendar_bounded:
        raise ValueError("resample to one row per series and period before packing")
    period = spec.calendar.index(col(spec.time))
    point = struct(
        period.alias("period"), col(spec.value).cast("double").alias("value")
    )
    is_complete = count(spec.value) == F.max(period) - F.min(period) + 1
    return df.groupBy(*spec.keys).agg(
        F.min(spec.time).alias("start"),
        when(is_complete, sort_array(collect_list(point))["value"]).alias("history"),
        array().cast("array<double>").alias("holdout"),
    )


def hold_out(
    packed: DataFrame, train_periods: Column | int, periods: int | None = None
) -> DataFrame:
    """Keep the first ``train_periods`` as history and hold out the next ``periods``, or the rest."""
    length = array_size("history")
    train_size = greatest(lit(train_periods), lit(0))
    holdout_size = length if periods is None else lit(periods)
    return packed.withColumns(
        {
            "history": F.slice("history", 1, train_size),
            "holdout": F.slice("history", train_size + 1, holdout_size),
        }
    )


def hold_out_last(packed: DataFrame, periods: int) -> DataFrame:
    """Hold out the last ``periods`` values of each series."""
    return hold_out(packed, array_size("history") - periods)


def hold_out_from(
    packed: DataFrame, spec: SeriesSpec, cutoff: date, periods: int | None = None
) -> DataFrame:
    """Keep the periods before ``cutoff`` as history and hold out the next ``periods``, or the rest."""
    period_index = spec.calendar.index
    return hold_out(
        packed, period_index(lit(cutoff)) - period_index(col("start")), periods
    )


def has_history(min_periods: int) -> Column:
    """Return whether a series has at least ``min_periods`` training values."""
    return array_size("history") >= min_periods


def has_holdout() -> Column:
    """Return whether a series has any holdout values for evaluation."""
    return array_size("holdout") > 0


def history_varies() -> Column:
    """Return whether a series' history is non-constant, ignoring floating-point rounding error."""
    low = array_min("history")
    high = array_max("history")
    return high - low > 1e-12 * greatest(F.abs(low), F.abs(high))


def explode_forecasts(
    models: DataFrame,
    spec: SeriesSpec,
    forecast: Column,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode forecast arrays into one row per model and ``step``, dated after the ``n_obs`` training periods.

    ``yhat`` is the forecast and ``actual`` is that step's holdout value, or null past the end of the holdout.
    """
    exploded = models.select("*", posexplode(forecast).alias("_ahead", "yhat"))
    offset = col("_ahead")
    return exploded.select(
        *spec.keys,
        (offset + 1).alias("step"),
        spec.calendar.advance(col("start"), col("n_obs") + offset).alias(spec.time),
        "yhat",
        get("holdout", offset).alias("actual"),
        *extra_columns,
    )


def explode_chart_rows(
    models: DataFrame,
    spec: SeriesSpec,
    forecast: Column,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode history, holdout and forecast into one long-format table for plotting, labeled by ``role``."""
    length = array_size("history")
    segments = {
        "TRAIN": (lit(0), col("history")),
        "TEST": (length, col("holdout")),
        "PREDICTION": (length, forecast),
    }
    segment_structs = [
        struct(lit(role).alias("role"), offset.alias("_first"), values.alias("_values"))
        for role, (offset, values) in segments.items()
    ]
    labeled = models.select(
        *spec.keys, "start", *extra_columns, inline(array(*segment_structs))
    )
    exploded = labeled.select("*", posexplode("_values").alias("_ahead", spec.value))
    time = spec.calendar.advance(col("start"), col("_first") + col("_ahead"))
    return exploded.select(
        *spec.keys, "role", time.alias(spec.time), spec.value, *extra_columns
    )
