"""Backtesting simple smoothing from several forecast origins, in native aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    sort_array,
    struct,
)

from tidecast.operators.packing import has_history, has_holdout
from tidecast.operators.selection import holdout_mae, mark_best, parameter_grid
from tidecast.series import SeriesSpec


def smoothed_level(values: Column, alpha: Column | float) -> Column:
    """The last level of simple smoothing over an array, starting at its first value."""
    return aggregate(
        values, get(values, 0), lambda level, y: level + alpha * (y - level)
    )


def backtest_levels(
    df: DataFrame, spec: SeriesSpec, alphas: Sequence[float], bounds: Sequence[date]
) -> DataFrame:
    """Score each alpha per series on the stretches between consecutive ``bounds``.

    The level of all values before a stretch forecasts the whole of it; nulls are skipped. An origin
    counts if the series has a value before it and one in its stretch. ``mae`` is the unweighted
    mean of the errors of those ``origin_count`` stretches, and ``is_best`` marks the least.
    """
    if not spec.is_calendar_bounded:
        raise ValueError("resample to one row per series and period before backtesting")
    time = col(spec.time)
    value = col(spec.value).cast("double")
    known = df.filter(value.isNotNull() & (time < bounds[-1]))
    series = known.groupBy(*spec.keys).agg(
        sort_array(collect_list(struct(time, value.alias("value"))))["value"].alias(
            "values"
        ),
        array(*[count_if(time < day).cast("int") for day in bounds]).alias("before"),
    )
    stretches = [
        struct(
            F.slice("values", 1, seen).alias("history"),
            F.slice("values", seen + 1, end - seen).alias("holdout"),
        )
        for seen, end in pairwise(col("before")[index] for index in range(len(bounds)))
    ]
    trials = (
        series.select(*spec.keys, inline(array(*stretches)))
        .filter(has_history(1) & has_holdout())
        .select("*", inline(parameter_grid(alpha=alphas)))
        .withColumn("level", smoothed_level(col("history"), col("alpha")))
    )
    scores = trials.groupBy(*spec.keys, "grid_id", "alpha").agg(
        count("level").cast("int").alias("origin_count"),
        avg(holdout_mae(lambda _: col("level"))).alias("mae"),
    )
    return mark_best(scores, spec.keys, "mae")
