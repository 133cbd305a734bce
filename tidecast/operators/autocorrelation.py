"""The autocorrelation function (ACF) of each series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    try_subtract,
)

from tidecast.operators.skew import task_count
from tidecast.series import SeriesSpec


def autocorrelations(df: DataFrame, spec: SeriesSpec, longest_lag: int) -> DataFrame:
    """Compute each series' ``pair_count`` and ``autocorrelation`` for ``lag_rows`` from 1 to ``longest_lag``.

    Lags are measured in rows, including rows with null values. A pair is two non-null values one lag apart,
    and lags without pairs are omitted. The autocorrelation is the sum of the products of each pair's deviations
    from the series mean, divided by the sum of all squared deviations. It is null for a constant series.
    ``df`` must have at most one row per series and period.
    """
    value = col(spec.value)
    window = spec.whole_series()
    # Subtract the minimum before casting to double, so that large integer values do not lose precision.
    min_value = F.min(value).over(window)
    shifted = coalesce(
        try_subtract(value, min_value).cast("double"), value.cast("double") - min_value
    )
    rows = df.repartition(task_count(df), *spec.keys).withColumn("shifted", shifted)
    rows = rows.withColumn("deviation", col("shifted") - avg("shifted").over(window))
    packed = rows.groupBy(*spec.keys).agg(
        sort_array(collect_list(struct(*spec.order, "deviation")))["deviation"].alias(
            "deviations"
        ),
        F.sum(col("deviation") ** 2).alias("squares"),
    )
    not_null_mask = transform(
        "deviations", lambda deviation: deviation.isNotNull().cast("double")
    )
    sums = packed.select(
        *spec.keys,
        "squares",
        _lagged_products(not_null_mask, longest_lag).alias("pairs"),
        _lagged_products(col("deviations"), longest_lag).alias("products"),
    )
    by_lag = sums.select(
        *spec.keys, "squares", posexplode(arrays_zip("pairs", "products"))
    )
    return by_lag.filter(col("col.pairs") > 0).select(
        *spec.keys,
        (col("pos") + 1).alias("lag_rows"),
        col("col.pairs").cast("bigint").alias("pair_count"),
        try_divide("col.products", "squares").alias("autocorrelation"),
    )


def _lagged_products(values: Column, longest_lag: int) -> Column:
    """Sum an array's lagged products for each lag starting at 1, treating nulls as 0.

    This works on arrays because exploding the products would multiply the row count by ``longest_lag``.
    """

    @arrow_udf("array<double>")
    def correlate(arrays: pa.Array) -> pa.Array:
        filled = (array.values.fill_null(0.0).to_numpy() for array in arrays)
        sums = [
            np.correlate(np.pad(x, (0, longest_lag)), x)[1 : len(x)] for x in filled
        ]
        return pa.array(sums, pa.list_(pa.float64()))

    return correlate(values)
