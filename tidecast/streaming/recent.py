"""Bounded state that holds the latest rows of each series and stays correct with late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, sort_array, struct

from tidecast.operators.ordering import series_tail
from tidecast.series import SeriesSpec


def update_recent_rows(
    batch: DataFrame, stored: DataFrame, spec: SeriesSpec, max_rows: int
) -> DataFrame:
    """Return the latest ``max_rows`` rows of each series in ``batch`` as the time-ordered array ``recent``.

    The batch is merged with the previous arrays in ``stored``. Evicted rows are never needed
    again, because a late-arriving row can only push them further from the end of the series.
    """
    columns = [*spec.order, spec.value]
    affected_series = stored.join(
        batch.select(*spec.keys).distinct(), list(spec.keys), "left_semi"
    )
    combined_rows = batch.select(*spec.keys, *columns).unionByName(
        affected_series.select(*spec.keys, inline("recent"))
    )
    latest_by_series = series_tail(combined_rows, spec, max_rows).groupBy(*spec.keys)
    return latest_by_series.agg(
        sort_array(collect_list(struct(*columns))).alias("recent")
    )
