"""Time-based training, validation and test splits.

Build history features before splitting; otherwise later splits lose the rows their lags refer to.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, date_add, lit, when

from tidecast.functions.calendar import subtract_time
from tidecast.operators.ordering import number_within_series
from tidecast.operators.skew import get_max_group_rows, join_lookup
from tidecast.series import SeriesSpec

SPLIT_COLUMN = "split_name"


def _parse_date_bounds(date_str: str) -> tuple[Column, Column]:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` into an inclusive start and exclusive end date."""
    parts = [int(part) for part in date_str.split("-")]
    start = lit(date(*(parts + [1, 1])[:3]))
    if len(parts) == 3:
        return start, date_add(start, 1)
    return start, add_months(start, 12 if len(parts) == 1 else 1)


def time_slice(
    df: DataFrame, time_col: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Filter to rows from ``first`` to ``last`` inclusive. A year or month bound includes all of its days."""
    if first is not None:
        df = df.filter(col(time_col) >= _parse_date_bounds(first)[0])
    if last is not None:
        df = df.filter(col(time_col) < _parse_date_bounds(last)[1])
    return df


def cutoff_split(
    df: DataFrame,
    time_col: str,
    cutoff: date | Column,
    end: date | None = None,
    later: str = "validation",
) -> DataFrame:
    """Add ``split_name``: 'train' before ``cutoff``, then ``later``, and 'unused' from ``end`` on."""
    split_name = when(col(time_col) < lit(cutoff), "train")
    if end is not None:
        split_name = split_name.when(col(time_col) >= lit(end), "unused")
    return df.withColumn(
        SPLIT_COLUMN, split_name.when(col(time_col).isNotNull(), later)
    )


def positional_split(df: DataFrame, spec: SeriesSpec, train_rows: int) -> DataFrame:
    """Add ``split_name``: 'train' for each series' first ``train_rows`` rows and 'test' for the rest."""
    numbered = number_within_series(df, spec, SPLIT_COLUMN)
    return numbered.withColumn(
        SPLIT_COLUMN, when(col(SPLIT_COLUMN) < train_rows, "train").otherwise("test")
    )


def labelled_split(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``final_role``: 'fit' for labelled rows that train the final model, 'score' for unlabelled rows."""
    return df.withColumn(
        "final_role", when(col(label_col).isNull(), "score").otherwise("fit")
    )


def series_size_stats(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute each series' row count (``_rows``) and latest timestamp (``_latest``)."""
    return df.groupBy(*spec.keys).agg(
        count("*").alias("_rows"), F.max(spec.time).alias("_latest")
    )


@dataclass(frozen=True)
class PanelStats:
    """Single-scan panel statistics: the ``latest`` timestamp and whether any series is too large for one task."""

    latest: Column
    has_hot_series: bool

    @classmethod
    def of(cls, df: DataFrame, spec: SeriesSpec) -> PanelStats:
        """Compute panel statistics from ``df``."""
        return cls.over(series_size_stats(df, spec))

    @classmethod
    def over(cls, series_stats: DataFrame) -> PanelStats:
        """Aggregate the output of :func:`series_size_stats` into panel statistics."""
        latest, max_rows = series_stats.agg(
            F.max("_latest").cast("string"), F.max("_rows")
        ).first()
        return cls(
            lit(latest).cast(series_stats.schema["_latest"].dataType),
            (max_rows or 0) > get_max_group_rows(series_stats),
        )

    def trailing_cutoff(self, years: int = 1) -> Column:
        """Return the latest timestamp minus ``years`` calendar years, as a constant for predicate pushdown."""
        return subtract_time(self.latest, years=years)


def trailing_split(
    df: DataFrame,
    spec: SeriesSpec,
    years: int = 1,
    lead_hours: int = 24,
    series_stats: DataFrame | None = None,
) -> DataFrame:
    """Hold out the last ``years`` calendar years of each series, relative to its own latest timestamp.

    Adds ``cutoff``, ``split_name`` ('train' before the cutoff, else 'test') and ``shift_boundary``,
    which is ``lead_hours`` before the series' first test row. Pass the materialized
    :func:`series_size_stats` of ``df`` as ``series_stats`` to save a scan.
    """
    time = col(spec.time)
    series_stats = series_size_stats(df, spec) if series_stats is None else series_stats
    cutoffs = series_stats.select(
        *spec.keys, subtract_time(col("_latest"), years=years).alias("cutoff")
    )
    split_df = cutoff_split(
        join_lookup(df, cutoffs, spec.keys), spec.time, col("cutoff"), later="test"
    )
    first_test_time = F.min(when(col(SPLIT_COLUMN) == "test", time))
    boundary = subtract_time(first_test_time, hours=lead_hours).alias("shift_boundary")
    return join_lookup(split_df, split_df.groupBy(*spec.keys).agg(boundary), spec.keys)
