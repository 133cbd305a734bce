"""Exploratory diagnostics for station series: gaps, trend, seasonality and stationarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.columns import union_with_label
from tidecast.operators.decomposition import decompose, summarise_components
from tidecast.operators.packing import has_history
from tidecast.operators.resample import resample_and_backfill
from tidecast.operators.splits import SPLIT_COLUMN, time_slice
from tidecast.operators.stationarity import dickey_fuller
from tidecast.plans.stations import panel
from tidecast.plans.stations.panel import MIN_MONTHS, STATIONS, SEASONAL_PERIOD


def station_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count, mean and backfilled mean for every month in each station's date range."""
    return resample_and_backfill(
        panel.load_samples(spark, data_dir),
        STATIONS,
        "sample_count",
        "co2_mean",
        "co2_filled",
    )


def station_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the monthly model input as 'train' through 1997 and 'test' for the next four years."""
    monthly_df = panel.load_monthly_series(spark, data_dir)
    train_df = time_slice(monthly_df, STATIONS.time, last="1997")
    return union_with_label(
        {
            "train": train_df,
            "test": time_slice(monthly_df, STATIONS.time, "1998", "2001"),
        },
        SPLIT_COLUMN,
    )


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on every station with at least two years of data."""
    series_df = panel.load_packed_series(spark, data_dir).filter(
        has_history(MIN_MONTHS)
    )
    return dickey_fuller(series_df, STATIONS)


def decompose_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's monthly series into trend, additive yearly seasonality and residual."""
    return decompose(
        panel.load_monthly_series(spark, data_dir), STATIONS, SEASONAL_PERIOD
    )


def decomposition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean seasonal and residual components, both of which should be near 0."""
    summary_df = summarise_components(decompose_additive(spark, data_dir), STATIONS)
    return summary_df.withColumnRenamed("period_count", "month_count")
