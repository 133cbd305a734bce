"""Monthly resampling of irregular station samples, and the train/holdout split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, trunc, when

from tidecast.functions.numeric import finite
from tidecast.operators.columns import drop_nulls
from tidecast.operators.packing import (
    has_history,
    has_holdout,
    hold_out_from,
    pack_series,
)
from tidecast.operators.resample import backfill, complete_calendar, resample
from tidecast.series import MONTHLY, SeriesSpec
from tidecast.sources.tables import STATION_READINGS

STATIONS = SeriesSpec(("station_id",), "month_start", "co2", MONTHLY)
SEASONAL_PERIOD = 12
# Models are trained on data through 1997 and evaluated on the following four years.
HOLDOUT_START = date(1998, 1, 1)
HORIZON = 48
MIN_MONTHS = 24


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all samples, truncating dates to the month and replacing non-finite CO2 values with null."""
    month_start = trunc("sampled_on", "month").alias("month_start")
    return STATION_READINGS.read(spark, data_dir).select(
        "station_id", month_start, finite("co2").alias("co2")
    )


def resample_and_backfill(samples_df: DataFrame) -> DataFrame:
    """Compute monthly means from each station's first to last non-null value, backfilling gaps."""
    monthly_means_df = resample(
        drop_nulls(samples_df, ["co2"]), STATIONS, co2=avg("co2")
    )
    return backfill(complete_calendar(monthly_means_df, STATIONS), STATIONS)


def load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all samples and apply :func:`resample_and_backfill`."""
    return resample_and_backfill(load_samples(spark, data_dir))


def load_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full monthly series, packed into one row per station."""
    return pack_series(load_monthly_series(spark, data_dir), STATIONS)


def split(packed_df: DataFrame) -> DataFrame:
    """Hold out the four years starting at ``HOLDOUT_START``."""
    return hold_out_from(packed_df, STATIONS, HOLDOUT_START, HORIZON)


def trainable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train/holdout split for stations with at least two years of training data."""
    return split(load_packed_series(spark, data_dir)).filter(has_history(MIN_MONTHS))


def load_scorable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series from :func:`trainable` that have holdout data."""
    return trainable(spark, data_dir).filter(has_holdout())


def find_skipped_stations(
    spark: SparkSession, data_dir: str, series_df: DataFrame, skip_reason: Column
) -> DataFrame:
    """Return the stations that have no values or whose series has a non-null ``skip_reason``."""
    stations_df = (
        load_samples(spark, data_dir)
        .select("station_id")
        .distinct()
        .join(series_df, "station_id", "left")
    )
    skip_reason = when(col("start").isNull(), "no_values").otherwise(skip_reason)
    return drop_nulls(
        stations_df.select("station_id", skip_reason.alias("reason")), ["reason"]
    )
