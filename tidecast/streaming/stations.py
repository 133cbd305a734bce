"""Streaming jobs for station CO2 samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, year

from tidecast.functions.numeric import finite
from tidecast.sources.outputs import OutputStore
from tidecast.sources.tables import STATION_READINGS
from tidecast.streaming.sinks import accumulate_totals

_MEANS_SCHEMA = "station_id bigint, month_start date, sample_count bigint, co2_sum double, co2_mean double"


def stream_station_monthly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the mean of finite CO2 samples per station and month into ``monthly_means``."""
    samples = STATION_READINGS.stream(spark, data_dir).filter(finite("co2").isNotNull())
    outputs = OutputStore(spark, output_dir, "station-means")
    table = outputs.keyed_table(
        "monthly_means",
        ["station_id", "month_start"],
        _MEANS_SCHEMA,
        year("month_start"),
    )
    mean = col("co2_sum") / col("sample_count")
    return accumulate_totals(
        samples, outputs, table, _aggregate_monthly_totals, co2_mean=mean
    ).drop("co2_sum")


def _aggregate_monthly_totals(samples: DataFrame) -> DataFrame:
    by_month = samples.groupBy(
        "station_id", trunc("sampled_on", "month").alias("month_start")
    )
    return by_month.agg(count("*").alias("sample_count"), F.sum("co2").alias("co2_sum"))
