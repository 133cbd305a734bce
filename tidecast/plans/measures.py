"""Quantiles of the numeric measures across all tables, for outlier detection before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get, lit, posexplode, zeroifnull

from tidecast.functions.numeric import finite
from tidecast.operators.columns import append
from tidecast.operators.quantiles import range_partitioned_quantiles, approx_quantiles
from tidecast.sources.tables import DEMAND_HISTORY, LOAD_READINGS, MERCHANT_DAYS

MEASURES = {
    "units": DEMAND_HISTORY,
    "total_transaction": MERCHANT_DAYS,
    "total_paid": MERCHANT_DAYS,
    "load_mw": LOAD_READINGS,
}
PERCENTS = (0, 5, 50, 95, 99, 100)
RANK_ERROR = 0.001
_FRACTIONS = [percent / 100 for percent in PERCENTS]

MEASURE_QUANTILES_SQL = """
WITH measured AS (
    SELECT 'units' AS measure, units::DOUBLE AS value FROM demand_history
    UNION ALL SELECT 'total_transaction', total_transaction FROM merchant_days
    UNION ALL SELECT 'total_paid', total_paid FROM merchant_days
    UNION ALL SELECT 'load_mw', load_mw FROM load_readings
)
SELECT measure, unnest([0, 5, 50, 95, 99, 100]) AS "percent",
       unnest(quantile_cont(value, [0, 0.05, 0.5, 0.95, 0.99, 1]) FILTER (isfinite(value)))
           AS quantile_value,
       count(*) FILTER (isfinite(value)) AS value_count
FROM measured GROUP BY measure
"""


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each measure's finite values."""
    quantiles_df = range_partitioned_quantiles(
        _values(spark, data_dir), ["measure"], "value", _FRACTIONS
    )
    measures_df = _measure_names(spark).join(quantiles_df, "measure", "left")
    return _explode_percentiles(
        measures_df.withColumn("value_count", zeroifnull("value_count"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles in a single pass, returning observed values within 0.1% rank error."""
    quantiles = approx_quantiles("value", _FRACTIONS, RANK_ERROR).alias("quantiles")
    by_measure = _values(spark, data_dir).groupBy("measure")
    return _explode_percentiles(
        by_measure.agg(quantiles, count("value").alias("value_count"))
    )


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all measures in long format, with a null placeholder row each so empty measures are retained."""
    measure_dfs = [
        table.read(spark, data_dir).select(
            lit(name).alias("measure"), finite(name).cast("double").alias("value")
        )
        for name, table in MEASURES.items()
    ]
    return append(*measure_dfs, _measure_names(spark))


def _measure_names(spark: SparkSession) -> DataFrame:
    return spark.tvf.explode(lit(list(MEASURES))).toDF("measure")


def _explode_percentiles(quantiles_df: DataFrame) -> DataFrame:
    exploded_df = quantiles_df.select(
        "*", posexplode(lit(list(PERCENTS))).alias("slot", "percent")
    )
    quantile = get("quantiles", "slot").alias("quantile_value")
    return exploded_df.select("measure", "percent", quantile, "value_count")
