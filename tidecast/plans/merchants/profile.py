"""Totals and monthly statistics per merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, month, struct

from tidecast.operators import profile
from tidecast.plans.merchants.panel import MERCHANTS, merchant_days
from tidecast.sources.outputs import OutputStore


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's date range, total transactions and total amount paid."""
    daily_df = merchant_days(spark, data_dir)
    return daily_df.groupBy("merchant_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        profile.total("total_transaction").alias("transaction_sum"),
        profile.total("total_paid").alias("paid_sum"),
    )


def merchant_year_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per merchant for each year in the data, with null where a merchant has no rows.

    Writes the merchant-by-year pivot table as the CSV ``year_matrix`` and returns it in long format.
    """
    pivot_df = profile.pivot_yearly_counts(
        merchant_days(spark, data_dir), MERCHANTS.keys, MERCHANTS.time
    )
    pivot_df = OutputStore(spark, output_dir, "merchant-years").csv(
        "year_matrix", pivot_df
    )
    counts = array(
        *[
            struct(lit(int(year)), col(year).alias("rows"))
            for year in pivot_df.columns[1:]
        ]
    )
    exploded_counts = inline(
        counts.cast("array<struct<year: int, transaction_count: bigint>>")
    )
    return pivot_df.select("merchant_id", exploded_counts).select(
        "year", "merchant_id", "transaction_count"
    )


def merchant_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sum, mean, median and standard deviation of transactions and amounts paid per merchant."""
    date_col = col("transaction_date")
    daily_df = merchant_days(spark, data_dir).withColumns(
        {"year": F.year(date_col), "month": month(date_col)}
    )
    group_keys = ["merchant_id", "year", "month"]
    measures_df = daily_df.unpivot(
        group_keys, ["total_transaction", "total_paid"], "measure", "value"
    )
    return profile.grouped_stats(measures_df, [*group_keys, "measure"], "value")


def merchant_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each merchant's monthly transaction statistics across years, by calendar month."""
    return profile.seasonal_profile(merchant_days(spark, data_dir), MERCHANTS)
