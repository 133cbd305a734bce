"""The merchant export as panel data. Duplicate dates are retained and ordered by row index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidecast.functions.numeric import finite
from tidecast.functions.parsing import strict_date
from tidecast.operators.columns import drop_nulls
from tidecast.series import DAILY, SeriesSpec
from tidecast.sources.tables import MERCHANT_DAYS

MERCHANTS = SeriesSpec(
    ("merchant_id",), "transaction_date", "total_transaction", DAILY, ("row_id",)
)
ROW_KEY = ("row_id", "merchant_id", "transaction_date")
VALIDATION_START = date(2020, 10, 1)


def parse_merchant_rows(raw_df: DataFrame) -> DataFrame:
    """Parse dates and replace non-finite amounts with null, without dropping any rows."""
    parsed_cols = {
        "transaction_date": strict_date("transaction_date"),
        "total_paid": finite("total_paid"),
    }
    return raw_df.withColumns(parsed_cols)


def accepted(raw_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have a merchant ID and a valid date."""
    valid_df = drop_nulls(
        parse_merchant_rows(raw_df), ["merchant_id", "transaction_date"]
    )
    return valid_df.select(*ROW_KEY, "total_transaction", "total_paid")


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the invalid rows unparsed, with ``status`` 'bad_date' (checked first) or 'no_merchant'."""
    status = when(strict_date("transaction_date").isNull(), "bad_date")
    status = status.when(col("merchant_id").isNull(), "no_merchant")
    return drop_nulls(raw_df.withColumn("status", status), ["status"])


def merchant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the merchant table."""
    return accepted(MERCHANT_DAYS.read(spark, data_dir))
