"""Strict parsers that return null unless the text matches the format exactly and is a valid date or time.

Spark's casts alone would also accept padding, single-digit fields and trailing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from tidecast.functions import ColumnOrName, as_column

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def strict_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def strict_month(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM`` string as the first day of that month."""
    return strict_date(concat(text, lit("-01")))


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, independent of the session time zone."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")
