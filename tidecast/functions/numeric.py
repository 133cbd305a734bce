"""Missing-value handling and log transforms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, log1p, when

from tidecast.functions import ColumnOrName, as_column


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark's aggregates skip null but not NaN."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison rejects both.
    return when(F.abs(value.cast("double")) < math.inf, value)


def to_log_scale(value: ColumnOrName) -> Column:
    """Return ln(1 + value), to make series of different magnitudes comparable. Null if ``value <= -1``."""
    return log1p(value)


def from_log_scale(value: ColumnOrName) -> Column:
    """Invert :func:`to_log_scale`."""
    return expm1(value)
