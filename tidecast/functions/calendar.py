"""Calendar features and offsets. Pass the returned dictionaries to ``DataFrame.withColumns``."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    dayofyear,
    hour,
    last_day,
    lit,
    make_dt_interval,
    make_ym_interval,
    month,
    quarter,
    sin,
    weekday,
    weekofyear,
    when,
    year,
)

from tidecast.functions import ColumnOrName, as_column

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)


def calendar_features(
    time: ColumnOrName, weekend_start: int = FRIDAY
) -> dict[str, Column]:
    """Return date features for daily models. Weeks are ISO weeks, Monday is day 0 and flags are 0 or 1.

    The trading weekend begins on ``weekend_start``, which defaults to Friday.
    """
    day = as_column(time).cast("date")
    return {
        "month": month(day),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        "week_of_year": weekofyear(day),
        "day_of_week": weekday(day),
        "year": year(day),
        "is_wknd": (weekday(day) >= weekend_start).cast("int"),
        "is_month_start": (dayofmonth(day) == 1).cast("int"),
        "is_month_end": (day == last_day(day)).cast("int"),
    }


def intraday_features(time: ColumnOrName) -> dict[str, Column]:
    """Return time features for hourly models. Monday is day 0."""
    return {
        "month": month(time),
        "hour": hour(time),
        "quarter": quarter(time),
        "dayofweek": weekday(time),
        "dayofmonth": dayofmonth(time),
    }


def cyclical_features(time: ColumnOrName) -> dict[str, Column]:
    """Encode month, hour and weekday as sine/cosine pairs, so that 23:00 is adjacent to midnight."""
    cycles = {
        "month": (month(time), 12),
        "hour": (hour(time), 24),
        "week": (weekday(time), 7),
    }
    return {
        f"{name}_{suffix}": trig_fn(value * (math.tau / period))
        for name, (value, period) in cycles.items()
        for suffix, trig_fn in (("sin", sin), ("cos", cos))
    }


def subtract_time(time: ColumnOrName, *, years: int = 0, hours: int = 0) -> Column:
    """Subtract calendar years, then wall-clock hours. 29 February maps to the 28th in non-leap years."""
    time = as_column(time)
    if years:
        time = time - make_ym_interval(years=lit(years))
    if hours:
        time = time - make_dt_interval(hours=lit(hours))
    return time


def date_indicator(time: ColumnOrName, dates: Iterable[str]) -> Column:
    """Return 1 if ``time`` falls on one of the ``yyyy-MM-dd`` dates, otherwise 0."""
    is_match = (
        as_column(time)
        .cast("date")
        .isin([date.fromisoformat(date_str) for date_str in dates])
    )
    return when(is_match, 1).otherwise(0)
