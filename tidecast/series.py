"""Frequencies and column specifications for treating a table as a panel of time series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    hour,
    lit,
    make_dt_interval,
    month,
    unix_date,
    year,
)


@dataclass(frozen=True)
class Frequency:
    """A calendar frequency that divides time into consecutive, numbered periods.

    ``index`` maps a time to its period index, and ``start`` maps a period index to its start time.
    Both use wall-clock time, so they are independent of the session time zone.
    """

    name: str
    index: Callable[[Column], Column]
    start: Callable[[Column], Column]

    def floor(self, time: Column) -> Column:
        """Truncate ``time`` to the start of its period."""
        return self.start(self.index(time))

    def advance(self, time: Column, periods: Column | int) -> Column:
        """Truncate ``time`` to the start of its period and shift it forward by ``periods``."""
        return self.start(self.index(time) + periods)


def _epoch_day(time: Column) -> Column:
    return unix_date(time.cast("date"))


HOURLY = Frequency(
    "hour",
    index=lambda time: _epoch_day(time) * 24 + hour(time),
    start=lambda index: lit("1970-01-01").cast("timestamp_ntz")
    + make_dt_interval(hours=index),
)
DAILY = Frequency("day", index=_epoch_day, start=date_from_unix_date)
# Weeks start on Monday. The Unix epoch is a Thursday, hence the three-day offset.
WEEKLY = Frequency(
    "week",
    index=lambda time: F.floor((_epoch_day(time) + 3) / 7).cast("int"),
    start=lambda index: date_from_unix_date(index * 7 - 3),
)
MONTHLY = Frequency(
    "month",
    index=lambda time: (year(time) - 1970) * 12 + month(time) - 1,
    start=lambda index: add_months(lit("1970-01-01").cast("date"), index),
)


@dataclass(frozen=True)
class SeriesSpec:
    """Specifies the key, time and value columns of a time series panel.

    Attributes:
        keys: the columns that identify a series. Use one constant key for a single series.
        time: a date or wall-clock timestamp column.
        value: the column of observed values.
        frequency: the calendar frequency of the series, if any.
        tie_break: the columns that order rows with the same time. Leave it empty only for a table
            with at most one row per series and period.
    """

    keys: tuple[str, ...]
    time: str
    value: str
    frequency: Frequency | None = None
    tie_break: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError(
                "keys must be a tuple of column names; give a lone series a constant"
            )

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a series."""
        return (self.time, *self.tie_break)

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row, in panel sort order."""
        return (*self.keys, *self.order)

    @property
    def calendar(self) -> Frequency:
        """The frequency, for operators that require one. Raises ``ValueError`` if it is not set."""
        if self.frequency is None:
            raise ValueError(f"the series of {self.value!r} needs a frequency")
        return self.frequency

    @property
    def is_calendar_bounded(self) -> bool:
        """Whether each series has at most one row per period, regardless of table size."""
        return self.frequency is not None and not self.tie_break

    def whole_series(self) -> WindowSpec:
        """Return an unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    def window(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by time."""
        return self.whole_series().orderBy(*self.order)
