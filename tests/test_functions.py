from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tidecast import DAILY, HOURLY, MONTHLY, WEEKLY
from tidecast.functions.calendar import (
    SATURDAY,
    calendar_features,
    date_indicator,
    subtract_time,
)
from tidecast.functions.numeric import finite, from_log_scale, to_log_scale
from tidecast.functions.parsing import strict_date, strict_month, strict_timestamp


def evaluate(spark, function, inputs):
    return list(
        spark.range(1).select(*[function(lit(value)) for value in inputs]).first()
    )


@pytest.mark.parametrize(
    ("parse", "text", "value"),
    [
        (strict_date, "2020-02-09", date(2020, 2, 9)),
        (strict_month, "2020-02", date(2020, 2, 1)),
        (strict_timestamp, "2020-03-08 02:30:00", datetime(2020, 3, 8, 2, 30)),
    ],
)
def test_parsers_accept_only_the_exact_format(spark, parse, text, value):
    # Synthetic malformed variants of the valid input.
    malformed = [
        "",
        f" {text}",
        f"{text}\n",
        f"{text}Z",
        text[:-1],
        text.replace("2020", "0000"),
    ]
    malformed += [
        text.replace("2", "２"),
        text.replace("-0", "-2", 1),
        text.replace("-", "/"),
    ]
    assert evaluate(spark, parse, [text, *malformed]) == [value] + [None] * len(
        malformed
    )


def test_numeric_functions_return_null_outside_their_domain(spark):
    assert evaluate(spark, finite, [1.5, math.nan, math.inf, -math.inf]) == [
        1.5,
        None,
        None,
        None,
    ]
    round_trip = evaluate(
        spark, lambda x: from_log_scale(to_log_scale(x)), [0, 9, -1, -4]
    )
    assert round_trip == pytest.approx([0, 9, None, None])


@pytest.mark.parametrize(
    ("frequency", "start", "following"),
    [
        (HOURLY, datetime(1969, 12, 31, 23), datetime(1970, 1, 1)),
        (DAILY, date(1969, 12, 31), date(1970, 1, 1)),
        (WEEKLY, date(1969, 12, 29), date(1970, 1, 5)),
        (MONTHLY, date(1969, 12, 1), date(1970, 1, 1)),
    ],
)
def test_frequency_floor_and_advance_across_unix_epoch(
    spark, frequency, start, following
):
    timestamp = strict_timestamp(lit("1969-12-31 23:59:59"))
    result = (
        spark.range(1)
        .select(frequency.floor(timestamp), frequency.advance(timestamp, 1))
        .first()
    )
    assert result == (start, following)


def test_calendar_features_for_friday_in_iso_week_53(spark):
    day = lit(date(2021, 1, 1))
    assert spark.range(1).select(*calendar_features(day).values()).first() == (
        1,
        1,
        1,
        53,
        4,
        2021,
        1,
        1,
        0,
    )
    assert spark.range(1).select(
        calendar_features(day, SATURDAY)["is_wknd"]
    ).first() == (0,)


def test_offsets_use_wall_clock_time(spark):
    leap_day, after_dst_start = (
        strict_timestamp(lit(f"2020-{day} 05:00:00")) for day in ("02-29", "03-08")
    )
    row = (
        spark.range(1)
        .select(
            subtract_time(leap_day, years=1), subtract_time(after_dst_start, hours=24)
        )
        .first()
    )
    assert row == (datetime(2019, 2, 28, 5), datetime(2020, 3, 7, 5))
    assert spark.range(1).select(
        date_indicator(leap_day, ["2020-02-29"]), date_indicator(leap_day, [])
    ).first() == (1, 0)
