"""Small input tables covering data quality edge cases. All rows, including the malformed strings, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
DATE = pa.date32()
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
HUGE_KEY = 2**53 + 1
INVALID_DATES = [
    None,
    "",
    " 2019-01-02",
    "2019-01-02\n",
    "2019-02-30",
    "2019-1-02",
    "0000-01-01",
    "２０１９-01-02",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2021-01-01 24:00:00",
    "2021-01-01 10:00:60",
    "2021-01-01T10:00:00",
    'a,"b"\nc',
]


def build_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    builders = {
        "demand_history": _demand_history,
        "demand_future": _demand_future,
        "demand_revisions": _demand_revisions,
        "merchant_days": _merchant_days,
        "load_readings": _load_readings,
        "station_readings": _station_readings,
        "route_months": _route_months,
        "event_days": _event_days,
    }
    return {name: build(rng) for name, build in builders.items()}


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_shuffled_table(
    draw: random.Random, rows: list[tuple], index: str | None = None, **types
) -> pa.Table:
    draw.shuffle(rows)
    table = pa.table(dict(zip(types, zip(*rows))), pa.schema(types))
    return (
        table.add_column(0, index, pa.array(range(len(rows)), LONG)) if index else table
    )


def _date_range(start: date, count: int) -> list[date]:
    return [start + timedelta(step) for step in range(count)]


def _demand_history(draw: random.Random) -> pa.Table:
    days = _date_range(date(2015, 6, 1), 850)
    rows = [
        (day, 1, 1, draw.randrange(20, 40) + 5 * day.weekday())
        for day in days
        if draw.random() > 0.03
    ]
    rows += [
        (day, 1, 2, None if 100 < n < 560 else draw.randrange(-2, 9))
        for n, day in enumerate(days)
    ]
    rows += [(day, 2, 10, 0) for day in days[200:700]] + [
        (day, 10, 2, None) for day in days[:20]
    ]
    rows += [(day, HUGE_KEY, -1, 7) for day in days[590:603]] + [(days[0], 3, 3, 5)]
    rows += [
        (None, 1, 1, 4),
        (days[3], None, 1, 4),
        (days[3], 4, None, 4),
        (None, None, None, None),
    ]
    # Skew the data: duplicates of one (date, store, item) key make up a third of the table.
    rows += [(date(2017, 2, 1), 1, 1, draw.choice([3, 99, None])) for _ in range(1100)]
    return _make_shuffled_table(
        draw, rows, sale_date=DATE, store=LONG, item=LONG, units=LONG
    )


def _demand_future(draw: random.Random) -> pa.Table:
    days = _date_range(date(2018, 1, 1), 12)
    rows = [
        (day, store, item)
        for store, item in [(1, 1), (1, 2), (10, 2), (7, 7)]
        for day in days
    ]
    rows += [
        rows[0],
        rows[0],
        (None, 1, 1),
        (days[0], None, 1),
        (date(2019, 6, 1), 1, 1),
    ]
    return _make_shuffled_table(draw, rows, "id", sale_date=DATE, store=LONG, item=LONG)


def _demand_revisions(draw: random.Random) -> pa.Table:
    days = [
        None,
        date(2015, 1, 1),
        date(2016, 1, 5),
        date(2017, 2, 1),
        date(2017, 12, 31),
    ]
    series_keys = [(1, 1), (1, 2), (8, 8), (None, 1)]
    rows = [
        (
            revision_id,
            datetime(2018, 1, draw.randrange(1, 4)),
            draw.choice(days),
            *draw.choice(series_keys),
            units,
            "",
        )
        for revision_id, units in enumerate(draw.choices([None, 0, 5, 99], k=60))
    ]
    types = {"revision_id": LONG, "received_at": pa.timestamp("us"), "sale_date": DATE}
    return _make_shuffled_table(
        draw,
        rows + rows[:20] * 2,
        **types,
        store=LONG,
        item=LONG,
        units=LONG,
        note=TEXT,
    )


def _merchant_days(draw: random.Random) -> pa.Table:
    days = [str(day) for day in _date_range(date(2018, 11, 1), 780)]
    rows = [(day, 9, draw.randrange(50, 90), draw.uniform(-50, 900)) for day in days]
    rows += [
        (day, 10, None if 40 < n < 400 else draw.randrange(-2, 4), 1.5)
        for n, day in enumerate(days)
    ]
    rows += [(day, 11, 0, draw.choice(NON_FINITE_VALUES)) for day in days[680:720]]
    rows += [
        (days[-1], HUGE_KEY, 3, 2.0),
        (days[5], None, 1, 1.0),
        (days[5], 12, None, None),
    ]
    rows += [
        (text, draw.choice([9, None]), 1, 1.0)
        for text in [*INVALID_DATES, 'a,"b"\nc', "\\"]
    ]
    rows += [(days[300], 9, draw.randrange(5), draw.random()) for _ in range(120)]
    types = {
        "transaction_date": TEXT,
        "merchant_id": LONG,
        "total_transaction": LONG,
        "total_paid": DOUBLE,
    }
    return _make_shuffled_table(draw, rows, "row_id", **types)


def _load_readings(draw: random.Random) -> pa.Table:
    def hourly_range(start: datetime, count: int) -> list[datetime]:
        return [start + timedelta(hours=step) for step in range(count)]

    # These ranges cover a DST transition, a leap day and a New Year's Day on a Saturday.
    times = hourly_range(datetime(2020, 2, 20), 500) + hourly_range(
        datetime(2021, 12, 20), 400
    )
    rows = [
        (1, str(time), 900 + 9 * time.hour + draw.gauss(0, 5))
        for time in times
        if draw.random() > 0.01
    ]
    rows += [(1, str(times[300]), draw.uniform(800, 900)) for _ in range(70)]
    rows += [(1, "2020-02-20 05:30:15", 870.0), (1, str(times[700]), math.nan)]
    rows += [
        (2, str(time), draw.uniform(-3, 30))
        for time in hourly_range(datetime(2019, 2, 20), 300)
    ]
    rows += [(2, "2020-02-29 05:00:00", None), (4, "2021-06-19 00:00:00", math.inf)]
    rows += [(3, str(time), 250.1) for time in times[500:720]] + [
        (5, text, 1.0) for text in INVALID_TIMESTAMPS
    ]
    return _make_shuffled_table(
        draw, rows, "reading_id", zone_id=LONG, read_at=TEXT, load_mw=DOUBLE
    )


def _station_readings(draw: random.Random) -> pa.Table:
    def make_samples(
        station_id: int, start_year: int, years: float, noise_std: float = 0.4
    ) -> list[tuple]:
        days = [
            date(start_year, 1, 3) + timedelta(days=11 * step)
            for step in range(int(33 * years))
        ]
        return [
            (
                station_id,
                day,
                340
                + step / 25
                + 3 * math.sin(day.month * math.tau / 12)
                + draw.gauss(0, noise_std),
            )
            for step, day in enumerate(days)
        ]

    rows = [
        row
        for row in make_samples(1, 1984, 19)
        if not date(1997, 11, 1) <= row[1] < date(1998, 2, 1)
    ]
    rows += (
        make_samples(2, 1991, 8.5)
        + make_samples(3, 1990, 5)
        + make_samples(4, 1999, 3)
        + make_samples(5, 1997, 1.5)
    )
    rows += [(6, day, 350.1) for _, day, _ in make_samples(6, 1991, 8)]
    rows += [
        (7, day, 0.0 if 60 < n < 70 else co2)
        for n, (_, day, co2) in enumerate(make_samples(7, 1993, 6))
    ]
    rows += [
        (station_id, date(1983, 5, 5), co2)
        for station_id in (2, 8)
        for co2 in NON_FINITE_VALUES
    ]
    return _make_shuffled_table(
        draw, rows + rows[:30], station_id=LONG, sampled_on=DATE, co2=DOUBLE
    )


def _route_months(draw: random.Random) -> pa.Table:
    def make_rows(route_id: int, count: int) -> list[tuple]:
        means = [
            (500 + 4 * step) * (1 + 0.2 * math.sin(step * math.tau / 12))
            for step in range(count)
        ]
        labels = [
            f"{2008 + month // 12}-{month % 12 + 1:02}"
            for month in range(route_id, route_id + count)
        ]
        return [
            (route_id, label, round(draw.gauss(mean, 15)))
            for label, mean in zip(labels, means)
        ]

    rows = (
        make_rows(1, 144) * 2
        + make_rows(2, 150)
        + make_rows(3, 120)
        + make_rows(4, 30)
        + make_rows(5, 1)
    )
    rows += [(6, month, 70) for _, month, _ in make_rows(6, 130)]
    rows += [
        (7, month, 0 if month.endswith("01") else count)
        for _, month, count in make_rows(7, 125)
    ]
    rows += [row for step, row in enumerate(make_rows(8, 130)) if step != 50]
    rows += [
        *make_rows(9, 130),
        (9, "2010-01", 1),
        *make_rows(10, 130),
        (10, "2010-01", None),
    ]
    rows += [
        *make_rows(11, 130),
        (11, "2010-13", 5),
        (11, "2010-1", 5),
        (12, None, None),
    ]
    return _make_shuffled_table(
        draw, rows, route_id=LONG, travel_month=TEXT, total_passengers=LONG
    )


def _event_days(draw: random.Random) -> pa.Table:
    names = ["spring sale", "spring-sale", "Spring Sale", " fête ", "灯", "🎉", "～"]
    rows = [
        (name, day)
        for name in names
        for day in (date(2019, 3, 1), date(2019, 8, draw.randrange(1, 30)))
    ]
    return _make_shuffled_table(draw, rows + rows[:3], event_name=TEXT, event_date=DATE)
