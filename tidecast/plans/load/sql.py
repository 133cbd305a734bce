"""DuckDB reference SQL for the load queries, run against the input tables."""

from tidecast.plans.sql_parts import MAE, R2

# Strict parsing: a timestamp string is valid only if it round-trips through parsing and formatting.
READINGS = """readings AS (
    SELECT reading_id, zone_id, ts, CASE WHEN isfinite(load_mw) THEN load_mw END AS load_mw
    FROM (SELECT *, try_cast(read_at AS TIMESTAMP) AS ts FROM load_readings)
    WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') = read_at AND year(ts) BETWEEN 1 AND 9999
)"""
SERIES_WINDOW = "WINDOW hours AS (PARTITION BY zone_id ORDER BY ts, reading_id)"
HISTORY_COLUMNS = """lag(load_mw, 24) OVER hours AS load_lag1, lag(load_mw, 48) OVER hours AS load_lag2,
           lag(load_mw, 72) OVER hours AS load_lag3,
           CASE WHEN count(load_mw) OVER (hours ROWS 167 PRECEDING) = 168
                THEN avg(load_mw) OVER (hours ROWS 167 PRECEDING) END AS load_rolling_mean_7d"""
_HOLIDAYS = """nearby AS (SELECT DISTINCT ts::DATE + unnest([-1, 0, 1]) AS d FROM readings),
fixed AS (
    SELECT d FROM nearby
    WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
       OR strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021
),
holidays AS (
    SELECT d FROM fixed
    UNION SELECT d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END FROM fixed
    UNION SELECT d FROM (SELECT d, (day(d) + 6) // 7 || strftime(d, ' %a %b') AS rule FROM nearby)
    WHERE rule IN ('3 Mon Feb', '1 Mon Sep', '2 Mon Oct', '4 Thu Nov')
       OR rule = '3 Mon Jan' AND year(d) >= 1986 OR rule LIKE '_ Mon May' AND month(d + 7) = 6
)"""
_FEATURES = f"""{READINGS}, {_HOLIDAYS},
candidates AS (
    SELECT *, sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
           sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
           sin(2 * pi() * (isodow(ts) - 1) / 7) AS week_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS week_cos,
           {HISTORY_COLUMNS},
           CASE WHEN load_mw > -1 THEN ln(1 + load_mw) END AS load_log,
           (ts::DATE IN (SELECT d FROM holidays))::INT AS is_holiday_1, (quarter(ts) = 2)::INT AS quarter_2,
           (quarter(ts) = 3)::INT AS quarter_3, (quarter(ts) = 4)::INT AS quarter_4
    FROM readings {SERIES_WINDOW}
),
features AS (SELECT * FROM candidates WHERE COLUMNS(*) IS NOT NULL)"""
_PREDICTORS = (
    "month_sin month_cos hour_sin hour_cos week_sin week_cos load_lag1 load_lag2 load_lag3"
    " load_rolling_mean_7d load_log is_holiday_1 quarter_2 quarter_3 quarter_4"
).split()
_SCALED = ", ".join(
    f"({name} - avg({name}) FILTER (is_train) OVER ()) / CASE WHEN stddev_pop({name}) FILTER (is_train)"
    f" OVER () < 1e-9 THEN 1 ELSE stddev_pop({name}) FILTER (is_train) OVER () END AS {name}"
    for name in _PREDICTORS
)
_LAST_YEAR = "(SELECT max(ts) - INTERVAL 1 YEAR FROM readings)"
_ZONE_SPLIT = f"""{READINGS},
cut AS (SELECT *, max(ts) OVER (PARTITION BY zone_id) - INTERVAL 1 YEAR AS cutoff FROM readings),
split AS (
    SELECT *, min(ts) FILTER (ts >= cutoff) OVER (PARTITION BY zone_id) - INTERVAL 24 HOUR AS shift_boundary
    FROM cut
)"""

LOAD_GAP_REPORT = f"""
WITH {READINGS},
times AS (
    SELECT zone_id, ts, count(*) AS n, lead(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS next_ts
    FROM readings GROUP BY zone_id, ts
)
SELECT zone_id, ts, 'gap' AS fault, next_ts,
       ceil(date_diff('second', ts, next_ts) / 3600)::BIGINT - 1 AS fault_size
FROM times WHERE next_ts > ts + INTERVAL 1 HOUR
UNION ALL SELECT zone_id, ts, 'repeat', NULL, n FROM times WHERE n > 1
"""

LOAD_HOURLY_BACKFILL = f"""
WITH {READINGS},
means AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(load_mw) AS n, avg(load_mw) AS load_mean
    FROM readings GROUP BY ALL
),
hours AS (
    SELECT zone_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY zone_id
)
SELECT zone_id, hour_start, coalesce(n, 0) AS reading_count, load_mean,
       first_value(load_mean IGNORE NULLS) OVER (
           PARTITION BY zone_id ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
       ) AS load_filled
FROM hours LEFT JOIN means USING (zone_id, hour_start)
"""

LOAD_FEATURE_TABLE = f"WITH {_FEATURES} SELECT * FROM features"

LOAD_SCALED_MATRIX = f"""
WITH {_FEATURES}
SELECT reading_id, if(is_train, 'train', 'test') AS split_name, load_mw AS label, {_SCALED}
FROM (SELECT *, ts < {_LAST_YEAR} AS is_train FROM features)
"""

LOAD_CORRELATION_EXPORT = f"""
WITH {_FEATURES},
cells AS (
    SELECT reading_id, zone_id, unnest({["load_mw", *_PREDICTORS]}) AS name,
           unnest([load_mw, {", ".join(_PREDICTORS)}]) AS value
    FROM features
)
SELECT zone_id, a.name AS row_name, b.name AS column_name,
       CASE WHEN least(stddev_pop(a.value), stddev_pop(b.value)) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b USING (reading_id, zone_id) GROUP BY ALL
"""

LOAD_HOLIDAY_FLAGS = f"""
WITH {READINGS}, {_HOLIDAYS}
SELECT reading_id, ts, month(ts)::INT AS month, hour(ts)::INT AS hour, quarter(ts)::INT AS quarter,
       (isodow(ts) - 1)::INT AS dayofweek, day(ts)::INT AS dayofmonth,
       (ts::DATE IN (SELECT d FROM holidays))::INT AS is_holiday
FROM readings
"""

LOAD_TRAILING_SPLIT = f"""
WITH {_ZONE_SPLIT}
SELECT reading_id, zone_id, ts, if(ts < cutoff, 'train', 'test') AS split_name, cutoff, shift_boundary
FROM split
"""

LOAD_MASKED_SHIFTS = f"""
WITH {_ZONE_SPLIT}
SELECT reading_id, zone_id, ts, lag(load_mw) OVER hours AS load_mw_rol1,
       CASE WHEN ts < shift_boundary THEN lag(load_mw, 24) OVER hours END AS load_mw_rol24,
       lag(quarter(ts)::INT) OVER hours AS quarter_rol1,
       CASE WHEN ts < shift_boundary THEN lag(quarter(ts)::INT, 24) OVER hours END AS quarter_rol24
FROM split {SERIES_WINDOW}
"""

LOAD_BASELINE_ERRORS = f"""
WITH {READINGS},
lagged AS (SELECT *, {HISTORY_COLUMNS} FROM readings {SERIES_WINDOW}),
pairs AS (
    SELECT zone_id, load_mw AS actual, unnest([24, 48, 72]) AS lag_rows,
           unnest([load_lag1, load_lag2, load_lag3]) AS predicted
    FROM lagged WHERE ts >= {_LAST_YEAR}
)
SELECT zone_id, lag_rows, count(*) AS pair_count, {MAE} AS mae, {R2} AS r2
FROM pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY zone_id, lag_rows
"""
