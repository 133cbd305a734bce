"""DuckDB reference SQL for the station queries, run against the input tables."""

from tidecast.plans import sql_parts


def _monthly_resample_ctes(predicate: str) -> str:
    return f"""means AS (
    SELECT station_id, date_trunc('month', sampled_on)::DATE AS month_start,
           count(*) FILTER (isfinite(co2)) AS n, avg(co2) FILTER (isfinite(co2)) AS co2_mean
    FROM station_readings WHERE {predicate} GROUP BY ALL
),
months AS (
    SELECT station_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM means GROUP BY station_id
),
monthly AS (
    SELECT station_id, month_start, coalesce(n, 0) AS sample_count, co2_mean,
           first_value(co2_mean IGNORE NULLS) OVER (
               PARTITION BY station_id ORDER BY month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS co2_filled
    FROM months LEFT JOIN means USING (station_id, month_start)
)"""


def _simple_smoothing_ctes(alpha_percents: str) -> str:
    """Build the ``levels`` and ``errors`` CTEs for simple exponential smoothing.

    The optimal fit equals a zero-initialized pass plus the decayed least-squares initial level.
    """
    return f"""{_monthly_resample_ctes("isfinite(co2)")},
trials AS (
    SELECT station_id, max(month_start) AS last_month, list(co2_filled ORDER BY month_start) AS y,
           unnest({alpha_percents}) / 100 AS alpha
    FROM monthly WHERE month_start < DATE '1998-01-01' GROUP BY station_id HAVING count(*) >= 24
),
runs AS (
    SELECT *, list_reduce(
        list_transform(y, lambda value: [value]),
        lambda run, value: [run[1] + alpha * (value[1] - run[1]), run[2] * (1 - alpha),
                            run[3] + run[2] * (value[1] - run[1]), run[4] + run[2] * run[2]],
        [0, 1, 0, 0]::DOUBLE[]) AS run
    FROM trials
),
levels AS (SELECT station_id, last_month, alpha, run[1] + run[2] * run[3] / run[4] AS level FROM runs),
errors AS (
    SELECT station_id, alpha, level, avg(abs(co2_filled - level)) AS mae
    FROM levels JOIN monthly USING (station_id) WHERE year(month_start) BETWEEN 1998 AND 2001 GROUP BY ALL
)"""


_DECOMPOSITION_CTES = f"""{_monthly_resample_ctes("isfinite(co2)")},
series AS (
    SELECT station_id, month_start, co2_filled AS observed
    FROM monthly QUALIFY count(*) OVER (PARTITION BY station_id) >= 24
),{sql_parts.decomposition_ctes("station_id", "month_start", "month", 12, "-")}"""

STATION_MONTHLY_RESAMPLE = (
    f"WITH {_monthly_resample_ctes('true')} SELECT * FROM monthly"
)

STATION_HOLDOUT_SPLIT = f"""
WITH {_monthly_resample_ctes("isfinite(co2)")}
SELECT station_id, month_start, co2_filled AS co2, co2_mean IS NULL AS is_added,
       if(year(month_start) < 1998, 'train', 'test') AS split_name
FROM monthly WHERE year(month_start) <= 2001
"""

DECOMPOSE_ADDITIVE = f"WITH {_DECOMPOSITION_CTES} SELECT * FROM components"

DECOMPOSITION_SUMMARY = f"""
WITH {_DECOMPOSITION_CTES}
SELECT station_id, count(*)::INT AS month_count, avg(seasonal) AS seasonal_mean,
       avg(residual) AS residual_mean
FROM components GROUP BY station_id
"""

SES_FORECAST = f"""
WITH {_simple_smoothing_ctes("[50]")},
steps AS (
    SELECT station_id, step, (last_month + to_months(step))::DATE AS month_start, level AS yhat
    FROM (SELECT *, unnest(range(1, 49))::INT AS step FROM levels)
)
SELECT steps.*, co2_filled AS actual FROM steps LEFT JOIN monthly USING (station_id, month_start)
"""

SES_SEARCH = f"""
WITH {_simple_smoothing_ctes("range(80, 100)")},
tied AS (SELECT *, mae <= min(mae) OVER (PARTITION BY station_id) + 1e-6 AS is_tied FROM errors)
SELECT station_id, round(100 * alpha - 80)::INT AS grid_id, alpha, mae,
       alpha = min(alpha) FILTER (is_tied) OVER (PARTITION BY station_id) AS is_best
FROM tied
"""

FORECAST_OVERLAY = f"""
WITH {_simple_smoothing_ctes("[50]")},
shown AS (SELECT * FROM errors JOIN monthly USING (station_id) WHERE year(month_start) BETWEEN 1985 AND 2001)
SELECT station_id, if(year(month_start) < 1998, 'TRAIN', 'TEST') AS role, month_start, co2_filled AS co2, mae
FROM shown
UNION ALL SELECT station_id, 'PREDICTION', month_start, level, mae FROM shown WHERE year(month_start) >= 1998
"""
