"""DuckDB reference SQL for the route queries, run against the input tables."""

from tidecast.plans import sql_parts

MONTH_START = """
CASE WHEN regexp_full_match(travel_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND travel_month > '0001'
     THEN (travel_month || '-01')::DATE END"""

_FREQUENCY_REPORT_CTES = f"""dated AS (SELECT DISTINCT *, {MONTH_START} AS month_start FROM route_months),
counted AS (SELECT *, count(*) OVER (PARTITION BY route_id, month_start) AS copies FROM dated),
faults AS (
    SELECT route_id, count(*) AS row_count, count(*) - count(month_start) AS bad_months,
           count(*) - count(total_passengers) AS null_values,
           min(month_start) AS first_month, max(month_start) AS last_month,
           count(DISTINCT month_start) FILTER (copies > 1) AS repeated_months,
           coalesce(date_diff('month', first_month, last_month) + 1 - count(DISTINCT month_start), 0)
               AS missing_months
    FROM counted GROUP BY route_id
),
report AS (
    SELECT *, bad_months + null_values + repeated_months + missing_months = 0 AS is_regular FROM faults
)"""

ROUTE_FREQUENCY_CHECK = f"WITH {_FREQUENCY_REPORT_CTES} SELECT * FROM report"

ROUTE_POSITIONAL_SPLIT = f"""
WITH {_FREQUENCY_REPORT_CTES}
SELECT route_id, month_start, total_passengers,
       if(month_start < first_month + INTERVAL 10 YEAR, 'train', 'test') AS split_name
FROM dated JOIN report USING (route_id) WHERE is_regular
"""

DECOMPOSE_MULTIPLICATIVE = f"""
WITH {_FREQUENCY_REPORT_CTES},
series AS (
    SELECT route_id, month_start, total_passengers::DOUBLE AS observed
    FROM dated JOIN report USING (route_id) WHERE is_regular AND row_count >= 24
    QUALIFY min(total_passengers) OVER (PARTITION BY route_id) > 0
),{sql_parts.decomposition_ctes("route_id", "month_start", "month", 12, "/")}
SELECT * FROM components
"""


def _trend_correlation_sql(deviation_expr: str) -> str:
    return f"if(least(stddev_pop({deviation_expr}), stddev_pop(trend)) < 1e-6, 0, corr({deviation_expr}, trend))"


ROUTE_SEASONAL_ADJUSTMENT_JOB = f"""
WITH {_FREQUENCY_REPORT_CTES},
series AS (
    SELECT route_id, month_start, total_passengers::DOUBLE AS observed
    FROM dated JOIN report USING (route_id) WHERE is_regular AND row_count >= 24
),
additive AS (WITH {sql_parts.decomposition_ctes("route_id", "month_start", "month", 12, "-")} SELECT * FROM components),
multiplicative AS ({DECOMPOSE_MULTIPLICATIVE}),
forms AS (
    SELECT *,
           if(abs(additive_dependence) - abs(multiplicative_dependence) > 1e-6, 'multiplicative', 'additive') AS model
    FROM (SELECT route_id, {_trend_correlation_sql("abs(observed - trend)")} AS additive_dependence FROM additive GROUP BY ALL)
    LEFT JOIN (
        SELECT route_id, {_trend_correlation_sql("abs(observed / trend - 1)")} AS multiplicative_dependence
        FROM multiplicative GROUP BY ALL
    ) USING (route_id)
),
both_forms AS (
    SELECT *, observed - seasonal AS adjusted, 'additive' AS model FROM additive
    UNION ALL SELECT *, observed / seasonal, 'multiplicative' FROM multiplicative
)
SELECT route_id, month_start, observed, seasonal, adjusted, model, additive_dependence, multiplicative_dependence
FROM both_forms JOIN forms USING (route_id, model)
"""
