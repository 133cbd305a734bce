"""DuckDB reference SQL for the merchant queries, run against the input tables."""

from tidecast.plans import sql_parts
from tidecast.plans.merchants.features import MERCHANT_FEATURES
from tidecast.plans.sql_parts import SMAPE

# Strict parsing: a date string is valid only if it round-trips through parsing and formatting.
VALID_DAYS = """typed AS (
    SELECT row_id, merchant_id,
           CASE WHEN strftime(parsed, '%Y-%m-%d') = transaction_date AND year(parsed) BETWEEN 1 AND 9999
                THEN parsed END AS transaction_date,
           total_transaction, CASE WHEN isfinite(total_paid) THEN total_paid END AS total_paid
    FROM (SELECT *, try_cast(transaction_date AS DATE) AS parsed FROM merchant_days)
),
days AS (SELECT * FROM typed WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL)"""

MERCHANT_TOTALS = f"""
WITH {VALID_DAYS}
SELECT merchant_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       coalesce(sum(total_transaction), 0)::BIGINT AS transaction_sum,
       coalesce(sum(total_paid), 0) AS paid_sum
FROM days GROUP BY merchant_id
"""

MERCHANT_YEAR_PIVOT = f"""
WITH {VALID_DAYS},
counts AS (
    SELECT year(transaction_date)::INT AS year, merchant_id, count(*) AS transaction_count
    FROM days GROUP BY ALL
),
cells AS (SELECT DISTINCT unnest((SELECT list(DISTINCT year) FROM counts)) AS year, merchant_id FROM counts)
SELECT * FROM cells LEFT JOIN counts USING (year, merchant_id)
"""

MERCHANT_MONTH_STATS = f"""
WITH {VALID_DAYS},
measured AS (
    SELECT *, unnest(['total_transaction', 'total_paid']) AS measure,
           unnest([total_transaction::DOUBLE, total_paid]) AS value
    FROM days
)
SELECT merchant_id, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, measure,
       {sql_parts.summary_statistics("value", "value", "DOUBLE")}
FROM measured GROUP BY ALL
"""

MERCHANT_SEASONAL_PROFILE = f"""
WITH {VALID_DAYS},
months AS (
    SELECT merchant_id, year(transaction_date), month(transaction_date)::INT AS month,
           {sql_parts.summary_statistics("total_transaction", "month", "DOUBLE")}
    FROM days GROUP BY ALL
)
SELECT merchant_id, month, count(*) AS year_count, avg(month_sum) AS avg_sum, avg(month_mean) AS avg_mean,
       avg(month_median) AS avg_median, avg(month_std) AS avg_std
FROM months GROUP BY ALL
"""

MERCHANT_FEATURE_TABLE = f"""
WITH {VALID_DAYS},
numbered AS (
    SELECT *, total_transaction AS x,
           row_number() OVER (PARTITION BY merchant_id ORDER BY transaction_date, row_id) AS n
    FROM days
),{sql_parts.sales_features_cte("merchant_id", MERCHANT_FEATURES)}
SELECT numbered.* EXCLUDE (x, n), {sql_parts.calendar("transaction_date")},
       sales_features.* EXCLUDE (merchant_id, n),
       (transaction_date IN ('2018-11-22', '2018-11-23', '2019-11-29', '2019-11-30'))::INT AS is_black_friday,
       (year IN (2018, 2019) AND month = 6 AND day_of_month BETWEEN 19 AND 22)::INT AS is_summer_solstice,
       CASE WHEN x > -1 THEN ln(1 + x) END AS log_transaction
FROM numbered JOIN sales_features USING (merchant_id, n)
"""

MERCHANT_EVENT_FLAGS = f"""
WITH {VALID_DAYS}
SELECT row_id, merchant_id, transaction_date, list_sort(list_distinct(list(event_name))) AS event_names,
       (count(event_name) > 0)::INT AS is_event
FROM days LEFT JOIN event_days ON event_date = transaction_date GROUP BY ALL
"""

EVENT_COLUMN_NAMES = """
WITH named AS (
    SELECT DISTINCT event_name, 'is_' || regexp_replace(event_name, '[^A-Za-z0-9_]', '', 'g') AS column_name
    FROM event_days
)
SELECT *, count(*) OVER (PARTITION BY column_name) > 1 AS collides FROM named
"""

MERCHANT_ONE_HOT_DROP_FIRST = f"""
WITH {VALID_DAYS},
cells AS (
    SELECT row_id, transaction_date, unnest([0, 1, 2]) AS slot,
           unnest(['merchant_id', 'day_of_week', 'month']) AS name,
           unnest([merchant_id, isodow(transaction_date) - 1, month(transaction_date)]) AS value
    FROM typed WHERE transaction_date IS NOT NULL
),
kept AS (
    SELECT DISTINCT slot, value, name || '_' || value AS indicator
    FROM cells WHERE transaction_date < DATE '2020-10-01' QUALIFY value > min(value) OVER (PARTITION BY slot)
),
indicators AS (SELECT *, (row_number() OVER (ORDER BY slot, value) - 1)::INT AS place FROM kept)
SELECT row_id, coalesce(list(indicator ORDER BY slot) FILTER (place IS NOT NULL), []) AS hot_names,
       coalesce(list(place ORDER BY slot) FILTER (place IS NOT NULL), []) AS hot_positions,
       (SELECT count(*)::INT FROM indicators) AS indicator_count
FROM cells LEFT JOIN indicators USING (slot, value) GROUP BY row_id
"""

MERCHANT_LOG_SMAPE = f"""
WITH {VALID_DAYS},
labelled AS (SELECT *, ln(1 + total_transaction) AS label FROM days WHERE total_transaction >= 0),
pairs AS (
    SELECT *, total_transaction AS actual,
           avg(label) FILTER (transaction_date < DATE '2020-10-01')
               OVER (PARTITION BY merchant_id, isodow(transaction_date)) AS log_predicted,
           exp(log_predicted) - 1 AS predicted
    FROM labelled QUALIFY transaction_date >= DATE '2020-10-01' AND log_predicted IS NOT NULL
)
SELECT merchant_id, count(*) AS pair_count, avg(abs(log_predicted - label)) AS log_mae, {SMAPE} AS smape
FROM pairs GROUP BY merchant_id
"""
