"""DuckDB reference queries for the output of each streaming job once all input has been processed."""

from tidecast.plans import sql_parts
from tidecast.plans.demand.sql import KEYS_NOT_NULL
from tidecast.plans.load.sql import HISTORY_COLUMNS, SERIES_WINDOW, READINGS
from tidecast.plans.merchants.sql import VALID_DAYS
from tidecast.plans.sql_parts import MAE, SMAPE

STREAM_STATION_MONTHLY_MEANS = """
SELECT station_id, date_trunc('month', sampled_on)::DATE AS month_start, count(*) AS sample_count,
       avg(co2) AS co2_mean
FROM station_readings WHERE isfinite(co2) GROUP BY ALL
"""

STREAM_MERCHANT_INGEST = (
    f"WITH {VALID_DAYS} SELECT *, {sql_parts.calendar('transaction_date')} FROM days"
)

STREAM_MERCHANT_SES_LEVEL = f"""
WITH {VALID_DAYS}
SELECT merchant_id, count(*) AS value_count, max(transaction_date) AS last_date,
       list_reduce(list(total_transaction::DOUBLE ORDER BY transaction_date, row_id),
                   lambda level, y: (level + y) / 2) AS yhat
FROM days WHERE total_transaction IS NOT NULL GROUP BY merchant_id
"""

STREAM_REVISION_UPSERT = f"""
SELECT store, item, sale_date, revision_id, received_at, units,
       count(DISTINCT revision_id) OVER same_day AS revision_count
FROM demand_revisions WHERE {KEYS_NOT_NULL}
WINDOW same_day AS (PARTITION BY store, item, sale_date)
QUALIFY row_number() OVER (same_day ORDER BY received_at DESC, revision_id DESC) = 1
"""

STREAM_DEMAND_ERROR_MONITOR = f"""
WITH pairs AS (
    SELECT store, sale_date, units AS actual,
           avg(units) FILTER (sale_date < DATE '2017-01-01') OVER (PARTITION BY store, item) AS predicted
    FROM demand_history WHERE {KEYS_NOT_NULL} AND units IS NOT NULL
    QUALIFY sale_date >= DATE '2017-01-01' AND predicted IS NOT NULL
)
SELECT store, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS pair_count,
       {MAE} AS mae, {SMAPE} AS smape
FROM pairs GROUP BY store, month_start
"""

STREAM_LOAD_SLIDING_MEANS = f"""
WITH {READINGS}
SELECT zone_id, (ts::DATE - back)::TIMESTAMP AS window_start, count(*) AS reading_count,
       avg(load_mw) AS load_mean
FROM (SELECT *, unnest(range(7))::INT AS back FROM readings WHERE load_mw IS NOT NULL) GROUP BY ALL
"""

STREAM_LOAD_LATEST_FEATURES = f"""
WITH {READINGS}
SELECT zone_id, reading_id, ts, load_mw, {HISTORY_COLUMNS}
FROM readings {SERIES_WINDOW} QUALIFY lead(reading_id) OVER hours IS NULL
"""
