"""DuckDB reference SQL for the demand queries, run against the input tables."""

from tidecast.plans import sql_parts
from tidecast.plans.demand.features import DEMAND_FEATURES
from tidecast.plans.sql_parts import MAE, R2, SMAPE

KEYS_NOT_NULL = "store IS NOT NULL AND item IS NOT NULL AND sale_date IS NOT NULL"
_COMBINED = """combined AS (
    SELECT store, item, sale_date, units, NULL::BIGINT AS id FROM demand_history
    UNION ALL SELECT store, item, sale_date, NULL, id FROM demand_future
)"""
_SALES = f"""sales AS (
    SELECT store, item, sale_date, max(units) AS units FROM demand_history WHERE {KEYS_NOT_NULL} GROUP BY ALL
)"""
_PANEL = f"""{_COMBINED},
panel AS (
    SELECT store, item, sale_date, min(id) AS id, max(units) AS units
    FROM combined WHERE {KEYS_NOT_NULL} GROUP BY ALL
)"""
_GRID = f"""{_SALES},
spans AS (
    SELECT store, item, generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) AS days
    FROM sales GROUP BY store, item
),
grid AS (
    SELECT store, item, sale_date, units, sales.store IS NULL AS is_added
    FROM (SELECT store, item, unnest(days)::DATE AS sale_date FROM spans)
    LEFT JOIN sales USING (store, item, sale_date)
)"""
_BASELINE_ERRORS = f"""{_SALES},
pairs AS (
    SELECT store, item, now.units AS actual, past.units AS predicted
    FROM sales AS now JOIN sales AS past USING (store, item)
    WHERE past.sale_date = now.sale_date - 364 AND now.units IS NOT NULL AND past.units IS NOT NULL
      AND now.sale_date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
),
errors AS (
    SELECT store, item, count(*) AS pair_count, {MAE} AS mae, {SMAPE} AS smape, {R2} AS r2
    FROM pairs GROUP BY store, item
)"""
_REVISED = f"""{_SALES},
latest AS (
    SELECT * FROM demand_revisions WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY store, item, sale_date ORDER BY received_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT store, item, sale_date, if(revision_id IS NULL, sales.units, latest.units) AS units, revision_id,
           CASE WHEN revision_id IS NULL THEN 'kept' WHEN sales.store IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM sales FULL JOIN latest USING (store, item, sale_date)
)"""
_SERIES_WINDOW = "WINDOW days AS (PARTITION BY store, item ORDER BY sale_date)"
_RAW_ORDER = "ORDER BY store, item, sale_date, units, id"
_UNIT_STATISTICS = sql_parts.summary_statistics("units", "units", "BIGINT")
_LAGS = ", ".join(
    f"lag(units, {n}) OVER days AS {name}"
    for name, n in DEMAND_FEATURES.lag_columns.items()
)
_SHORT_MEANS = ", ".join(
    f"({' + '.join(f'lag(units, {shift + offset}) OVER days' for offset in range(window_size))})"
    f" / {window_size} AS {prefix}{window_size}"
    for shift, prefix in enumerate(["roll", "shifted_roll"])
    for window_size in (2, 3, 5)
)
_SHORT_EWM = {
    "ewm_099": (0.99, 1),
    "ewm_095": (0.95, 1),
    "ewm_07": (0.7, 1),
    "ewm_01": (0.1, 1),
}

DEMAND_PROFILE = f"WITH {_COMBINED}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, lower(typeof(min({name}))) AS data_type, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
FROM combined""" for name in ("sale_date", "store", "item", "units", "id"))

STORE_ITEM_COUNTS = f"""
WITH {_COMBINED}
SELECT store, count(DISTINCT item) AS item_count FROM combined WHERE store IS NOT NULL GROUP BY store
"""

DEMAND_SERIES_STATS = f"""
WITH {_COMBINED}
SELECT store, item, {_UNIT_STATISTICS}
FROM combined WHERE store IS NOT NULL AND item IS NOT NULL GROUP BY store, item
"""

DEMAND_MONTH_STATS = f"""
WITH {_COMBINED}
SELECT store, item, month(sale_date)::INT AS month, {_UNIT_STATISTICS}
FROM combined WHERE {KEYS_NOT_NULL} GROUP BY ALL
"""

DEMAND_SORT_RENUMBER = f"""
WITH {_COMBINED},
numbered AS (SELECT row_number() OVER ({_RAW_ORDER}) - 1 AS row_index, * FROM combined)
SELECT row_index, row_number() OVER (PARTITION BY store, item ORDER BY row_index) - 1 AS series_index,
       store, item, sale_date, units, id
FROM numbered
"""

DEMAND_HEAD_TAIL = f"""
WITH {_COMBINED},
numbered AS (SELECT *, row_number() OVER ({_RAW_ORDER}) AS n, count(*) OVER () AS total FROM combined)
SELECT 'head' AS side, n::INT AS place, * EXCLUDE (n, total) FROM numbered WHERE n <= 5
UNION ALL
SELECT 'tail', (n - greatest(total - 5, 0))::INT, * EXCLUDE (n, total) FROM numbered WHERE n > total - 5
"""

DEMAND_SERIES_HEADS = f"""
WITH {_SALES}
SELECT store, item, (row_number() OVER days)::INT AS place, sale_date, units
FROM sales {_SERIES_WINDOW} QUALIFY place <= 5
"""

DEMAND_WEEKLY_DECOMPOSITION = f"""
WITH {_GRID},
series AS (
    SELECT store, item, sale_date, coalesce(units, 0)::DOUBLE AS observed
    FROM grid QUALIFY count(*) OVER (PARTITION BY store, item) >= 14
),{sql_parts.decomposition_ctes("store, item", "sale_date", "isodow", 7, "-")}
SELECT * FROM components
"""

DEMAND_FEATURE_TABLE = f"""
WITH {_PANEL},
numbered AS (SELECT *, units AS x, row_number() OVER days AS n FROM panel {_SERIES_WINDOW}),
{sql_parts.sales_features_cte("store, item", DEMAND_FEATURES)}
SELECT store, item, sale_date, id, units, {sql_parts.calendar("sale_date")},
       sales_features.* EXCLUDE (store, item, n), CASE WHEN units > -1 THEN ln(1 + units) END AS log_units
FROM numbered JOIN sales_features USING (store, item, n)
"""

DEMAND_DAILY_GRID = f"""
WITH {_GRID}
SELECT store, item, sale_date, if(is_added, 0, units) AS units, is_added FROM grid
"""

DEMAND_SHORT_WINDOWS = f"""
WITH {_SALES}
SELECT *, {", ".join(f"lag(units, {offset}) OVER days AS lag{offset}" for offset in (1, 2, 3, 4))}, {_SHORT_MEANS}
FROM sales {_SERIES_WINDOW}
"""

DEMAND_SHORT_EWM = f"""
WITH {_SALES},
numbered AS (SELECT *, units AS x, row_number() OVER days AS n FROM sales {_SERIES_WINDOW}),
{sql_parts.ewm_cte("store, item", _SHORT_EWM)}
SELECT store, item, sale_date, {", ".join(_SHORT_EWM)} FROM numbered JOIN ewm USING (store, item, n)
"""

DEMAND_ONE_HOT = f"""
WITH {_PANEL},
cells AS (
    SELECT store, item, sale_date, unnest([0, 1, 2, 3]) AS slot,
           unnest(['store', 'item', 'day_of_week', 'month']) AS name,
           unnest([store, item, isodow(sale_date) - 1, month(sale_date)]) AS value
    FROM panel
),
ranked AS (SELECT *, (dense_rank() OVER (ORDER BY slot, value) - 1)::INT AS place FROM cells)
SELECT store, item, sale_date, list(name || '_' || value ORDER BY slot) AS hot_names,
       list(place ORDER BY slot) AS hot_positions, (SELECT max(place) + 1 FROM ranked) AS indicator_count
FROM ranked GROUP BY store, item, sale_date
"""

DEMAND_CUTOFF_SPLIT = f"""
WITH {_PANEL}
SELECT *, CASE WHEN sale_date < DATE '2017-01-01' THEN 'train'
               WHEN sale_date < DATE '2017-04-01' THEN 'validation' ELSE 'unused' END AS split_name,
       if(units IS NULL, 'score', 'fit') AS final_role
FROM panel
"""

DEMAND_BASELINE_ERRORS = f"WITH {_BASELINE_ERRORS} SELECT * FROM errors"

WORST_FORECAST_SERIES = f"""
WITH {_BASELINE_ERRORS}
SELECT (row_number() OVER (ORDER BY round(smape, 6) DESC, store, item))::INT AS place,
       store, item, pair_count, smape
FROM errors QUALIFY place <= 25
"""

DEMAND_BASELINE_EXPORT = f"""
WITH {_SALES},
means AS (SELECT store, item, avg(units) AS mean FROM sales GROUP BY ALL)
SELECT id, coalesce(past.units, mean) AS sales
FROM demand_future AS wanted LEFT JOIN means USING (store, item)
LEFT JOIN sales AS past
    ON past.store = wanted.store AND past.item = wanted.item AND past.sale_date = wanted.sale_date - 364
"""

DEMAND_REVISION_UPSERT = f"WITH {_REVISED} SELECT * FROM revised"

DEMAND_FEATURE_REFRESH = f"""
WITH {_REVISED}
SELECT store, item, sale_date, outcome = 'inserted' AS is_new, units, {_LAGS} FROM revised {_SERIES_WINDOW}
EXCEPT (SELECT store, item, sale_date, false, units, {_LAGS} FROM sales {_SERIES_WINDOW})
"""

DEMAND_ROLLING_BACKTEST = f"""
WITH {_SALES},
known AS (SELECT * FROM sales WHERE units IS NOT NULL),
quarters AS (
    SELECT store, item, date_trunc('quarter', sale_date) AS origin, list(units) AS actuals
    FROM known WHERE year(sale_date) = 2017 GROUP BY ALL
),
origins AS (
    SELECT store, item, origin, any_value(actuals) AS actuals, list(units::DOUBLE ORDER BY sale_date) AS seen
    FROM quarters JOIN known USING (store, item) WHERE sale_date < origin GROUP BY ALL
),
trials AS (
    SELECT *, (1 + 10 * grid_id) / 100 AS alpha
    FROM (SELECT *, unnest(range(10))::INT AS grid_id FROM origins)
),
levels AS (SELECT *, list_reduce(seen, lambda l, y: alpha * y + (1 - alpha) * l) AS level FROM trials),
scores AS (
    SELECT store, item, grid_id, alpha, count(*)::INT AS origin_count,
           avg(list_avg(list_transform(actuals, lambda y: abs(y - level)))) AS mae
    FROM levels GROUP BY store, item, grid_id, alpha
),
tied AS (SELECT *, mae <= min(mae) OVER (PARTITION BY store, item) + 1e-6 AS is_tied FROM scores)
SELECT * EXCLUDE (is_tied), grid_id = min(grid_id) FILTER (is_tied) OVER (PARTITION BY store, item) AS is_best
FROM tied
"""

DEMAND_INDICATOR_COLUMNS = f"""
SELECT *,
       if(store IS NOT NULL, dense_rank() OVER (ORDER BY store) - 1, NULL)::INT AS store_place,
       if(item IS NOT NULL, dense_rank() OVER (ORDER BY item) - 1, NULL)::INT AS item_place,
       {", ".join(f"if(isodow(sale_date) = {n + 1}, 1, 0) AS day_of_week_{n}" for n in range(7))},
       {", ".join(f"if(month(sale_date) = {n}, 1, 0) AS month_{n}" for n in range(1, 13))}
FROM (SELECT * FROM demand_history UNION ALL BY NAME SELECT * FROM demand_future)
"""

DEMAND_AUTOCORRELATION = f"""
WITH {_SALES},
centred AS (
    SELECT store, item, row_number() OVER (series ORDER BY sale_date) AS n, units - avg(units) OVER series AS deviation,
           min(units) OVER series < max(units) OVER series AS varies
    FROM sales WINDOW series AS (PARTITION BY store, item)
),
spreads AS (SELECT store, item, sum(deviation * deviation) FILTER (varies) AS squares FROM centred GROUP BY ALL)
SELECT store, item, (now.n - past.n)::INT AS lag_rows, count(*) AS pair_count,
       sum(now.deviation * past.deviation) / any_value(squares) AS autocorrelation
FROM centred AS now JOIN centred AS past USING (store, item) JOIN spreads USING (store, item)
WHERE now.n - past.n BETWEEN 1 AND 728 AND now.deviation IS NOT NULL AND past.deviation IS NOT NULL
GROUP BY ALL
"""
