"""Shared fragments of the DuckDB reference SQL.

The SQL implements the definitions directly, using self-joins and recursion instead of the Spark
optimizations, so it only suits small tables. Tests compare every query with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from tidecast.plans.daily_model import SalesFeatures

# Error metrics over the `actual` and `predicted` columns.
MAE = "avg(abs(predicted - actual))"
SMAPE = """200 * avg(CASE WHEN predicted = 0 AND actual = 0 THEN 0
                          ELSE abs(predicted - actual) / (abs(predicted) + abs(actual)) END)"""
R2 = """CASE WHEN min(actual) < max(actual)
             THEN 1 - sum(pow(actual - predicted, 2)) / (count(*) * var_pop(actual)) END"""


def summary_statistics(value_col: str, prefix: str, sum_type: str) -> str:
    """Return SQL expressions for the sum, mean, median and sample standard deviation."""
    return f"""coalesce(sum({value_col}), 0)::{sum_type} AS {prefix}_sum, avg({value_col}) AS {prefix}_mean,
       median({value_col}::DOUBLE) AS {prefix}_median, stddev_samp({value_col}) AS {prefix}_std"""


def calendar(date_col: str) -> str:
    """Return SQL expressions for the calendar features of a daily model."""
    return f"""month({date_col})::INT AS month, day({date_col})::INT AS day_of_month,
       dayofyear({date_col})::INT AS day_of_year, weekofyear({date_col})::INT AS week_of_year,
       (isodow({date_col}) - 1)::INT AS day_of_week, year({date_col})::INT AS year,
       (isodow({date_col}) >= 5)::INT AS is_wknd, (day({date_col}) = 1)::INT AS is_month_start,
       ({date_col} = last_day({date_col}))::INT AS is_month_end"""


def decomposition_ctes(
    keys: str, time_col: str, phase_func: str, period: int, operator: str
) -> str:
    """Build CTEs that decompose the ``observed`` column of ``series`` into a ``components`` table."""
    half_window = period // 2
    end_weight = 1 if period % 2 else 0.5
    return f"""
numbered AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {time_col}) AS n FROM series),
trends AS (
    SELECT {keys}, n + away AS n,
           sum(observed * CASE WHEN abs(away) = {half_window} THEN {end_weight} ELSE 1 END) / {period} AS trend
    FROM (SELECT *, unnest(range(-{half_window}, {half_window + 1})) AS away FROM numbered)
    GROUP BY ALL HAVING count(*) = {2 * half_window + 1}
),
detrended AS (SELECT *, {phase_func}({time_col}) AS phase FROM numbered LEFT JOIN trends USING ({keys}, n)),
phases AS (SELECT {keys}, phase, avg(observed {operator} trend) AS mean FROM detrended GROUP BY ALL),
seasons AS (SELECT *, mean {operator} avg(mean) OVER (PARTITION BY {keys}) AS seasonal FROM phases),
components AS (
    SELECT {keys}, {time_col}, observed, trend, seasonal, observed {operator} trend {operator} seasonal AS residual
    FROM detrended JOIN seasons USING ({keys}, phase)
)"""


def ewm_cte(keys: str, columns: Mapping[str, tuple[float, int]]) -> str:
    """Build the ``ewm`` CTE from a ``numbered`` table with row number ``n`` and value ``x``."""
    alias_by_alpha = {
        alpha: f"mean_{i}" for i, (alpha, _) in enumerate(columns.values())
    }
    mean_exprs = [
        f"weighted_avg(past.x, pow({1 - alpha!r}::DOUBLE, now.n - past.n)) AS {alias}"
        for alpha, alias in alias_by_alpha.items()
    ]
    lag_exprs = [
        f"last_value({alias_by_alpha[alpha]} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY n"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING) AS {name}"
        for name, (alpha, lag) in columns.items()
    ]
    return f"""
at_values AS (
    SELECT {keys}, now.n, {", ".join(mean_exprs)}
    FROM numbered AS now JOIN numbered AS past USING ({keys})
    WHERE past.n <= now.n AND now.x IS NOT NULL AND past.x IS NOT NULL GROUP BY {keys}, now.n
),
ewm AS (SELECT {keys}, n, {", ".join(lag_exprs)} FROM numbered LEFT JOIN at_values USING ({keys}, n))"""


def sales_features_cte(keys: str, features: SalesFeatures) -> str:
    """Build the ``sales_features`` CTE from a ``numbered`` table with row number ``n`` and value ``x``."""
    lag_exprs = [
        f"lag(x, {lag}) OVER (PARTITION BY {keys} ORDER BY n) AS {name}"
        for name, lag in features.lag_columns.items()
    ]
    triangular_mean_exprs = []
    for name, window_size in features.window_columns.items():
        edge_distance = f"least(back, {window_size + 1} - back)"
        window_filter = f"FILTER (back <= {window_size})"
        weight = edge_distance if window_size % 2 else f"(2 * {edge_distance} - 1)"
        mean = f"sum(x * {weight}) {window_filter} / sum({weight}) {window_filter}"
        triangular_mean_exprs.append(
            f"CASE WHEN count(*) {window_filter} >= 10 THEN {mean} END AS {name}"
        )
    return f"""{ewm_cte(keys, features.ewm_columns)},
earlier AS (
    SELECT {keys}, now.n, now.n - past.n AS back, past.x
    FROM numbered AS now JOIN numbered AS past USING ({keys})
    WHERE past.n < now.n AND past.x IS NOT NULL
),
triangles AS (SELECT {keys}, n, {", ".join(triangular_mean_exprs)} FROM earlier GROUP BY {keys}, n),
sales_features AS (
    SELECT * FROM (SELECT {keys}, n, {", ".join(lag_exprs)} FROM numbered)
    LEFT JOIN triangles USING ({keys}, n) JOIN ewm USING ({keys}, n)
)"""
