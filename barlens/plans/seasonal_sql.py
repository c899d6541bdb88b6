"""Reference SQL (DuckDB dialect) for the monthly return and seasonality jobs."""

from barlens.plans.technical_sql import SCANNED_BARS_SQL

def monthly_returns_sql(scanned: str) -> str:
    """Monthly returns of the daily bars statement ``scanned``."""
    return f"""
WITH b AS ({scanned}),
g AS (
  SELECT symbol, year, month, count(*) AS n_bars,
         arg_min_null(close, date) AS first_close, arg_max_null(close, date) AS last_close
  FROM b GROUP BY 1, 2, 3
)
SELECT symbol, year, month, n_bars,
  CASE WHEN n_bars >= 3 AND first_close <> 0
       THEN round_even(((last_close / first_close - 1) * 100) * 100, 0) / 100 + 0.0 END AS return_pct
FROM g
"""


MONTHLY_RETURNS_SQL = monthly_returns_sql(SCANNED_BARS_SQL)

def month_grid_sql(scanned: str, grid_end: str = "2027-01-01") -> str:
    """Month grid of ``scanned`` from January 2015 up to the month before ``grid_end``."""
    return f"""
WITH b AS ({scanned}),
s AS (SELECT DISTINCT symbol FROM b),
m AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2015-01-01', DATE '{grid_end}', INTERVAL 1 MONTH) t(d)),
r AS ({monthly_returns_sql(scanned)})
SELECT s.symbol, CAST(year(m.d) AS INTEGER) AS year, CAST(month(m.d) AS INTEGER) AS month, r.return_pct
FROM s CROSS JOIN m
LEFT JOIN r ON r.symbol = s.symbol AND r.year = year(m.d) AND r.month = month(m.d)
"""


MONTH_GRID_SQL = month_grid_sql(SCANNED_BARS_SQL)

_SEASON_STATS = """
  round_even(count_if(return_pct >= 0) / count(*) * 1000, 0) / 10 AS up_prob,
  round_even((count(*) - count_if(return_pct >= 0)) / count(*) * 1000, 0) / 10 AS down_prob,
  round_even(CAST(sum(CAST(round_even(return_pct * 100, 0) AS BIGINT)) AS BIGINT) / count(*), 0) / 100 + 0.0
    AS avg_return,
  max(return_pct) AS max_return, min(return_pct) AS min_return,
  CAST(count_if(return_pct >= 0) AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR) AS up_count_label
"""

def monthly_seasonality_sql(grid: str) -> str:
    """Month-of-year statistics per symbol over the month grid statement ``grid``."""
    return f"""
SELECT symbol, month, {_SEASON_STATS}
FROM ({grid}) WHERE return_pct IS NOT NULL GROUP BY symbol, month
"""


MONTHLY_SEASONALITY_SQL = monthly_seasonality_sql(MONTH_GRID_SQL)

MARKET_SEASONALITY_SQL = f"""
SELECT month, {_SEASON_STATS}, count(DISTINCT symbol) AS symbols
FROM ({MONTH_GRID_SQL}) WHERE return_pct IS NOT NULL GROUP BY month
"""

def data_completeness_sql(grid: str, expected: int = 144) -> str:
    """Valid monthly returns of the grid ``grid`` against ``expected`` months."""
    return f"""
SELECT symbol, count(return_pct) AS valid_months, {expected} AS expected_months
FROM ({grid}) GROUP BY symbol
"""


DATA_COMPLETENESS_SQL = data_completeness_sql(MONTH_GRID_SQL)

SEASONALITY_SUMMARY_SQL = f"""
WITH g AS ({MONTH_GRID_SQL}), s AS ({MONTHLY_SEASONALITY_SQL})
SELECT v.symbol, m.mean_up_prob, m.mean_avg_return, v.valid_months
FROM (SELECT symbol, count(return_pct) AS valid_months FROM g GROUP BY symbol) v
LEFT JOIN (SELECT symbol, avg(up_prob) AS mean_up_prob, avg(avg_return) AS mean_avg_return FROM s GROUP BY symbol) m
USING (symbol)
"""

def best_worst_month_sql(seasonality: str) -> str:
    """Best and worst months of the seasonality statement ``seasonality``."""
    return f"""
WITH s AS ({seasonality}),
b AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY up_prob DESC, month) AS rb,
              row_number() OVER (PARTITION BY symbol ORDER BY up_prob, month) AS rw FROM s)
SELECT x.symbol,
  x.month AS best_month, x.up_prob AS best_up_prob, x.avg_return AS best_avg_return,
  x.max_return AS best_max_return, x.min_return AS best_min_return,
  y.month AS worst_month, y.up_prob AS worst_up_prob, y.avg_return AS worst_avg_return,
  y.max_return AS worst_max_return, y.min_return AS worst_min_return
FROM b x JOIN b y ON x.symbol = y.symbol AND x.rb = 1 AND y.rw = 1
"""


BEST_WORST_MONTH_SQL = best_worst_month_sql(MONTHLY_SEASONALITY_SQL)

SEASONALITY_HEATMAP_SQL = f"""
WITH s AS ({MONTHLY_SEASONALITY_SQL}),
r AS (SELECT *, min(up_prob) OVER (PARTITION BY symbol) AS lo, max(up_prob) OVER (PARTITION BY symbol) AS hi FROM s)
SELECT symbol, month, up_prob, avg_return,
  CASE WHEN hi = lo THEN 0.0 ELSE (up_prob - lo) / (hi - lo) END AS up_prob_scale,
  (least(greatest(avg_return, -10), 10) + 10) / 20 AS avg_return_scale
FROM r
"""

MONTHLY_HEATMAP_SQL = f"""
SELECT symbol, year, month, return_pct,
  CASE WHEN return_pct >= 0 THEN 'up' WHEN return_pct < 0 THEN 'down' END AS direction
FROM ({MONTH_GRID_SQL})
"""

MARKET_MONTHLY_BREADTH_SQL = f"""
SELECT year, month, count(*) AS symbols, count_if(return_pct >= 0) AS ups,
  count_if(return_pct >= 0) / count(*) AS up_share, avg(return_pct) AS mean_return,
  median(return_pct) AS median_return
FROM ({MONTHLY_RETURNS_SQL}) WHERE return_pct IS NOT NULL GROUP BY year, month
"""

MONTHLY_MATRIX_SQL = f"""
SELECT symbol, year,
  max(return_pct) FILTER (WHERE month = 1) AS m01, max(return_pct) FILTER (WHERE month = 2) AS m02,
  max(return_pct) FILTER (WHERE month = 3) AS m03, max(return_pct) FILTER (WHERE month = 4) AS m04,
  max(return_pct) FILTER (WHERE month = 5) AS m05, max(return_pct) FILTER (WHERE month = 6) AS m06,
  max(return_pct) FILTER (WHERE month = 7) AS m07, max(return_pct) FILTER (WHERE month = 8) AS m08,
  max(return_pct) FILTER (WHERE month = 9) AS m09, max(return_pct) FILTER (WHERE month = 10) AS m10,
  max(return_pct) FILTER (WHERE month = 11) AS m11, max(return_pct) FILTER (WHERE month = 12) AS m12
FROM ({MONTH_GRID_SQL}) GROUP BY symbol, year
"""
