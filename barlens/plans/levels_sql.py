"""Reference SQL (DuckDB dialect) for the price-level, quality and name jobs."""

from barlens.plans.seasonal_sql import (
    best_worst_month_sql,
    data_completeness_sql,
    month_grid_sql,
    monthly_seasonality_sql,
)
from barlens.plans.technical_sql import SCANNED_BARS_SQL, analyze_sql, weekly_bars_sql, window_indicators_sql

SCAN_DAILY_BARS_SQL = SCANNED_BARS_SQL

TRAILING_WINDOW_SQL = """
SELECT symbol, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       volume
FROM daily_bars
WHERE date > DATE '2026-06-30' AND date <= DATE '2026-12-31'
"""

def price_levels_sql(scanned: str, bound: str = "2026-06-30") -> str:
    """Quote, all-time high and the close range after ``bound`` per symbol of ``scanned``."""
    return f"""
WITH b AS ({scanned})
SELECT symbol, max(date) AS latest_date, arg_max_null(close, date) AS latest_close,
       max(close) AS historical_high,
       max(close) FILTER (WHERE date > DATE '{bound}') AS high_6m,
       min(close) FILTER (WHERE date > DATE '{bound}') AS low_6m
FROM b GROUP BY symbol
"""


PRICE_LEVELS_SQL = price_levels_sql(SCANNED_BARS_SQL)

LATEST_QUOTE_SQL = f"SELECT symbol, latest_date, latest_close FROM ({PRICE_LEVELS_SQL})"
RECENT_HIGH_LOW_SQL = f"SELECT symbol, high_6m, low_6m FROM ({PRICE_LEVELS_SQL})"
def historical_high_sql(levels: str) -> str:
    """All-time high and the gap below it from the price levels statement ``levels``."""
    return f"""
SELECT symbol, historical_high,
  CASE WHEN historical_high = 0 THEN NULL ELSE (latest_close / historical_high - 1) * 100 END AS gap_to_high
FROM ({levels})
"""


HISTORICAL_HIGH_SQL = historical_high_sql(PRICE_LEVELS_SQL)

def range_position_sql(levels: str) -> str:
    """Range figures from the price levels statement ``levels``."""
    return f"""
WITH l AS ({levels}),
u AS (SELECT *, high_6m IS NOT NULL AND low_6m IS NOT NULL AND high_6m <> 0 AND low_6m <> 0 AS ok FROM l)
SELECT symbol, high_6m, low_6m, latest_close,
  CASE WHEN ok THEN (high_6m - low_6m) / low_6m * 100 END AS amplitude,
  CASE WHEN ok THEN (1 - latest_close / high_6m) * 100 END AS below_high,
  CASE WHEN ok THEN (latest_close / low_6m - 1) * 100 END AS above_low,
  CASE WHEN ok AND high_6m <> low_6m THEN (latest_close - low_6m) / (high_6m - low_6m) * 100 END AS position
FROM u
"""


RANGE_POSITION_SQL = range_position_sql(PRICE_LEVELS_SQL)

STALE_SYMBOLS_SQL = """
SELECT symbol, max(date) AS latest_date, CAST(DATE '2026-12-31' - max(date) AS INTEGER) AS days_stale,
       count(*) AS bars
FROM daily_bars WHERE date <= DATE '2026-12-31'
GROUP BY symbol HAVING max(date) < DATE '2026-12-01'
"""

TRADING_HALTS_SQL = f"""
WITH b AS ({SCANNED_BARS_SQL}),
p AS (SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS last_before, date AS first_after FROM b)
SELECT symbol, last_before, first_after, CAST(first_after - last_before AS INTEGER) AS gap_days,
  CAST(((first_after + CAST(7 - isodow(first_after) AS INTEGER))
        - (last_before + CAST(7 - isodow(last_before) AS INTEGER))) / 7 - 1 AS INTEGER)
    AS missing_weeks
FROM p WHERE first_after - last_before > 14
"""

BAR_QUALITY_REPORT_SQL = """
WITH b AS (
  SELECT *,
    (open IS NULL OR isnan(open)) AS m_open, (close IS NULL OR isnan(close)) AS m_close,
    (high IS NULL OR isnan(high)) AS m_high, (low IS NULL OR isnan(low)) AS m_low
  FROM daily_bars
)
SELECT symbol, count(*) AS rows,
  count_if(m_open OR m_close OR m_high OR m_low) AS null_price_rows,
  count_if((NOT m_open AND open <= 0) OR (NOT m_close AND close <= 0)
           OR (NOT m_high AND high <= 0) OR (NOT m_low AND low <= 0)) AS nonpositive_rows,
  count_if(NOT m_high AND NOT m_low AND high < low) AS inverted_rows,
  count_if(volume IS NULL) AS null_volume_rows,
  count_if(isodow(date) IN (6, 7)) AS weekend_rows,
  count_if(date < DATE '2015-01-01') AS before_start_rows,
  min(date) AS first_date, max(date) AS last_date
FROM b GROUP BY symbol
"""

SECURITY_NAMES_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM daily_bars),
n AS (SELECT symbol, arg_min(value, row_no) AS name FROM security_info WHERE item = '股票简称' GROUP BY symbol)
SELECT s.symbol, coalesce(n.name, '未知股票(' || s.symbol || ')') AS name
FROM s LEFT JOIN n USING (symbol)
"""


def symbol_overview_sql(scanned: str, bound: str = "2026-06-30", grid_end: str = "2027-01-01", expected: int = 144) -> str:
    """Dashboard row per symbol of ``scanned`` (trailing range after ``bound``, grid up to ``grid_end``)."""
    return f"""
WITH l AS ({range_position_sql(price_levels_sql(scanned, bound))}),
q AS ({f"SELECT symbol, latest_date, latest_close FROM ({price_levels_sql(scanned, bound)})"}),
h AS ({historical_high_sql(price_levels_sql(scanned, bound))}),
n AS (SELECT symbol, arg_min(value, row_no) AS name FROM security_info WHERE item = '股票简称' GROUP BY symbol),
c AS ({data_completeness_sql(month_grid_sql(scanned, grid_end), expected)}),
a AS ({analyze_sql(weekly_bars_sql(scanned))}),
w AS ({window_indicators_sql(weekly_bars_sql(scanned))}),
b AS ({best_worst_month_sql(monthly_seasonality_sql(month_grid_sql(scanned, grid_end)))})
SELECT l.symbol, coalesce(n.name, '未知股票(' || l.symbol || ')') AS name, q.latest_date, q.latest_close,
       l.high_6m, l.low_6m, l.amplitude, l.below_high, l.above_low, l.position,
       h.historical_high, h.gap_to_high, c.valid_months, CAST(c.expected_months AS INTEGER) AS expected_months,
       a.score, a.recommendation, w.volume_ratio,
       b.best_month, b.best_up_prob, b.worst_month, b.worst_up_prob
FROM l
JOIN q USING (symbol)
JOIN h USING (symbol)
LEFT JOIN n USING (symbol)
LEFT JOIN c USING (symbol)
LEFT JOIN a USING (symbol)
LEFT JOIN w ON w.symbol = a.symbol AND w.week_end = a.week_end
LEFT JOIN b USING (symbol)
"""


SYMBOL_OVERVIEW_SQL = symbol_overview_sql(SCANNED_BARS_SQL)
