"""Reference SQL (DuckDB dialect) for the weekly technical jobs.

Each constant states what one job returns, written independently of the
Spark code from the definitions: plain aggregates and window functions, and
a recursive CTE for the exponential averages. The tables are views named
after the input tables. The tests compare every job with its statement.
The ``*_sql`` builders take the statement of their input, so the same chain
also states the results over another bar store or date range.
"""


def scanned_bars_sql(source: str = "daily_bars", as_of: str = "2026-12-31") -> str:
    """Daily bars of ``source`` from 2015-01-01 to ``as_of`` with NaN as NULL."""
    return f"""
SELECT symbol, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       volume,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month
FROM {source}
WHERE date BETWEEN DATE '2015-01-01' AND DATE '{as_of}'
"""


# Daily bars in the default range with NaN as NULL.
SCANNED_BARS_SQL = scanned_bars_sql()


def weekly_bars_sql(scanned: str) -> str:
    """Monday-to-Sunday weekly bars of the daily bars statement ``scanned``."""
    return f"""
WITH b AS ({scanned}),
w AS (
  SELECT symbol, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS week_end,
         arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
         max(high) AS high,
         min(low) AS low,
         arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM b GROUP BY 1, 2
)
SELECT * FROM w
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
"""


WEEKLY_BARS_SQL = weekly_bars_sql(SCANNED_BARS_SQL)

_FRAME = "OVER (PARTITION BY symbol ORDER BY week_end ROWS BETWEEN {p} PRECEDING AND CURRENT ROW)"


def window_indicators_sql(weekly: str) -> str:
    """Row-frame indicators of the weekly bars statement ``weekly``."""
    # Weekly rows numbered per symbol with the lagged closes the indicators need.
    numbered = f"""
WITH wk AS ({weekly}),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY week_end) AS k,
         lag(close) OVER (PARTITION BY symbol ORDER BY week_end) AS prev_close,
         lag(close, 8) OVER (PARTITION BY symbol ORDER BY week_end) AS close_8
  FROM wk
),
m AS (
  SELECT *, coalesce(close - prev_close, 0) AS d,
         greatest(high - low, coalesce(abs(high - prev_close), high - low),
                  coalesce(abs(low - prev_close), high - low)) AS true_range
  FROM n
)
"""
    return numbered + f""",
r AS (
  SELECT *,
    CASE WHEN k >= 12 THEN avg(CASE WHEN d > 0 THEN d ELSE 0 END) {_FRAME.format(p=11)} END AS gain,
    CASE WHEN k >= 12 THEN avg(CASE WHEN d < 0 THEN -d ELSE 0 END) {_FRAME.format(p=11)} END AS loss,
    CASE WHEN k >= 20 THEN avg(close) {_FRAME.format(p=19)} END AS bb_middle,
    CASE WHEN k >= 20 THEN stddev_samp(close) {_FRAME.format(p=19)} END AS bb_sd,
    CASE WHEN k >= 14 THEN avg(true_range) {_FRAME.format(p=13)} END AS atr,
    CASE WHEN k >= 12 THEN avg(volume) {_FRAME.format(p=11)} END AS volume_ma
  FROM m
)
SELECT symbol, week_end, open, high, low, close, volume, k, prev_close, true_range,
  CASE WHEN loss = 0 THEN (CASE WHEN gain > 0 THEN 100.0 END)
       ELSE 100 - 100 / (1 + gain / loss) END AS rsi,
  bb_middle + 2 * bb_sd AS bb_upper, bb_middle, bb_middle - 2 * bb_sd AS bb_lower,
  atr,
  CASE WHEN close = 0 THEN NULL ELSE atr / close * 100 END AS volatility,
  volume_ma,
  CASE WHEN volume_ma = 0 THEN NULL ELSE volume / volume_ma END AS volume_ratio,
  CASE WHEN close_8 = 0 THEN NULL ELSE (close / close_8 - 1) * 100 END AS roc,
  CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close * 100 END AS price_change
FROM r
"""


WINDOW_INDICATORS_SQL = window_indicators_sql(WEEKLY_BARS_SQL)

RSI_SQL = f"SELECT symbol, week_end, rsi FROM ({WINDOW_INDICATORS_SQL})"
BOLLINGER_BANDS_SQL = f"SELECT symbol, week_end, bb_upper, bb_middle, bb_lower FROM ({WINDOW_INDICATORS_SQL})"
TRUE_RANGE_SQL = f"SELECT symbol, week_end, true_range FROM ({WINDOW_INDICATORS_SQL})"
ATR_SQL = f"SELECT symbol, week_end, atr FROM ({WINDOW_INDICATORS_SQL})"
VOLATILITY_SQL = f"SELECT symbol, week_end, volatility FROM ({WINDOW_INDICATORS_SQL})"
VOLUME_RATIO_SQL = f"SELECT symbol, week_end, volume_ma, volume_ratio FROM ({WINDOW_INDICATORS_SQL})"
RATE_OF_CHANGE_SQL = f"SELECT symbol, week_end, roc FROM ({WINDOW_INDICATORS_SQL})"
WEEKLY_CHANGE_SQL = f"SELECT symbol, week_end, price_change FROM ({WINDOW_INDICATORS_SQL})"

def ema_family_sql(weekly: str) -> str:
    """The exponential averages of ``weekly`` by recursion over each symbol's numbered weeks."""
    return f"""
WITH RECURSIVE wk AS ({weekly}),
n AS (SELECT symbol, week_end, close, row_number() OVER (PARTITION BY symbol ORDER BY week_end) AS k FROM wk),
e(symbol, k, week_end, close, e4, e12, e24, e6, e13, sig) AS (
  SELECT symbol, k, week_end, close, close, close, close, close, close, CAST(0 AS DOUBLE) FROM n WHERE k = 1
  UNION ALL
  SELECT n.symbol, n.k, n.week_end, n.close,
    e.e4 + (2.0::DOUBLE / 5) * (n.close - e.e4),
    e.e12 + (2.0::DOUBLE / 13) * (n.close - e.e12),
    e.e24 + (2.0::DOUBLE / 25) * (n.close - e.e24),
    e.e6 + (2.0::DOUBLE / 7) * (n.close - e.e6),
    e.e13 + (2.0::DOUBLE / 14) * (n.close - e.e13),
    e.sig + (2.0::DOUBLE / 6) * (((e.e6 + (2.0::DOUBLE / 7) * (n.close - e.e6))
                                 - (e.e13 + (2.0::DOUBLE / 14) * (n.close - e.e13))) - e.sig)
  FROM e JOIN n ON n.symbol = e.symbol AND n.k = e.k + 1
)
SELECT symbol, week_end, close, e4 AS ema_short, e12 AS ema_medium, e24 AS ema_long,
       e6 - e13 AS macd, sig AS macd_signal_line, (e6 - e13) - sig AS macd_hist
FROM e
"""


EMA_FAMILY_SQL = ema_family_sql(WEEKLY_BARS_SQL)

EMA_SQL = f"SELECT symbol, week_end, close, ema_short, ema_medium, ema_long FROM ({EMA_FAMILY_SQL})"
MACD_SQL = f"SELECT symbol, week_end, macd, macd_signal_line, macd_hist FROM ({EMA_FAMILY_SQL})"

INDICATOR_TABLE_SQL = f"""
SELECT w.symbol, w.week_end, w.open, w.high, w.low, w.close, w.volume,
       e.ema_short, e.ema_medium, e.ema_long, w.rsi, e.macd, e.macd_signal_line, e.macd_hist,
       w.bb_upper, w.bb_middle, w.bb_lower, w.volume_ma, w.volume_ratio, w.atr, w.volatility, w.roc
FROM ({WINDOW_INDICATORS_SQL}) w JOIN ({EMA_FAMILY_SQL}) e USING (symbol, week_end)
"""

# Every weekly row scored, with the number of weeks and the weekly change.
SCORED_WEEKS_SQL = f"""
SELECT w.symbol, w.week_end, w.k, w.close, w.price_change, w.rsi, w.volume_ratio,
  (CASE WHEN e.ema_short > e.ema_medium THEN 15 ELSE 0 END
   + CASE WHEN e.ema_medium > e.ema_long THEN 15 ELSE 0 END) AS trend_points,
  (CASE WHEN w.rsi >= 30 AND w.rsi <= 70 THEN 20 WHEN w.rsi < 30 THEN 15 ELSE 0 END) AS rsi_points,
  (CASE WHEN e.macd > e.macd_signal_line THEN 20 ELSE 0 END) AS macd_points,
  (CASE WHEN w.volume_ratio > 1.5 THEN 30 WHEN w.volume_ratio > 1 THEN 15 ELSE 0 END) AS volume_points,
  CASE WHEN e.ema_short > e.ema_medium THEN 'UP' ELSE 'DOWN' END AS ma_trend,
  CASE WHEN e.macd > e.macd_signal_line THEN 'BUY' ELSE 'SELL' END AS macd_signal,
  CASE WHEN w.volume_ratio > 1.5 THEN 'HIGH' ELSE 'NORMAL' END AS volume_status
FROM ({WINDOW_INDICATORS_SQL}) w JOIN ({EMA_FAMILY_SQL}) e USING (symbol, week_end)
"""

_WITH_SCORE = f"""
SELECT *, CAST(trend_points + rsi_points + macd_points + volume_points AS INTEGER) AS score,
  CASE WHEN trend_points + rsi_points + macd_points + volume_points >= 80 THEN 'STRONG_BUY'
       WHEN trend_points + rsi_points + macd_points + volume_points >= 60 THEN 'BUY'
       WHEN trend_points + rsi_points + macd_points + volume_points >= 40 THEN 'HOLD'
       WHEN trend_points + rsi_points + macd_points + volume_points >= 20 THEN 'SELL'
       ELSE 'STRONG_SELL' END AS recommendation
FROM ({SCORED_WEEKS_SQL})
"""

_LAST_WEEK = f"""
SELECT * FROM ({_WITH_SCORE}) s
WHERE week_end = (SELECT max(week_end) FROM ({WEEKLY_BARS_SQL}) x WHERE x.symbol = s.symbol)
"""

ANALYZE_SQL = f"""
SELECT symbol, week_end, score, close AS price, price_change, ma_trend, rsi, macd_signal,
       volume_status, recommendation
FROM ({_LAST_WEEK}) WHERE k >= 2
"""

TECHNICAL_SCORE_SQL = f"""
SELECT symbol, week_end, CAST(trend_points AS INTEGER) AS trend_points, CAST(rsi_points AS INTEGER) AS rsi_points,
       CAST(macd_points AS INTEGER) AS macd_points, CAST(volume_points AS INTEGER) AS volume_points, score
FROM ({_LAST_WEEK})
"""

SIGNALS_SQL = f"SELECT symbol, week_end, ma_trend, macd_signal, volume_status FROM ({_LAST_WEEK})"

SCORE_TIMELINE_SQL = f"""
SELECT symbol, week_end, close, price_change, score, recommendation, ma_trend, macd_signal, volume_status
FROM ({_WITH_SCORE}) WHERE k >= 2
"""

CHART_SERIES_SQL = f"""
SELECT w.symbol, w.week_end, w.close, e.ema_short, e.ema_medium, e.ema_long, e.macd, e.macd_signal_line,
       e.macd_hist, w.rsi, w.volume, w.volume_ma, w.roc, w.price_change,
       e.macd_hist >= 0 AS hist_up,
       coalesce(w.close >= w.prev_close, false) AS close_up,
       CASE WHEN w.rsi > 70 THEN 'high' WHEN w.rsi < 30 THEN 'low' WHEN w.rsi IS NOT NULL THEN 'mid' END AS rsi_zone,
       w.roc >= 0 AS roc_up, w.price_change >= 0 AS change_up
FROM ({WINDOW_INDICATORS_SQL}) w JOIN ({EMA_FAMILY_SQL}) e USING (symbol, week_end)
"""

LATEST_WEEK_SQL = f"""
SELECT symbol, week_end, close, volume, ema_short, ema_medium, ema_long, rsi, macd, macd_signal_line, macd_hist,
       bb_upper, bb_middle, bb_lower, volume_ma, volume_ratio, atr, volatility, roc
FROM ({INDICATOR_TABLE_SQL}) t
WHERE week_end = (SELECT max(week_end) FROM ({WEEKLY_BARS_SQL}) x WHERE x.symbol = t.symbol)
"""

RECENT_WEEKS_SQL = f"""
SELECT * FROM (
  SELECT t.symbol, t.week_end,
         CAST(row_number() OVER (PARTITION BY t.symbol ORDER BY t.week_end DESC) AS INTEGER) AS age,
         t.close, t.ema_short, t.ema_medium, t.ema_long, t.rsi, t.macd, t.macd_signal_line, t.volume_ratio,
         t.volatility, t.roc, c.price_change
  FROM ({INDICATOR_TABLE_SQL}) t JOIN ({WEEKLY_CHANGE_SQL}) c USING (symbol, week_end)
) WHERE age <= 20
"""

RECOMMENDATION_SQL = f"""
SELECT symbol, score, recommendation,
  CASE recommendation WHEN 'STRONG_BUY' THEN '强烈推荐买入(周线)' WHEN 'BUY' THEN '建议买入(周线)'
       WHEN 'HOLD' THEN '观望(周线)' WHEN 'SELL' THEN '建议卖出(周线)' ELSE '强烈建议卖出(周线)' END AS label_zh
FROM ({_LAST_WEEK})
"""

RECOMMENDATION_CHANGES_SQL = f"""
SELECT symbol, week_end, previous_recommendation, recommendation, previous_score, score FROM (
  SELECT symbol, week_end, recommendation, score,
         lag(recommendation) OVER (PARTITION BY symbol ORDER BY week_end) AS previous_recommendation,
         lag(score) OVER (PARTITION BY symbol ORDER BY week_end) AS previous_score
  FROM ({SCORE_TIMELINE_SQL})
) WHERE previous_recommendation IS NOT NULL AND recommendation <> previous_recommendation
"""

RECOMMENDATION_DISTRIBUTION_SQL = f"""
SELECT week_end, recommendation, count(*) AS symbols, avg(score) AS mean_score,
       count(*) / sum(count(*)) OVER (PARTITION BY week_end) AS share
FROM ({SCORE_TIMELINE_SQL}) GROUP BY week_end, recommendation
"""

TOP_SCORED_SYMBOLS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY a.score DESC, w.volume_ratio DESC NULLS LAST, a.symbol) AS INTEGER) AS rank,
         a.symbol, a.score, a.recommendation, a.price, a.price_change, w.volume_ratio
  FROM ({ANALYZE_SQL}) a JOIN ({WINDOW_INDICATORS_SQL}) w ON w.symbol = a.symbol AND w.week_end = a.week_end
) WHERE rank <= 50
"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH s AS ({_WITH_SCORE}),
f AS (
  SELECT recommendation, k,
         CASE WHEN close = 0 THEN NULL
              ELSE (lead(close, 4) OVER (PARTITION BY symbol ORDER BY week_end) / close - 1) * 100 END AS fwd
  FROM s
)
SELECT recommendation, count(*) AS signals, avg(fwd) AS mean_fwd, count_if(fwd > 0) / count(*) AS up_share,
       median(fwd) AS median_fwd
FROM f WHERE k >= 2 AND fwd IS NOT NULL GROUP BY recommendation
"""

EXPORT_INDICATOR_HISTORY_SQL = f"""
SELECT symbol, week_end, CAST(year(week_end) AS INTEGER) AS year, close, ema_short, ema_medium, ema_long, rsi,
       macd, macd_signal_line, macd_hist, bb_upper, bb_middle, bb_lower, volume_ma, volume_ratio, atr,
       volatility, roc
FROM ({INDICATOR_TABLE_SQL})
"""


def analyze_sql(weekly: str) -> str:
    """Latest weekly report per symbol (two weekly bars at least) of the weekly bars statement ``weekly``."""
    scored = f"""
SELECT w.symbol, w.week_end, w.k, w.close, w.price_change, w.rsi, w.volume_ratio,
  (CASE WHEN e.ema_short > e.ema_medium THEN 15 ELSE 0 END
   + CASE WHEN e.ema_medium > e.ema_long THEN 15 ELSE 0 END) AS trend_points,
  (CASE WHEN w.rsi >= 30 AND w.rsi <= 70 THEN 20 WHEN w.rsi < 30 THEN 15 ELSE 0 END) AS rsi_points,
  (CASE WHEN e.macd > e.macd_signal_line THEN 20 ELSE 0 END) AS macd_points,
  (CASE WHEN w.volume_ratio > 1.5 THEN 30 WHEN w.volume_ratio > 1 THEN 15 ELSE 0 END) AS volume_points,
  CASE WHEN e.ema_short > e.ema_medium THEN 'UP' ELSE 'DOWN' END AS ma_trend,
  CASE WHEN e.macd > e.macd_signal_line THEN 'BUY' ELSE 'SELL' END AS macd_signal,
  CASE WHEN w.volume_ratio > 1.5 THEN 'HIGH' ELSE 'NORMAL' END AS volume_status
FROM ({window_indicators_sql(weekly)}) w JOIN ({ema_family_sql(weekly)}) e USING (symbol, week_end)
"""
    with_score = f"""
SELECT *, CAST(trend_points + rsi_points + macd_points + volume_points AS INTEGER) AS score,
  CASE WHEN trend_points + rsi_points + macd_points + volume_points >= 80 THEN 'STRONG_BUY'
       WHEN trend_points + rsi_points + macd_points + volume_points >= 60 THEN 'BUY'
       WHEN trend_points + rsi_points + macd_points + volume_points >= 40 THEN 'HOLD'
       WHEN trend_points + rsi_points + macd_points + volume_points >= 20 THEN 'SELL'
       ELSE 'STRONG_SELL' END AS recommendation
FROM ({scored})
"""
    last_week = f"""
SELECT * FROM ({with_score}) s
WHERE week_end = (SELECT max(week_end) FROM ({weekly}) x WHERE x.symbol = s.symbol)
"""
    return f"""
SELECT symbol, week_end, score, close AS price, price_change, ma_trend, rsi, macd_signal,
       volume_status, recommendation
FROM ({last_week}) WHERE k >= 2
"""
