"""Reference SQL (DuckDB dialect) for the vendor feed jobs."""

from barlens.plans.levels_sql import symbol_overview_sql
from barlens.plans.technical_sql import analyze_sql, scanned_bars_sql, weekly_bars_sql

# Feed rows with plain code, strict date and the first failed rule (NULL when valid).
CHECKED_FEED_SQL = r"""
SELECT *,
  CASE WHEN regexp_replace(symbol, '[^0-9]', '', 'g') = '' THEN NULL
       ELSE substr(regexp_replace(symbol, '[^0-9]', '', 'g'), 1, 6) END AS code,
  CASE WHEN regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END AS d,
  CASE
    WHEN regexp_replace(symbol, '[^0-9]', '', 'g') = '' THEN 'bad_code'
    WHEN NOT coalesce(regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(bar_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
    WHEN close IS NULL OR isnan(close) THEN 'missing_close'
    WHEN (open IS NOT NULL AND NOT isnan(open) AND open <= 0) OR (close <= 0)
      OR (high IS NOT NULL AND NOT isnan(high) AND high <= 0)
      OR (low IS NOT NULL AND NOT isnan(low) AND low <= 0) THEN 'bad_price'
  END AS reason
FROM bar_feed
"""

FEED_QUARANTINE_SQL = f"""
SELECT fetch_id, fetched_at, symbol, bar_date, reason FROM ({CHECKED_FEED_SQL}) WHERE reason IS NOT NULL
"""

VALID_FEED_SQL = f"""
SELECT code AS symbol, d AS date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open, close,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  volume, CASE WHEN isnan(pct_change) THEN NULL ELSE pct_change END AS change, fetch_id, fetched_at
FROM ({CHECKED_FEED_SQL}) WHERE reason IS NULL
"""

NORMALIZE_SYMBOLS_SQL = r"""
SELECT code,
  CASE WHEN regexp_replace(code, '[^0-9]', '', 'g') = '' THEN NULL
       ELSE substr(regexp_replace(code, '[^0-9]', '', 'g'), 1, 6) END AS symbol,
  regexp_replace(code, '[^0-9]', '', 'g') <> '' AS is_valid
FROM (SELECT DISTINCT symbol AS code FROM bar_feed)
"""

FEED_LATEST_BARS_SQL = f"""
WITH v AS ({VALID_FEED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(DISTINCT fetch_id) OVER (PARTITION BY symbol, date) AS versions FROM v)
SELECT symbol, date, open, close, high, low, volume, change, fetch_id, fetched_at, versions FROM r WHERE rn = 1
"""

FEED_FRESHNESS_SQL = f"""
SELECT symbol, count(DISTINCT fetch_id) AS fetches, count(*) AS valid_rows, count(DISTINCT date) AS distinct_bars,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, max(date) AS newest_bar_date
FROM ({VALID_FEED_SQL}) GROUP BY symbol
"""

LATE_FEED_ROWS_SQL = f"""
SELECT symbol, count(*) AS late_rows, min(date) AS oldest_date, count(DISTINCT fetch_id) AS late_fetches
FROM ({VALID_FEED_SQL})
WHERE CAST(timezone('UTC', fetched_at) AS DATE) - date > 30
GROUP BY symbol
"""

DUPLICATE_FEED_FILES_SQL = """
WITH c AS (
  SELECT fetch_id, count(*) AS copies
  FROM bar_feed
  GROUP BY fetch_id, fetched_at, symbol, bar_date, open, close, high, low, volume, amount, amplitude,
           pct_change, price_change, turnover_rate
)
SELECT fetch_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows FROM c
GROUP BY fetch_id HAVING max(copies) > 1
"""

BAR_CORRECTIONS_SQL = f"""
WITH f AS ({FEED_LATEST_BARS_SQL}),
s AS (SELECT symbol, date,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low, volume FROM daily_bars)
SELECT f.symbol, f.date, s.open AS old_open, f.open AS new_open, s.close AS old_close, f.close AS new_close,
       s.high AS old_high, f.high AS new_high, s.low AS old_low, f.low AS new_low,
       s.volume AS old_volume, f.volume AS new_volume, f.fetched_at
FROM f JOIN s USING (symbol, date)
WHERE s.open IS DISTINCT FROM f.open OR s.close IS DISTINCT FROM f.close OR s.high IS DISTINCT FROM f.high
   OR s.low IS DISTINCT FROM f.low OR s.volume IS DISTINCT FROM f.volume
"""

INGEST_BAR_FEED_SQL = f"""
WITH f AS ({FEED_LATEST_BARS_SQL})
SELECT symbol, date, open, close, high, low, volume, change FROM f
UNION ALL
SELECT symbol, date,
  CASE WHEN isnan(open) THEN NULL ELSE open END, CASE WHEN isnan(close) THEN NULL ELSE close END,
  CASE WHEN isnan(high) THEN NULL ELSE high END, CASE WHEN isnan(low) THEN NULL ELSE low END,
  volume, CASE WHEN isnan(change) THEN NULL ELSE change END
FROM daily_bars d WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.symbol = d.symbol AND f.date = d.date)
"""

NORMALIZE_BARS_SQL = r"""
SELECT fetch_id, fetched_at, symbol,
  CASE WHEN regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END
    AS date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  volume,
  CASE WHEN isnan(pct_change) THEN NULL ELSE pct_change END AS change,
  CAST(year(CASE WHEN regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END) AS INTEGER) AS year,
  CAST(month(CASE WHEN regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END) AS INTEGER) AS month,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
  CASE WHEN isnan(amplitude) THEN NULL ELSE amplitude END AS amplitude,
  CASE WHEN isnan(price_change) THEN NULL ELSE price_change END AS price_change,
  CASE WHEN isnan(turnover_rate) THEN NULL ELSE turnover_rate END AS turnover_rate
FROM bar_feed
"""

FEED_WEEKLY_BARS_SQL = f"""
WITH m AS ({INGEST_BAR_FEED_SQL}),
b AS (SELECT * FROM m WHERE date BETWEEN DATE '2015-01-01' AND DATE '2027-01-08'),
w AS (
  SELECT symbol, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS week_end,
         arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM b GROUP BY 1, 2
),
t AS (SELECT DISTINCT symbol, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS week_end
      FROM ({FEED_LATEST_BARS_SQL}))
SELECT w.* FROM w JOIN t USING (symbol, week_end)
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
"""

STREAMING_LATEST_QUOTE_SQL = f"""
SELECT symbol, date, close, fetch_id, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM ({FEED_LATEST_BARS_SQL})
) WHERE rn = 1
"""

# The weekly report over the store after the upsert (through the feed's horizon), for codes with valid feed rows.
REFRESH_REPORTS_SQL = f"""
SELECT * FROM ({analyze_sql(weekly_bars_sql(scanned_bars_sql(f"({INGEST_BAR_FEED_SQL}) AS merged", "2027-01-08")))})
WHERE symbol IN (SELECT symbol FROM ({VALID_FEED_SQL}))
"""

# The dashboard rows over the store after the upsert: as of 2027-01-08, so the six-month window starts
# after 2026-07-08, the month grid runs through January 2027 and 156 months are expected.
REFRESH_OVERVIEW_SQL = f"""
SELECT * FROM ({symbol_overview_sql(
    scanned_bars_sql(f"({INGEST_BAR_FEED_SQL}) AS merged", "2027-01-08"), "2026-07-08", "2027-02-01", 156)})
WHERE symbol IN (SELECT symbol FROM ({VALID_FEED_SQL}))
"""

FEED_STORE_COMPACTION_SQL = """
WITH followed AS (
    SELECT *, lead(version_id) OVER later AS superseded_by, lead(committed_at) OVER later AS superseded_at
    FROM store_versions
    WINDOW later AS (PARTITION BY store, bucket ORDER BY committed_at, version_id)
)
SELECT version_id, store, bucket, superseded_by, bytes
FROM followed AS v
WHERE superseded_by IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM refresh_runs AS r
    WHERE r.ended_at IS NULL AND r.store = v.store AND r.started_at >= v.committed_at AND r.started_at < v.superseded_at
)
"""
