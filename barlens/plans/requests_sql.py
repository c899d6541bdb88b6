"""Reference SQL (DuckDB dialect) for the watchlist jobs."""

from barlens.plans.technical_sql import ANALYZE_SQL, WEEKLY_BARS_SQL

# Characters with the Unicode White_Space property, as a regular-expression class.
_WHITE_SPACE = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PARSE_WATCHLIST_SQL = f"""
WITH lines AS (
  SELECT list_id,
         unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS n
  FROM watchlist_text WHERE text IS NOT NULL
),
trimmed AS (
  SELECT list_id, n, regexp_replace(line, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g') AS entry FROM lines
)
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY n) AS INTEGER) AS position, entry
FROM trimmed WHERE entry <> ''
"""

_ENTRIES = f"""
SELECT list_id, position, entry,
       CASE WHEN regexp_replace(entry, '[^0-9]', '', 'g') = '' THEN NULL
            ELSE substr(regexp_replace(entry, '[^0-9]', '', 'g'), 1, 6) END AS symbol
FROM ({PARSE_WATCHLIST_SQL})
"""

WATCHLIST_SYMBOL_POPULARITY_SQL = f"""
SELECT symbol, count(DISTINCT list_id) AS lists, count(*) AS entries
FROM ({_ENTRIES}) WHERE symbol IS NOT NULL GROUP BY symbol
"""

BATCH_ANALYZE_SQL = f"""
WITH e AS ({_ENTRIES}),
present AS (SELECT DISTINCT symbol FROM daily_bars WHERE date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'),
weeks AS (SELECT symbol, count(*) AS n FROM ({WEEKLY_BARS_SQL}) GROUP BY symbol),
a AS ({ANALYZE_SQL})
SELECT e.list_id, e.position, e.entry, e.symbol,
  CASE WHEN e.symbol IS NULL THEN 'invalid'
       WHEN p.symbol IS NULL THEN 'no_data'
       WHEN coalesce(w.n, 0) < 2 THEN 'insufficient_history'
       ELSE 'ok' END AS status,
  a.score, a.price, a.price_change, a.ma_trend, a.rsi, a.macd_signal, a.volume_status, a.recommendation
FROM e
LEFT JOIN present p ON p.symbol = e.symbol
LEFT JOIN weeks w ON w.symbol = e.symbol
LEFT JOIN a ON a.symbol = e.symbol
"""

WATCHLIST_COVERAGE_SQL = f"""
SELECT list_id, count(*) AS entries,
  count_if(status = 'ok') AS ok, count_if(status = 'invalid') AS invalid,
  count_if(status = 'no_data') AS no_data, count_if(status = 'insufficient_history') AS insufficient,
  count(DISTINCT symbol) AS distinct_symbols, count(symbol) - count(DISTINCT symbol) AS duplicate_entries
FROM ({BATCH_ANALYZE_SQL}) GROUP BY list_id
"""


def _empty(value: str, kind: str) -> str:
    """SQL test for a missing key or a JSON value that is null, false, 0, '', [] or {}."""
    return (
        f"({kind} IS NULL OR {kind} = 'NULL'"
        f" OR ({kind} = 'BOOLEAN' AND CAST({value} AS VARCHAR) = 'false')"
        f" OR ({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST({value} AS DOUBLE) = 0)"
        f" OR ({kind} = 'VARCHAR' AND json_extract_string({value}, '$') = '')"
        f" OR ({kind} = 'ARRAY' AND json_array_length({value}) = 0)"
        f" OR ({kind} = 'OBJECT' AND CAST({value} AS VARCHAR) = '{{}}'))"
    )


def _plain(text: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"CASE WHEN {digits} = '' THEN NULL ELSE substr({digits}, 1, 6) END"


_STATUS_FACTS = f"""
present AS (SELECT DISTINCT symbol FROM daily_bars WHERE date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'),
weeks AS (SELECT symbol, count(*) AS n FROM ({WEEKLY_BARS_SQL}) GROUP BY symbol),
a AS ({ANALYZE_SQL})
"""

_STATUS = """CASE WHEN r.symbol IS NULL THEN 'invalid' WHEN p.symbol IS NULL THEN 'no_data'
       WHEN coalesce(w.n, 0) < 2 THEN 'insufficient_history' ELSE 'ok' END"""

API_ANALYZE_SQL = f"""
WITH j AS (
  SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests WHERE route = '/api/analyze'
),
q AS (
  SELECT request_id, received_at,
         coalesce(json_type(j) = 'OBJECT', false) AS body_ok,
         json_extract(j, '$.stock_code') AS v,
         json_type(j, '$.stock_code') AS kind
  FROM j
),
r AS (
  SELECT request_id, received_at,
         CASE WHEN NOT body_ok THEN 'bad_body' WHEN {_empty('v', 'kind')} THEN 'missing' ELSE 'code' END AS outcome,
         CASE WHEN kind = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS code_text
  FROM q
),
r2 AS (SELECT request_id, received_at, outcome, CASE WHEN outcome = 'code' THEN {_plain('code_text')} END AS symbol FROM r),
{_STATUS_FACTS}
SELECT r.request_id,
  CAST(CASE WHEN r.outcome = 'missing' THEN 400 WHEN r.outcome = 'bad_body' THEN 500
            WHEN {_STATUS} = 'ok' THEN 200 ELSE 500 END AS INTEGER) AS http_status,
  r.symbol,
  a.score, a.price, a.price_change, a.ma_trend, a.rsi, a.macd_signal, a.volume_status, a.recommendation,
  CASE WHEN r.outcome = 'missing' THEN '请提供股票代码'
       WHEN r.outcome = 'bad_body' THEN 'invalid request body'
       WHEN r.symbol IS NULL THEN 'invalid stock code'
       WHEN p.symbol IS NULL THEN 'no data for stock code'
       WHEN coalesce(w.n, 0) < 2 THEN 'not enough weekly bars' END AS error
FROM r2 r
LEFT JOIN present p ON p.symbol = r.symbol
LEFT JOIN weeks w ON w.symbol = r.symbol
LEFT JOIN a ON a.symbol = r.symbol AND r.outcome = 'code'
"""

_BATCH_REQUESTS = f"""
SELECT request_id, received_at,
  CASE WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'bad_body'
       WHEN {_empty("json_extract(j, '$.stock_list')", "json_type(j, '$.stock_list')")} THEN 'missing'
       WHEN json_type(j, '$.stock_list') <> 'ARRAY' THEN 'not_list'
       ELSE 'list' END AS outcome,
  j AS body
FROM (SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS j
      FROM api_requests WHERE route = '/api/batch-analyze')
"""

API_BATCH_ANALYZE_SQL = f"""
WITH b AS ({_BATCH_REQUESTS}),
items AS (
  SELECT request_id, CAST(generate_subscripts(json_extract(body, '$.stock_list[*]'), 1) AS INTEGER) AS position,
         unnest(json_extract(body, '$.stock_list[*]')) AS item
  FROM b WHERE outcome = 'list'
),
r AS (
  SELECT request_id, position,
         CASE WHEN json_type(item) = 'VARCHAR' THEN json_extract_string(item, '$') ELSE CAST(item AS VARCHAR) END AS entry
  FROM items
),
r2 AS (SELECT request_id, position, entry, {_plain('entry')} AS symbol FROM r),
{_STATUS_FACTS}
SELECT r.request_id, r.position, 200 AS http_status, r.entry, r.symbol, {_STATUS} AS status,
  a.score, a.price, a.price_change, a.ma_trend, a.rsi, a.macd_signal, a.volume_status, a.recommendation,
  CAST(NULL AS VARCHAR) AS error
FROM r2 r
LEFT JOIN present p ON p.symbol = r.symbol
LEFT JOIN weeks w ON w.symbol = r.symbol
LEFT JOIN a ON a.symbol = r.symbol
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), CASE WHEN outcome = 'missing' THEN 400 ELSE 500 END, NULL, NULL, NULL,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  CASE outcome WHEN 'missing' THEN '请提供股票代码列表' WHEN 'bad_body' THEN 'invalid request body'
       ELSE 'stock_list must be an array' END
FROM b WHERE outcome <> 'list'
"""

API_REQUEST_SUMMARY_SQL = f"""
WITH s AS (
  SELECT request_id, http_status FROM ({API_ANALYZE_SQL})
  UNION ALL
  SELECT DISTINCT request_id, http_status FROM ({API_BATCH_ANALYZE_SQL})
)
SELECT CAST(timezone('UTC', q.received_at) AS DATE) AS day, q.route, CAST(s.http_status AS INTEGER) AS http_status,
       count(*) AS requests
FROM s JOIN api_requests q USING (request_id)
GROUP BY 1, 2, 3
"""
