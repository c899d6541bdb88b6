"""Fixed schemas of the input tables.

Reading with an explicit schema skips inference, keeps column types stable
when a vendor file is odd, and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DAILY_BARS = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("volume", LongType()),
    ("change", DoubleType()),
)

BAR_FEED = _schema(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("symbol", StringType()),
    ("bar_date", StringType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("volume", LongType()),
    ("amount", DoubleType()),
    ("amplitude", DoubleType()),
    ("pct_change", DoubleType()),
    ("price_change", DoubleType()),
    ("turnover_rate", DoubleType()),
)

SECURITY_INFO = _schema(
    ("symbol", StringType()),
    ("row_no", IntegerType()),
    ("item", StringType()),
    ("value", StringType()),
)

WATCHLIST_TEXT = _schema(("list_id", StringType()), ("text", StringType()))

API_REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("route", StringType()),
    ("body", StringType()),
)

STORE_VERSIONS = _schema(
    ("version_id", LongType()),
    ("store", StringType()),
    ("bucket", IntegerType()),
    ("committed_at", TimestampType()),
    ("bars", LongType()),
    ("bytes", LongType()),
)

REFRESH_RUNS = _schema(
    ("run_id", LongType()),
    ("store", StringType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
)

TABLES = {
    "daily_bars": DAILY_BARS,
    "bar_feed": BAR_FEED,
    "security_info": SECURITY_INFO,
    "watchlist_text": WATCHLIST_TEXT,
    "api_requests": API_REQUESTS,
    "store_versions": STORE_VERSIONS,
    "refresh_runs": REFRESH_RUNS,
}

# Shape of the report columns shared by the analysis outputs.
REPORT_FIELDS = [
    ("score", IntegerType()),
    ("price", DoubleType()),
    ("price_change", DoubleType()),
    ("ma_trend", StringType()),
    ("rsi", DoubleType()),
    ("macd_signal", StringType()),
    ("volume_status", StringType()),
    ("recommendation", StringType()),
]

__all__ = [
    "API_REQUESTS",
    "BAR_FEED",
    "DAILY_BARS",
    "REFRESH_RUNS",
    "REPORT_FIELDS",
    "SECURITY_INFO",
    "STORE_VERSIONS",
    "TABLES",
    "WATCHLIST_TEXT",
]
