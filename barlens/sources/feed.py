"""The raw vendor bar feed: normalisation, validation and version resolution.

Each fetch asks the vendor for one code over a date range. Fetches overlap,
files are sometimes delivered twice, and later fetches may correct a bar. The
newest ``fetched_at`` wins, ties broken by the larger ``fetch_id``.

Everything here is a row-wise projection or an aggregation keyed on
(symbol, date). A heavily fetched code only repeats its (symbol, date) keys,
so its rows spread over as many shuffle keys as it has bar dates instead of
landing in one task; repeats that meet in one input split (a file delivered
twice) are collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens.functions import nan_to_null, plain_code, strict_date
from barlens.functions.versions import newest_version

FEED_DOUBLES = ("open", "close", "high", "low", "amount", "amplitude", "pct_change", "price_change", "turnover_rate")
PRICES = ("open", "close", "high", "low")

NORMALIZED_BAR_COLUMNS = (
    "fetch_id",
    "fetched_at",
    "symbol",
    "date",
    "open",
    "close",
    "high",
    "low",
    "volume",
    "change",
    "year",
    "month",
    "amount",
    "amplitude",
    "price_change",
    "turnover_rate",
)


def normalize_bars(feed: DataFrame) -> DataFrame:
    """Vendor columns renamed to ours: strict date, ``change``, year and month, NaN as NULL.

    The raw ``symbol`` passes through unchanged and repeated rows are kept.
    """
    cleaned = feed.withColumns({c: nan_to_null(c) for c in FEED_DOUBLES})
    date = strict_date("bar_date")
    return cleaned.withColumns(
        {"date": date, "change": F.col("pct_change"), "year": F.year(date), "month": F.month(date)}
    ).select(*NORMALIZED_BAR_COLUMNS)


def normalize_symbols(feed: DataFrame) -> DataFrame:
    """One row per distinct raw code: its plain code and whether it has any digit."""
    codes = feed.select(F.col("symbol").alias("code")).distinct()
    symbol = plain_code("code")
    return codes.select("code", symbol.alias("symbol"), symbol.isNotNull().alias("is_valid"))


def rejection_reason(code: Column, date: Column, prices: dict[str, Column]) -> Column:
    """First failed rule of a feed row, or NULL when it is valid.

    ``code`` and ``date`` are the already cleaned code and parsed date. Rules
    in order: ``bad_code`` (no ASCII digit), ``bad_date`` (not a valid
    yyyy-MM-dd date), ``missing_close`` (NULL or NaN close), ``bad_price``
    (some present price <= 0).
    """
    present = {c: nan_to_null(e) for c, e in prices.items()}
    non_positive = None
    for e in present.values():
        cond = F.coalesce(e <= 0, F.lit(False))
        non_positive = cond if non_positive is None else non_positive | cond
    return (
        F.when(code.isNull(), "bad_code")
        .when(date.isNull(), "bad_date")
        .when(present["close"].isNull(), "missing_close")
        .when(non_positive, "bad_price")
    )


def checked_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``_code``, ``_date`` (each computed once per row) and ``reason``."""
    parsed = feed.withColumns({"_code": plain_code("symbol"), "_date": strict_date("bar_date")})
    reason = rejection_reason(F.col("_code"), F.col("_date"), {c: F.col(c) for c in PRICES})
    return parsed.withColumn("reason", reason)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row failing validation, with the first failed rule (repeats kept)."""
    return checked_feed(feed).where(F.col("reason").isNotNull()).select(
        "fetch_id", "fetched_at", "symbol", "bar_date", "reason"
    )


def valid_feed_bars(feed: DataFrame) -> DataFrame:
    """Valid feed rows as bars: plain symbol, parsed date, prices with NaN as NULL.

    Columns: symbol, date, open, close, high, low, volume, change, fetch_id, fetched_at.
    """
    valid = checked_feed(feed).where(F.col("reason").isNull())
    return valid.select(
        F.col("_code").alias("symbol"),
        F.col("_date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICES],
        "volume",
        nan_to_null("pct_change").alias("change"),
        "fetch_id",
        "fetched_at",
    )


BAR_VALUES = ("open", "close", "high", "low", "volume", "change")


def feed_latest_bars(valid: DataFrame) -> DataFrame:
    """Newest version of every (symbol, date) among valid feed bars.

    The winner has the latest ``fetched_at``, then the largest ``fetch_id``;
    ``versions`` counts the distinct fetches that returned the bar.
    """
    newest = newest_version((*BAR_VALUES, "fetch_id", "fetched_at"))
    return valid.groupBy("symbol", "date").agg(
        *[value.alias(c) for c, value in newest.items()], F.count_distinct("fetch_id").alias("versions")
    )
