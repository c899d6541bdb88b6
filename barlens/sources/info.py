"""Vendor security info: item/value pairs per code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.sources.watchlists import EDGE_SPACE

SHORT_NAME_ITEM = "股票简称"  # the vendor's "short name" item
INDUSTRY_ITEM = "行业"  # the vendor's "industry" item
NO_INDUSTRY = "-"  # the vendor's mark for none
UNKNOWN_NAME = "未知股票({})"  # "unknown stock (<code>)"


def short_names(info: DataFrame) -> DataFrame:
    """Current short name per code: (symbol, short_name).

    A renamed code has several short-name rows; the one with the smallest
    ``row_no`` is current. Values are kept exactly as the vendor sent them.
    """
    return (
        info.where(F.col("item") == SHORT_NAME_ITEM)
        .groupBy("symbol")
        .agg(F.min_by("value", "row_no").alias("short_name"))
    )


def with_industries(frame: DataFrame, info: DataFrame) -> DataFrame:
    """Add ``industry`` to a frame keyed by symbol: the trimmed item with the smallest ``row_no``, or ``-``."""
    named = info.where(F.col("item") == INDUSTRY_ITEM).groupBy("symbol").agg(F.min_by("value", "row_no").alias("industry"))
    trimmed = F.regexp_replace("industry", EDGE_SPACE, "")
    found = frame.join(named, "symbol", "left").withColumn("industry", trimmed)
    return found.withColumn("industry", F.when(F.col("industry") != "", F.col("industry")).otherwise(NO_INDUSTRY))


def with_names(frame: DataFrame, info: DataFrame) -> DataFrame:
    """Add ``name`` to a frame keyed by symbol: the short name, or the fallback text."""
    prefix, suffix = UNKNOWN_NAME.split("{}")
    fallback = F.concat(F.lit(prefix), F.col("symbol"), F.lit(suffix))
    named = frame.join(short_names(info), "symbol", "left")
    return named.withColumn("name", F.coalesce("short_name", fallback)).drop("short_name")


def security_names(symbols: DataFrame, info: DataFrame) -> DataFrame:
    """Name of each symbol in ``symbols`` (one row per symbol)."""
    return with_names(symbols.select("symbol"), info).select("symbol", "name")
