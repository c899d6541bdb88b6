"""Monitoring of the vendor feed: fetch counts, freshness, back-fills, replays, hot codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.functions import utc_date


def feed_freshness(valid: DataFrame) -> DataFrame:
    """Per code over valid feed bars: fetches, rows, distinct bar dates and time span."""
    return valid.groupBy("symbol").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_distinct("date").alias("distinct_bars"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("date").alias("newest_bar_date"),
    )


def late_feed_rows(valid: DataFrame, days: int = 30) -> DataFrame:
    """Valid rows whose bar date is more than ``days`` before the UTC day they were fetched."""
    late = valid.where(F.datediff(utc_date("fetched_at"), F.col("date")) > days)
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("date").alias("oldest_date"),
        F.count_distinct("fetch_id").alias("late_fetches"),
    )


def _row_fingerprint(feed: DataFrame) -> list:
    """Two independent 64-bit hashes over every column (128 bits together).

    Doubles are normalised as grouping does (-0.0 as 0.0; every NaN hashes
    alike), so rows that grouping would call equal get equal fingerprints. The
    hash skips NULL values, so a bitmask of which columns are NULL is hashed
    too; otherwise moving a value between columns could collide. A false match
    needs a 128-bit collision within one fetch.
    """
    cols, null_mask = [], F.lit(0).cast("bigint")
    for i, field in enumerate(feed.schema.fields):
        c = F.col(field.name)
        null_mask = null_mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
        if field.dataType.typeName() == "double":
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c)
    cols.append(null_mask)
    return [F.xxhash64(*cols).alias("_h1"), F.xxhash64(F.lit("second"), *cols).alias("_h2")]


def duplicate_feed_files(feed: DataFrame) -> DataFrame:
    """Fetches in which some row occurs more than once with every column equal.

    Rows are compared by a 128-bit fingerprint of all columns, so the shuffle
    carries (fetch_id, fingerprint, count) instead of whole feed rows; both
    steps are aggregations that combine map-side.
    """
    copies = feed.select("fetch_id", *_row_fingerprint(feed)).groupBy("fetch_id", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_file = copies.groupBy("fetch_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("_most"),
    )
    return per_file.where(F.col("_most") > 1).select("fetch_id", "rows", "distinct_rows")


def approx_daily_feed_codes(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC fetch day: exact valid rows and a HyperLogLog estimate of distinct codes."""
    return valid.groupBy(utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_codes"),
    )


def feed_heavy_hitters(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes with at least ``share`` of all valid feed rows, with their row counts.

    Counts are exact: a grouped count combines map-side, so the shuffle carries
    one partial count per code and task, however hot a code is. The total is a
    scalar subquery, computed once and inlined into the filter.
    """
    counts = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_rows"))
    total = valid.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)
