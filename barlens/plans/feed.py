"""Vendor feed jobs: normalisation, quarantine, version resolution, upsert and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.operators import feed_stats, merge
from barlens.params import FEED_PARAMS, AnalysisParams
from barlens.sources import feed as feed_source
from barlens.sources.schemas import DAILY_BARS
from barlens.sources.tables import read_table
from barlens.storage import input_tag, write_and_read


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.valid_feed_bars(_feed(spark, data_dir))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with our column names, strict dates, year and month."""
    return feed_source.normalize_bars(_feed(spark, data_dir))


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw feed code with its plain code and validity."""
    return feed_source.normalize_symbols(_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed rows failing validation, with the first failed rule, to their own table."""
    quarantined = feed_source.feed_quarantine(_feed(spark, data_dir))
    return write_and_read(quarantined, "store", input_tag(data_dir), "feed_quarantine")


def feed_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid version of every (symbol, date) bar in the feed."""
    return feed_source.feed_latest_bars(_valid(spark, data_dir))


def bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that the newest feed version changes, old and new values side by side."""
    latest = feed_source.feed_latest_bars(_valid(spark, data_dir))
    return merge.bar_corrections(latest, read_table(spark, data_dir, "daily_bars"))


def land_feed(spark: SparkSession, feed: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Upsert a feed into a bar store and set its bad rows aside.

    Writes the quarantined rows and the merged store to the work folders
    ``store/<name>/feed_quarantine`` and ``store/<name>/daily_bars`` (both
    replaced, so rerunning with the same feed gives the same tables), then
    returns the written store. The merged store is sorted by symbol within
    each file so later per-symbol reads skip row groups.
    """
    write_and_read(feed_source.feed_quarantine(feed), "store", name, "feed_quarantine")
    merged = merge.merge_bars(stored, feed_source.valid_feed_bars(feed))
    store = write_and_read(merged.sortWithinPartitions("symbol", "date"), "store", name, "daily_bars")
    return store.select(*[f.name for f in DAILY_BARS.fields])


def ingest_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vendor feed in the daily bar store and return the store after the upsert.

    The output is written under the session's shared work folder, keyed by
    the input folder's name, and replaced on every run.
    """
    return land_feed(spark, _feed(spark, data_dir), read_table(spark, data_dir, "daily_bars"), input_tag(data_dir))


def feed_weekly_bars(spark: SparkSession, data_dir: str, params: AnalysisParams = FEED_PARAMS) -> DataFrame:
    """Weekly bars of the merged store for every week the feed touched."""
    versions = merge.merge_versions(merge.store_rows(read_table(spark, data_dir, "daily_bars")), _valid(spark, data_dir))
    return merge.feed_weekly_bars(versions, params.start, params.as_of)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: fetches, valid rows, distinct bars and fetch time span."""
    return feed_stats.feed_freshness(_valid(spark, data_dir))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: valid rows fetched more than 30 days after their bar date."""
    return feed_stats.late_feed_rows(_valid(spark, data_dir))


def duplicate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response files delivered more than once."""
    return feed_stats.duplicate_feed_files(_feed(spark, data_dir))


def approx_daily_feed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch day: exact valid rows and approximate distinct codes."""
    return feed_stats.approx_daily_feed_codes(_valid(spark, data_dir))


def feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with at least one percent of the valid feed rows."""
    return feed_stats.feed_heavy_hitters(_valid(spark, data_dir))

