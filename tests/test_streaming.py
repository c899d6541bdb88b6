"""Streaming refresh equals the batch result after split, replayed, late and restarted deliveries."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from barlens.operators import indicators as ind
from barlens.operators import scoring
from barlens.operators.resample import weekly_bars
from barlens.params import FEED_PARAMS
from barlens.plans.feed import land_feed
from barlens.plans.levels import overview_of
from barlens.plans.technical import SCORE_INPUTS
from barlens.sources.bars import scan_daily_bars
from barlens.sources.feed import feed_latest_bars, valid_feed_bars
from barlens.sources.schemas import SECURITY_INFO
from barlens.sources.tables import read_table
from barlens.storage import input_tag, work_path
from barlens.streaming import refresh

FILES = 6


@pytest.fixture(scope="module")
def landing(spark, sf_dir, tmp_path_factory):
    """The feed split into response files by fetch, written in an order unrelated to fetch time."""
    root = tmp_path_factory.mktemp("feed-files")
    parts = str(root / "parts")
    feed = read_table(spark, sf_dir, "bar_feed")
    feed.withColumn("part", F.pmod(F.xxhash64("fetch_id"), F.lit(FILES))).write.partitionBy("part").parquet(parts)
    files = []
    for i in range(FILES):
        folder = os.path.join(parts, f"part={i}")
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                files.append(os.path.join(folder, name))
    return str(root), files


def deliver(files, inbox, names):
    os.makedirs(inbox, exist_ok=True)
    for src, name in zip(files, names):
        shutil.copy(src, os.path.join(inbox, name))


def batch_reports(spark, sf_dir, name):
    stored = read_table(spark, sf_dir, "daily_bars")
    merged = land_feed(spark, read_table(spark, sf_dir, "bar_feed"), stored, name)
    touched = valid_feed_bars(read_table(spark, sf_dir, "bar_feed")).select("symbol").distinct()
    bars = scan_daily_bars(merged, FEED_PARAMS, symbols=touched)
    return merged, touched, bars


def test_refresh_reports_equals_batch_after_restart_and_replay(spark, sf_dir, landing, tmp_path):
    root, files = landing
    inbox, state = str(tmp_path / "inbox"), f"test-{tmp_path.name}-reports"
    stored = read_table(spark, sf_dir, "daily_bars")
    compute = refresh.report_refresher(FEED_PARAMS)
    half = len(files) // 2
    # Later files first, then a stop; then the rest, plus one file delivered a second time.
    deliver(files[half:], inbox, [f"b{i}.parquet" for i in range(len(files) - half)])
    refresh.refresh_stream(spark, refresh.feed_stream(spark, inbox, max_files_per_trigger=1), stored, compute, state)
    deliver(files[:half] + files[:1], inbox, [f"a{i}.parquet" for i in range(half)] + ["again.parquet"])
    result = refresh.refresh_stream(
        spark, refresh.feed_stream(spark, inbox, max_files_per_trigger=2), stored, compute, state
    )

    _, _, bars = batch_reports(spark, sf_dir, f"test-{tmp_path.name}-batch")
    expected = scoring.analyze(ind.latest_indicator_rows(weekly_bars(bars), FEED_PARAMS, SCORE_INPUTS))
    got = sorted(tuple(r) for r in result.select(*expected.columns).collect())
    want = sorted(tuple(r) for r in expected.collect())
    assert len(got) == len(want) > 0
    assert got == want


def test_refresh_overview_equals_batch(spark, sf_dir, landing, tmp_path):
    root, files = landing
    inbox, state = str(tmp_path / "inbox"), f"test-{tmp_path.name}-overview"
    deliver(files, inbox, [f"f{i}.parquet" for i in range(len(files))])
    stored = read_table(spark, sf_dir, "daily_bars")
    info = read_table(spark, sf_dir, "security_info")
    result = refresh.refresh_stream(
        spark,
        refresh.feed_stream(spark, inbox, max_files_per_trigger=3),
        stored,
        refresh.overview_refresher(info, FEED_PARAMS),
        state,
    )
    _, _, bars = batch_reports(spark, sf_dir, f"test-{tmp_path.name}-batch")
    expected = overview_of(bars, info, FEED_PARAMS)
    got = sorted(tuple(r) for r in result.select(*expected.columns).collect())
    want = sorted(tuple(r) for r in expected.collect())
    assert got == want
    assert {r.expected_months for r in result.collect()} == {156}


def test_latest_quote_stream(spark, sf_dir, landing, tmp_path):
    root, files = landing
    inbox = str(tmp_path / "inbox")
    deliver(files[::-1], inbox, [f"q{i}.parquet" for i in range(len(files))])
    name = f"test-{tmp_path.name}-quotes"
    refresh.latest_quote_stream(spark, refresh.feed_stream(spark, inbox, max_files_per_trigger=2), name)
    deliver(files[:2], inbox, ["replay0.parquet", "replay1.parquet"])
    result = refresh.latest_quote_stream(spark, refresh.feed_stream(spark, inbox, max_files_per_trigger=2), name)

    latest = feed_latest_bars(valid_feed_bars(read_table(spark, sf_dir, "bar_feed")))
    newest = latest.groupBy("symbol").agg(F.max("date").alias("date"))
    expected = latest.join(newest, ["symbol", "date"]).select("symbol", "date", "close", "fetch_id", "fetched_at")
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in expected.collect())


def test_streams_without_valid_rows_give_empty_tables(spark, sf_dir, tmp_path):
    # A made-up response file whose rows all fail validation (no digits in the code, bad dates).
    import datetime as dt

    from barlens.sources.schemas import BAR_FEED

    inbox = str(tmp_path / "inbox")
    at = dt.datetime(2027, 1, 2, 9, 0)
    bad = [(9, at, "abc", "2026-12-30", 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1.0, 1.0, 1.0, 1.0),
           (9, at, "600001", "N/A", 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1.0, 1.0, 1.0, 1.0)]
    spark.createDataFrame(bad, BAR_FEED).coalesce(1).write.parquet(inbox)
    stored = read_table(spark, sf_dir, "daily_bars")
    reports = refresh.refresh_stream(
        spark, refresh.feed_stream(spark, inbox), stored, refresh.report_refresher(FEED_PARAMS), f"test-{tmp_path.name}-r"
    )
    assert reports.count() == 0 and "score" in reports.columns
    quotes = refresh.latest_quote_stream(spark, refresh.feed_stream(spark, inbox), f"test-{tmp_path.name}-q")
    assert quotes.count() == 0 and quotes.columns == ["symbol", "date", "close", "fetch_id", "fetched_at"]


@pytest.mark.parametrize("job", [refresh.streaming_latest_quote, refresh.refresh_reports, refresh.refresh_overview])
def test_replaced_feed_file_is_read(spark, sf_dir, tmp_path, job):
    def deliver_feed(rows):
        written = f"{tmp_path}/written"
        rows.coalesce(1).write.mode("overwrite").parquet(written)
        (file,) = [name for name in os.listdir(written) if name.endswith(".parquet")]
        os.replace(f"{written}/{file}", f"{tmp_path}/data/bar_feed.parquet")

    shutil.copytree(sf_dir, f"{tmp_path}/data", ignore=lambda _, names: [n for n in names if n not in ("daily_bars.parquet", "security_info.parquet")])
    os.chmod(f"{tmp_path}/data", 0o755)  # the copy of a read-only folder is read-only too
    feed = read_table(spark, sf_dir, "bar_feed")
    deliver_feed(feed.where("symbol LIKE '%1%'"))
    part = job(spark, f"{tmp_path}/data").collect()
    deliver_feed(feed)
    whole = job(spark, f"{tmp_path}/data").collect()
    assert 0 < len(part) < len(whole)
    key = lambda r: r["symbol"]
    assert sorted(map(str, whole)) == sorted(map(str, job(spark, sf_dir).collect())) and {key(r) for r in part} < {key(r) for r in whole}


@pytest.mark.parametrize("job", [refresh.refresh_reports, refresh.refresh_overview])
def test_larger_history_is_merged_in_several_buckets(spark, tmp_path, job):
    # Made-up random bars of 200 symbols, some 24 MB, and one delivery for each of two symbols.
    data = str(tmp_path / "data")
    price = "10 + rand()"
    spark.range(500_000).selectExpr(
        "lpad(id % 200, 6, '6') AS symbol", "date_add(DATE'2019-01-01', CAST(id DIV 200 AS INT)) AS date", f"{price} AS open", f"{price} AS close",
        f"{price} AS high", f"{price} AS low", "CAST(rand() * 1e15 AS BIGINT) AS volume", "rand() AS change",
    ).write.parquet(f"{data}/daily_bars.parquet")
    spark.sql(
        "SELECT id AS fetch_id, TIMESTAMP'2027-01-05 09:00:00' AS fetched_at, lpad(id, 6, '6') AS symbol, '2025-01-02' AS bar_date, 11D AS open, 11D AS close,"
        " 11D AS high, 11D AS low, 5L AS volume, 1D AS amount, 1D AS amplitude, 1D AS pct_change, 1D AS price_change, 1D AS turnover_rate FROM range(1, 3)"
    ).write.parquet(f"{data}/bar_feed.parquet")
    spark.createDataFrame([], SECURITY_INFO).write.parquet(f"{data}/security_info.parquet")
    assert {r["symbol"] for r in job(spark, data).collect()} == {"666661", "666662"}
    folders = glob.glob(f"{work_path(spark, 'streams', input_tag(data))}/bars-*/base/data/*/bucket=*")
    assert len(folders) > 1
