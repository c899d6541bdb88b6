"""Increments of the indicator history against full exports, and what compaction may remove."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from barlens.operators import indicators as ind
from barlens.operators.resample import weekly_bars
from barlens.params import STORE_PARAMS
from barlens.parts import PartTable, superseded_parts, with_part
from barlens.plans import history, reports
from barlens.plans.compaction import removable_versions
from barlens.sources.bars import scan_daily_bars
from barlens.sources.feed import valid_feed_bars
from barlens.sources.schemas import BAR_FEED, DAILY_BARS, REFRESH_RUNS, STORE_VERSIONS
from barlens.storage import work_path
from barlens.streaming import refresh


def full_history(weekly, params):
    frame = ind.add_ema_family(ind.add_window_indicators(weekly, params), params, resumable=True)
    return frame.withColumn("year", F.year("week_end")).select(*reports.HISTORY_COLUMNS, *reports.RESUME_COLUMNS)


def assert_same(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), key


def rows_of(frame, columns=reports.HISTORY_COLUMNS):
    return {(r.symbol, r.week_end): tuple(r)[2:] for r in frame.select(*columns).collect()}


def test_changed_new_and_lost_weeks(spark):
    # Made-up weekly bars: A has its third week corrected, B loses its last, C is new, D stays.
    sundays = [dt.date(2026, 1, 4) + dt.timedelta(weeks=k) for k in range(40)]

    def weekly(closes):
        rows = [(s, w, c, c + 1, c - 1, c, 10) for s, cs in closes.items() for w, c in zip(sundays, cs)]
        return spark.createDataFrame(rows, "symbol string, week_end date, open double, high double, low double, close double, volume long")

    prices = [10.0 + (k * 7) % 5 for k in range(40)]
    corrected = [*prices[:30], 99.0, *prices[31:]]
    old, new = weekly({"A": prices, "B": prices, "D": prices}), weekly({"A": corrected, "B": prices[:-1], "C": prices[:3], "D": prices})
    before = full_history(old, STORE_PARAMS)
    changes = history.first_changes(before, new)
    assert {tuple(r) for r in changes.collect()} == {("A", sundays[30]), ("B", sundays[39]), ("C", sundays[0])}
    rows = history.changed_rows(before, new, changes, STORE_PARAMS)
    assert rows_of(rows).keys() == {("A", w) for w in sundays[30:]} | {("C", w) for w in sundays[:3]}
    found, expected = rows_of(history.with_increments(before, changes.withColumn("version", F.lit("1")), rows.withColumn("version", F.lit("1"))), before.columns), rows_of(full_history(new, STORE_PARAMS), before.columns)
    assert_same(found, expected)


def test_compaction_keeps_what_running_refreshes_read(spark):
    def at(day, second=0):
        return dt.datetime(2026, 12, day, 9, 0, second)

    versions = [(1, "a", 0, at(1)), (2, "a", 0, at(1, 5)), (3, "a", 0, at(3)), (5, "a", 0, at(4)), (4, "a", 0, at(4)),
                (6, "a", 1, at(2)), (7, "b", 0, at(1)), (8, "b", 0, at(9))]
    log = spark.createDataFrame([(*v, 1, None) for v in versions], STORE_VERSIONS)
    # The first started in the very second of version 2; the second has ended; the third is of another store.
    runs = spark.createDataFrame([(1, "a", at(1, 5), None), (2, "a", at(3), at(4)), (3, "c", at(1), None)], REFRESH_RUNS)
    removed = {(r.version_id, r.superseded_by) for r in removable_versions(log, runs).collect()}
    assert removed == {(1, 2), (3, 4), (4, 5), (7, 8)}
    left = log.where(~F.col("version_id").isin([v for v, _ in removed]))
    assert removable_versions(left, runs).count() == 0


def delivery(spark, inbox, *days):
    # Made-up deliveries of one symbol: every file brings one more day.
    for day in days:
        row = (day.day, dt.datetime(2027, 1, 8, day.day), "600001", day.isoformat(), 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1.0, 1.0, 1.0, 1.0)
        spark.createDataFrame([row], BAR_FEED).coalesce(1).write.mode("append").parquet(inbox)


def test_refresh_rewrites_only_touched_parts(spark, tmp_path):
    inbox, name = str(tmp_path / "inbox"), f"test-{tmp_path.name}-parts"
    stored = spark.createDataFrame([("600001", dt.date(y, 3, 2), 1.0, 1.0, 1.0, 1.0, 1, 0.0) for y in (2020, 2025)], DAILY_BARS)

    def refreshed():
        feed = refresh.feed_stream(spark, inbox, max_files_per_trigger=1)
        return [tuple(r) for r in refresh.refresh_stream(spark, feed, stored, lambda bars: bars.groupBy("symbol").count(), name).collect()]

    table = PartTable(spark, work_path(spark, "streams", name, "store"), refresh.STORE_SCHEMA)
    delivery(spark, inbox, dt.date(2025, 12, 1), dt.date(2025, 12, 2), dt.date(2025, 12, 3))
    assert refreshed() == [("600001", 5)]
    first = table.parts()
    assert ["/base/" in first[0, y] for y in (2020, 2025)] == [True, False]
    assert superseded_parts(table) == []  # versions that the same run superseded are gone
    delivery(spark, inbox, dt.date(2026, 12, 4))
    assert refreshed() == [("600001", 6)]
    second = table.parts()
    assert second.keys() - first.keys() == {(0, 2026)} and first.items() <= second.items()
    delivery(spark, inbox, dt.date(2026, 12, 5))
    assert refreshed() == [("600001", 7)]
    assert superseded_parts(table) == [second[0, 2026]]  # made by an earlier run
    assert refreshed() == [("600001", 7)]


def test_replayed_batch_starts_from_the_version_before(spark, tmp_path):
    name = f"test-{tmp_path.name}-replay"
    table = PartTable(spark, work_path(spark, name), refresh.STORE_SCHEMA)

    def rows(*years):
        frame = spark.createDataFrame([("600001", dt.date(y, 3, 2), *[1.0] * 4, 1, 0.0, None, None) for y in years], refresh.STORE_SCHEMA)
        return with_part(frame, 1)

    table.write(rows(2020, 2021), 0)
    for _ in range(2):
        table.write(rows(2021), 1, {(0, 2020), (0, 2021)})  # 2020 loses its rows
        assert list(table.parts()) == [(0, 2021)] and set(table.parts(before=1)) == {(0, 2020), (0, 2021)}
        assert table.read(table.parts(before=1)).count() == 2
