"""Approximate sketches against exact counts, and the written report and export tables."""

from __future__ import annotations

import bisect
import collections
import json

import pytest

from barlens.operators.stats import exact_median
from barlens.plans import feed, feed_sql, reports, technical
from barlens.plans import technical_sql as tsql


def rank_ok(sorted_values, value, q) -> bool:
    """True when some rank of ``value`` (1-based, ties spanning) lies within 0.01 n + 1 of q n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    target, slack = q * n, 0.01 * n + 1
    return lo <= hi and not (hi < target - slack or lo > target + slack)


def _check_quantiles(rows, values_by_key):
    assert {r[0] for r in rows} == set(values_by_key)
    for key, n, p05, p50, p95 in rows:
        values = sorted(values_by_key[key])
        assert n == len(values)
        for q, p in ((0.05, p05), (0.5, p50), (0.95, p95)):
            assert rank_ok(values, p, q), (key, q, p)


def test_weekly_change_quantiles(spark, sf_dir, duck):
    values = collections.defaultdict(list)
    for symbol, _, change in duck.execute(tsql.WEEKLY_CHANGE_SQL).fetchall():
        if change is not None:
            values[symbol].append(change)
    rows = [tuple(r) for r in technical.approx_weekly_change_quantiles(spark, sf_dir).collect()]
    _check_quantiles(rows, values)


def test_market_change_quantiles(spark, sf_dir, duck):
    values = collections.defaultdict(list)
    for _, week, change in duck.execute(tsql.WEEKLY_CHANGE_SQL).fetchall():
        if change is not None:
            values[week].append(change)
    rows = [tuple(r) for r in technical.approx_market_change_quantiles(spark, sf_dir).collect()]
    _check_quantiles(rows, values)


def test_daily_feed_codes(spark, sf_dir, duck):
    exact = {
        day: (rows, codes)
        for day, rows, codes in duck.execute(
            f"SELECT CAST(timezone('UTC', fetched_at) AS DATE), count(*), count(DISTINCT symbol) "
            f"FROM ({feed_sql.VALID_FEED_SQL}) GROUP BY 1"
        ).fetchall()
    }
    got = {r.day: (r.rows, r.approx_codes) for r in feed.approx_daily_feed_codes(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for day, (rows, approx) in got.items():
        assert rows == exact[day][0]
        assert abs(approx - exact[day][1]) <= 0.05 * exact[day][1]


def test_heavy_hitters(spark, sf_dir, duck):
    counts = dict(duck.execute(f"SELECT symbol, count(*) FROM ({feed_sql.VALID_FEED_SQL}) GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.symbol: r.est_rows for r in feed.feed_heavy_hitters(spark, sf_dir).collect()}
    for symbol, c in counts.items():
        if c >= 0.01 * total:
            assert symbol in got
        if c < 0.009 * total:
            assert symbol not in got
    for symbol, est in got.items():
        assert abs(est - counts[symbol]) <= 0.001 * total


def test_exact_median_with_ties_and_a_hot_group(spark):
    rows = [("hot", float(v % 7)) for v in range(5001)] + [("a", 1.0), ("a", 2.0), ("b", 5.0)]
    rows += [("even", v) for v in (4.0, 1.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"hot": 3.0, "a": 1.5, "b": 5.0, "even": 2.5}


def test_report_json(spark, sf_dir, duck):
    analyze = {r[0]: r for r in duck.execute(tsql.ANALYZE_SQL).fetchall()}
    table = collections.defaultdict(list)
    cursor = duck.execute(f"SELECT * FROM ({tsql.INDICATOR_TABLE_SQL}) ORDER BY symbol, week_end")
    names = [c[0] for c in cursor.description]
    for rec in cursor.fetchall():
        table[rec[0]].append(dict(zip(names, rec)))
    got = {r.symbol: json.loads(r.json) for r in reports.report_json(spark, sf_dir).collect()}
    present = {
        r[0]
        for r in duck.execute(
            "SELECT DISTINCT symbol FROM daily_bars WHERE date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'"
        ).fetchall()
    }
    assert set(got) == present
    for symbol, obj in got.items():
        if symbol not in analyze:
            assert set(obj) == {"error"}
            continue
        row = analyze[symbol]
        for key, value in zip(
            ["score", "price", "price_change", "ma_trend", "rsi", "macd_signal", "volume_status", "recommendation"],
            row[2:],
        ):
            assert key in obj
            if isinstance(value, float):
                assert obj[key] == pytest.approx(value, rel=1e-9)
            else:
                assert obj[key] == value
        weeks = obj["weekly_data"]
        assert len(weeks) == len(table[symbol])
        for week, expected in zip(weeks, table[symbol]):
            assert week["week_end"] == expected["week_end"].isoformat()
            assert "symbol" not in week
            for key, value in expected.items():
                if key in ("symbol", "week_end"):
                    continue
                if value is None:
                    assert week[key] is None
                else:
                    assert week[key] == pytest.approx(value, rel=1e-9), key


def test_export_round_trip_and_rerun_overwrites(spark, sf_dir, duck):
    first = reports.export_indicator_history(spark, sf_dir).count()
    again = reports.export_indicator_history(spark, sf_dir)
    expected = duck.execute(
        f"SELECT symbol, week_end, CAST(year(week_end) AS INTEGER) AS year, close, ema_short, ema_medium, ema_long, "
        f"rsi, macd, macd_signal_line, macd_hist, bb_upper, bb_middle, bb_lower, volume_ma, volume_ratio, atr, "
        f"volatility, roc FROM ({tsql.INDICATOR_TABLE_SQL})"
    ).df()
    from tests.compare import assert_same_rows

    assert first == again.count() == len(expected)
    assert_same_rows(again.toPandas(), expected, ["symbol", "week_end"])


def test_markdown_documents_follow_list_order(spark, sf_dir):
    docs = reports.report_markdown(spark, sf_dir).collect()
    per_list = {r.list_id: r.markdown for r in docs if r.kind == "watchlist"}
    entries = {}
    for r in docs:
        if r.kind == "report":
            entries.setdefault(r.list_id, []).append((r.position, r.markdown))
    for list_id, items in entries.items():
        text, at = per_list[list_id], 0
        for _, md in sorted(items):
            # Each report appears after the previous one (repeated entries repeat their document).
            at = text.index(md, at) + len(md)


def test_ingest_rerun_changes_nothing(spark, sf_dir):
    first = sorted(tuple(r) for r in feed.ingest_bar_feed(spark, sf_dir).collect())
    second = sorted(tuple(r) for r in feed.ingest_bar_feed(spark, sf_dir).collect())
    assert first == second


def test_duplicate_files_tell_moved_nulls_apart(spark):
    # Made-up feed rows: file 1 holds two different rows that differ only in which price is missing,
    # file 2 holds one row twice.
    import datetime as dt

    from barlens.operators.feed_stats import duplicate_feed_files
    from barlens.sources.schemas import BAR_FEED

    at = dt.datetime(2026, 12, 20, 8, 0)
    base = ["600001", "2026-12-18", None, 5.0, 6.0, 4.0, 100, 1.0, 1.0, 1.0, 1.0, 1.0]
    moved = ["600001", "2026-12-18", 5.0, None, 6.0, 4.0, 100, 1.0, 1.0, 1.0, 1.0, 1.0]
    nan_row = ["600002", "2026-12-18", float("nan"), -0.0, 6.0, 4.0, 100, 1.0, 1.0, 1.0, 1.0, 1.0]
    nan_again = ["600002", "2026-12-18", float("nan"), 0.0, 6.0, 4.0, 100, 1.0, 1.0, 1.0, 1.0, 1.0]
    rows = [(1, at, *base), (1, at, *moved), (2, at, *nan_row), (2, at, *nan_again)]
    got = {r.fetch_id: (r.rows, r.distinct_rows) for r in duplicate_feed_files(spark.createDataFrame(rows, BAR_FEED)).collect()}
    assert got == {2: (2, 1)}


def test_hot_code_with_a_third_of_the_rows(spark):
    # Made-up feed: code 830799 is fetched 200 times for each of 10 dates (a third of all rows);
    # 400 other codes are fetched 10 times each for the same dates.
    import datetime as dt

    from barlens.operators.feed_stats import feed_heavy_hitters
    from barlens.sources.feed import feed_latest_bars, valid_feed_bars
    from barlens.sources.schemas import BAR_FEED

    base = dt.datetime(2026, 12, 1, 8, 0)
    rows = []
    for fetch in range(200):
        for day in range(10):
            close = 10.0 + fetch / 100
            rows.append((fetch, base + dt.timedelta(minutes=fetch), "830799", f"2026-12-{day + 10:02d}",
                         close, close, close, close, 100, 1.0, 1.0, 1.0, 1.0, 1.0))
    for code in range(400):
        for fetch in range(10):
            rows.append((1000 + code * 10 + fetch, base, f"{300000 + code}", f"2026-12-{code % 10 + 10:02d}",
                         5.0, 5.0, 5.0, 5.0, 10, 1.0, 1.0, 1.0, 1.0, 1.0))
    feed = spark.createDataFrame(rows, BAR_FEED).repartition(16)
    assert sum(1 for r in rows if r[2] == "830799") * 3 == len(rows)
    valid = valid_feed_bars(feed)
    hot = feed_latest_bars(valid).where("symbol = '830799'").collect()
    assert len(hot) == 10
    assert {(r.fetch_id, r.close, r.versions) for r in hot} == {(199, 11.99, 200)}
    got = {r.symbol: r.est_rows for r in feed_heavy_hitters(valid).collect()}
    assert got["830799"] == 2000 and len(got) == 1


def test_markdown_report_values(spark):
    import datetime as dt

    row = spark.createDataFrame(
        [("600001", 1234.5, -1.25, "UP", None, "NEUTRAL", "HIGH", 60, "BUY")],
        "symbol string, price double, price_change double, ma_trend string, rsi double, macd_signal string, "
        "volume_status string, score int, recommendation string",
    )
    text = row.select(reports.markdown_of(row, dt.date(2026, 12, 31))).first()[0]
    assert text.startswith("## 600001: BUY, score 60 of 100\n")
    assert "Weekly close 1234.50, a change of -1.25 % on the week. Data up to 2026-12-31." in text
    assert "| RSI | n/a |" in text
