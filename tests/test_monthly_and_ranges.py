"""Hand-sized cases for monthly returns, seasonality, price ranges, codes and names."""

from __future__ import annotations

import datetime as dt

import pytest

from barlens.functions import plain_code
from barlens.operators import monthly, ranges
from barlens.params import AnalysisParams
from barlens.sources.bars import scan_daily_bars
from barlens.sources.info import security_names
from barlens.sources.schemas import DAILY_BARS, SECURITY_INFO, WATCHLIST_TEXT
from barlens.sources.watchlists import parse_watchlist

d = dt.date


def closes(spark, points, symbol="600001"):
    """Daily bars with only closes set (open/high/low equal to close)."""
    return spark.createDataFrame([(symbol, day, c, c, c, c, 1, None) for day, c in points], DAILY_BARS)


def returns_of(spark, points, params=AnalysisParams()):
    rows = monthly.monthly_returns(scan_daily_bars(closes(spark, points), params), params).collect()
    return {(r.year, r.month): r.return_pct for r in rows}


def test_return_is_within_the_month(spark):
    got = returns_of(
        spark,
        [(d(2024, 1, 2), 10.0), (d(2024, 1, 3), 12.0), (d(2024, 1, 4), 11.0),
         (d(2024, 2, 1), 20.0), (d(2024, 2, 2), 21.0), (d(2024, 2, 5), 22.0)],
    )
    assert got == {(2024, 1): 10.0, (2024, 2): 10.0}


def test_thin_month_and_missing_endpoint(spark):
    got = returns_of(
        spark,
        [(d(2024, 3, 1), 10.0), (d(2024, 3, 4), 11.0),
         (d(2024, 4, 1), None), (d(2024, 4, 2), 10.0), (d(2024, 4, 3), 11.0)],
    )
    assert got == {(2024, 3): None, (2024, 4): None}


def test_tiny_loss_rounds_to_an_unsigned_zero(spark):
    got = returns_of(spark, [(d(2024, 5, 1), 1000.0), (d(2024, 5, 2), 1000.0), (d(2024, 5, 3), 999.96)])
    value = got[(2024, 5)]
    assert value == 0.0 and str(value) == "0.0"


def test_rounding_is_half_to_even(spark):
    # 8 -> 8.25 is exactly 3.125%: half to even gives 3.12 (half up would give 3.13).
    got = returns_of(spark, [(d(2024, 6, 3), 8.0), (d(2024, 6, 4), 8.1), (d(2024, 6, 5), 8.25)])
    assert got[(2024, 6)] == 3.12


def grid_of(spark, values_by_year, month=1, symbol="600001"):
    """A month grid holding the given January returns (one per year)."""
    rows = [(symbol, 2015 + i, month, v) for i, v in enumerate(values_by_year)]
    return spark.createDataFrame(rows, "symbol string, year int, month int, return_pct double")


def test_seasonality_example(spark):
    (row,) = monthly.monthly_seasonality(grid_of(spark, [10.0, -5.0, 0.0, None])).collect()
    assert (row.up_prob, row.down_prob, row.avg_return, row.max_return, row.min_return, row.up_count_label) == (
        66.7,
        33.3,
        1.67,
        10.0,
        -5.0,
        "2/3",
    )


def test_best_and_worst_month_ties_go_to_the_earliest_month(spark):
    rows = []
    for month, values in {3: [1.0, 2.0], 7: [1.0, 3.0], 5: [-1.0, -2.0], 6: [-3.0, -1.0], 9: [1.0, -1.0]}.items():
        rows += [("600001", 2015 + i, month, v) for i, v in enumerate(values)]
    grid = spark.createDataFrame(rows, "symbol string, year int, month int, return_pct double")
    (row,) = monthly.best_worst_month(monthly.monthly_seasonality(grid)).collect()
    assert (row.best_month, row.worst_month) == (3, 5)


def test_grid_counts(spark):
    params = AnalysisParams(start=d(2023, 1, 1), as_of=d(2024, 3, 15))
    bars = scan_daily_bars(closes(spark, [(d(2023, 6, 1), 5.0)]), params)
    grid = monthly.month_grid(bars, params)
    assert grid.count() == 15
    assert monthly.monthly_matrix(grid).count() == 2
    (done,) = monthly.data_completeness(grid, params).collect()
    assert done.expected_months == 24


def test_missing_months_have_no_direction(spark):
    out = monthly.monthly_heatmap(grid_of(spark, [1.0, -1.0, 0.0, None])).orderBy("year").collect()
    assert [r.direction for r in out] == ["up", "down", "up", None]


def test_heatmap_scales(spark):
    grid = grid_of(spark, [50.0, 20.0])
    out = monthly.seasonality_heatmap(monthly.monthly_seasonality(grid)).first()
    assert out.up_prob_scale == 0.0  # a single month: high equals low
    assert out.avg_return_scale == 1.0  # 35% is clipped to +10


LEVELS_PARAMS = AnalysisParams(start=d(2015, 1, 1), as_of=d(2024, 8, 31))


def levels_of(spark, points, params=LEVELS_PARAMS):
    bars = scan_daily_bars(closes(spark, points), params)
    return ranges.level_figures(ranges.price_levels(bars, params)).first()


def test_range_boundary_date_is_excluded(spark):
    row = levels_of(spark, [(d(2024, 2, 29), 200.0), (d(2024, 3, 1), 80.0), (d(2024, 6, 3), 120.0), (d(2024, 8, 30), 100.0)])
    assert (row.high_6m, row.low_6m) == (120.0, 80.0)
    assert row.amplitude == pytest.approx(50.0)
    assert row.below_high == pytest.approx(16.6667, abs=1e-4)
    assert row.above_low == pytest.approx(25.0)
    assert row.position == pytest.approx(50.0)
    assert row.historical_high == 200.0 and row.gap_to_high == pytest.approx(-50.0)


def test_flat_range_has_no_position(spark):
    row = levels_of(spark, [(d(2024, 7, 1), 50.0), (d(2024, 8, 1), 50.0)])
    assert row.amplitude == 0.0 and row.position is None


def test_stale_symbol_keeps_a_row_without_range(spark):
    row = levels_of(spark, [(d(2023, 5, 1), 50.0)])
    assert row.symbol == "600001" and row.high_6m is None and row.amplitude is None


@pytest.mark.parametrize(
    "raw,code",
    [("600519.SH", "600519"), ("sz000001", "000001"), ("12345678", "123456"), ("1", "1"), ("abc", None),
     ("６８８０１２", None), (" 600519", "600519"), ("830799.  bj", "830799")],
)
def test_plain_code(spark, raw, code):
    assert spark.createDataFrame([(raw,)], "c string").select(plain_code("c")).first()[0] == code


def test_watchlist_lines_are_trimmed_numbered_and_kept_in_order(spark):
    # Made-up watchlist texts for the test.
    texts = [("a", "600519\n\n 000001 \r\n600519"), ("b", None), ("c", "  \n\t"), ("d", "　600000　\nx y\n")]
    out = parse_watchlist(spark.createDataFrame(texts, WATCHLIST_TEXT)).orderBy("list_id", "position").collect()
    assert [tuple(r) for r in out] == [
        ("a", 1, "600519"),
        ("a", 2, "000001"),
        ("a", 3, "600519"),
        ("d", 1, "600000"),
        ("d", 2, "x y"),
    ]


def test_names_fall_back_and_take_the_first_short_name(spark):
    symbols = spark.createDataFrame([("600001",), ("999999",)], "symbol string")
    info = spark.createDataFrame(
        [("600001", 3, "股票简称", "New"), ("600001", 1, "股票简称", " Old "), ("600001", 0, "行业", "x")], SECURITY_INFO
    )
    got = {r.symbol: r.name for r in security_names(symbols, info).collect()}
    assert got == {"600001": " Old ", "999999": "未知股票(999999)"}


def test_utc_day_ignores_the_session_time_zone(spark):
    from barlens.functions import utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        # 2026-12-31 23:30 UTC is already 2027-01-01 in Shanghai.
        df = spark.sql("SELECT TIMESTAMP '2027-01-01 07:30:00' AS ts")
        assert df.select(utc_date("ts")).first()[0] == d(2026, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "text,day",
    [("2026-12-15", d(2026, 12, 15)), ("2026-13-01", None), ("2026/12/15", None), ("20261215", None),
     ("2026-12-15T00:00:00", None), ("", None), ("N/A", None), ("--", None), ("2026-02-30", None), (" 2026-12-15", None)],
)
def test_strict_dates(spark, text, day):
    from barlens.functions import strict_date

    assert spark.createDataFrame([(text,)], "s string").select(strict_date("s")).first()[0] == day


def test_watchlist_trims_unicode_white_space_only(spark):
    # Made-up watchlist lines: no-break and em spaces are white space; a zero-width space is not.
    texts = [("u", " 600001 \n​600002\n　\t\r\n")]
    out = parse_watchlist(spark.createDataFrame(texts, WATCHLIST_TEXT)).orderBy("position").collect()
    assert [r.entry for r in out] == ["600001", "​600002"]
