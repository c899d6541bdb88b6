"""Hand-sized cases for resampling, indicators and scoring, with values worked out from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from barlens.operators import indicators as ind
from barlens.operators import scoring
from barlens.operators.resample import weekly_bars
from barlens.params import AnalysisParams
from barlens.sources.bars import scan_daily_bars
from barlens.sources.schemas import DAILY_BARS

PARAMS = AnalysisParams(start=dt.date(2015, 1, 1), as_of=dt.date(2026, 12, 31))
MONDAY = dt.date(2024, 1, 1)


def bars(spark, rows, symbol="600001"):
    """Daily bars from (date, open, high, low, close, volume) tuples."""
    data = [(symbol, d, o, c, h, lo, v, None) for d, o, h, lo, c, v in rows]
    return spark.createDataFrame(data, DAILY_BARS)


def weekly_series(spark, closes, highs=None, lows=None, volumes=None, symbol="600001"):
    """One bar per week (on Wednesdays), so each weekly bar equals its daily bar."""
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        v = volumes[i] if volumes else 100
        rows.append((MONDAY + dt.timedelta(days=7 * i + 2), c, h, lo, c, v))
    return bars(spark, rows, symbol)


def frame_of(spark, df, params=PARAMS):
    weekly = weekly_bars(scan_daily_bars(df, params))
    return ind.indicator_frame(weekly, params).orderBy("week_end").collect()


def last_report(spark, df, params=PARAMS):
    weekly = weekly_bars(scan_daily_bars(df, params))
    return scoring.analyze(ind.latest_indicator_rows(weekly, params, ("k", "rsi", "volume_ratio", "price_change")))


def test_weekly_resampling_skips_missing_values_and_drops_incomplete_weeks(spark):
    d = dt.date
    df = bars(
        spark,
        [
            (d(2024, 1, 2), 10.0, 11.0, 9.0, 10.5, 100),
            (d(2024, 1, 3), 10.5, 12.0, 10.0, 11.0, 200),
            (d(2024, 1, 7), 11.0, 11.5, 10.5, 11.2, 50),  # a Sunday closes its own week
            (d(2024, 1, 8), None, 13.0, 11.0, 12.0, None),
            (d(2024, 1, 9), 12.2, 12.5, 11.5, None, 300),
            (d(2024, 1, 22), 13.0, 14.0, 12.0, None, 10),
            (d(2024, 1, 29), 14.0, 15.0, 13.0, 14.5, None),
        ],
    )
    out = weekly_bars(scan_daily_bars(df, PARAMS)).orderBy("week_end").collect()
    assert [tuple(r)[1:] for r in out] == [
        (d(2024, 1, 7), 10.0, 12.0, 9.0, 11.2, 350),
        (d(2024, 1, 14), 12.2, 13.0, 11.0, 12.0, 300),
        (d(2024, 2, 4), 14.0, 15.0, 13.0, 14.5, 0),
    ]


def test_nan_prices_count_as_missing(spark):
    d = dt.date
    df = bars(spark, [(d(2024, 1, 2), 10.0, 11.0, 9.0, 10.5, 1), (d(2024, 1, 3), float("nan"), 12.0, 8.0, float("nan"), 2)])
    (week,) = weekly_bars(scan_daily_bars(df, PARAMS)).collect()
    assert (week.open, week.close, week.high, week.low, week.volume) == (10.0, 10.5, 12.0, 8.0, 3)


def test_ema_example_and_seed(spark):
    params = AnalysisParams(ema_short=4)
    rows = frame_of(spark, weekly_series(spark, [10.0, 11.0, 12.0, 11.0]), params)
    assert [r.ema_short for r in rows] == pytest.approx([10.0, 10.4, 11.04, 11.024], rel=1e-12)
    assert rows[0].macd == 0.0 and rows[0].macd_signal_line == 0.0 and rows[0].macd_hist == 0.0


def test_rsi_period_three(spark):
    params = AnalysisParams(rsi_period=3)
    rows = frame_of(spark, weekly_series(spark, [10.0, 11.0, 10.5, 12.0, 12.0, 12.0, 12.0]), params)
    got = [None if r.rsi is None else round(r.rsi, 4) for r in rows]
    assert got == [None, None, 66.6667, 83.3333, 75.0, 100.0, None]


def test_true_range_uses_previous_close(spark):
    df = weekly_series(spark, [10.0, 14.5, 11.0], highs=[11.0, 15.0, 12.0], lows=[9.0, 14.0, 11.0])
    assert [r.true_range for r in frame_of(spark, df)] == [2.0, 5.0, 3.5]


def test_warm_up_rows(spark):
    closes = [10.0 + (i % 7) * 0.5 + i * 0.1 for i in range(30)]
    volumes = [100 + (i % 5) * 10 for i in range(30)]
    rows = frame_of(spark, weekly_series(spark, closes, [c + 1 for c in closes], [c - 1 for c in closes], volumes))

    def first(col):
        return next(i + 1 for i, r in enumerate(rows) if getattr(r, col) is not None)

    assert first("roc") == 9
    assert first("rsi") == 12
    assert first("volume_ratio") == 12
    assert first("atr") == 14
    assert first("bb_middle") == 20
    for r in rows:
        if r.bb_middle is not None:
            assert r.bb_lower <= r.bb_middle <= r.bb_upper
        if r.rsi is not None:
            assert 0 <= r.rsi <= 100


def test_flat_series(spark):
    df = weekly_series(spark, [1.10] * 30, volumes=[100] * 30)
    rows = frame_of(spark, df)
    last = rows[-1]
    assert (last.ema_short, last.ema_medium, last.ema_long) == (1.10, 1.10, 1.10)
    assert last.macd == 0.0 and last.rsi is None and last.volume_ratio == 1.0
    (report,) = last_report(spark, df).collect()
    assert (report.score, report.recommendation, report.ma_trend, report.macd_signal, report.volume_status) == (
        0,
        "STRONG_SELL",
        "DOWN",
        "SELL",
        "NORMAL",
    )


def test_two_weeks(spark):
    (report,) = last_report(spark, weekly_series(spark, [10.0, 11.0])).collect()
    assert report.price_change == pytest.approx(10.0)
    assert report.rsi is None
    assert (report.score, report.recommendation) == (50, "HOLD")


def test_one_week_has_no_report(spark):
    assert last_report(spark, weekly_series(spark, [10.0])).count() == 0


def test_ramp(spark):
    closes = [100.0 + i for i in range(30)]
    volumes = [100] * 29 + [200]
    df = weekly_series(spark, closes, [c + 1 for c in closes], [c - 1 for c in closes], volumes)
    last = frame_of(spark, df)[-1]
    expected = {
        "ema_short": 127.500001,
        "ema_medium": 123.543291,
        "ema_long": 118.524578,
        "macd": 3.431486,
        "macd_signal_line": 3.397681,
        "macd_hist": 0.033806,
        "bb_upper": 131.332160,
        "bb_middle": 119.5,
        "bb_lower": 107.667840,
        "volume_ma": 108.333333,
        "volume_ratio": 1.846154,
        "rsi": 100.0,
        "atr": 2.0,
        "volatility": 1.550388,
        "roc": 6.611570,
        "price_change": 0.78125,
    }
    for name, value in expected.items():
        assert getattr(last, name) == pytest.approx(value, abs=1e-6), name
    (report,) = last_report(spark, df).collect()
    assert (report.score, report.recommendation, report.ma_trend, report.macd_signal, report.volume_status) == (
        80,
        "STRONG_BUY",
        "UP",
        "BUY",
        "HIGH",
    )


def _parts(spark, **values):
    base = dict(ema_short=1.0, ema_medium=1.0, ema_long=1.0, rsi=None, macd=0.0, macd_signal_line=0.0, volume_ratio=None)
    base.update(values)
    return scoring.score_parts(spark.createDataFrame([Row(**base)], schema=", ".join(f"{k} double" for k in base))).first()


@pytest.mark.parametrize("rsi,points", [(29.99, 15), (30.0, 20), (70.0, 20), (70.01, 0), (None, 0)])
def test_rsi_points(spark, rsi, points):
    assert _parts(spark, rsi=rsi).rsi_points == points


@pytest.mark.parametrize("ratio,points", [(1.0, 0), (1.01, 15), (1.5, 15), (1.51, 30), (None, 0)])
def test_volume_points(spark, ratio, points):
    assert _parts(spark, volume_ratio=ratio).volume_points == points


@pytest.mark.parametrize(
    "score,band", [(15, "STRONG_SELL"), (20, "SELL"), (40, "HOLD"), (60, "BUY"), (80, "STRONG_BUY"), (100, "STRONG_BUY")]
)
def test_bands(spark, score, band):
    row = spark.createDataFrame([(score,)], "score int").select(
        scoring.recommendation("score").alias("b"), scoring.recommendation_label("score").alias("label")
    ).first()
    assert row.b == band
    assert row.label.endswith("(周线)")


def test_result_does_not_depend_on_other_symbols_or_row_order(spark):
    closes = [10.0 + (i % 5) - (i % 3) * 0.7 for i in range(40)]
    alone = weekly_series(spark, closes, symbol="600001")
    other = weekly_series(spark, [50.0 - i * 0.3 for i in range(25)], symbol="600002")
    mixed = alone.unionByName(other).orderBy("close").repartition(5)
    a = last_report(spark, alone).collect()
    b = last_report(spark, mixed).where("symbol = '600001'").collect()
    assert a == b


def test_finished_weeks_do_not_change_when_bars_are_added(spark):
    closes = [10.0 + (i % 4) * 0.3 for i in range(25)]
    short = frame_of(spark, weekly_series(spark, closes))
    longer = frame_of(spark, weekly_series(spark, closes + [13.0, 9.0]))
    assert short == longer[: len(short)]


@pytest.mark.parametrize("block", [1, 3, 7])
def test_blocked_fold_equals_one_long_fold(spark, block):
    closes = [10.0 + ((i * 37) % 11) * 0.37 - (i % 4) * 0.11 for i in range(53)]
    weekly = weekly_bars(scan_daily_bars(weekly_series(spark, closes), PARAMS)).select("symbol", "week_end", "close")
    cols = ["week_end", "ema_short", "ema_medium", "ema_long", "macd", "macd_signal_line", "macd_hist"]
    one = ind.add_ema_family(weekly, PARAMS, block=1000).select(*cols).orderBy("week_end").collect()
    blocked = ind.add_ema_family(weekly, PARAMS, block=block).select(*cols).orderBy("week_end").collect()
    assert blocked == one
    last = ind.last_week_with_emas(weekly, PARAMS).select(*cols).collect()
    assert last == one[-1:]
