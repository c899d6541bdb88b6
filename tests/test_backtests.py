"""Back-tests, corrected deliveries and similar symbols against plain loops over the tables they start from."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from barlens.operators import similarity
from barlens.operators.resample import weekly_bars
from barlens.params import STORE_PARAMS
from barlens.plans import backtests, seasonal, technical
from barlens.sources.bars import scan_daily_bars
from barlens.sources.feed import valid_feed_bars


def close(a, b):
    return a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_seasonality_backtest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    by_month, groups = defaultdict(list), defaultdict(list)
    for r in seasonal.monthly_returns(spark, data_dir).where("return_pct IS NOT NULL").collect():
        by_month[r.symbol, r.month].append((r.year, r.return_pct))
    for rows in by_month.values():
        returns = [x for _, x in sorted(rows)]
        for i in range(1, len(returns)):
            groups[i, sum(x >= 0 for x in returns[:i])].append(returns[i])
    share = lambda ups, n: round(ups / n * 1000) / 10
    found = {(r.past_years, r.past_ups): r for r in backtests.seasonality_backtest(spark, data_dir).collect()}
    assert found.keys() == groups.keys()
    for (n, ups), returns in groups.items():
        r = found[n, ups]
        assert (r.up_prob, r.months, r.actual_prob) == (share(ups, n), len(returns), share(sum(x >= 0 for x in returns), len(returns)))
        assert close(r.mean_return, sum(returns) / len(returns))


def test_parameter_tuning(spark, sf_dir):
    found = defaultdict(dict)
    for r in backtests.parameter_tuning(spark, sf_dir).collect():
        found[r.ema_short, r.ema_medium, r.ema_long, r.rsi_period, r.volume_period][r.year] = r
    assert len(found) == 27 and len({tuple(sorted(years)) for years in found.values()}) == 1
    for setting in ((4, 12, 24, 12, 12), (2, 6, 12, 24, 6), (8, 24, 48, 6, 24)):
        params = replace(STORE_PARAMS, **dict(zip(("ema_short", "ema_medium", "ema_long", "rsi_period", "volume_period"), setting)))
        weeks, signals = defaultdict(list), []
        for r in technical.weekly_bars(spark, sf_dir).collect():
            weeks[r.symbol].append((r.week_end, r.close))
        bands = {(r.symbol, r.week_end): r.recommendation for r in technical.score_timeline(spark, sf_dir, params).collect()}
        for symbol, rows in weeks.items():
            rows.sort()
            for (week, now), (end, later) in zip(rows, rows[4:]):
                if bands.get((symbol, week)) in ("BUY", "STRONG_BUY") and now:
                    signals.append((week.year, end.year, (later / now - 1) * 100))
        mean = lambda x: sum(x) / len(x) if x else None
        for year, r in found[setting].items():
            own = [f for y, _, f in signals if y == year]
            assert r.signals == len(own) and close(r.mean_return, mean(own))
            assert close(r.past_return, mean([f for _, e, f in signals if e < year]))
    for year in found[4, 12, 24, 12, 12]:
        rated = [(-round(years[year].past_return, 9), *s[2:]) for s, years in found.items() if years[year].past_return is not None]
        assert [s[2:] for s, years in found.items() if years[year].chosen] == ([min(rated)[1:]] if rated else [])


def test_similar_symbols(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 7)
    # Made-up changes: gaps, symbols that don't move at all or only in some weeks, two that are copies of each other.
    rng = np.random.default_rng(1)
    table = rng.standard_normal((30, 60)) + rng.standard_normal(60)
    table[rng.random(table.shape) < 0.3] = np.nan
    table[3], table[4, :50], table[5] = 0.25, 0.1, table[6]
    table[7, 20:] = np.nan
    first = dt.date(2025, 1, 5)
    rows = [(f"{i:06d}", first + dt.timedelta(weeks=w), float(x)) for i, line in enumerate(table) for w, x in enumerate(line) if not np.isnan(x)]
    got = similarity.most_similar(spark.createDataFrame(rows, "symbol string, week_end date, price_change double"), 10, 24).collect()
    want = []
    for i in range(30):
        others = []
        for j in range(30):
            both = ~np.isnan(table[i]) & ~np.isnan(table[j])
            if i != j and both.sum() >= 24 and np.ptp(table[i][both]) and np.ptp(table[j][both]):
                others.append((-round(np.corrcoef(table[i][both], table[j][both])[0, 1], 9), f"{j:06d}", both.sum()))
        want += [(f"{i:06d}", k + 1, other, n, -c) for k, (c, other, n) in enumerate(sorted(others)[:10])]
    assert [tuple(r)[:4] for r in sorted(got)] == [w[:4] for w in want]
    assert np.allclose([r.correlation for r in sorted(got)], [w[4] for w in want], atol=1e-9)
