"""Analysis parameters.

Every period, span and date bound used by the operators lives here, so a job
states its assumptions in one frozen object that is shipped to executors as
plain literals. Library code never reads the wall clock: ``as_of`` is always
explicit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class AnalysisParams:
    """Periods of the weekly indicators and the date bounds of the history."""

    start: dt.date = dt.date(2015, 1, 1)
    as_of: dt.date = dt.date(2026, 12, 31)
    # EMA spans of the trend averages, in weeks.
    ema_short: int = 4
    ema_medium: int = 12
    ema_long: int = 24
    # MACD spans: fast and slow averages of close, and the signal line.
    macd_fast: int = 6
    macd_slow: int = 13
    macd_signal: int = 5
    rsi_period: int = 12
    bollinger_period: int = 20
    bollinger_width: float = 2.0
    volume_period: int = 12
    atr_period: int = 14
    roc_lag: int = 8
    # A month needs this many daily bars before it gets a return.
    min_month_bars: int = 3
    # Trailing close range used by the dashboard, in calendar months.
    trailing_months: int = 6
    recent_weeks: int = 20

    def with_dates(self, start: dt.date | None = None, as_of: dt.date | None = None) -> "AnalysisParams":
        return replace(self, start=start or self.start, as_of=as_of or self.as_of)


# The stored history runs to the end of 2026; the vendor feed reaches into 2027.
STORE_PARAMS = AnalysisParams()
FEED_PARAMS = AnalysisParams(as_of=dt.date(2027, 1, 8))
