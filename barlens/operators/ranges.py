"""Price levels of the daily history: quote, highs, trailing range, staleness, halts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens.functions import safe_div, week_end
from barlens.params import AnalysisParams


def level_aggregates(params: AnalysisParams) -> dict[str, Column]:
    """The aggregates over daily bars behind :func:`price_levels`."""
    bound = F.add_months(F.lit(params.as_of), -params.trailing_months)
    recent_close = F.when((F.col("date") > bound) & (F.col("date") <= F.lit(params.as_of)), F.col("close"))
    return {
        "latest_date": F.max("date"),
        "latest_close": F.max_by("close", "date"),
        "historical_high": F.max("close"),
        "high_6m": F.max(recent_close),
        "low_6m": F.min(recent_close),
    }


def combined_levels() -> dict[str, Column]:
    """Aggregates that combine the levels of parts of a symbol's bars, such as its months, into those of all."""
    latest = {"latest_date": F.max("latest_date"), "latest_close": F.max_by("latest_close", "latest_date")}
    return latest | {c: F.max(c) for c in ("historical_high", "high_6m")} | {"low_6m": F.min("low_6m")}


def price_levels(bars: DataFrame, params: AnalysisParams) -> DataFrame:
    """One aggregate pass per symbol over a scan: quote, all-time high and six-month range.

    Columns: symbol, latest_date, latest_close (close of the latest bar, NULL
    if that close is missing), historical_high (max close), high_6m and low_6m
    (max and min close after ``as_of`` minus ``trailing_months``, month-end
    clamped, with the bound excluded). Stale symbols keep a row with NULL
    range columns.
    """
    return bars.groupBy("symbol").agg(*[value.alias(c) for c, value in level_aggregates(params).items()])


def latest_quote(levels: DataFrame) -> DataFrame:
    return levels.select("symbol", "latest_date", "latest_close")


def recent_high_low(levels: DataFrame) -> DataFrame:
    return levels.select("symbol", "high_6m", "low_6m")


def _gap_to_high():
    return (safe_div("latest_close", "historical_high") - F.lit(1.0)) * F.lit(100.0)


def _range_figures() -> dict:
    h, lo, c = F.col("high_6m"), F.col("low_6m"), F.col("latest_close")
    usable = h.isNotNull() & lo.isNotNull() & (h != 0) & (lo != 0)
    hundred = F.lit(100.0)
    figures = {
        "amplitude": safe_div(h - lo, lo) * hundred,
        "below_high": (F.lit(1.0) - safe_div(c, h)) * hundred,
        "above_low": (safe_div(c, lo) - F.lit(1.0)) * hundred,
        "position": safe_div(c - lo, h - lo) * hundred,
    }
    return {name: F.when(usable, expr) for name, expr in figures.items()}


def historical_high(levels: DataFrame) -> DataFrame:
    """All-time high close and the gap of the latest close below it, in percent (never positive)."""
    return levels.select("symbol", "historical_high", _gap_to_high().alias("gap_to_high"))


def range_position(levels: DataFrame) -> DataFrame:
    """Where the latest close sits in the six-month close range, all in percent.

    All four figures are NULL when the high or low is missing or zero;
    ``position`` is also NULL when high equals low.
    """
    figures = [expr.alias(name) for name, expr in _range_figures().items()]
    return levels.select("symbol", "high_6m", "low_6m", "latest_close", *figures)


def level_figures(levels: DataFrame) -> DataFrame:
    """Every price-level figure in one projection of :func:`price_levels` (no self-join)."""
    return levels.withColumns({"gap_to_high": _gap_to_high(), **_range_figures()})


def stale_symbols(daily_bars: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Symbols whose newest bar on or before ``as_of`` is more than ``days`` days older than it."""
    latest = (
        daily_bars.where(F.col("date") <= F.lit(as_of))
        .groupBy("symbol")
        .agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("bars"))
    )
    return latest.where(F.col("latest_date") < F.date_sub(F.lit(as_of), days)).select(
        "symbol",
        "latest_date",
        F.datediff(F.lit(as_of), F.col("latest_date")).alias("days_stale"),
        "bars",
    )


def trading_halts(bars: DataFrame, min_gap_days: int = 14) -> DataFrame:
    """Consecutive bar dates of a symbol more than ``min_gap_days`` apart.

    ``missing_weeks`` counts the Sunday-ended weeks strictly between the week
    of the last bar before the gap and the week of the first bar after it.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    pairs = bars.select("symbol", F.lag("date").over(by_date).alias("last_before"), F.col("date").alias("first_after"))
    gap = F.datediff("first_after", "last_before")
    weeks = (F.datediff(week_end("first_after"), week_end("last_before")) / 7).cast("int") - 1
    return pairs.where(gap > min_gap_days).select(
        "symbol", "last_before", "first_after", gap.alias("gap_days"), weeks.alias("missing_weeks")
    )
