"""Rule score, recommendation bands, signal levels and the per-symbol report.

The score sums four parts for one weekly indicator row; a missing input earns
0 for its part because every comparison with NULL falls to ``otherwise``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Recommendation bands: lowest score of the band, our code, the original label.
BANDS = (
    (80, "STRONG_BUY", "强烈推荐买入(周线)"),
    (60, "BUY", "建议买入(周线)"),
    (40, "HOLD", "观望(周线)"),
    (20, "SELL", "建议卖出(周线)"),
    (None, "STRONG_SELL", "强烈建议卖出(周线)"),
)

REPORT_COLUMNS = (
    "score",
    "price",
    "price_change",
    "ma_trend",
    "rsi",
    "macd_signal",
    "volume_status",
    "recommendation",
)


# The four parts of the score; a comparison with NULL is not true, so it falls to ELSE 0.
SCORE_PART_SQL = {
    "trend_points": "CASE WHEN ema_short > ema_medium THEN 15 ELSE 0 END"
    " + CASE WHEN ema_medium > ema_long THEN 15 ELSE 0 END",
    "rsi_points": "CASE WHEN rsi >= 30 AND rsi <= 70 THEN 20 WHEN rsi < 30 THEN 15 ELSE 0 END",
    "macd_points": "CASE WHEN macd > macd_signal_line THEN 20 ELSE 0 END",
    "volume_points": "CASE WHEN volume_ratio > 1.5 THEN 30 WHEN volume_ratio > 1 THEN 15 ELSE 0 END",
}


def score_parts(frame: DataFrame) -> DataFrame:
    """Add ``trend_points``, ``rsi_points``, ``macd_points``, ``volume_points`` and ``score``."""
    parts = frame.selectExpr("*", *[f"CAST({expr} AS INT) AS {name}" for name, expr in SCORE_PART_SQL.items()])
    return parts.selectExpr("*", "CAST(trend_points + rsi_points + macd_points + volume_points AS INT) AS score")


def _band(score: Column, pick: int) -> Column:
    expr = None
    for floor, code, label in BANDS:
        value = F.lit(code if pick == 0 else label)
        if floor is None:
            return expr.otherwise(value)
        cond = score >= floor
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def recommendation(score: Column | str) -> Column:
    """Band code of a score: STRONG_BUY, BUY, HOLD, SELL or STRONG_SELL."""
    return _band(F.col(score) if isinstance(score, str) else score, 0)


def recommendation_label(score: Column | str) -> Column:
    """The original Chinese label of the band."""
    return _band(F.col(score) if isinstance(score, str) else score, 1)


SIGNAL_SQL = {
    "ma_trend": "CASE WHEN ema_short > ema_medium THEN 'UP' ELSE 'DOWN' END",
    "macd_signal": "CASE WHEN macd > macd_signal_line THEN 'BUY' ELSE 'SELL' END",
    "volume_status": "CASE WHEN volume_ratio > 1.5 THEN 'HIGH' ELSE 'NORMAL' END",
}


def signal_levels(frame: DataFrame) -> DataFrame:
    """Add ``ma_trend``, ``macd_signal`` and ``volume_status``: levels, not crossovers."""
    return frame.selectExpr("*", *[f"{expr} AS {name}" for name, expr in SIGNAL_SQL.items()])


def scored(frame: DataFrame) -> DataFrame:
    """Score, recommendation and signals for every row of an indicator frame."""
    out = signal_levels(score_parts(frame))
    return out.withColumn("recommendation", recommendation("score"))


def report_rows(last_weeks: DataFrame) -> DataFrame:
    """The report of every symbol with at least two weekly bars.

    ``last_weeks`` holds each symbol's last indicator row with ``k``, its
    number of weekly bars (see ``latest_indicator_rows``). Columns: symbol,
    week_end, the report columns, plus ``volume_ratio`` and ``k`` for callers
    that rank or explain reports.
    """
    last = scored(last_weeks).where(F.col("k") >= 2)
    return last.select(
        "symbol",
        "week_end",
        "score",
        F.col("close").alias("price"),
        "price_change",
        "ma_trend",
        "rsi",
        "macd_signal",
        "volume_status",
        "recommendation",
        "volume_ratio",
        "k",
    )


def analyze(last_weeks: DataFrame) -> DataFrame:
    """Latest weekly report per symbol (symbols with fewer than two weeks get none)."""
    return report_rows(last_weeks).select("symbol", "week_end", *REPORT_COLUMNS)
