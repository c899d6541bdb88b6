"""Weekly technical analysis jobs over the stored daily bars.

Each job takes a Spark session and the folder holding the input tables, and
returns a lazy DataFrame. They share one pipeline: scan (date-bounded, pruned
to the needed columns) -> weekly bars (partial aggregation, shuffle on
symbol and week) -> window indicators (shuffle on symbol) -> EMA fold on the
same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlens.operators import indicators as ind
from barlens.operators import scoring
from barlens.operators.resample import weekly_bars as resample_weekly
from barlens.operators.stats import approx_quantiles, exact_median
from barlens.params import STORE_PARAMS, AnalysisParams
from barlens.sources import bars as bar_source
from barlens.sources.tables import read_table
from barlens.storage import materialize


def stored_bars(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    return bar_source.scan_daily_bars(read_table(spark, data_dir, "daily_bars"), params)


def stored_weekly(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    return resample_weekly(stored_bars(spark, data_dir, params))


def scan_daily_bars(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Stored daily bars between the history start and ``as_of`` with year and month."""
    return stored_bars(spark, data_dir, params)


def trailing_window(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Daily bars of the trailing six calendar months before ``as_of``."""
    return bar_source.trailing_window(read_table(spark, data_dir, "daily_bars"), params)


def weekly_bars(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Monday-to-Sunday weekly bars of every symbol."""
    return stored_weekly(spark, data_dir, params)


def _windowed(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    return ind.add_window_indicators(stored_weekly(spark, data_dir, params), params)


def _emas(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    weekly = stored_weekly(spark, data_dir, params).select("symbol", "week_end", "close")
    return ind.add_ema_family(weekly, params)


def ema(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Trend EMAs (spans 4, 12, 24) of weekly close for every weekly bar."""
    return _emas(spark, data_dir, params).select("symbol", "week_end", "close", "ema_short", "ema_medium", "ema_long")


def macd(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """MACD line, signal line and histogram for every weekly bar."""
    return _emas(spark, data_dir, params).select("symbol", "week_end", "macd", "macd_signal_line", "macd_hist")


def rsi(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """12-week RSI from simple means of up and down moves."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "rsi")


def bollinger_bands(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """20-week Bollinger bands, two sample standard deviations wide."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "bb_upper", "bb_middle", "bb_lower")


def true_range(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Weekly true range."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "true_range")


def atr(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """14-week average true range."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "atr")


def volatility(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """ATR in percent of the week's close."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "volatility")


def volume_ratio(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """12-week mean volume (current week included) and the week's ratio to it."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "volume_ma", "volume_ratio")


def rate_of_change(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """8-week rate of change of close, in percent."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "roc")


def weekly_change(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Percent change of close against the previous weekly bar."""
    return _windowed(spark, data_dir, params).select("symbol", "week_end", "price_change")


def indicator_table(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Weekly bars with all fifteen indicator columns."""
    return ind.indicator_table(stored_weekly(spark, data_dir, params), params)


def latest_week(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """The last weekly indicator row of every symbol, indicators computed on full history."""
    keep = ("volume", *[c for c in ind.INDICATOR_COLUMNS if c in ind.WINDOW_COLUMNS])
    last = ind.latest_indicator_rows(stored_weekly(spark, data_dir, params), params, keep)
    return last.select("symbol", "week_end", "close", "volume", *ind.INDICATOR_COLUMNS)


def recent_weeks(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """The last ``recent_weeks`` indicator rows of every symbol with ``age`` (1 = last week)."""
    keep = ("rsi", "volume_ratio", "volatility", "roc", "price_change")
    frame = ind.indicator_frame(stored_weekly(spark, data_dir, params), params, keep)
    age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("week_end").desc()))
    return (
        frame.withColumn("age", age.cast("int"))
        .where(F.col("age") <= params.recent_weeks)
        .select(
            "symbol",
            "week_end",
            "age",
            "close",
            "ema_short",
            "ema_medium",
            "ema_long",
            "rsi",
            "macd",
            "macd_signal_line",
            "volume_ratio",
            "volatility",
            "roc",
            "price_change",
        )
    )


SCORE_INPUTS = ("k", "rsi", "volume_ratio", "price_change")


def scored_weeks(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Every weekly row with its score parts, signals and recommendation."""
    frame = ind.indicator_frame(stored_weekly(spark, data_dir, params), params, SCORE_INPUTS)
    return scoring.scored(frame)


def scored_last_weeks(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Each symbol's last weekly row, scored."""
    last = ind.latest_indicator_rows(stored_weekly(spark, data_dir, params), params, SCORE_INPUTS)
    return scoring.scored(last)


def analyze(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Latest weekly report of every symbol with at least two weekly bars."""
    last = ind.latest_indicator_rows(stored_weekly(spark, data_dir, params), params, SCORE_INPUTS)
    return scoring.analyze(last)


def technical_score(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Score of each symbol's last weekly bar with its four parts."""
    last = scored_last_weeks(spark, data_dir, params)
    return last.select("symbol", "week_end", "trend_points", "rsi_points", "macd_points", "volume_points", "score")


def recommendation(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Recommendation band and original label of each symbol's latest score."""
    last = scored_last_weeks(spark, data_dir, params)
    return last.select(
        "symbol", "score", "recommendation", scoring.recommendation_label("score").alias("label_zh")
    )


def signals(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Trend, MACD and volume levels of each symbol's last weekly bar."""
    last = scored_last_weeks(spark, data_dir, params)
    return last.select("symbol", "week_end", "ma_trend", "macd_signal", "volume_status")


TIMELINE_COLUMNS = (
    "symbol",
    "week_end",
    "close",
    "price_change",
    "score",
    "recommendation",
    "ma_trend",
    "macd_signal",
    "volume_status",
)


def score_timeline(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """The report every symbol would have had at each past week (its first week excluded)."""
    return scored_weeks(spark, data_dir, params).where(F.col("k") >= 2).select(*TIMELINE_COLUMNS)


def recommendation_changes(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Weeks whose recommendation band differs from the previous timeline week."""
    weeks = scored_weeks(spark, data_dir, params)
    order = Window.partitionBy("symbol").orderBy("week_end")
    with_prev = weeks.withColumns(
        {
            "previous_recommendation": F.lag("recommendation").over(order),
            "previous_score": F.lag("score").over(order),
        }
    )
    return with_prev.where(
        (F.col("k") >= 3) & (F.col("recommendation") != F.col("previous_recommendation"))
    ).select("symbol", "week_end", "previous_recommendation", "recommendation", "previous_score", "score")


def recommendation_distribution(
    spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS
) -> DataFrame:
    """Per week and band: number of symbols, their mean score and share of the week's symbols."""
    timeline = score_timeline(spark, data_dir, params)
    bands = timeline.groupBy("week_end", "recommendation").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("score").alias("mean_score")
    )
    # At most five band rows per week share this window partition.
    week_total = F.sum("symbols").over(Window.partitionBy("week_end"))
    return bands.withColumn("share", F.col("symbols") / week_total)


def top_scored_symbols(
    spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS, k: int = 50
) -> DataFrame:
    """The ``k`` best latest scores (ties: higher volume ratio, then symbol)."""
    last = ind.latest_indicator_rows(stored_weekly(spark, data_dir, params), params, SCORE_INPUTS)
    reports = scoring.report_rows(last)
    order = [F.col("score").desc(), F.col("volume_ratio").desc_nulls_last(), F.col("symbol").asc()]
    # orderBy + limit plans as a distributed top-k; only k rows reach the ranking window.
    top = reports.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(
        rank.alias("rank"), "symbol", "score", "recommendation", "price", "price_change", "volume_ratio"
    )


def signal_forward_returns(
    spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS, horizon: int = 4
) -> DataFrame:
    """Back-test: return over the next ``horizon`` weekly bars, by recommendation band."""
    weeks = scored_weeks(spark, data_dir, params)
    order = Window.partitionBy("symbol").orderBy("week_end")
    fwd = (F.try_divide(F.lead("close", horizon).over(order), F.col("close")) - F.lit(1.0)) * F.lit(100.0)
    rows = weeks.where(F.col("k") >= 2).withColumn("fwd", fwd)
    # Read by the statistics and by every pass of the exact median: computed once.
    rows = materialize(rows.where(F.col("fwd").isNotNull()).select("recommendation", "fwd"))
    stats = rows.groupBy("recommendation").agg(
        F.count(F.lit(1)).alias("signals"),
        F.avg("fwd").alias("mean_fwd"),
        (F.count_if(F.col("fwd") > 0) / F.count(F.lit(1))).alias("up_share"),
    )
    median = exact_median(rows, ["recommendation"], "fwd", "median_fwd")
    return stats.join(median, "recommendation")


def approx_weekly_change_quantiles(
    spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS
) -> DataFrame:
    """Per symbol: 5th, 50th and 95th percentiles of weekly percent change (sketch)."""
    changes = _windowed(spark, data_dir, params).select("symbol", "price_change")
    return approx_quantiles(changes, ["symbol"], "price_change")


def approx_market_change_quantiles(
    spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS
) -> DataFrame:
    """Per week across the market: 5th, 50th and 95th percentiles of weekly change (sketch)."""
    changes = _windowed(spark, data_dir, params).select("week_end", "price_change")
    return approx_quantiles(changes, ["week_end"], "price_change")


def chart_series(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Data behind the four weekly chart panels with their colour flags."""
    keep = ("volume", "prev_close", "rsi", "volume_ma", "roc", "price_change")
    frame = ind.indicator_frame(stored_weekly(spark, data_dir, params), params, keep)
    rsi_value = F.col("rsi")
    zone = F.when(rsi_value > 70, "high").when(rsi_value < 30, "low").when(rsi_value.isNotNull(), "mid")

    def non_negative(c: str):
        return F.when(F.col(c).isNotNull(), F.col(c) >= 0)

    return frame.select(
        "symbol",
        "week_end",
        "close",
        "ema_short",
        "ema_medium",
        "ema_long",
        "macd",
        "macd_signal_line",
        "macd_hist",
        "rsi",
        "volume",
        "volume_ma",
        "roc",
        "price_change",
        (F.col("macd_hist") >= 0).alias("hist_up"),
        F.coalesce(F.col("close") >= F.col("prev_close"), F.lit(False)).alias("close_up"),
        zone.alias("rsi_zone"),
        non_negative("roc").alias("roc_up"),
        non_negative("price_change").alias("change_up"),
    )
