"""Price-level, data-quality and dashboard jobs over the stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.operators import monthly, quality, ranges, scoring
from barlens.operators import indicators as ind
from barlens.operators.resample import weekly_bars
from barlens.params import STORE_PARAMS, AnalysisParams
from barlens.plans.technical import SCORE_INPUTS, stored_bars
from barlens.sources.info import security_names as names_of
from barlens.sources.info import with_names
from barlens.sources.tables import read_table


def _levels(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    return ranges.price_levels(stored_bars(spark, data_dir, params), params)


def latest_quote(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Last daily bar date and close of every symbol up to ``as_of``."""
    return ranges.latest_quote(_levels(spark, data_dir, params))


def recent_high_low(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Highest and lowest close over the trailing six months."""
    return ranges.recent_high_low(_levels(spark, data_dir, params))


def historical_high(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """All-time high close since the start and the latest close's gap below it."""
    return ranges.historical_high(_levels(spark, data_dir, params))


def range_position(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Position of the latest close within the six-month close range."""
    return ranges.range_position(_levels(spark, data_dir, params))


def stale_symbols(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Symbols whose newest bar is more than 30 days older than ``as_of``."""
    return ranges.stale_symbols(read_table(spark, data_dir, "daily_bars"), params.as_of)


def trading_halts(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Gaps longer than two weeks between consecutive daily bars."""
    return ranges.trading_halts(stored_bars(spark, data_dir, params).select("symbol", "date"))


def bar_quality_report(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Per-symbol validation counts over all stored daily bars."""
    return quality.bar_quality_report(read_table(spark, data_dir, "daily_bars"), params.start)


def security_names(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Short name of every symbol with stored bars, with the fallback for unknown ones."""
    symbols = read_table(spark, data_dir, "daily_bars").select("symbol").distinct()
    return names_of(symbols, read_table(spark, data_dir, "security_info"))


OVERVIEW_COLUMNS = (
    "symbol",
    "name",
    "latest_date",
    "latest_close",
    "high_6m",
    "low_6m",
    "amplitude",
    "below_high",
    "above_low",
    "position",
    "historical_high",
    "gap_to_high",
    "valid_months",
    "expected_months",
    "score",
    "recommendation",
    "volume_ratio",
    "best_month",
    "best_up_prob",
    "worst_month",
    "worst_up_prob",
)


def overview_of(bars: DataFrame, info: DataFrame, params: AnalysisParams) -> DataFrame:
    """Dashboard figures, one row per symbol with bars in ``bars`` (already a scan).

    The bars are read twice. One pass sums them up by month, then by month of
    year, then by symbol, carrying price levels and seasonality along: every
    aggregate combines those of the step before, so only the first shuffle grows
    with the number of months. The other builds the weekly report. The joins
    are on ``symbol``, with one row for each on either side.
    """
    levels = ranges.combined_levels()
    months = monthly.monthly_returns(bars, params, ranges.level_aggregates(params))
    seasons = monthly.monthly_seasonality(months, levels | {"valid_months": F.count("return_pct")})
    figures = monthly.best_worst_month(seasons, levels | {"valid_months": F.sum("valid_months")})
    figures = ranges.level_figures(figures).withColumn("expected_months", monthly.expected_months(params))
    last = ind.latest_indicator_rows(weekly_bars(bars), params, SCORE_INPUTS)
    report = scoring.report_rows(last).select("symbol", "score", "recommendation", "volume_ratio")
    return with_names(figures, info).join(report, "symbol", "left").select(*OVERVIEW_COLUMNS)


def symbol_overview(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """The dashboard's figures as one row per symbol."""
    return overview_of(stored_bars(spark, data_dir, params), read_table(spark, data_dir, "security_info"), params)

