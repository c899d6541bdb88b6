"""Monthly return and seasonality jobs over the stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.operators import monthly
from barlens.params import STORE_PARAMS, AnalysisParams
from barlens.plans.technical import stored_bars


def _grid(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    return monthly.month_grid(stored_bars(spark, data_dir, params), params)


def _returns(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    return monthly.monthly_returns(stored_bars(spark, data_dir, params), params)


def _seasonality(spark: SparkSession, data_dir: str, params: AnalysisParams) -> DataFrame:
    return monthly.monthly_seasonality(_returns(spark, data_dir, params))


def monthly_returns(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Return within every calendar month with bars, rounded to two places."""
    return monthly.monthly_returns(stored_bars(spark, data_dir, params), params)


def month_grid(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Every month from the start year's January to the ``as_of`` month, per symbol."""
    return _grid(spark, data_dir, params)


def monthly_matrix(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Year-by-month table of monthly returns."""
    return monthly.monthly_matrix(_grid(spark, data_dir, params))


def monthly_seasonality(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Month-of-year statistics per symbol."""
    return _seasonality(spark, data_dir, params)


def seasonality_summary(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Unweighted monthly means and the count of valid months, per symbol."""
    return monthly.seasonality_summary(_returns(spark, data_dir, params))


def best_worst_month(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Calendar months with the highest and lowest up probability, per symbol."""
    return monthly.best_worst_month(_seasonality(spark, data_dir, params))


def seasonality_heatmap(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Colour-scale positions behind the seasonality table."""
    return monthly.seasonality_heatmap(_seasonality(spark, data_dir, params))


def monthly_heatmap(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Up or down colour of every month-grid cell."""
    return monthly.monthly_heatmap(_grid(spark, data_dir, params))


def data_completeness(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Valid monthly returns out of all months from the start year through the ``as_of`` year."""
    return monthly.data_completeness(_returns(spark, data_dir, params), params)


def market_monthly_breadth(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Per calendar month: symbols up and down, mean and median return across the market."""
    return monthly.market_monthly_breadth(_returns(spark, data_dir, params))


def market_seasonality(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """Month-of-year seasonality pooled over the whole market."""
    return monthly.market_seasonality(_returns(spark, data_dir, params))
