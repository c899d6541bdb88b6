"""Validation counts over the stored daily bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICES = ("open", "close", "high", "low")


def bar_quality_report(daily_bars: DataFrame, start: dt.date) -> DataFrame:
    """Per symbol over all its stored rows: dirty-value counts and the date span.

    A row may count in several columns. NaN counts as missing, and a missing
    price is never counted as non-positive.
    """
    def missing(c: str):
        return F.col(c).isNull() | F.isnan(c)

    def positive_check(c: str):
        return ~missing(c) & (F.col(c) <= 0)

    any_missing = missing(PRICES[0])
    any_nonpositive = positive_check(PRICES[0])
    for c in PRICES[1:]:
        any_missing = any_missing | missing(c)
        any_nonpositive = any_nonpositive | positive_check(c)
    inverted = ~missing("high") & ~missing("low") & (F.col("high") < F.col("low"))
    weekend = F.dayofweek("date").isin(1, 7)
    return daily_bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_missing).alias("null_price_rows"),
        F.count_if(any_nonpositive).alias("nonpositive_rows"),
        F.count_if(inverted).alias("inverted_rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
        F.count_if(weekend).alias("weekend_rows"),
        F.count_if(F.col("date") < F.lit(start)).alias("before_start_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
