"""Daily bar scans: the date-bounded history every analysis starts from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.functions import nan_to_null
from barlens.params import AnalysisParams

PRICES = ("open", "close", "high", "low")
BAR_COLUMNS = ("symbol", "date", "open", "close", "high", "low", "volume")


def clean_prices(bars: DataFrame, columns: Iterable[str] = PRICES) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return bars.withColumns({c: nan_to_null(c) for c in columns})


def scan_daily_bars(
    daily_bars: DataFrame,
    params: AnalysisParams,
    symbols: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """Stored bars with ``start <= date <= as_of``, NaN prices as NULL, plus year and month.

    ``symbols`` optionally restricts the scan, either to a list of codes (a
    pushed-down ``IN`` filter) or to the ``symbol`` column of a DataFrame (a
    left-semi join, so only matching bars are shuffled further). A symbol
    without rows in range simply yields nothing. No other cleaning is done:
    zero and swapped prices stay as stored.
    """
    bars = daily_bars.where(F.col("date").between(F.lit(params.start), F.lit(params.as_of)))
    if isinstance(symbols, DataFrame):
        bars = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    elif symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    return clean_prices(bars.select(*BAR_COLUMNS)).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )


def trailing_window(daily_bars: DataFrame, params: AnalysisParams) -> DataFrame:
    """Bars of the last ``trailing_months`` calendar months before ``as_of``.

    The bound is ``as_of`` minus the months, clamped to the month end
    (2024-08-31 gives 2024-02-29), and the bound date itself is excluded.
    """
    bound = F.add_months(F.lit(params.as_of), -params.trailing_months)
    return clean_prices(
        daily_bars.where((F.col("date") > bound) & (F.col("date") <= F.lit(params.as_of))).select(*BAR_COLUMNS)
    )
