"""Daily to weekly resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens.functions import week_end

WEEKLY_COLUMNS = ("symbol", "week_end", "open", "high", "low", "close", "volume")


def weekly_bars(
    bars: DataFrame, within: Column | None = None, extra: dict[str, Column] | None = None, complete: bool = True
) -> DataFrame:
    """Monday-to-Sunday weekly bars labelled by the Sunday.

    Per (symbol, week): the open of the earliest day whose open is known, the
    close of the latest day whose close is known, max high, min low and the sum
    of known volumes (0 when none is known). A week missing any price is
    dropped; empty weeks never appear; the last, unfinished week is kept.

    ``bars`` must already have NaN as NULL (see ``scan_daily_bars``). Every
    aggregate is algebraic (``min_by``/``max_by`` keyed on a NULL-when-missing
    date), so Spark combines map-side before the shuffle on (symbol, week).

    ``within`` optionally limits which days feed the bar values while every
    day still reaches the ``extra`` aggregates, which are added as columns (so
    one pass can, for instance, flag weeks by days outside the bar range).
    Without ``complete``, weeks that miss a price stay.
    """
    def value(column: str) -> Column:
        return F.col(column) if within is None else F.when(within, F.col(column))

    def known(column: str) -> Column:
        """The bar date where the value is used and known (an ordering key for min_by/max_by)."""
        return F.when(value(column).isNotNull(), F.col("date"))

    weekly = (
        bars.withColumn("week_end", week_end("date"))
        .groupBy("symbol", "week_end")
        .agg(
            F.min_by(value("open"), known("open")).alias("open"),
            F.max(value("high")).alias("high"),
            F.min(value("low")).alias("low"),
            F.max_by(value("close"), known("close")).alias("close"),
            F.coalesce(F.sum(value("volume")), F.lit(0)).cast("bigint").alias("volume"),
            *[expr.alias(name) for name, expr in (extra or {}).items()],
        )
    )
    extra_names = list(extra or {})
    weekly = weekly.dropna(subset=["open", "high", "low", "close"]) if complete else weekly
    return weekly.select(*WEEKLY_COLUMNS, *extra_names)
