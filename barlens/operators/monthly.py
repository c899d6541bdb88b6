"""Monthly returns, the month grid and month-of-year seasonality.

A monthly return is measured *within* the month, from its first to its last
daily close, and rounded half to even to two places. Seasonality statistics
are computed on those rounded values; the mean is taken on whole hundredths
(integers), so it does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens.functions import rnd, safe_div
from barlens.params import AnalysisParams
from barlens.operators.stats import exact_median
from barlens.storage import materialize

MONTH_COLUMNS = tuple(f"m{m:02d}" for m in range(1, 13))


def _named(aggregates: dict[str, Column] | None) -> list[Column]:
    return [value.alias(name) for name, value in (aggregates or {}).items()]


def monthly_returns(bars: DataFrame, params: AnalysisParams, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (symbol, year, month) with bars: ``n_bars`` and ``return_pct``.

    ``bars`` is a scan (``scan_daily_bars``). First and last are positional: a
    NULL close on the first or last day gives a NULL return. Fewer than
    ``min_month_bars`` bars, or a zero first close, also give NULL. ``extra``
    aggregates over the month's bars are added as columns.
    """
    grouped = bars.groupBy("symbol", "year", "month").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by("close", "date").alias("_first"),
        F.max_by("close", "date").alias("_last"),
        *_named(extra),
    )
    raw = (safe_div("_last", "_first") - F.lit(1.0)) * F.lit(100.0)
    ret = F.when(F.col("n_bars") >= params.min_month_bars, rnd(raw, 2))
    return grouped.select(
        "symbol",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "n_bars",
        ret.alias("return_pct"),
        *(extra or {}),
    )


def month_grid(bars: DataFrame, params: AnalysisParams) -> DataFrame:
    """Every month from January of the start year to the ``as_of`` month, per symbol.

    The grid is generated per symbol (``explode`` of a month sequence, not a
    join), then the monthly returns are attached by an equi-join on
    (symbol, year, month); months without a return are NULL.
    """
    first_month = F.lit(params.start.replace(month=1, day=1))
    last_month = F.trunc(F.lit(params.as_of), "month")
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    symbols = bars.select("symbol").distinct()
    grid = symbols.select("symbol", F.explode(months).alias("_m")).select(
        "symbol", F.year("_m").alias("year"), F.month("_m").alias("month")
    )
    returns = monthly_returns(bars, params).select("symbol", "year", "month", "return_pct")
    return grid.join(returns, ["symbol", "year", "month"], "left")


def monthly_matrix(grid: DataFrame) -> DataFrame:
    """The grid pivoted to one row per (symbol, year) with columns ``m01`` .. ``m12``."""
    wide = grid.groupBy("symbol", "year").pivot("month", list(range(1, 13))).agg(F.first("return_pct"))
    return wide.select(
        "symbol",
        "year",
        *[F.col(str(m)).cast("double").alias(name) for m, name in zip(range(1, 13), MONTH_COLUMNS)],
    )


def _season_stats() -> list[Column]:
    ret = F.col("return_pct")
    n = F.count(ret)
    ups = F.count_if(ret >= 0)
    cents = F.sum(F.rint(ret * F.lit(100.0)).cast("bigint"))
    return [
        n.alias("_n"),
        ups.alias("_ups"),
        F.max(ret).alias("max_return"),
        F.min(ret).alias("min_return"),
        cents.alias("_cents"),
    ]


def _season_finish(stats: DataFrame) -> DataFrame:
    n, ups = F.nullif("_n", F.lit(0)), F.col("_ups")
    return stats.withColumns(
        {
            "up_prob": F.rint(ups / n * F.lit(1000.0)) / F.lit(10.0),
            "down_prob": F.rint((n - ups) / n * F.lit(1000.0)) / F.lit(10.0),
            "avg_return": rnd(F.col("_cents") / n, 0) / F.lit(100.0),
            "up_count_label": F.concat_ws("/", ups.cast("string"), n.cast("string")),
        }
    )


SEASON_COLUMNS = ("up_prob", "down_prob", "avg_return", "max_return", "min_return", "up_count_label")


def monthly_seasonality(returns: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per (symbol, calendar month) over the non-NULL rounded returns.

    ``returns`` is :func:`monthly_returns` (or the month grid: its extra cells
    are NULL and do not count). ``up_prob`` and ``down_prob`` are percentages
    with one decimal (0.0 counts as up); ``avg_return`` is the mean on whole
    hundredths; ``max_return``, ``min_return`` and the label ``ups/n``.
    Months with no value are absent. With ``extra`` aggregates over all the
    month's rows as further columns, they are there, with NULL statistics.
    """
    rows = returns if extra else returns.where(F.col("return_pct").isNotNull())
    stats = rows.groupBy("symbol", "month").agg(*_season_stats(), *_named(extra))
    return _season_finish(stats).select("symbol", "month", *SEASON_COLUMNS, *(extra or {}))


def market_seasonality(returns: DataFrame) -> DataFrame:
    """Month-of-year seasonality pooled over every symbol, plus the number of symbols."""
    valid = returns.where(F.col("return_pct").isNotNull())
    stats = valid.groupBy("month").agg(
        *_season_stats(), F.count_distinct("symbol").alias("symbols")
    )
    return _season_finish(stats).select("month", *SEASON_COLUMNS, "symbols")


def valid_month_counts(returns: DataFrame) -> DataFrame:
    """Per symbol with bars, the number of non-NULL monthly returns.

    Every symbol with a bar has a row in :func:`monthly_returns`, and the grid
    adds only NULL cells, so counting over the returns equals counting over the
    grid without building it.
    """
    return returns.groupBy("symbol").agg(F.count("return_pct").alias("valid_months"))


def seasonality_summary(returns: DataFrame) -> DataFrame:
    """Unweighted means of ``up_prob`` and ``avg_return`` across a symbol's months, and its number of non-NULL returns.

    The months carry their counts along, so symbols without any return are there too and ``returns`` is read once.
    """
    months = monthly_seasonality(returns, {"_valid": F.count("return_pct")})
    return months.groupBy("symbol").agg(
        F.avg("up_prob").alias("mean_up_prob"),
        F.avg("avg_return").alias("mean_avg_return"),
        F.sum("_valid").alias("valid_months"),
    )


def best_worst_month(seasonality: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Months with the highest and lowest ``up_prob``; ties go to the earliest month.

    Months without statistics don't count. ``extra`` aggregates over all of a
    symbol's months are added as columns.
    """
    known = F.col("up_prob").isNotNull()
    stats = F.struct("month", "up_prob", "avg_return", "max_return", "min_return")
    picked = seasonality.groupBy("symbol").agg(
        F.max_by(stats, F.when(known, F.struct(F.col("up_prob"), -F.col("month")))).alias("b"),
        F.min_by(stats, F.when(known, F.struct(F.col("up_prob"), F.col("month")))).alias("w"),
        *_named(extra),
    )
    cols = ["symbol"]
    for prefix, alias in (("b", "best"), ("w", "worst")):
        cols.append(F.col(f"{prefix}.month").alias(f"{alias}_month"))
        for field in ("up_prob", "avg_return", "max_return", "min_return"):
            cols.append(F.col(f"{prefix}.{field}").alias(f"{alias}_{field}"))
    return picked.select(*cols, *(extra or {}))


def seasonality_heatmap(seasonality: DataFrame) -> DataFrame:
    """Colour-scale positions: ``up_prob`` min-max scaled per symbol, ``avg_return`` on -10..10."""
    per_symbol = Window.partitionBy("symbol")
    lo, hi = F.min("up_prob").over(per_symbol), F.max("up_prob").over(per_symbol)
    up_scale = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("up_prob") - lo) / (hi - lo))
    avg = F.col("avg_return")
    clipped = F.when(avg.isNotNull(), F.least(F.greatest(avg, F.lit(-10.0)), F.lit(10.0)))
    return seasonality.select(
        "symbol",
        "month",
        "up_prob",
        "avg_return",
        up_scale.alias("up_prob_scale"),
        ((clipped + F.lit(10.0)) / F.lit(20.0)).alias("avg_return_scale"),
    )


def monthly_heatmap(grid: DataFrame) -> DataFrame:
    """Direction of each grid cell: 'up' (>= 0), 'down' (< 0) or NULL when missing."""
    ret = F.col("return_pct")
    direction = F.when(ret >= 0, "up").when(ret < 0, "down")
    return grid.select("symbol", "year", "month", "return_pct", direction.alias("direction"))


def expected_months(params: AnalysisParams) -> Column:
    """All months from the start year through the ``as_of`` year."""
    return F.lit((params.as_of.year - params.start.year + 1) * 12).cast("int")


def data_completeness(returns: DataFrame, params: AnalysisParams) -> DataFrame:
    """Valid monthly returns against all months from the start year through the ``as_of`` year."""
    return valid_month_counts(returns).withColumn("expected_months", expected_months(params))


def market_monthly_breadth(returns: DataFrame) -> DataFrame:
    """Per (year, month): symbols with a return, how many rose, the mean and exact median."""
    # Read by the counts and by every pass of the exact median: computed once.
    valid = materialize(returns.where(F.col("return_pct").isNotNull()).select("year", "month", "return_pct"))
    counts = valid.groupBy("year", "month").agg(
        F.count("return_pct").alias("symbols"),
        F.count_if(F.col("return_pct") >= 0).alias("ups"),
        F.avg("return_pct").alias("mean_return"),
    )
    medians = exact_median(valid, ["year", "month"], "return_pct", "median_return")
    return counts.join(medians, ["year", "month"]).select(
        "year",
        "month",
        "symbols",
        "ups",
        (F.col("ups") / F.col("symbols")).alias("up_share"),
        "mean_return",
        "median_return",
    )
