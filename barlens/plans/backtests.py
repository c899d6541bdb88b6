"""Back-tests: what the monthly statistics and the weekly buy signals promised, and what came of it."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlens.functions import rnd
from barlens.operators import indicators as ind
from barlens.operators import monthly, scoring
from barlens.params import STORE_PARAMS, AnalysisParams
from barlens.plans.technical import stored_bars, stored_weekly


def seasonality_backtest(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS) -> DataFrame:
    """What months brought, grouped by in how many of how many earlier years the same month had risen."""
    returns = monthly.monthly_returns(stored_bars(spark, data_dir, params), params).where("return_pct IS NOT NULL")
    earlier = Window.partitionBy("symbol", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = returns.select(
        F.count("*").over(earlier).alias("past_years"), F.count_if(F.col("return_pct") >= 0).over(earlier).alias("past_ups"), "return_pct"
    )
    share = lambda ups, n: F.rint(ups / n * F.lit(1000.0)) / F.lit(10.0)
    groups = past.where("past_years > 0").groupBy("past_years", "past_ups").agg(
        F.count("*").alias("months"), F.count_if(F.col("return_pct") >= 0).alias("ups"), F.avg("return_pct").alias("mean_return")
    )
    return groups.select(
        "past_years", "past_ups", share(F.col("past_ups"), F.col("past_years")).alias("up_prob"),
        "months", share(F.col("ups"), F.col("months")).alias("actual_prob"), "mean_return",
    )


#: Periods that :func:`parameter_tuning` changes together.
TUNED = (("ema_short", "ema_medium", "ema_long"), ("rsi_period",), ("volume_period",))
FACTORS = (0.5, 1, 2)


def _points_by_factor(weekly: DataFrame, params: AnalysisParams) -> DataFrame:
    """Weekly rows with ``macd_points`` and, for each factor ``i`` of the periods, ``trend_i, rsi_i, volume_i``, the points they score.

    Every setting's score is a sum of these, so no indicator is computed more than once.
    """
    columns = ["symbol", "week_end", "close"]
    frame = weekly.select(*columns, "high", "low", "volume")
    points = {name: f"CAST({sql} AS INT)" for name, sql in scoring.SCORE_PART_SQL.items()}
    scaled = [replace(params, **{p: int(f * getattr(params, p)) for group in TUNED for p in group}) for f in FACTORS]
    kept = []
    for i, setting in enumerate(scaled):
        kept += [f"rsi_{i}", f"volume_{i}"]
        windowed = ind.add_window_indicators(frame, setting)
        windowed = windowed.withColumns({f"rsi_{i}": F.expr(points["rsi_points"]), f"volume_{i}": F.expr(points["volume_points"])})
        frame = windowed.select(*columns, "high", "low", "volume", *kept)
    frame = frame.select(*columns, *kept)
    for i, setting in enumerate(scaled):
        kept.append(f"trend_{i}")
        averaged = ind.add_ema_family(frame, setting).withColumns({f"trend_{i}": F.expr(points["trend_points"]), "macd_points": F.expr(points["macd_points"])})
        frame = averaged.select(*columns, *kept, *(["macd_points"] if i == len(scaled) - 1 else []))
    return frame


def parameter_tuning(spark: SparkSession, data_dir: str, params: AnalysisParams = STORE_PARAMS, horizon: int = 4) -> DataFrame:
    """Buy signals under 27 settings of the indicator periods, year by year, and the setting that earlier years spoke for.

    A signal's return runs over the next ``horizon`` weekly bars. It speaks for its setting from the year after these on.
    """
    order = Window.partitionBy("symbol").orderBy("week_end")
    weeks = _points_by_factor(stored_weekly(spark, data_dir, params), params).select(
        "*", F.row_number().over(order).alias("k"), F.lead("week_end", horizon).over(order).alias("end"),
        ((F.try_divide(F.lead("close", horizon).over(order), F.col("close")) - 1) * 100).alias("fwd"),
    )
    settings, scores = [], []
    for e, r, v in product(range(len(FACTORS)), repeat=3):
        periods = [int(FACTORS[i] * getattr(params, p)) for i, group in zip((e, r, v), TUNED, strict=True) for p in group]
        settings.append(F.struct(*[F.lit(n).alias(p) for n, p in zip(periods, [p for group in TUNED for p in group], strict=True)]))
        scores.append(F.col(f"trend_{e}") + F.col(f"rsi_{r}") + F.col(f"volume_{v}") + F.col("macd_points"))
    rated = weeks.where("k >= 2 AND fwd IS NOT NULL").select("week_end", "end", "fwd", F.posexplode(F.array(*scores)).alias("setting", "score"))
    signals = rated.where(scoring.recommendation("score").isin("BUY", "STRONG_BUY"))
    # From here on there is a row for each setting and pair of years.
    sums = signals.groupBy("setting", F.year("week_end").alias("year"), F.year("end").alias("end_year")).agg(F.count("*").alias("n"), F.sum("fwd").alias("total"))
    years = sums.select("year").distinct().select("year", F.posexplode(F.array(*settings)).alias("setting", "periods"))
    sums = sums.withColumnRenamed("year", "signal_year")
    own, past = F.col("signal_year") == F.col("year"), F.col("end_year") < F.col("year")
    rows = years.join(sums, "setting", "left").groupBy("year", "periods").agg(
        F.try_divide(F.sum(F.when(past, F.col("total"))), F.sum(F.when(past, F.col("n")))).alias("past_return"),
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("signals"),
        F.try_divide(F.sum(F.when(own, F.col("total"))), F.sum(F.when(own, F.col("n")))).alias("mean_return"),
    )
    best = [rnd("past_return", 9).desc_nulls_last(), *[F.col(f"periods.{p}") for p in ("ema_long", "rsi_period", "volume_period")]]
    first = F.row_number().over(Window.partitionBy("year").orderBy(*best)) == 1
    return rows.select("year", "periods.*", "past_return", (first & F.col("past_return").isNotNull()).alias("chosen"), "signals", "mean_return")
