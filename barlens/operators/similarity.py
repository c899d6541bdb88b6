"""Symbols that move together: correlations of all pairs, over the weeks that both have.

Every pair counts, so the work grows with the square of the number of symbols. Symbols are dealt into blocks, and a task
compares two blocks by matrix products. It returns only each symbol's best, so that no table of pairs arises.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols that a block holds on average.
BLOCK = 500
#: A variance that is so small next to the mean square that rounding shows; such pairs are computed one by one.
CANCELLED = 1e-5


def correlations(a: np.ndarray, b: np.ndarray, min_weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row of ``a`` with each of ``b`` (NaN where a week is missing): the common weeks, and the correlation over
    them; NaN if there are fewer than ``min_weeks``, or if a row is constant in them."""
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    x, y = (np.where(h, v - np.nanmean(v, axis=1, keepdims=True), 0) for h, v in ((has_a, a), (has_b, b)))
    p, q = has_a.astype(float), has_b.astype(float)
    n = p @ q.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_x, sum_y, square_x, square_y = x @ q.T, p @ y.T, (x * x) @ q.T, p @ (y * y).T
        var_x, var_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    found[n < min_weeks] = np.nan
    doubtful = (n >= min_weeks) & ((var_x <= CANCELLED * square_x) | (var_y <= CANCELLED * square_y))
    for i in np.flatnonzero(doubtful.any(1)):
        j = np.flatnonzero(doubtful[i])
        both = has_a[i] & has_b[j]
        u, v = np.where(both, a[i], np.nan), np.where(both, b[j], np.nan)
        moves = (np.nanmin(u, axis=1) < np.nanmax(u, axis=1)) & (np.nanmin(v, axis=1) < np.nanmax(v, axis=1))
        u, v = (w - np.nanmean(w, axis=1, keepdims=True) for w in (u, v))
        with np.errstate(invalid="ignore", divide="ignore"):
            exact = np.nansum(u * v, axis=1) / np.sqrt(np.nansum(u * u, axis=1) * np.nansum(v * v, axis=1))
        found[i, j] = np.where(moves, exact, np.nan)
    return n.astype(np.int64), np.clip(found, -1, 1)


def _compared(k: int, min_weeks: int):
    def compared(group: pa.Table) -> pa.Table:
        group = group.sort_by("symbol")
        symbols, block, weeks = np.array(group["symbol"].to_pylist(), object), group["block"].to_numpy(), group["weeks"].combine_chunks()
        at = weeks.flatten().field("week").to_numpy()
        changes = np.full((len(symbols), at.max() - at.min() + 1), np.nan)
        changes[np.repeat(np.arange(len(symbols)), np.diff(weeks.offsets.to_numpy())), at - at.min()] = weeks.flatten().field("change").to_numpy()
        left, right = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
        n, found = correlations(changes[left], changes[right], min_weeks)
        sides = [(left, right, n, found)]
        if block.min() == block.max():
            np.fill_diagonal(found, np.nan)
        else:
            sides.append((right, left, n.T, found.T))
        rows = []
        for own, others, n, found in sides:
            near = np.round(found, 9)
            best = np.argsort(np.where(np.isnan(near), 2, -near), axis=1, kind="stable")[:, :k]
            i = np.repeat(np.arange(len(own)), best.shape[1])
            j = best.ravel()
            i, j = i[~np.isnan(found[i, j])], j[~np.isnan(found[i, j])]
            rows.append((symbols[own[i]], symbols[others[j]], n[i, j], found[i, j]))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.float64()), strict=True)], names=["symbol", "other_symbol", "weeks", "correlation"])

    return compared


def most_similar(changes: DataFrame, k: int, min_weeks: int) -> DataFrame:
    """Of ``symbol, week_end, price_change``: each symbol's ``k`` others with the highest correlation over at least
    ``min_weeks`` common weeks, as ``symbol, rank, other_symbol, weeks, correlation``.

    Correlations that are equal to nine places rank by the other symbol.
    """
    week = F.datediff("week_end", F.lit("1970-01-04").cast("date")) / 7
    weeks = F.collect_list(F.struct(week.cast("int").alias("week"), F.col("price_change").alias("change")))
    symbols = changes.groupBy("symbol").agg(weeks.alias("weeks"))  # as many entries as weeks in the history
    blocks = 1 + changes.select("symbol").distinct().count() // BLOCK
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = symbols.select("symbol", "weeks", block.alias("block"), other.alias("other"))
    dealt = dealt.select("symbol", "weeks", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = dealt.groupBy("low", "high").applyInArrow(_compared(k, min_weeks), "symbol string, other_symbol string, weeks long, correlation double")
    order = Window.partitionBy("symbol").orderBy(F.round("correlation", 9).desc(), "other_symbol")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("symbol", "rank", "other_symbol", "weeks", "correlation")
