"""Weekly technical indicators.

All frames count rows, not calendar time: empty weeks are absent from the
weekly bars, so a window reaches across a trading halt. Each symbol's weekly
series is ordered by ``week_end`` and numbered ``k = 1, 2, ...``.

Two building blocks:

* :func:`add_window_indicators` - everything a sliding row frame or a lag can
  express (RSI, Bollinger bands, true range, ATR, volatility, volume ratio,
  rate of change, weekly change). These are built-in window functions over
  ``partitionBy(symbol).orderBy(week_end)``.
* :func:`add_ema_family` - the recursive averages (three trend EMAs and the
  MACD line, signal and histogram). A recursion has no window form, so each
  symbol's weeks are folded in date order with the ``aggregate`` higher-order
  function. The weekly series of one symbol holds at most one row per
  calendar week of history, so this per-symbol array has a fixed size bound
  that does not grow with the number of symbols or with the size of the input.
  Emitting every week uses a two-level blocked fold (see
  :func:`add_ema_family`); :func:`last_week_with_emas` keeps only the running
  state for jobs that need just the last week.

When a frame already partitioned by symbol is folded (as in
:func:`indicator_table`), Spark reuses that partitioning: the whole indicator
table costs one shuffle of weekly rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens.params import AnalysisParams


INDICATOR_COLUMNS = (
    "ema_short",
    "ema_medium",
    "ema_long",
    "rsi",
    "macd",
    "macd_signal_line",
    "macd_hist",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "volume_ma",
    "volume_ratio",
    "atr",
    "volatility",
    "roc",
)
# Indicator columns computed by window functions (the rest come from the EMA fold).
WINDOW_COLUMNS = (
    "rsi",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "volume_ma",
    "volume_ratio",
    "atr",
    "volatility",
    "roc",
    "price_change",
    "true_range",
    "prev_close",
    "k",
)
INDICATOR_TABLE_COLUMNS = (
    "symbol",
    "week_end",
    "open",
    "high",
    "low",
    "close",
    "volume",
    *INDICATOR_COLUMNS,
)


_OVER = "OVER (PARTITION BY symbol ORDER BY week_end{frame})"


def _over(rows: int | None = None) -> str:
    """The weekly window of a symbol, optionally framed to the last ``rows`` rows."""
    frame = "" if rows is None else f" ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW"
    return _OVER.format(frame=frame)


def _full_mean(expr: str, n: int) -> str:
    """Mean over the last ``n`` rows, NULL until the frame holds ``n`` rows."""
    return f"CASE WHEN k >= {n} THEN avg({expr}) {_over(n)} END"


def window_reach(params: AnalysisParams) -> int:
    """How many earlier weekly bars the sliding windows of a week need at most."""
    return max(params.bollinger_period, params.rsi_period + 1, params.atr_period + 1, params.volume_period, params.roc_lag)


def add_window_indicators(weekly: DataFrame, params: AnalysisParams) -> DataFrame:
    """Add the row-frame indicators to weekly bars.

    Added columns: ``k`` (row number), ``prev_close``, ``price_change``,
    ``rsi``, ``bb_upper``, ``bb_middle``, ``bb_lower``, ``true_range``, ``atr``,
    ``volatility``, ``volume_ma``, ``volume_ratio`` and ``roc``. Unused ones
    are pruned by the optimizer. The expressions are SQL text, so building
    the plan costs a few calls however many indicators there are.
    """
    lagged = weekly.selectExpr(
        "*",
        f"row_number() {_over()} AS k",
        f"lag(close) {_over()} AS prev_close",
        f"lag(close, {params.roc_lag}) {_over()} AS _close_lagged",
    )
    move = "coalesce(close - prev_close, 0.0D)"
    moves = lagged.selectExpr(
        "*",
        f"CASE WHEN {move} > 0 THEN {move} ELSE 0.0D END AS _gain",
        f"CASE WHEN {move} < 0 THEN -{move} ELSE 0.0D END AS _loss",
        # greatest() skips NULL, so the first row is its own high - low.
        "greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range",
        "try_divide(close - prev_close, prev_close) * 100.0D AS price_change",
        "(try_divide(close, _close_lagged) - 1.0D) * 100.0D AS roc",
    )
    bb = params.bollinger_period
    means = moves.selectExpr(
        "*",
        f"{_full_mean('_gain', params.rsi_period)} AS _avg_gain",
        f"{_full_mean('_loss', params.rsi_period)} AS _avg_loss",
        f"{_full_mean('close', bb)} AS bb_middle",
        f"CASE WHEN k >= {bb} THEN stddev_samp(close) {_over(bb)} END AS _bb_sd",
        f"{_full_mean('true_range', params.atr_period)} AS atr",
        f"{_full_mean('volume', params.volume_period)} AS volume_ma",
    )
    width = f"{float(params.bollinger_width)!r}D"
    out = means.selectExpr(
        "*",
        "CASE WHEN _avg_loss = 0 THEN (CASE WHEN _avg_gain > 0 THEN 100.0D END) "
        "ELSE 100.0D - 100.0D / (1.0D + _avg_gain / _avg_loss) END AS rsi",
        f"bb_middle + {width} * _bb_sd AS bb_upper",
        f"bb_middle - {width} * _bb_sd AS bb_lower",
        "try_divide(atr, close) * 100.0D AS volatility",
        "try_divide(CAST(volume AS DOUBLE), volume_ma) AS volume_ratio",
    )
    return out.drop("_gain", "_loss", "_avg_gain", "_avg_loss", "_bb_sd", "_close_lagged")


EMA_STATE = ("ema_short", "ema_medium", "ema_long", "_ema_fast", "_ema_slow", "macd_signal_line")


def _spans(params: AnalysisParams) -> dict[str, int]:
    return {
        "ema_short": params.ema_short,
        "ema_medium": params.ema_medium,
        "ema_long": params.ema_long,
        "_ema_fast": params.macd_fast,
        "_ema_slow": params.macd_slow,
    }


def _alpha(span: int) -> str:
    """The smoothing factor ``2 / (span + 1)`` as an exact double literal."""
    return f"{2.0 / (span + 1)!r}D"


# The recursion is written as SQL text: one expression parsed on the JVM side
# instead of hundreds of client-side column objects.
def _seed_state(row: str) -> str:
    """State after the first week: every average equals the first close, the signal is 0."""
    fields = ", ".join(f"'{name}', {row}.close" for name in EMA_STATE[:-1])
    return f"named_struct({fields}, 'macd_signal_line', 0.0D)"


def _step_state(prev: str, row: str, params: AnalysisParams) -> str:
    """One recursion step ``y + a * (x - y)`` for every average; the signal follows the new MACD."""
    new = {
        name: f"({prev}.{name} + {_alpha(span)} * ({row}.close - {prev}.{name}))"
        for name, span in _spans(params).items()
    }
    macd = f"({new['_ema_fast']} - {new['_ema_slow']})"
    signal = f"({prev}.macd_signal_line + {_alpha(params.macd_signal)} * ({macd} - {prev}.macd_signal_line))"
    fields = ", ".join(f"'{name}', {expr}" for name, expr in new.items())
    return f"named_struct({fields}, 'macd_signal_line', {signal})"


def _state_columns(state: str, resumable: bool = False) -> list[Column]:
    """Published columns of a state struct column: the three EMAs and the MACD triple.

    ``resumable`` adds the two averages behind the MACD, without which no later fold can continue.
    """
    behind = [F.col(f"{state}._ema_fast").alias("ema_fast"), F.col(f"{state}._ema_slow").alias("ema_slow")]
    macd = F.col(f"{state}._ema_fast") - F.col(f"{state}._ema_slow")
    signal = F.col(f"{state}.macd_signal_line")
    return [
        F.col(f"{state}.ema_short").alias("ema_short"),
        F.col(f"{state}.ema_medium").alias("ema_medium"),
        F.col(f"{state}.ema_long").alias("ema_long"),
        macd.alias("macd"),
        signal.alias("macd_signal_line"),
        (macd - signal).alias("macd_hist"),
        *(behind if resumable else []),
    ]


def saved_state() -> Column:
    """The running state after a week, from the columns of a resumable table (see :func:`add_ema_family`)."""
    return F.struct(*[F.col(name.lstrip("_")).alias(name) for name in EMA_STATE])


def _sorted_rows(frame: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per symbol with its weekly rows as an array sorted by ``week_end``."""
    carried = ["week_end"] + [c for c in frame.columns if c not in ("symbol", "week_end")]
    grouped = frame.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct(*carried))).alias("_rows"))
    return grouped, carried


# Weeks per block of the two-level fold in :func:`add_ema_family`.
FOLD_BLOCK = 32
_STATE_ARRAY = "array<struct<" + ",".join(f"{name}:double" for name in EMA_STATE) + ">>"


def add_ema_family(frame: DataFrame, params: AnalysisParams, block: int = FOLD_BLOCK, resumable: bool = False) -> DataFrame:
    """Add the recursive averages of ``close`` to every weekly row.

    ``ema_short``, ``ema_medium`` and ``ema_long`` use the trend spans;
    ``macd`` is the fast minus the slow EMA, ``macd_signal_line`` the signal-span
    EMA of ``macd`` and ``macd_hist`` their difference. Each EMA is seeded with
    the first value and stepped as ``y + a * (x - y)`` with ``a = 2 / (span + 1)``,
    which keeps a constant series exactly constant.

    A fold that appends one state per week copies its growing array at every
    step (quadratic in the weeks of a symbol). Instead the weeks are cut into
    blocks: a first fold walks all weeks but keeps only the state at each block
    end, and each block is then folded again from the state before it. Every
    week takes exactly the same step from the same state as in one long fold,
    so the results are identical, and the copying falls to about
    ``weeks * block / 2``. The fold carries only the six running states; they
    are zipped back onto the symbol's rows, so every other column of ``frame``
    passes through without a join.

    With ``resumable``, the columns ``ema_fast`` and ``ema_slow`` are added, and a column ``before`` of
    ``frame``, if there is one, holds the state to continue from (:func:`saved_state` of the week before the
    symbol's first row here; NULL to start afresh).
    """
    grouped, carried = _sorted_rows(frame)
    seed = _seed_state("_rows[0]")
    if resumable and "before" in carried:
        seed = f"coalesce(_rows[0].before, {seed})"
        carried.remove("before")
    blocks = (
        f"transform(sequence(0, CAST(ceil(size(_rows) / {block}) AS INT) - 1), "
        f"b -> slice(_rows, b * {block} + 1, {block}))"
    )
    # The state at the end of every block (the first block starts from the seed; folding the
    # first week onto the seed leaves it unchanged).
    block_ends = (
        f"aggregate(_blocks, CAST(array() AS {_STATE_ARRAY}), (ends, blk) -> concat(ends, array("
        f"aggregate(blk, coalesce(try_element_at(ends, -1), {seed}), (s, r) -> {_step_state('s', 'r', params)}))))"
    )
    # Each block folded again from the state before it, one state per week.
    per_week = (
        f"flatten(transform(_blocks, (blk, i) -> slice(aggregate(blk, "
        f"array(IF(i = 0, {seed}, element_at(_ends, i))), "
        f"(acc, r) -> concat(acc, array({_step_state('element_at(acc, -1)', 'r', params)}))), 2, size(blk))))"
    )
    staged = grouped.selectExpr("symbol", "_rows", f"{blocks} AS _blocks")
    staged = staged.selectExpr("symbol", "_rows", "_blocks", f"{block_ends} AS _ends")
    folded = staged.selectExpr("symbol", "_rows", f"{per_week} AS _states")
    zipped = folded.selectExpr("symbol", "inline(arrays_zip(_rows, _states))")
    return zipped.select("symbol", *[F.col(f"_rows.{c}").alias(c) for c in carried], *_state_columns("_states", resumable))


def last_week_with_emas(frame: DataFrame, params: AnalysisParams) -> DataFrame:
    """Each symbol's last weekly row with its recursive averages, plus ``weeks``.

    The averages still start from the first week, but the fold keeps only the
    running state (no per-week output), so it is linear in the history length.
    A column ``state`` of ``frame``, if there is one, holds the averages of weeks
    where they are known (:func:`saved_state`), and the fold goes on from them.
    """
    grouped, carried = _sorted_rows(frame)
    rows = F.col("_rows")
    seed, step, later = _seed_state("_rows[0]"), _step_state("acc", "r", params), "slice(_rows, 2, size(_rows) - 1)"
    if "state" in carried:
        carried.remove("state")
        seed, step = f"coalesce(_rows[0].state, {seed})", f"coalesce(r.state, {step})"
    state = F.expr(f"aggregate({later}, {seed}, (acc, r) -> {step})")
    last = grouped.select(
        "symbol", F.size(rows).alias("weeks"), F.element_at(rows, -1).alias("_last"), state.alias("_s")
    )
    return last.select("symbol", "weeks", *[F.col(f"_last.{c}").alias(c) for c in carried], *_state_columns("_s"))


def _windowed(weekly: DataFrame, params: AnalysisParams, keep: tuple[str, ...] | None) -> DataFrame:
    windowed = add_window_indicators(weekly, params)
    if keep is None:
        return windowed
    wanted = ["symbol", "week_end", "close"] + [c for c in keep if c not in ("symbol", "week_end", "close")]
    return windowed.select(*wanted)


def indicator_frame(
    weekly: DataFrame, params: AnalysisParams, keep: tuple[str, ...] | None = None
) -> DataFrame:
    """Weekly bars with every indicator and the helper columns ``k``,
    ``prev_close``, ``price_change`` and ``true_range``.

    ``keep`` names the window-derived or bar columns a caller needs; only those
    (plus symbol, week_end and close) are carried through the EMA fold, so the
    optimizer can drop the unused window aggregates.
    """
    return add_ema_family(_windowed(weekly, params, keep), params)


def latest_indicator_rows(
    weekly: DataFrame, params: AnalysisParams, keep: tuple[str, ...] | None = None
) -> DataFrame:
    """Each symbol's last weekly row with every indicator (see :func:`indicator_frame`),
    plus ``weeks``, the number of weekly bars; one aggregation, no per-week output."""
    return last_week_with_emas(_windowed(weekly, params, keep), params)


def indicator_table(weekly: DataFrame, params: AnalysisParams) -> DataFrame:
    """Weekly bars with the fifteen indicator columns, in the published order."""
    return indicator_frame(weekly, params).select(*INDICATOR_TABLE_COLUMNS)
