"""Numeric helpers with the semantics of the analytics rather than of ANSI SQL.

* NaN is turned into NULL on input, so comparisons with a missing value are
  false instead of Spark's "NaN is the largest double".
* Every division by a data value is a ``try_divide``: a zero divisor gives NULL
  instead of an ANSI error.
* Rounding is half to even on the scaled value (``rint``), and a negative zero
  is reported as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def clear_negative_zero(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def rnd(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` places: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return clear_negative_zero(F.rint(_col(c) * F.lit(scale)) / F.lit(scale))


def pct_change(new: Column | str, old: Column | str) -> Column:
    """``(new - old) / old * 100``; NULL when ``old`` is 0 or NULL."""
    new, old = _col(new), _col(old)
    return F.try_divide(new - old, old) * F.lit(100.0)
