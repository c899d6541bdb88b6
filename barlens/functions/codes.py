"""Security code cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_code(raw: Column | str) -> Column:
    """The first six ASCII digits of a raw code; NULL when it has none.

    ``600519.SH``, ``sh600519`` and `` 600519`` all give ``600519``. Codes are
    neither padded nor length-checked, so ``1`` stays ``1``. Full-width digits
    are not ASCII and are dropped.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    digits = F.regexp_replace(raw, "[^0-9]", "")
    return F.when(F.length(digits) > 0, F.substring(digits, 1, 6))
