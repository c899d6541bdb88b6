"""Date expressions: week buckets, strict parsing and session-independent days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # not $, which allows a line end to follow
_MICROS_PER_DAY = 86_400_000_000


def week_end(d: Column | str) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``d``.

    ``weekday`` is 0 on Monday, so a Sunday maps to itself (``next_day`` would
    move it on a week).
    """
    d = F.col(d) if isinstance(d, str) else d
    return F.date_add(d, F.lit(6) - F.weekday(d))


def strict_date(s: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` exactly; any other text, or an impossible date, is NULL.

    The pattern admits only the exact ten-character form, for which a cast is
    a strict parse (an impossible day such as 2026-02-30 casts to NULL).
    """
    s = F.col(s) if isinstance(s, str) else s
    return F.when(s.rlike(_ISO_DATE), s.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
