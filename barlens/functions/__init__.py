"""Column expressions shared by the operators (all built-in Spark functions)."""

from barlens.functions.codes import plain_code
from barlens.functions.dates import strict_date, utc_date, week_end
from barlens.functions.numeric import (
    clear_negative_zero,
    nan_to_null,
    pct_change,
    rnd,
    safe_div,
)

__all__ = [
    "clear_negative_zero",
    "nan_to_null",
    "pct_change",
    "plain_code",
    "rnd",
    "safe_div",
    "strict_date",
    "utc_date",
    "week_end",
]
