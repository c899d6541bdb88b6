"""Saved watchlists: free text, one code per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.functions import plain_code

# Leading or trailing white space as Unicode defines it (the White_Space property, which is
# what \s matches under UNICODE_CHARACTER_CLASS): tab, CR, no-break and ideographic spaces, ...
EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse_watchlist(watchlists: DataFrame) -> DataFrame:
    """Ordered, trimmed, non-blank lines of each watchlist: (list_id, position, entry).

    Lines are split on line feed and trimmed of Unicode white space (CR, tab,
    ideographic space, ...). Blank lines are dropped before numbering, so
    ``position`` counts kept lines from 1. Duplicates stay. The work happens
    on the list's own array, so no window or shuffle is needed.
    """
    lines = F.transform(F.split(F.col("text"), "\n"), lambda s: F.regexp_replace(s, EDGE_SPACE, ""))
    kept = F.filter(lines, lambda s: s != "")
    return watchlists.where(F.col("text").isNotNull()).select(
        "list_id", F.posexplode(kept).alias("_pos", "entry")
    ).select("list_id", (F.col("_pos") + 1).cast("int").alias("position"), "entry")


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Parsed entries with their plain code (NULL when the entry has no digit)."""
    return parse_watchlist(watchlists).withColumn("symbol", plain_code("entry"))


def watchlist_symbol_popularity(entries: DataFrame) -> DataFrame:
    """How many watchlists follow each valid code, and how many entries name it."""
    return (
        entries.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count_distinct("list_id").alias("lists"), F.count(F.lit(1)).alias("entries"))
    )
