"""Versions of a bar: the latest fetch wins, then the larger fetch id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDS = 2**64  # how many values a fetch id can have


def newest_version(columns: list[str] | tuple[str, ...], among: Column | None = None) -> dict[str, Column]:
    """Aggregates that take each of ``columns`` from the newest row of a group, or the newest ``among`` some of its rows.

    The rank is one number: ``fetched_at`` first, then ``fetch_id``; a null comes before any value. Of rows with
    the same rank, all columns come from the same one. Numbers have a fixed width, so Spark aggregates them in a
    hash table and sorts no rows; a struct would have it sort them before and after the shuffle.
    """
    fetched = F.coalesce(F.unix_micros("fetched_at"), F.lit(-(2**62))).cast("decimal(19,0)")
    fetch_id = F.coalesce(F.col("fetch_id").cast("bigint"), F.lit(-(2**63))).cast("decimal(19,0)")
    rank = fetched * F.lit(str(_IDS)).cast("decimal(20,0)") + fetch_id
    if among is not None:
        rank = F.when(among, rank)
    return {c: F.max_by(c, rank) for c in columns}
