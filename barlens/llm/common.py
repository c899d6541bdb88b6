"""Helpers shared by the operators of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.storage import write_and_read


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Compute ``frame`` once, as a Parquet table of its own in the shared work folder.

    Later passes read the table, so a lost executor costs no recomputation of what led to it.
    """
    return write_and_read(frame, "llm", f"{name}-{uuid.uuid4().hex}")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long and the text, a null text as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


#: Data that a group of shuffled work holds, on average.
BUCKET_BYTES = 64_000_000


def buckets(spark: SparkSession, size: int = 0) -> int:
    """How many groups to deal ``size`` bytes of shuffled work into: a few for each shuffle partition, more for large data."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def attached(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Each document as one struct ``row``, with its row of ``found`` by ``doc_id``, or nulls.

    As a struct, the documents' columns can't clash with those of ``found``. The join is a sort-merge join at
    every size: ``found`` grows with the corpus, so it is never broadcast on an estimate.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(found.hint("merge"), F.col("row.doc_id").cast("long") == found["doc_id"], "left").drop("doc_id")


def with_text(row: DataFrame, text: Column) -> DataFrame:
    """The documents of ``attached``, with ``text`` in place of their own and ``n_chars``, if they have it, renewed."""
    fields = row.schema["row"].dataType.names
    out = row.select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in fields:
        out = out.select(F.col("row").withField("n_chars", F.length("row.text").cast(row.schema["row"].dataType["n_chars"].dataType)).alias("row"))
    return out.select("row.*")
