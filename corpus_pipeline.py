"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents its predecessor kept. All but the
last return the documents' own columns. The stages for lines and passages don't compare documents without an
id, nor rows that repeat an id with each other; the one for near-duplicates compares all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm import languages, lines, packing, repeats, simhash
from barlens.llm.common import staged, table, with_text

#: Texts whose phrases are shorter than this on average are in no language that was learned.
MIN_PHRASE_CHARS = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    samples = languages.learn(docs)
    if not samples:
        return docs
    found = docs.select(F.struct("*").alias("row"), languages.language_of("text", samples).alias("found"))
    return found.where((F.col("found.lang_pred") != languages.UNKNOWN) & (F.col("found.phrase_chars") >= MIN_PHRASE_CHARS)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete blocks of lines that an earlier, overlapping document has."""
    return lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, whatever their ids: one with the smallest id, if any has one."""
    key = F.xxhash64("doc_id", "text").alias("key")  # tells rows apart, except for copies with the same id
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).selectExpr("doc_id AS key", "component_id").distinct()
    ids = docs.select(key, F.col("doc_id").cast("long").alias("id")).distinct()
    first = F.min(F.struct(F.isnull("id").alias("without"), "id", "key")).alias("first")
    kept = staged(found.join(ids, "key").groupBy("component_id").agg(first).select("first.key"), "kept")
    rows = docs.select(key, F.struct("*").alias("row")).groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(kept.hint("merge"), "key").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; characters that a cut splits go with them."""
    found = repeats.remove_repeats(docs, as_text=True)
    return with_text(found, F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences: a row for each piece, with its token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return packing.pack(docs, f.read(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each written as a table that the next one reads.

    The result has a row for each piece of a document: its token ids (``ids``, little-endian unsigned 32-bit numbers), the
    sequence it belongs to and its offset there.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
