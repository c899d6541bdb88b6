"""Shuffling a corpus into shards of exactly equal counts, every arrangement equally likely.

How many rows each input file sends to each shard is drawn first: file by file, from the hypergeometric distribution of
what a shuffle of the whole corpus would send there. Each file's rows are then permuted and dealt out
by those counts. The shards take up the rows in a shuffle and permute them again.

Only counts per file and shard pass through the driver. A shard is permuted in parts, as it can be larger than a task may hold:
random keys put a row into a part and order it there, and the parts' sizes say where each part begins.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import staged, table

SHARDS = 8
#: Stored bytes of a shard that one task permutes.
PART_BYTES = 32 << 20


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good ones are among ``drawn`` of ``good + bad``, for numbers of any size.

    Inverts the distribution in a window around its mean. Outside of it lies less than a double can hold.
    """
    total = good + bad
    if not total:
        return 0
    mean = drawn * good / total
    reach = 10 * np.sqrt(mean * bad / total) + 50
    low, high = max(0, drawn - bad, int(mean - reach)), min(drawn, good, int(mean + reach))
    k = np.arange(low, high, dtype=float)
    # Logarithms of each weight in proportion to the one before.
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weights = np.append(0, np.cumsum(steps))
    upto = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many of each file's ``rows`` go to each shard; the shards' totals differ by one at most."""
    rng = np.random.default_rng(seed)
    free = [sum(rows) // shards + (s < sum(rows) % shards) for s in range(shards)]
    out = np.zeros((len(rows), shards), np.int64)
    for f, left in enumerate(rows):
        rest = sum(free)
        for s in range(shards):
            rest -= free[s]
            out[f, s] = n = hypergeometric(rng, free[s], rest, left)
            free[s] -= n
            left -= n
    return out


@functools.lru_cache(maxsize=4)
def _permutation(rows: int, file: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, file]).permutation(rows)


def _shard_of(seed: int):
    def shard_of(file: pd.Series, row: pd.Series, upto: pd.Series) -> pd.Series:
        out = np.zeros(len(row), np.int32)
        for f, places in file.groupby(file).indices.items():
            ends = np.asarray(upto.iloc[places[0]])
            dealt = _permutation(int(ends[-1]), int(f), seed)[row.to_numpy()[places]]
            out[places] = np.searchsorted(ends, dealt, "right")
        return pd.Series(out)

    # Else Spark calls it twice, the first time to look for nulls before a join.
    return F.pandas_udf(shard_of, "int").asNondeterministic()


def shuffle(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Every row as a struct ``row``, with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    ``rows`` is a table as read from its files, so that a lost task finds each row in its place again; write other
    rows to a table first. The rows' values play no part: nulls and repeated rows are dealt out like others. The same
    files, ``shards`` and ``seed`` give the same result.
    """
    spark, meta = rows.sparkSession, rows.metadataColumn("_metadata")
    path, at = meta["file_path"].alias("path"), meta["row_index"].alias("at")
    files = rows.select(path, meta["file_size"].alias("bytes")).groupBy("path", "bytes").agg(F.count("*").alias("n")).orderBy("path").collect()
    matrix = communication_matrix([f["n"] for f in files], shards, seed)
    parts = 1 + sum(f["bytes"] for f in files) // (shards * PART_BYTES)
    ends = [(f["path"], i, np.cumsum(m).tolist()) for i, (f, m) in enumerate(zip(files, matrix, strict=True))]
    ends = F.broadcast(spark.createDataFrame(ends, "path string, file int, upto array<long>"))  # a row for each file
    key = F.xxhash64("file", "at", F.lit(seed)).alias("key")
    part = F.pmod(F.xxhash64("at", "file", F.lit(seed)), F.lit(parts)).alias("part")

    def dealt(*columns):
        placed = rows.select(*columns, path, at).join(ends, "path").withColumn("shard", _shard_of(seed)("file", "at", "upto"))
        return placed.select(*(["row"] if columns else []), "shard", part, key, "file", "at")

    sizes = staged(dealt().groupBy("shard", "part").agg(F.count("*").alias("n")), "sizes")
    begin = sizes.selectExpr("shard", "part", "sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS begin")
    slot = F.expr("begin + row_number() OVER (PARTITION BY shard, part ORDER BY key, file, at) - 1").alias("slot")
    return dealt(F.struct("*").alias("row")).join(begin, ["shard", "part"]).select("row", "shard", slot)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum and place in 8 shards of equal counts."""
    text = F.coalesce("row.text", F.lit(""))
    return shuffle(table(spark, folder, "documents")).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
