"""Removal of lines that an earlier document already has, by pairwise alignment.

**Pairs.** Documents that share a line overlap. Every later document is paired with the first one that has the line,
so that the line can go however many documents have it. The first document with a common line may share nothing else, so
each line also makes a pair together with the line behind it. The second time that a line stands in a document, it only
matches the second time in another, and so on. So each line of a document matches at most three places, however many copies a text
has, and a pair carries only the lines it shares.

**Alignment.** Each pair is aligned by patience diff: of the matching lines, the longest common order stays. Common
blocks of at least ``MIN_WORDS`` words are deleted from the later document. The first document that
has a line keeps it.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import attached, staged, table, with_text

#: Words a common block must have.
MIN_WORDS = 5

_MIX = np.int64(-7046029254386353131)  # odd, so that products keep numbers apart
_PLACES = "row long, doc_id long, at int, line int, words int, next_line int, next_words int, single long, double long"


def _numbered(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The keys, with repeats within a document told apart by their number."""
    order = np.lexsort((keys, doc))
    new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(doc[order]) != 0))[: len(keys)]
    count = np.arange(len(keys))
    nth = np.empty(len(keys), np.int64)
    nth[order] = count - np.maximum.accumulate(np.where(new, count, 0))
    return keys ^ nth * _MIX


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that isn't blank: its place among them, and keys of the line alone and with the next one."""
    for batch in batches:
        lines = batch.column("lines")
        sizes = np.diff(lines.offsets.to_numpy())
        doc, hashes, words = np.repeat(np.arange(len(sizes)), sizes), lines.flatten().to_numpy(), batch.column("words").flatten().to_numpy()
        line = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        doc, hashes, line, words = (x[words > 0] for x in (doc, hashes, line, words))
        at = np.arange(len(doc)) - np.searchsorted(doc, doc)
        last = np.append(np.diff(doc) != 0, True)[: len(doc)]
        after = [np.where(last, 0, np.roll(x, -1)) for x in (hashes, line, words)]
        columns = [at, line, words, *after[1:]]
        keys = [_numbered(k, doc) for k in (hashes, hashes * _MIX + after[0])]
        ids = (batch.column(c).take(pa.array(doc)) for c in ("row", "doc_id"))
        yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c, pa.int32()) for c in columns), *(pa.array(k, pa.int64()) for k in keys)], names=[c.split()[0] for c in _PLACES.split(", ")])


def common_order(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most of the matching places ``(a, b)`` that rise in both, by patience sorting."""
    places = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    tops: list[int] = []  # smallest end of an increasing run of each length
    piles: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(places):
        at = bisect.bisect_left(tops, b)
        if at == len(tops):
            tops.append(b)
            piles.append(k)
        else:
            tops[at], piles[at] = b, k
        before.append(piles[at - 1] if at else -1)
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(places[k])
        k = before[k]
    return chain[::-1]


def _align_pairs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, gone = [], []
            for doc, matches in zip(batch.column("doc_id").to_pylist(), batch.column("matches"), strict=True):
                at, first_at, line, words = (matches.values.field(c).to_pylist() for c in ("at", "first_at", "line", "words"))
                of = dict(zip(at, zip(line, words, strict=True), strict=True))
                blocks: list[list[tuple[int, int]]] = []
                for a, b in common_order(list(zip(at, first_at, strict=True))):
                    if blocks and blocks[-1][-1] == (a - 1, b - 1):
                        blocks[-1].append((a, b))
                    else:
                        blocks.append([(a, b)])
                for block in blocks:
                    if sum(of[a][1] for a, _ in block) >= min_words:
                        lines = range(of[block[0][0]][0], of[block[-1][0]][0] + 1)  # with blank lines in between
                        ids.extend([doc] * len(lines))
                        gone.extend(lines)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(gone, pa.int32())], names=["doc_id", "place"])

    return run


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = []
        for places in batch.column("places").to_pylist():
            mask = [False] * (max(places) + 1)
            for k in places:
                mask[k] = True
            masks.append(mask)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(masks, pa.list_(pa.bool_()))], names=["doc_id", "gone"])


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and ``gone``, for each line up to the last of these whether it goes.

    Lines are compared without white space around them. Blank lines never match, but go with a common block around
    them. Documents without an id, or whose text is null, are not compared. Rows that repeat an
    id are never compared with each other, and lose the lines that any of them loses.
    """
    line = F.transform(F.split("text", "\n"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
    split = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), line.alias("line"))
    hashed = split.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.transform("line", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("line", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, " ")))).alias("words"),
    )
    places = staged(hashed.mapInArrow(_places, _PLACES), "places")

    def matches(key: str) -> DataFrame:
        firsts = places.groupBy(key).agg(F.min("doc_id").alias("first"), F.min_by("at", "doc_id").alias("first_at"), F.count("*").alias("n"))
        return places.join(staged(firsts.where("n > 1").drop("n"), f"{key}s"), key).where("first < doc_id")

    single, double = (matches(key) for key in ("single", "double"))
    columns = ["row", "doc_id", "first", "at", "first_at", "line", "words"]
    following = double.where("next_words > 0").selectExpr("row", "doc_id", "first", "at + 1 AS at", "first_at + 1 AS first_at", "next_line AS line", "next_words AS words")
    found = single.select(columns).unionAll(double.select(columns)).unionAll(following)
    pairs = found.groupBy("row", "doc_id", "first").agg(F.collect_list(F.struct("at", "first_at", "line", "words")).alias("matches"))
    aligned = pairs.select("doc_id", "matches").mapInArrow(_align_pairs(min_words), "doc_id long, place int")
    return aligned.groupBy("doc_id").agg(F.collect_set("place").alias("places")).mapInArrow(_masks, "doc_id long, gone array<boolean>")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with all their columns, and the repeated lines gone from ``text`` (null stays null)."""
    found = attached(docs, staged(repeated_lines(docs, min_words), "gone"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, k: ~F.coalesce(F.get("gone", k), F.lit(False))), "\n")
    return with_text(found, F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that it shares with an earlier, overlapping one."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
