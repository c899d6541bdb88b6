"""SimHash near-duplicates, with pivot distance tables.

A document's fingerprint has a bit set if over half the hashes of its word shingles have it.
Documents link if their fingerprints differ in few bits.

**Where pairs meet.** The fingerprint is cut into segments, more of them than bits may differ, so linked
fingerprints agree in some segments, and meet there. How many segments have to agree follows from the number
of fingerprints, so that a meeting place stays small; any choice finds every pair. A place that is still large
is split into parts that meet in pairs.

**Pivot tables.** Each fingerprint's Hamming distances to ``PIVOTS`` reference fingerprints are computed once.
By the triangle inequality no distance to a reference differs by more than the fingerprints themselves do. So a
place is sorted by the first reference, only rows within reach of each other are paired, pairs with any larger
difference are discarded, and the survivors verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import buckets, id_and_text, staged, table
from barlens.llm.graph import Forest, components

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = np.random.default_rng(5).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints that may meet in one place before it is split.
MEETING = 4000
SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; 0 if there are no words.

    Of the letters, only A-Z are lower-cased. Words are parted by spaces and the control characters 9 to 13.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=False)], "<u8")
    total = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        total += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    return run


def _pivot_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        table_ = np.bitwise_count(prints[:, None] ^ PIVOTS)
        yield pa.RecordBatch.from_arrays([batch.column("fingerprint"), pa.array([row.tobytes() for row in table_], pa.binary())], names=["fingerprint", "distances"])


def _places(n: int, max_bits: int) -> Column:
    """The places of a fingerprint: its bits in each choice of segments that may agree, with the choice's number."""
    agree = 1
    while agree < 4 and n >> (64 * agree // (max_bits + agree)) > 64:
        agree += 1
    edges = [64 * k // (max_bits + agree) for k in range(max_bits + agree + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(max_bits + agree), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])


def _compare(max_bits: int):
    def compare(group: pa.Table) -> pa.Table:
        """Links within the group's places: enough to connect all linked fingerprints, not each of them."""
        place, a, b, part = (group[c].to_numpy() for c in ("place", "part_a", "part_b", "part"))
        prints = group["fingerprint"].to_numpy().view(np.uint64)
        distances = np.frombuffer(b"".join(group["distances"].to_pylist()), np.uint8).reshape(-1, len(PIVOTS)).astype(np.int8)
        order = np.lexsort((distances[:, 0], b, a, place))
        place, a, b, part, prints, distances = (x[order] for x in (place, a, b, part, prints, distances))
        new = np.append(True, (place[1:] != place[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        cell = np.cumsum(new)
        forest, i, shift = Forest(len(prints)), np.arange(len(prints)), 1
        while len(i := i[i + shift < len(prints)]):
            j = i + shift
            near = (cell[i] == cell[j]) & (distances[j, 0] - distances[i, 0] <= max_bits)
            i, j = i[near], j[near]
            met = (part[i] != part[j]) | (a[i] == b[i])
            x, y = i[met], j[met]
            open_ = forest.apart(x, y)
            x, y = x[open_], y[open_]
            within = (np.abs(distances[x] - distances[y]) <= max_bits).all(1)
            x, y = x[within], y[within]
            linked = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            forest.join(x[linked], y[linked])
            shift += 1
        joined = np.flatnonzero(forest.root != np.arange(len(prints)))
        return pa.table({"a": prints[joined].view(np.int64), "b": prints[forest.root[joined]].view(np.int64)})

    return compare


def _links(prints: DataFrame, max_bits: int, meeting: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other."""
    n = buckets(prints.sparkSession)
    met = prints.mapInArrow(_pivot_distances, "fingerprint long, distances binary").withColumn("place", F.explode(_places(prints.count(), max_bits)))
    large = staged(met.groupBy("place").count().where(F.col("count") > meeting).select("place", F.ceil(F.col("count") / meeting).cast("int").alias("parts")), "places")
    met = met.join(large, "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    met = met.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")})
    dealt = met.groupBy(F.pmod(F.xxhash64("place", "part_a", "part_b"), F.lit(n)).alias("bucket"))
    return dealt.applyInArrow(_compare(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, meeting: int = MEETING) -> DataFrame:
    """Per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits lead to, the
    document's own included. Null texts count as empty; texts without words have fingerprint 0 and link like
    any other. Rows without an id get the id of their component, null if none of it has one.
    ``meeting`` bounds how many fingerprints meet in one place; it never changes the result.
    """
    found = staged(id_and_text(docs).mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    prints = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "prints")
    joined = components(_links(prints.select("fingerprint"), max_bits, meeting)).withColumnRenamed("node", "fingerprint")
    of = prints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    of = staged(of, "components")
    first = staged(of.groupBy("component").agg(F.min("first").alias("component_id")), "firsts")
    ids = staged(of.join(first, "component").select("fingerprint", "component_id"), "component-ids")
    return found.join(ids, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))
