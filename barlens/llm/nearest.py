"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are scaled and rounded down to whole numbers, so scores are exact. Median splits of a bounded sample part the
space into regions, and a region with many vectors is dealt into shards of bounded size. A shard's tree is split at the
median of its widest dimension, and every node keeps the tight box around its vectors. No vector in a box scores more
than the box's best corner. Each query visits boxes from the best corner down, and stops when that is below its k-th
best score so far.

A query is first asked in the region with the best corner. The k-th score found there goes with it to the others, and
only to those whose corner reaches that score. In both passes a shard's tree is built once, and all its queries stream
through it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import staged, table

SCALE = 256
TOP = 5
#: Regions are the leaves of this many levels of splits; the sample that the splits are taken from has this many vectors.
LEVELS, SAMPLE = 6, 4000
#: Bytes of the vectors of a shard, and vectors of a leaf.
SHARD_BYTES, LEAF = 32_000_000, 128

_LIMIT = 2**63 - 1


def _whole_numbers(batches):
    for batch in batches:
        ids, out, chosen = [], [], []
        for i, values, q in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), batch.column("query").to_pylist(), strict=True):
            if i is None or not values.is_valid or values.values.null_count:
                continue
            v = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(v).all():
                with np.errstate(over="ignore"):
                    ids.append(i), out.append(np.nan_to_num(np.floor(v * SCALE)).tobytes()), chosen.append(bool(q))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary()), pa.array(chosen, pa.bool_())], names=["vec_id", "vector", "query"])


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), np.float64).reshape(-1, width)


def _splits(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The dimension and the value at which each inner node splits; the children of node i are 2i and 2i + 1."""
    dimension, value, rows = np.zeros(2**LEVELS, int), np.zeros(2**LEVELS), {1: sample}
    for node in range(1, 2**LEVELS):
        own = rows.pop(node)
        if len(own):
            dimension[node] = np.argmax(np.ptp(own, 0))
            value[node] = np.median(own[:, dimension[node]])
        above = own[:, dimension[node]] > value[node]
        rows[2 * node], rows[2 * node + 1] = own[~above], own[above]
    return dimension, value


def _region(dimension: np.ndarray, value: np.ndarray, width: int):
    def region(vectors: pa.Array) -> pa.Array:
        every = _matrix(vectors.to_pylist(), width)
        node = np.ones(len(every), int)
        for _ in range(LEVELS):
            node = 2 * node + (every[np.arange(len(every)), dimension[node]] > value[node])
        return pa.array(node - 2**LEVELS, pa.int32())

    return F.arrow_udf(region, "int")


def _boxes(width: int):
    """The tight box around each region's vectors in a partition."""

    def boxes(batches):
        low, high = np.full((2**LEVELS, width), np.inf), np.full((2**LEVELS, width), -np.inf)
        for batch in batches:
            region, vectors = batch.column("region").to_numpy(), _matrix(batch.column("vector").to_pylist(), width)
            np.minimum.at(low, region, vectors)
            np.maximum.at(high, region, vectors)
        yield from _box_table(np.flatnonzero(low[:, 0] < np.inf), low, high).to_batches()

    return boxes


def _box_table(regions: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.Table:
    corners = [pa.array([side[r].tobytes() for r in regions], pa.binary()) for side in (low, high)]
    return pa.table([pa.array(regions, pa.int32()), *corners], names=["region", "low", "high"])


def _joined_box(width: int):
    def joined(boxes: pa.Table) -> pa.Table:
        low, high = _matrix(boxes["low"].to_pylist(), width).min(0), _matrix(boxes["high"].to_pylist(), width).max(0)
        return pa.table([boxes["region"][:1], pa.array([low.tobytes()]), pa.array([high.tobytes()])], names=["region", "low", "high"])

    return joined


def _route(regions: np.ndarray, low: np.ndarray, high: np.ndarray, first: bool):
    """Send each query to the region with the best corner, or to all others whose corner reaches its ``least`` score."""

    def route(batches):
        for batch in batches:
            queries = _matrix(batch.column("vector").to_pylist(), low.shape[1])
            bounds = np.empty((len(queries), len(regions)))
            with np.errstate(over="ignore", invalid="ignore"):
                for r in range(len(regions)):
                    best = np.maximum(queries * low[r], queries * high[r])
                    bounds[:, r] = best.sum(1) + np.abs(best).sum(1) * low.shape[1] * 2.0**-50  # never below the true bound
            home = np.arange(len(regions)) == bounds.argmax(1)[:, None]
            least = batch.column("least").to_numpy(zero_copy_only=False)
            query, region = np.nonzero(home if first else ~home & ~(bounds < least[:, None]))
            sent = batch.select(["vec_id", "vector", "least"]).take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(regions[region], pa.int32())], names=["vec_id", "vector", "least", "region"])

    return route


class Tree:
    """KD-tree over the rows of ``vectors``; nodes are ``(box low, box high, left, right, rows)``."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF) -> None:
        self.vectors, self.leaf = vectors, leaf
        self.nodes: list[tuple] = []
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high = own.min(0), own.max(0)
        if len(rows) <= self.leaf or not (high > low).any():
            self.nodes.append((low, high, -1, -1, rows))
        else:
            widest = int(np.argmax(high - low))
            order = np.argsort(own[:, widest], kind="stable")
            half = len(rows) // 2
            self.nodes.append((low, high, self._node(rows[order[:half]]), self._node(rows[order[half:]]), None))
        return len(self.nodes) - 1

    def _bound(self, node: int, query: np.ndarray):
        low, high = self.nodes[node][:2]
        return np.maximum(query * low, query * high).sum()

    def top(self, query: np.ndarray, own: int, ids: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The ``k`` best different ``(score, -id)``, best first, of scores from ``least`` on; never the query's own id."""
        best: list[tuple] = []
        open_ = [(-self._bound(self.root, query), self.root)]
        while open_:
            bound, node = heapq.heappop(open_)
            if -bound < least:
                break
            _, _, left, right, rows = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(open_, (-self._bound(child, query), child))
                continue
            scores = self.vectors[rows] @ query
            good = np.flatnonzero((scores >= least) & (ids[rows] != own))
            if len(good) > 4 * k:  # ties with the k-th stay in
                good = good[scores[good] >= np.unique(scores[good])[-k:][0]]
                good = good[np.lexsort((ids[rows[good]], -scores[good]))]
            best = sorted({*best, *((int(scores[g]), -int(ids[rows[g]])) for g in good)}, reverse=True)[:k]
            if len(best) == k:
                least = max(least, best[-1][0])
        return best


class _Shard:
    """The vectors of a shard, and their tree once a query comes."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.vectors: list[np.ndarray] = []
        self.trees: dict[bool, Tree] = {}

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids.append(ids), self.vectors.append(vectors)

    def top(self, query: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        if not self.ids:
            return []
        if not self.trees:
            self.ids, self.vectors = [np.concatenate(self.ids)], [np.concatenate(self.vectors)]
            self.largest = float(np.abs(self.vectors[0]).max())
        # Doubles add up exactly below 2**53; larger numbers are computed as Python's.
        large = self.largest * float(np.abs(query).max()) * len(query) >= 2**53
        whole = lambda x: np.array([int(v) for v in x.ravel().tolist()], object).reshape(x.shape) if large else x
        if large not in self.trees:
            self.trees[large] = Tree(whole(self.vectors[0]))
        return self.trees[large].top(whole(query), own, self.ids[0], k, least)


def _search(k: int, width: int):
    """Over rows sorted by shard, its vectors before its queries: build the tree, then ask it batch by batch."""

    def search(batches):
        at, shard = None, _Shard()
        for batch in batches:
            of, asked, ids, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asked", "vec_id", "least"))
            vectors, rows = _matrix(batch.column("vector").to_pylist(), width), []
            changes = np.flatnonzero((of[1:] != of[:-1]) | (asked[1:] != asked[:-1])) + 1
            for s, e in zip([0, *changes], [*changes, len(of)], strict=True):
                if s == e:
                    continue
                if of[s] != at:
                    at, shard = of[s], _Shard()
                if not asked[s]:
                    shard.add(ids[s:e], vectors[s:e])
                    continue
                for own, query, start in zip(ids[s:e].tolist(), vectors[s:e], least[s:e], strict=True):
                    rows.extend((own, -other, max(-_LIMIT, min(_LIMIT, score))) for score, other in shard.top(query, own, k, start))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else ([], [], []))], names=["query_id", "vec_id", "score"])

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)


def top_by_inner_product(embeddings: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """For each row of ``vec_id, embedding`` that ``is_query`` selects, its ``k`` best others: ``query_id, rank, vec_id, score``.

    Ties go to the smaller id. Fewer come back if there are fewer. Vectors that are null or hold null or
    non-finite values take no part, nor do rows without an id; shorter vectors count as ending in zeros. Rows
    that repeat an id are one query each only if they differ, and never answer their own id. Scores beyond a
    long are cut to its range.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("query"))
    vectors = staged(rows.mapInArrow(_whole_numbers, "vec_id long, vector binary, query boolean").distinct(), "vectors")
    width = max((vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8, 1)
    sample = [bytes(r["vector"]) for r in vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).select("vector").collect()]
    placed = staged(vectors.withColumn("region", _region(*_splits(_matrix(sample, width)), width)("vector")), "regions")

    parts = [1] * 2**LEVELS
    for r in placed.groupBy("region").count().collect():
        parts[r["region"]] = -(-r["count"] * width * 8 // SHARD_BYTES)
    of = F.array(*map(F.lit, parts))[F.col("region")]
    shard = lambda part: (F.col("region") + F.lit(2**LEVELS) * part.cast("long")).alias("shard")
    corners = "region int, low binary, high binary"
    boxes = placed.mapInArrow(_boxes(width), corners).groupBy("region").applyInArrow(_joined_box(width), corners).collect()
    regions, low, high = np.array([b["region"] for b in boxes], int), *(_matrix([bytes(b[c]) for b in boxes], width) for c in ("low", "high"))
    data = placed.select(shard(F.pmod(F.xxhash64("vec_id", "vector"), of)), F.lit(False).alias("asked"), "vec_id", "vector", F.lit(0.0).alias("least"))

    def ask(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInArrow(_route(regions, low, high, first), "vec_id long, vector binary, least double, region int")
        sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), of - 1))).select(shard(F.col("part")), F.lit(True).alias("asked"), "vec_id", "vector", "least")
        dealt = data.unionByName(sent).repartition(sum(parts), "shard").sortWithinPartitions("shard", "asked")
        return dealt.mapInArrow(_search(k, width), "query_id long, vec_id long, score long")

    queries = placed.where("query").select("vec_id", "vector")
    near = staged(_best(ask(queries.withColumn("least", F.lit(float("-inf"))), True), k).drop("rank"), "near")
    least = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when((F.count("*") == k) & (F.min("score") > -_LIMIT), F.min("score").cast("double")).alias("least"))
    others = ask(queries.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))), False)
    return _best(near.unionByName(others), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_by_inner_product(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
