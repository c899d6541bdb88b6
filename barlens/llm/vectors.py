"""Near-duplicate embeddings, by NN-descent.

Equal vectors are collapsed first. The others get a graph of near neighbours: it starts from vectors that
fall on the same side of some random planes, and is refined by comparing every vector, its neighbours and those
whose neighbour it is with each other, until few lists still change. Neighbours of at least the threshold are links.

Short lists can't hold all links of a vector in a dense group. If all its neighbours are links, its list is
saturated, and links to other groups may have found no place in it. Such vectors get a second list, only for
neighbours outside their own component, and are searched again until no components merge. Links are then counted
within whole components, block by block.

A fixed number of vectors, compared with all others, audits the graph. It averages by vector and by component, and
the worse average counts, so that a dense group can't hide what is missed elsewhere. While links are missed, the
search is repeated with longer lists.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import buckets, staged, table
from barlens.llm.graph import components

THRESHOLD = 0.95
#: Length of the neighbour lists at first.
NEIGHBOURS = 10
#: Vectors that are compared with each other at once.
CELL = 256
#: Random partitions the graph starts from, at least. There are more if a pair at the threshold would else be parted
#: in all of them with a higher probability than this.
STARTS, PARTED = 6, 0.05
#: The refinement ends when no more than this share of the lists' entries is new.
SETTLED = 0.01
#: How many vectors each of the audit's samples has, and the share of their links that must be found.
AUDITED, RECALL = 200, 0.99

_EDGES = "vec_id long, next long, cosine double"


def _unit_vectors(batches):
    """Vectors in double precision, of length one, as bytes; leaves out those that link with nothing."""
    for batch in batches:
        ids, units = [], []
        for i, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
            if not values.is_valid or i is None or values.values.null_count:
                continue
            v = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if not len(v) or not np.isfinite(v).all() or not v.any():
                continue
            v = v / np.abs(v).max()
            ids.append(i)
            units.append((v / np.sqrt(v @ v)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _matrix(units: list[bytes]) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    width = max(map(len, units)) // 8
    return np.frombuffer(b"".join(u.ljust(8 * width, b"\0") for u in units), np.float64).reshape(-1, width)


def _start_cells(start: int, bits: int):
    """For each vector, on which sides of ``bits`` random planes it lies."""

    def cells(units: pa.Array) -> pa.Array:
        vectors = _matrix(units.to_pylist())
        planes = np.random.default_rng(start).standard_normal((vectors.shape[1], bits))
        return pa.array((vectors @ planes > 0) @ (1 << np.arange(bits)), pa.int64())

    return F.arrow_udf(cells, "long")


def _nearest(k: int):
    """Within each cell of the group, every vector's ``k`` nearest of other components."""

    def nearest(group: pa.Table) -> pa.Table:
        cell, ids, of = (group[c].to_numpy() for c in ("cell", "vec_id", "component"))
        order = np.argsort(cell, kind="stable")
        vectors = _matrix(group["unit"].to_pylist())[order]
        cell, ids, of = cell[order], ids[order], of[order]
        edges = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])).tolist() + [len(cell)]
        found: list[tuple] = []
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a < 2:
                continue
            cosine = vectors[a:b] @ vectors[a:b].T
            cosine[of[a:b, None] == of[a:b]] = -2
            n = min(k, b - a - 1)
            best = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
            near = np.take_along_axis(cosine, best, 1).ravel()
            other = near > -2
            found.append((np.repeat(ids[a:b], n)[other], ids[a:b][best].ravel()[other], near[other]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, names=["vec_id", "next", "cosine"])

    return nearest


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each vector. A pair's cosine can differ in the last bits from cell to cell."""
    rank = F.expr("row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, next)")
    return edges.groupBy("vec_id", "next").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _compare(cells: DataFrame, k: int) -> DataFrame:
    n = buckets(cells.sparkSession)
    return cells.groupBy(F.pmod(F.xxhash64("cell"), F.lit(n)).alias("bucket")).applyInArrow(_nearest(k), _EDGES)


def _around(graph: DataFrame, k: int, turn: int) -> DataFrame:
    """A cell for each vector, with its neighbours and those whose neighbour it is (``cell, vec_id``).

    The latter can be very many. They are dealt into parts, anew each turn, and each part gets a cell.
    """
    listed = graph.select(F.col("next").alias("cell"), "vec_id")
    lists = graph.select(F.col("vec_id").alias("cell"), F.col("next").alias("vec_id"))
    centres = lists.select("cell").unionAll(listed.select("cell")).distinct().select("cell", F.col("cell").alias("vec_id"))
    parts = staged(listed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * k)).cast("int").alias("parts")), "parts")
    listed = listed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(turn)), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    lists = lists.unionAll(centres).join(parts, "cell", "left").withColumn("part", every)
    return listed.unionByName(lists).select(F.xxhash64("cell", "part").alias("cell"), "vec_id").distinct()


def neighbour_graph(vectors: DataFrame, n: int, k: int, threshold: float = THRESHOLD, within: DataFrame | None = None) -> DataFrame:
    """Of ``n`` unit vectors (``vec_id, component, unit``): edges ``vec_id, next, cosine`` to the ``k`` nearest of other
    components that are found. The search also follows ``within``, known edges inside the components."""
    bits = max(1, int(np.ceil(np.log2(max(n / CELL, 2)))))
    together = (1 - np.arccos(threshold) / np.pi) ** bits  # the share of pairs at the threshold that no plane parts
    started = []
    for start in range(max(STARTS, int(np.ceil(-np.log(PARTED) / together)))):
        of = vectors.withColumn("side", _start_cells(start, bits)("unit"))
        sizes = of.groupBy("side").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts"))
        of = of.join(staged(sizes, "sides"), "side")  # a dense group shares its sides; any part of it holds near neighbours
        started.append(of.select("vec_id", "component", "unit", F.xxhash64(F.lit(start), "side", F.pmod(F.xxhash64("vec_id", F.lit(start)), "parts")).alias("cell")))
    cells = started[0]
    for more in started[1:]:
        cells = cells.unionAll(more)
    graph = staged(_best(_compare(cells, k), k), "graph")
    for turn in count():
        known = graph if within is None else graph.unionByName(within)
        found = _compare(_around(known, k, turn).join(vectors, "vec_id"), k)
        better = staged(_best(graph.unionAll(found), k), "graph")
        new = better.join(graph.select("vec_id", "next"), ["vec_id", "next"], "left_anti").count()
        graph = better
        if new <= SETTLED * n * k:
            return graph


def linked_components(vectors: DataFrame, n: int, k: int, threshold: float) -> DataFrame:
    """Of ``n`` unit vectors (``vec_id, unit``): ``node, component`` of those with links, from lists of ``k`` neighbours."""
    graph = neighbour_graph(vectors.withColumn("component", F.col("vec_id")), n, k, threshold)
    links = graph.where(F.col("cosine") >= threshold)
    saturated = staged(links.groupBy("vec_id").count().where(F.col("count") >= k).select("vec_id"), "saturated")
    within = staged(links.join(saturated, "vec_id").join(saturated.withColumnRenamed("vec_id", "next"), "next"), "within")
    links = links.select(F.col("vec_id").alias("a"), F.col("next").alias("b"))
    while True:
        joined = staged(components(links), "joined")
        crowded = saturated.join(joined.withColumnRenamed("node", "vec_id"), "vec_id")
        members, groups = crowded.agg(F.count("*"), F.count_distinct("component")).first()
        if groups < 2:
            return joined
        outward = neighbour_graph(staged(crowded.join(vectors, "vec_id"), "crowded"), members, k, threshold, within)
        merging = outward.where(F.col("cosine") >= threshold).select(F.col("vec_id").alias("a"), F.col("next").alias("b"))
        if merging.isEmpty():
            return joined
        links = joined.selectExpr("node AS a", "component AS b").unionAll(merging)


def _count_links(threshold: float):
    """Links of each vector within its cell; between two parts, only those that cross."""

    def counted(group: pa.Table) -> pa.Table:
        cell, part, a, b, ids, copies = (group[c].to_numpy() for c in ("cell", "part", "part_a", "part_b", "vec_id", "copies"))
        vectors, out = _matrix(group["unit"].to_pylist()), []
        order = np.argsort(cell, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(cell[order]) != 0)).tolist() + [len(cell)]
        for s, e in zip(edges, edges[1:], strict=False):
            rows = order[s:e]
            left = rows[part[rows] == a[rows]]
            right = left if a[rows[0]] == b[rows[0]] else rows[part[rows] == b[rows]]
            linked = vectors[left] @ vectors[right].T >= threshold
            if left is right:
                np.fill_diagonal(linked, False)
                out.append((ids[left], linked @ copies[left]))
            else:
                out.extend([(ids[left], linked @ copies[right]), (ids[right], copies[left] @ linked)])
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=["vec_id", "links"])

    return counted


def _links_within(members: DataFrame, threshold: float) -> DataFrame:
    """For members of components (``vec_id, component, unit, copies``), the number of vectors each links with."""
    n = buckets(members.sparkSession)
    parts = staged(members.groupBy("component").agg(F.ceil(F.count("*") / (4 * CELL)).cast("int").alias("parts")), "parts")
    dealt = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")})
    dealt = dealt.withColumn("cell", F.xxhash64("component", "part_a", "part_b"))
    counted = dealt.groupBy(F.pmod("cell", F.lit(n)).alias("bucket")).applyInArrow(_count_links(threshold), "vec_id long, links long")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("links"))


def audit(vectors: DataFrame, joined: DataFrame, threshold: float) -> float:
    """The share of a vector's true links whose ends are in one component, averaged over vectors that have links.

    The smaller of two averages: over vectors drawn from all, and over components, each with one vector drawn
    from it. A vector that the search left without links is a component of its own.
    """
    of = vectors.select(F.col("vec_id").alias("node")).join(joined, "node", "left")
    of = staged(of.select("node", F.xxhash64("node").alias("draw"), "component"), "audited")
    linked, alone = of.where("component IS NOT NULL"), of.where("component IS NULL")
    one_each = linked.groupBy("component").agg(F.min(F.struct("draw", "node")).alias("one")).select("one.*")
    samples = [[r["node"] for r in s.orderBy("draw", "node").limit(AUDITED).collect()] for s in (of, one_each, alone)]
    drawn = vectors.where(F.col("vec_id").isin(sorted(set().union(*samples)))).collect()
    ids, units = np.array([r["vec_id"] for r in drawn], np.int64), [bytes(r["unit"]) for r in drawn]

    def links(batches):
        for batch in batches:
            both = _matrix(units + batch.column("unit").to_pylist())
            i, j = np.nonzero(both[: len(ids)] @ both[len(ids) :].T >= threshold)
            a, b = ids[i], batch.column("vec_id").to_numpy()[j]
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    true = vectors.mapInArrow(links, "a long, b long")
    ends = [joined.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in")) for c in ("a", "b")]
    seen = true.join(ends[0], "a", "left").join(ends[1], "b", "left").groupBy("a").agg(F.avg(F.coalesce(F.expr("a_in = b_in"), F.lit(False)).cast("int")).alias("seen"))
    found = {r["a"]: r["seen"] for r in seen.collect()}

    def average(*parts: tuple[list[int], int]) -> float:
        """Over samples, each with the number it stands for."""
        known = [(found[i], size / len(sample)) for sample, size in parts for i in sample if i in found]
        return sum(x * w for x, w in known) / sum(w for _, w in known) if known else 1.0

    everything, components_, singles = samples
    return min(average((everything, 1)), average((components_, one_each.count()), (singles, alone.count())))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` is the number of other vectors with a cosine of at least ``threshold``, ``component_id`` the
    smallest id that links lead to, ``kept`` whether that is the vector's own. Vectors that are null, empty or
    zero, or hold null or non-finite values, link with nothing, as do rows without an id. Shorter vectors
    count as ending in zeros. Rows that repeat an id share its component; equal ones link with each other.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = staged(embeddings.mapInArrow(_unit_vectors, "vec_id long, unit binary"), "units")
    copies = staged(units.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "copies")
    # The first id stands for its copies; a hash sets apart different vectors that share an id.
    distinct = staged(copies.select(F.xxhash64("first", "unit").alias("vec_id"), "first", "copies", "unit"), "vectors")
    vectors, n, k = distinct.select("vec_id", "unit"), distinct.count(), neighbours
    while True:
        joined = linked_components(vectors, n, k, threshold)
        if k >= n or audit(vectors, joined, threshold) >= RECALL:
            break
        k *= 2
    members = staged(distinct.join(joined.withColumnRenamed("node", "vec_id"), "vec_id"), "members")
    links = staged(_links_within(members, threshold), "counts")
    of = distinct.drop("unit").join(links, "vec_id", "left").join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    of = staged(of.withColumn("component", F.coalesce("component", "vec_id")), "results")
    least = staged(of.groupBy("component").agg(F.min("first").alias("component_id")), "least")
    of = of.join(least, "component").select(F.col("vec_id").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    by_unit = staged(of.join(distinct.select(F.col("vec_id").alias("of"), "unit"), "of").drop("of"), "by-vector")
    known = units.join(by_unit, "unit").groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component_id").alias("component_id"))
    out = embeddings.select("vec_id").join(known, "vec_id", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.expr("vec_id <=> component_id").alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
