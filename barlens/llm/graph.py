"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """Of links ``(a, b)`` between longs: ``node`` and ``component``, the component's smallest node.

    Alternates two steps until nothing moves: every node passes its larger neighbours on to its
    smallest neighbour, then its smaller ones. Rounds grow with the logarithm of a component's
    length. Each step's smallest neighbours are a table of their own, so the join that follows can
    split a node that has very many neighbours.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    now = staged(links.select(high, low).where("high > low").distinct(), "links")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.selectExpr("high AS node", "low AS next").unionAll(now.selectExpr("low AS node", "high AS next"))
        to = staged(both.groupBy("node").agg(F.min("next").alias("least")).selectExpr("node", "least(node, least) AS least"), "least")
        larger = both.join(to, "node").where("next > node AND next > least").selectExpr("next AS high", "least AS low")
        larger = staged(larger.distinct(), "links")
        to = staged(larger.groupBy("high").agg(F.min("low").alias("least")), "least")
        smaller = larger.join(to, "high").where("low > least").selectExpr("low AS high", "least AS low")
        now = staged(smaller.unionAll(to.selectExpr("high", "least AS low")).distinct(), "links")
    return now.groupBy("high").agg(F.min("low").alias("low")).selectExpr("high AS node", "low AS component").unionAll(
        now.selectExpr("low AS node", "low AS component").distinct()
    )


class Forest:
    """Joins linked rows of one task, so that it need not return every link between them."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs aren't joined yet."""
        return self.root[a] != self.root[b]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            differ = a != b
            a, b = a[differ], b[differ]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
