"""Shuffled shards: exact counts, whole rows, and the distribution of a uniform shuffle."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlens.llm import sharding
from barlens.llm.common import staged


@pytest.mark.parametrize("rows", [0, 5, 4003])
def test_every_row_gets_one_slot(spark, rows, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 1000)  # several parts to a shard
    values = [(None if i % 7 == 0 else i // 2, None if i % 5 == 0 else "é" * (i % 9), i, i, i) for i in range(rows)]
    docs = staged(spark.createDataFrame(values, "doc_id long, text string, shard int, slot int, path int").repartition(5), "rows")
    got = sharding.shuffle(docs, shards=3, seed=1).collect()
    key = lambda r: [(x is None, x or type(x)()) for x in r]
    assert sorted((tuple(r["row"]) for r in got), key=key) == sorted(values, key=key)
    sizes = Counter(r["shard"] for r in got)
    assert not rows or max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s in range(3) for i in range(sizes[s])]
    assert sorted(map(repr, sharding.shuffle(docs, shards=3, seed=1).collect())) == sorted(map(repr, got))
    if rows > 1000:
        other = {r["row"]["path"]: (r["shard"], r["slot"]) for r in sharding.shuffle(docs, shards=3, seed=2).collect()}
        assert sum(other[r["row"]["path"]] == (r["shard"], r["slot"]) for r in got) < 10
        # Neither the shard nor the place in it follows the rows' order before.
        places = np.array([(r["row"]["path"], r["shard"], r["slot"]) for r in got])
        assert abs(np.corrcoef(places.T)[np.triu_indices(3, 1)]).max() < 0.06


def test_counts_are_those_of_a_uniform_shuffle():
    rows, draws = [3, 1, 4], 20_000
    drawn = Counter(tuple(sharding.communication_matrix(rows, 3, seed).ravel()) for seed in range(draws))
    rng, shuffled = random.Random(1), Counter()
    for _ in range(draws):
        shards = [0, 0, 0, 1, 1, 1, 2, 2]
        rng.shuffle(shards)
        shuffled[tuple(shards[a:b].count(s) for a, b in ((0, 3), (3, 4), (4, 8)) for s in range(3))] += 1
    assert drawn.keys() == shuffled.keys()
    assert all(abs(drawn[m] - shuffled[m]) < 6 * (2 * shuffled[m] + 9) ** 0.5 for m in drawn)


def test_hypergeometric_draws_at_any_size():
    rng = np.random.default_rng(4)
    for good, bad, drawn in ((10, 20, 7), (900, 100, 950), (10**12, 7 * 10**12, 10**6)):
        values, total = [sharding.hypergeometric(rng, good, bad, drawn) for _ in range(4000)], good + bad
        mean = drawn * good / total
        variance = mean * bad / total * (total - drawn) / (total - 1)
        assert abs(np.mean(values) - mean) < 5 * (variance / 4000) ** 0.5
        assert np.var(values) == pytest.approx(variance, rel=0.15)
    assert [sharding.hypergeometric(rng, *x) for x in ((0, 5, 3), (5, 0, 3), (5, 5, 10), (0, 0, 0))] == [0, 3, 5, 0]


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, ""), (3, "é")], "doc_id long, text string").withColumn("more", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(sharding.sharded_documents(spark, str(tmp_path)).select("doc_id", "size", "text_crc32", "law").collect())
    assert [tuple(r) for r in got] == [(1, 1, 0, "rows"), (2, 1, 0, "rows"), (3, 3, zlib.crc32("é".encode()), "rows")]
