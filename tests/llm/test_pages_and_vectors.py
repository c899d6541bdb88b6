"""Archives, URL verdicts and embedding operators against round trips and brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlens.llm import nearest, urls, vectors, warc
from barlens.storage import work_path

NAN = float("nan")


def test_archives_round_trip(spark):
    # Pages made up for this test; one id occurs twice, one is null.
    large, pages = "é" * 900, [(i, f"http://h.test/{i}", f"<p>{i}</p>" * 30) for i in range(50)]
    pages += [(100, None, None), (101, "x\ny", large), (102, "http://a.test/ ü", large), (102, "q", large), (103, "", "small"), (104, "", "small"), (None, "q", large)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_path(spark, "archives-test")
    warc.write_archives(frame, folder)
    rows = warc.read_archives(spark, folder).collect()
    assert len(rows) == len(pages)
    texts = {i: (html or "").encode() for i, _, html in pages}
    for r in rows:
        text, revisit = texts[r["page_id"]], r["page_id"] in (101, None)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text), hashlib.sha1(text).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 102) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else text)


def test_archives_have_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    rng = np.random.default_rng(3)
    pages = [(i, "http://h.test/", rng.bytes(400).hex()) for i in range(200)]  # made-up payloads that hardly compress
    folder = work_path(spark, "small-archives-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), folder)
    sizes = [r[0] for r in spark.read.format("binaryFile").load(folder).select("length").collect()]
    assert len(sizes) > 20 and max(sizes) < 4000 + 1000 + warc.DICTIONARY_BYTES + 8 * 20
    assert {(r["page_id"], r["payload"].decode()) for r in warc.read_archives(spark, folder).collect()} == {(i, h) for i, _, h in pages}


def test_damaged_archives_are_refused():
    import zstandard

    record = warc.record(1, "http://a.test/", b"abc", hashlib.sha1(b"abc").hexdigest(), None, False)
    frame = zstandard.ZstdCompressor().compress(record)
    assert [warc.parse_record(x)[2] for _, x in warc.frames(frame + frame)] == [b"abc", b"abc"]
    for bad in (frame[:-3], frame + b"junk", b"\0" * 20):
        with pytest.raises(warc.InvalidArchive):
            list(warc.frames(bad))
    for bad in (record[:-1], record.replace(b"abc", b"abd"), record.replace(b"WARC-Date", b"X"), b""):
        with pytest.raises(warc.InvalidArchive):
            warc.parse_record(bad)


def test_url_rules_and_templates(spark):
    # URLs made up for this test.
    odd = [(1, None), (2, "nourl"), (3, "HTTP://WWW.Example.ORG"), (4, "x://Example.org/en/12?q"), (5, "http://myexample.org/en/1"), (6, "a://b.com/de/#x"), (6, "a://b.com/de/#x")]
    many = [(100 + i, f"http://h{i % 3}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(200)] + [(400 + i, f"http://n.net/{'de' if i % 2 else 'fr'}/{i}") for i in range(100)]
    got = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(odd + many, "page_id long, url string")).collect()}
    assert [tuple(got[i])[1:4] for i in range(1, 7)] == [
        ("", "", None), ("", "", None), ("www.example.org", "", None), ("example.org", "/en/12", "example.org/en/1"), ("myexample.org", "/en/1", "org/"), ("b.com", "/de/", "com/de/"),
    ]
    assert got[4]["verdict"] == got[6]["verdict"] == "block" and got[5]["verdict"] == "allow"
    assert {got[400 + i]["verdict"] for i in range(0, 100, 2)} == {"allow"} and {got[401 + i]["verdict"] for i in range(0, 100, 2)} == {"block"}


def test_url_templates_tell_deep_sections_apart(spark):
    # URLs made up for this test: one section at the third level is mostly blocked.
    rules = {"net/en/blog/casino/1": "block", "net/en/blog/casino/2": "block", "net/en/blog/garden/1": "allow"}
    paths = [f"en/blog/{s}/{k}{i}" for s in ("casino", "garden") for k in (1, 2, 3) for i in range(40)]
    pages = spark.createDataFrame([(i, f"http://h.net/{p}") for i, p in enumerate([*paths, *paths[:1], "en"])], "page_id long, url string")
    free = [r for r in urls.judge(pages, rules).collect() if r["rule"] is None]
    verdicts = {part: {r["verdict"] for r in free if f"/{part}/" in r["path"]} for part in ("casino", "garden")}
    assert verdicts == {"casino": {"block"}, "garden": {"allow"}}
    assert len(urls.judge(pages, rules).collect()) == pages.count() and urls.judge(pages.limit(0)).collect() == []


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((600, 16))
    base[300:500] = base[0] + 0.12 * rng.standard_normal((200, 16))  # a dense group
    base[500:520] = base[1:21]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(1000, None), (1050, [0.0] * 16), (1051, [NAN] * 16), (1052, [None] + [1.0] * 15), (1100, base[5].tolist()), (1150, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def usable(embeddings):
    rows = [(r[0], np.array(r[1], float)) for r in embeddings.collect() if r[1] and None not in r[1]]
    return [(i, v) for i, v in rows if np.isfinite(v).all()]


def test_vector_links_match_brute_force(embeddings):
    rows = [(i, v / np.sqrt(v @ v)) for i, v in usable(embeddings) if v.any()]
    ids, units = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    linked = units @ units.T >= 0.95
    component = ids.copy()
    while not np.array_equal(moved := np.where(linked, component, 10**9).min(1), component):
        component = moved
    want = {i: (0, i, True) for (i,) in embeddings.select("vec_id").collect()}
    want |= {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(1), component, strict=True)}
    assert {r["vec_id"]: tuple(r)[1:] for r in vectors.near_duplicate_vectors(embeddings).collect()} == want
    assert vectors.near_duplicate_vectors(embeddings.limit(0)).count() == 0


def test_audit_sees_missed_pairs_beside_a_dense_group(spark):
    rng = np.random.default_rng(4)
    group, pairs = rng.standard_normal(32) + 0.05 * rng.standard_normal((300, 32)), rng.standard_normal((150, 32)).repeat(2, 0)
    units = np.concatenate([group, pairs + 0.01 * rng.standard_normal(pairs.shape)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, u.tobytes()) for i, u in enumerate(units)], "vec_id long, unit binary")
    joined = [(i, 0) for i in range(300)]
    every = joined + [(i, i - i % 2) for i in range(300, 600)]
    assert vectors.audit(rows, spark.createDataFrame(joined, "node long, component long"), 0.95) < 0.5
    assert vectors.audit(rows, spark.createDataFrame(every, "node long, component long"), 0.95) == 1


def test_isolated_pairs_are_found_without_the_audit(spark, monkeypatch):
    # Small cells part as many pairs as a large table's planes do.
    monkeypatch.setattr(vectors, "CELL", 8)
    monkeypatch.setattr(vectors, "RECALL", 0)
    rng = np.random.default_rng(6)
    a, b = np.linalg.qr(rng.standard_normal((1500, 16, 2)))[0].transpose(2, 0, 1)
    pairs = np.stack([a, 0.955 * a + np.sqrt(1 - 0.955**2) * b], 1).reshape(-1, 16)
    found = vectors.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>"))
    assert found.where("n_links > 0").count() >= 0.995 * len(pairs)


def test_dense_groups_joined_by_weaker_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "RECALL", 0)  # the search alone, without the audit
    rng = np.random.default_rng(8)
    turned = np.zeros((2, 16))
    turned[:, 0], turned[1, 1] = 1, np.tan(np.arccos(0.96))
    groups = (turned / np.linalg.norm(turned, axis=1, keepdims=True)).repeat(15, 0) + 0.001 * rng.standard_normal((30, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(groups)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r)[1:3] for r in found.collect()} == {(29, 0)}


def test_top_matches_brute_force(embeddings):
    rows = [(i, np.floor(256 * v)) for i, v in usable(embeddings) if len(v)]
    want = set()
    for i, v in rows:
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for j, w in rows if j != i)[:5]
            want |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(best)}
    got = nearest.top_by_inner_product(embeddings.where("vec_id <> 1150"), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == want
    assert nearest.top_by_inner_product(embeddings.limit(0), F.lit(True)).count() == 0


def test_top_matches_across_shards_with_ties_and_large_numbers(spark, monkeypatch):
    # Small shards split a region whose vectors are all equal; two vectors need more than 53 bits.
    monkeypatch.setattr(nearest, "SHARD_BYTES", 2000)
    rng = np.random.default_rng(9)
    vectors_ = np.concatenate([np.ones((300, 8)), rng.standard_normal((300, 8)), [[1e12] * 8, [-3e11] * 8]])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors_)], "vec_id long, embedding array<double>")
    whole = [[int(x) for x in np.floor(256 * v)] for v in vectors_]
    limit, want = 2**63 - 1, set()
    for i in [*range(0, 600, 40), 600, 601]:
        best = sorted((-sum(a * b for a, b in zip(whole[i], w, strict=True)), j) for j, w in enumerate(whole) if j != i)[:5]
        want |= {(i, rank + 1, j, max(-limit, min(limit, -s))) for rank, (s, j) in enumerate(best)}
    got = nearest.top_by_inner_product(frame, (F.col("vec_id") % 40 == 0) | (F.col("vec_id") >= 600))
    assert {tuple(r) for r in got.collect()} == want
