"""Aligned tokenizers against whole texts encoded by both and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from barlens.llm import alignment


@pytest.fixture(scope="module")
def definitions():
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found


def by_bytes(both, text):
    """Groups and links of one text, encoded as a whole, by a walk along its bytes."""
    if not text:
        return [], [], []
    a = both.a.encode(" " + text, add_special_tokens=False).ids
    b = both.b.encode(text)
    data = (" " + text).encode()
    if b"".join(both.bytes_a[i] for i in a) != data or b"".join(both.bytes_b[i] for i in b) != data:
        return [], [], []
    spans = []
    for ids, sizes in ((a, both.bytes_a), (b, both.bytes_b)):
        at, found = 0, []
        for i in ids:
            found.append((at, at + len(sizes[i]), i))
            at += len(sizes[i])
        spans.append(found)
    groups, start = [], 0
    for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
        groups.append([[i for s, e, i in side if start <= s < end] for side in spans])
        start = end
    links = [(i, j) for _, e, i in spans[0] for _, f, j in spans[1] if e == f]
    overlaps = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    return groups, links, overlaps


def odd_texts():
    # Made up for this test: white space of all kinds, unusual characters, names of special tokens, corrupted text.
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\r\n", "　", "\x85", "\x1c", "a", "The", "don't", "'s", "Straße", "中文", "🙂", "é", "12345", "...", "<|endoftext|>", "</s>", "<0x41>", "\0", "�", "naïve", "supercalifragilistic"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]
    return [None, "", " ", "   ", "a ", " a", "▁", "a▁b c", "x" * 5000, *texts]


@pytest.mark.parametrize("overlaps", [False, True])
def test_alignment_matches_whole_texts(spark, definitions, overlaps, monkeypatch):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0 if overlaps else 10**6)
    texts = odd_texts()
    rows = [(i, t, 9) for i, t in enumerate(texts)] + [(None, "The end", 9), (5, " a", 9), (5, " a", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3)
    got = alignment.align_corpus(docs, *definitions, overlaps=overlaps).collect()
    both = alignment.Tokenizers(*definitions)
    expected = [(i, *by_bytes(both, t)) for i, t, _ in rows]
    expected = [(i, groups, pairs if overlaps else links) for i, groups, links, pairs in expected]
    counts = Counter(p for _, _, links in expected for p in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    written = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    want = [
        (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), written(groups), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for i, groups, links in expected
    ]
    key = lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else x for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert sum(w[3] > 0 for w in want) > 300


def test_small_tables_and_digests(spark, definitions, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "doc_id long, text string")
    whole = alignment.align(docs, *definitions).collect()
    digests = {r["doc_id"]: r["groups"] for r in alignment.align(docs, *definitions, digests=True).collect()}
    assert all(digests[r["doc_id"]] == (hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "") for r in whole)
    assert alignment.align_corpus(docs.limit(0), *definitions).collect() == []
