"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Tokenizer A is a byte-level BPE, B a SentencePiece model with byte fallback. Both see a text with a space in
front. Every token is an interval of its bytes. The intervals of both, sorted together by their starts, fall into groups
wherever a token starts at the running maximum of the ends before it. Within a group, tokens that overlap make pairs.

No token of either crosses from a word into the space behind it. So a task cuts its texts there, and aligns each
distinct chunk once, all on one axis. Pairs are then counted over the whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import id_and_text, staged, table
from barlens.llm.pieces import MARK, crossing_pieces

#: Characters of text whose chunks are aligned together.
TABLE_CHARS = 1 << 21
#: How many chunks are encoded as one text.
TOGETHER = 200
#: Up to this many id pairs, their counts go to every task; beyond it, the documents' pairs are shuffled to them.
BROADCAST_PAIRS = 1_000_000

_CHUNKS = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _letter_bytes() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it is printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, a: bytes, b: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        letters = _letter_bytes()
        size = self.a.get_vocab_size(with_added_tokens=False)
        self.bytes_a = [bytes(letters.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(size)]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in pieces]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in (",", "|", ";", "")]
        self.lone_mark = self.b.piece_to_id(MARK)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Each text's ids of A and B; a text starts with a space, which B adds itself."""
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        return a, [ids or [self.lone_mark] for ids in b]

    def kept(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """What :meth:`encode` gives, or None where a tokenizer doesn't keep the text's bytes."""
        for text, a, b in zip(texts, *self.encode(texts), strict=True):
            data = text.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else None


@functools.lru_cache(maxsize=1)
def _tokenizers(a: bytes, b: bytes) -> Tokenizers:
    return Tokenizers(a, b)


def groups_and_pairs(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Coalesce two rows of intervals that cover the same bytes, given by their ends.

    Returns the group of each A and each B interval, and the overlapping pairs as positions in A and in B.
    """
    end = np.concatenate([ends_a, ends_b])
    start = np.concatenate([np.append(0, ends_a)[:-1], np.append(0, ends_b)[:-1]])
    order = np.lexsort((end, start))
    running = np.maximum.accumulate(end[order])
    group = np.empty(len(end), np.int64)
    group[order] = np.cumsum(np.append(0, start[order][1:] >= running[:-1])) if len(end) else []
    first = np.searchsorted(ends_b, start[: len(ends_a)], "right")
    n = np.searchsorted(ends_b, ends_a, "left") + 1 - first
    in_a = np.repeat(np.arange(len(ends_a)), n)
    in_b = np.arange(len(in_a)) + np.repeat(first - (np.cumsum(n) - n), n)
    return group[: len(ends_a)], group[len(ends_a) :], in_a, in_b


def _encoded(both: Tokenizers, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The chunks whose bytes both tokenizers keep, in some order, with all their ids of A and of B.

    Chunks that don't end in white space are encoded many at a time, as if they were a text.
    """
    closed = [c for c in chunks if not c[-1].isspace()]
    parts = [closed[k : k + TOGETHER] for k in range(0, len(closed), TOGETHER)]
    alone = [c for c in chunks if c[-1].isspace()]
    found, ids = [], []
    for part, encoded in zip(parts, both.kept(["".join(p) for p in parts]), strict=True):
        if encoded:
            found += part
            ids.append(encoded)
        else:
            alone += part
    for chunk, encoded in zip(alone, both.kept(alone), strict=True):
        if encoded:
            found.append(chunk)
            ids.append(encoded)
    return found, *(np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64) for side in (0, 1))


def _align(both: Tokenizers, chunks: list[str], overlaps: bool):
    """The chunks that have tokens; their counts, their groups written out, the place of each one's first pair, and the pairs."""
    chunks, ids_a, ids_b = _encoded(both, chunks)
    ends_a, ends_b = np.cumsum(both.sizes_a[ids_a]), np.cumsum(both.sizes_b[ids_b])
    group_a, group_b, in_a, in_b = groups_and_pairs(ends_a, ends_b)
    if not overlaps:
        together = ends_a[in_a] == ends_b[in_b]
        in_a, in_b = in_a[together], in_b[together]
    ends = np.cumsum(np.fromiter((len(c.encode()) for c in chunks), np.int64))
    upto_a, upto_b = (np.append(0, np.searchsorted(x, ends, "right")) for x in (ends_a, ends_b))
    groups = np.append(0, group_a[upto_a[1:] - 1] + 1)
    first = np.searchsorted(in_a, upto_a)
    counts = np.column_stack([np.diff(x) for x in (upto_a, upto_b, groups, first)])

    # All ids in the order in which they are written, each with the mark behind it: , | ; or, after a chunk, nothing.
    group, side = np.concatenate([group_a, group_b]), np.repeat([0, 1], [len(ids_a), len(ids_b)])
    order = np.lexsort((side, group))
    group, side = group[order], side[order]
    mark = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0))
    upto = upto_a + upto_b
    mark[upto[1:] - 1] = 3
    ids = np.concatenate([ids_a, ids_b])[order]
    parts = list(map(both.written.__getitem__, (4 * ids + mark).tolist()))
    written = ["".join(parts[i:j]) for i, j in pairwise(upto.tolist())]
    return chunks, counts, written, first[:-1], ids_a[in_a] << 32 | ids_b[in_b]


def _run(a: bytes, b: bytes, overlaps: bool, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(a, b)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, held = [], 0
                while at + len(texts) < batch.num_rows and held < TABLE_CHARS:
                    texts.append(batch.column("text")[at + len(texts)].as_py())
                    held += len(texts[-1])
                split = [_CHUNKS.findall(" " + t) if t else [] for t in texts]
                chunks, counts, groups, first, pairs = _align(both, list(set(chain.from_iterable(split))), overlaps)
                places = {c: i for i, c in enumerate(chunks)}
                words = [list(map(places.get, s)) for s in split]
                words = [[] if None in w else w for w in words]
                sizes = np.fromiter(map(len, words), np.int64)
                used = np.fromiter(chain.from_iterable(words), np.int64)
                upto = np.vstack([np.zeros(4, np.int64), np.cumsum(counts[used], axis=0)])
                ends = np.append(0, np.cumsum(sizes))
                n = counts[used, 3]
                links = pairs[np.arange(n.sum()) + np.repeat(first[used] - (np.cumsum(n) - n), n)]
                written = [";".join(map(groups.__getitem__, w)) for w in words]
                if digests:
                    written = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
                totals = np.diff(upto[ends], axis=0)
                links = pa.ListArray.from_arrays(pa.array(upto[ends, 3], pa.int32()), pa.array(links, pa.int64()))
                columns = [batch.column("doc_id").slice(at, len(texts)), *(pa.array(c, pa.int64()) for c in totals.T), pa.array(written, pa.string()), links]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_COUNTS, "groups", "links"])
                at += len(texts)

    return run


def align(docs: DataFrame, a: bytes, b: bytes, overlaps: bool = False, digests: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_a, n_b, n_groups, n_links, groups, links``.

    ``a`` is a byte-level BPE's JSON, ``b`` a SentencePiece model file's content. ``groups`` lists the ids of each
    group as ``a1,a2|b1;a3|b2``; with ``digests`` it is that text's SHA-256. ``links`` holds the pairs of tokens that
    end together, or with ``overlaps`` all that share bytes, each as ``id of A * 2**32 + id of B``. A text that is null or
    empty, or that a tokenizer doesn't give back byte by byte, has no tokens: zeros, an empty ``groups`` and no links.
    Repeated rows and rows without an id each get their row.
    """
    if crossing := crossing_pieces(b):
        raise ValueError(f"pieces cross markers: {crossing[:5]}")
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>"
    return id_and_text(docs).mapInArrow(_run(a, b, overlaps, digests), kinds)


def id_pairs(aligned: DataFrame) -> DataFrame:
    """Of all documents' links: ``pair, n, best``, how often each pair is linked, and whether no id of A is linked to
    its id of B more often."""
    pairs = staged(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    b = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("b")
    most = pairs.groupBy(b).agg(F.max("n").alias("most"))
    return pairs.withColumn("b", b).join(most, "b").selectExpr("pair", "n", "n = most AS best")


def align_corpus(docs: DataFrame, a: bytes, b: bytes, overlaps: bool = False, digests: bool = False) -> DataFrame:
    """What :func:`align` returns, but for the links, and ``n_best, count_sum``: how many of a document's links are the most
    frequent of their id of B in the corpus (ties count), and the sum of the links' counts."""
    aligned = staged(align(docs, a, b, overlaps, digests).withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = staged(id_pairs(aligned), "counts")
    pairs = pairs.hint("broadcast" if pairs.count() <= BROADCAST_PAIRS else "merge")
    links = aligned.select("row", F.explode("links").alias("pair")).join(pairs, "pair")
    sums = links.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    found = aligned.drop("links").join(sums.hint("merge"), "row", "left").drop("row")
    return found.fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """How two tokenizers align on every document; ``tokenizer`` names the folder of tokenizer files."""
    definitions = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            definitions.append(f.read())
    return align_corpus(table(spark, folder, "documents"), *definitions, digests=True).withColumnRenamed("groups", "groups_sha256")
