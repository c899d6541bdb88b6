"""Packing token sequences into training sequences of fixed capacity, by best fit.

A document's tokens are cut only if they exceed the capacity. All pieces, sorted
by length, are matched with the gaps of open sequences, longest first: each takes
the smallest gap that holds it, or opens a sequence if none does.

Pieces of equal length are interchangeable, as are gaps of equal size. So a round
places all pieces of one length at once: it sweeps the gaps upwards from that
length, gives each its next piece by rank, and updates them. The rounds only need
the number of pieces per length, at most ``capacity`` numbers however large the
corpus. Spark range-sorts the pieces, ranks them within their length from where
they stand in the sorted files, and looks each rank up in the placements.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import id_and_text, staged, table

CAPACITY = 4096
END_ID = 1
#: Words whose ids a task remembers, and how many it encodes at once.
REMEMBERED, TOGETHER = 250_000, 500

_STOPS = re.compile(rb"(?<=[a-z])([.,])(?=[ \n]|$)")
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition.decode())


def _encode(tokenizer, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids. Words of plain lower-case letters go straight to the model; the others are
    encoded together, parted by a character with an id of its own."""
    ids_of, model = lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, tokenizer.model
    (part,) = ids_of("\0")
    others = []
    for w in words:
        if w.isalpha() and w.islower():
            yield w, np.array([t.id for t in model.tokenize(w.decode())], "<u4").tobytes()
        elif b"\0" in w:
            yield w, np.array(ids_of(w.decode()), "<u4").tobytes()
        else:
            others.append(w)
    for k in range(0, len(others), TOGETHER):
        some = others[k : k + TOGETHER]
        ids = np.array(ids_of(" \0 ".join(w.decode() for w in some)), "<u4")
        ends = [*(4 * np.flatnonzero(ids == part)).tolist(), 4 * len(ids)]
        data, at = ids.tobytes(), 0
        for w, end in zip(some, ends, strict=True):
            yield w, data[at:end]
            at = end + 4


def _words(text: bytes) -> list[bytes]:
    """The text cut at spaces and line ends, which the tokenizer drops and no token crosses.

    It ignores case and always parts letters from marks, so a text mostly takes fewer distinct words if it
    is lower-cased and full stops and commas behind a letter stand alone. Not so with combining characters,
    whose composition can depend on case, or what may be a special token.
    """
    if b"\xcc" not in text and b"\xcd" not in text and b"<|" not in text:
        text = _STOPS.sub(rb" \1", text.lower())
    return text.replace(b"\n", b" ").split(b" ")


def _cut(definition: bytes, capacity: int, end_id: int, with_ids: bool):
    """Texts to pieces; every distinct word is encoded once as long as a task remembers it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, end = _tokenizer(definition), {}, end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            texts = batch.column("text")
            for at in range(0, len(texts), TOGETHER):
                some = [_words(t.as_buffer().to_pybytes()) for t in texts[at : at + TOGETHER]]
                used = set().union(*some)
                if len(known) > REMEMBERED:
                    known.clear()
                known.update(_encode(tokenizer, [w for w in used if w not in known]))
                for doc, words in zip(batch.column("doc_id")[at : at + TOGETHER].to_pylist(), some, strict=True):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for k, first in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[first : first + 4 * capacity]
                        for to, x in zip(rows, (doc, k, first // 4, len(piece) // 4, zlib.crc32(piece), piece if with_ids else None), strict=True):
                            to.append(x)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, kinds, strict=True)], names=[c.split()[0] for c in _PIECES.split(", ")])

    return cut


def place(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit placement of ``counts[length]`` pieces of each length.

    Returns runs ``(length, first rank, pieces, first sequence, offset)``: pieces with consecutive
    ranks go to consecutive sequences, all at the same offset.
    """
    sizes: list[int] = []  # the gaps there are, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of sequences (first, how many)
    out, opened = [], 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                bisect.insort(sizes, size)
                gaps[size] = []
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            taken = min(n, left)
            leave(size, first + taken, n - taken)
            leave(size - length, first, taken)
            out.append((length, rank, taken, first, capacity - size))
            rank, left = rank + taken, left - taken
    return out


def pack(docs: DataFrame, definition: bytes, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``.

    ``definition`` is the tokenizer's JSON. ``ids`` (little-endian unsigned 32-bit) is null unless
    asked for. A null or empty text still has its end id. Rows are packed one by one, so repeated rows
    and rows without an id each get their place.
    """
    texts = id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    # Staged, as a range sort reads its input twice.
    pieces = staged(texts.mapInArrow(_cut(definition, capacity, end_id, with_ids), _PIECES), "tokens")
    order = ["length", F.xxhash64("doc_id", "piece", "ids_crc32")]
    ranged = staged(pieces.repartitionByRange(*order).sortWithinPartitions("length"), "pieces")
    ranged = ranged.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # A file holds each length's pieces in one run, so a piece's rank follows from where the run starts.
    runs = staged(ranged.groupBy("length", "file").agg(F.count("*").alias("n"), F.min("row").alias("first")), "runs")
    before = F.expr("sum(n) OVER (PARTITION BY length ORDER BY file) - n - first")
    offsets = runs.select("length", "file", before.alias("shift"))
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(place(counts, capacity), "length long, from_rank long, n long, first_sequence long, offset long")
    rank = F.col("row") + F.col("shift")
    return (
        ranged.join(offsets, ["length", "file"])
        .withColumn("rank", rank)
        .join(F.broadcast(places), "length")  # bounded by the capacity, not by the corpus
        .where("rank >= from_rank AND rank < from_rank + n")
        .select("doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 4096; ``tokenizer`` names the folder of tokenizer files."""
    with open(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    return pack(table(spark, folder, "documents"), definition).drop("ids")
