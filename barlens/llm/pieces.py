"""SentencePiece encoding and decoding with a table of distinct chunks.

The model writes a space as a marker, and none of its pieces has a marker after
another character. Pieces then can't cross from a word into the next marker, so a
text falls into chunks, markers and the word behind them, that are encoded on their own.

A task takes some documents at a time, lists their distinct chunks, encodes each once,
and joins the ids back in the order of the chunks' positions. The table stays in the task:
one for the whole corpus would have to shuffle every rare word of every document, which
costs more than to encode it again.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlens.llm.common import id_and_text, table

MARK = "▁"
#: Characters of text whose chunks share a table.
TABLE_CHARS = 1 << 22

_CHUNKS = re.compile(" *[^ ]+| +")


@functools.lru_cache(maxsize=1)
def _model(definition: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=definition)


def crossing_pieces(definition: bytes) -> list[str]:
    """Pieces with a marker behind another character; a model that has any can't be used here."""
    model = _model(definition)
    return [p for p in map(model.id_to_piece, range(model.vocab_size())) if MARK in p.lstrip(MARK)]


def chunks(text: str) -> list[str]:
    """A text's chunks in order, each without its first marker (the model puts one before every text)."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [c[1:] for c in _CHUNKS.findall(" " + text)]


def _encode(model, texts: list[str]) -> Iterator[tuple[list[int], str]]:
    """Each text's ids, as numbers and written out with commas."""
    split = [chunks(t) for t in texts]
    distinct = list(set(chain.from_iterable(split)))
    # Only a lone marker at the end of a text is encoded to nothing, as an empty text has no marker.
    found = {c: x or [model.piece_to_id(MARK)] for c, x in zip(distinct, model.encode(distinct, num_threads=1), strict=True)}
    written = {c: ",".join(map(str, x)) for c, x in found.items()}
    for words in split:
        yield list(chain.from_iterable(map(found.__getitem__, words))), ",".join(map(written.__getitem__, words))


def _run(definition: bytes, digests: bool):
    kinds = (pa.int64(), pa.string(), pa.string()) if digests else (pa.int64(), pa.list_(pa.int32()), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sha = _model(definition), lambda x: hashlib.sha256(x.encode()).hexdigest()
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, held = [], 0
                while at + len(texts) < batch.num_rows and held < TABLE_CHARS:
                    texts.append(batch.column("text")[at + len(texts)].as_py())
                    held += len(texts[-1])
                rows = []
                for ids, written in _encode(model, texts):
                    decoded = model.decode(ids) if ids else ""
                    rows.append((len(ids), sha(written), sha(decoded)) if digests else (len(ids), ids, decoded))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *columns], names=_names(digests))
                at += len(texts)

    return run


def _names(digests: bool) -> list[str]:
    return ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]


def encode_and_decode(docs: DataFrame, definition: bytes, digests: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids, decoded``; with ``digests``, SHA-256 digests of the ids
    (decimal, joined by commas) and of the decoded text in place of both.

    ``definition`` is the model file's content. A null text is encoded as an empty one, to no ids.
    Repeated rows and rows without an id each get their row.
    """
    if crossing := crossing_pieces(definition):
        raise ValueError(f"pieces cross markers: {crossing[:5]}")
    kinds = ("long", "long", "string", "string") if digests else ("long", "long", "array<int>", "string")
    return id_and_text(docs).mapInArrow(_run(definition, digests), ", ".join(f"{c} {t}" for c, t in zip(_names(digests), kinds, strict=True)))


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text; ``tokenizer`` names the folder
    of tokenizer files."""
    with open(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        definition = f.read()
    return encode_and_decode(table(spark, folder, "documents"), definition, digests=True)
