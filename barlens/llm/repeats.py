"""Exact removal of repeated passages, by prefix-free parsing.

A byte is removed if a string of ``MIN_BYTES`` bytes that covers it also starts
earlier in the corpus: in a document with a smaller id, or further up in the same one.

**Phrases.** A rolling hash runs over every ``ANCHOR`` bytes. The place with the
smallest hash within a ``MIN_BYTES`` string is its trigger, and a phrase is a run
of string starts with the trigger at the same place, with the text their strings
cover. Neighbouring phrases overlap by ``MIN_BYTES - 1`` bytes, so every string
lies whole in one phrase. Equal strings lie in different phrases, whose triggers
have the same bytes.

**Parse.** The parse lists each phrase's trigger, fingerprint and position. All
strings of a phrase that occurred earlier are repeats, so of each distinct phrase
only the first occurrence is left to look at: the dictionary.

**Dictionary.** A dictionary phrase whose trigger no other phrase has holds no
repeats. The others send their text to where the trigger's phrases meet. There
their suffixes are sorted; suffixes that agree in ``MIN_BYTES`` bytes are
neighbours, and the parse's positions tell which of them comes first. Longer
agreement makes no difference, so the order never has to look past one phrase.
If thousands of phrases share a trigger, they meet string by string instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import attached, buckets, id_and_text, staged, table

MIN_BYTES = 100
ANCHOR = 40
#: Phrases of one trigger that may meet in one task.
CROWD = 2000
#: Suffixes that are sorted at once, unless a single trigger has more.
SORTED = 1 << 17
#: String starts that are hashed at once; bounds a task's memory however long a document is.
BLOCK = 1 << 20
_PLACE = np.uint64(2 * BLOCK - 1)

REMOVED, SHARED, CROWDED = 1, 2, 3

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + MIN_BYTES, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``_hashes`` takes the hash of any part of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _UP[: len(data)], out=out[1:])
    return out


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mixed((sums[end] - sums[start]) * _DOWN[start])


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of texts laid end to end: each phrase's start, string starts, trigger and fingerprint.

    A phrase that crosses a block is cut in two. Its halves have the same trigger as the whole
    elsewhere, so their strings are still compared.
    """
    found = []
    for at in range(0, len(data) - MIN_BYTES + 1, BLOCK):
        part = data[at : at + BLOCK + MIN_BYTES - 1]
        sums = _sums(part)
        grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _DOWN[: len(part) - ANCHOR + 1])
        # The hash's low bits give way to the place, so the minimum tells where it is; of equals it is the last.
        place = _PLACE - np.arange(len(grams), dtype=np.uint64)
        at_trigger = _PLACE - (_window_minimum((grams & ~_PLACE) | place, MIN_BYTES - ANCHOR + 1) & _PLACE)
        n = len(at_trigger)
        cuts = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + n + MIN_BYTES - 1)] - at
        crossing = np.zeros(n + 1, np.int32)  # strings that would run into the next text
        np.add.at(crossing, np.clip(cuts - MIN_BYTES + 1, 0, n), 1)
        np.add.at(crossing, np.clip(cuts, 0, n), -1)
        whole = np.cumsum(crossing[:n]) == 0
        change = np.ones(n, bool)
        change[1:] = (at_trigger[1:] != at_trigger[:-1]) | (whole[1:] != whole[:-1])
        start = np.flatnonzero(change)
        end = np.append(start[1:], n)
        start, end = start[whole[start]], end[whole[start]]
        found.append((start + at, end - start, grams[at_trigger[start]], _hashes(sums, start, end + MIN_BYTES - 1)))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


#: The parse's columns. They travel byte plane by byte plane, as the planes of small numbers compress well.
_ENTRY = ("<i8", "<u4", "<u4", "<u8", "<u8")


def _packed(columns: list[np.ndarray]) -> bytes:
    parts = [np.ascontiguousarray(x.astype(t)).view(np.uint8).reshape(len(x), -1).T for x, t in zip(columns, _ENTRY, strict=False)]
    return b"".join(x.tobytes() for x in parts)


def _unpacked(data: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    n, at, out = len(data) // sum(np.dtype(t).itemsize for t in kinds), 0, []
    for t in kinds:
        width = np.dtype(t).itemsize
        planes = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).view(t).reshape(n))
        at += n * width
    return out


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, without copying, and where each value ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets[1:] - offsets[0]).astype(np.int64)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of some ``8 * BLOCK`` bytes of text, at least a row each."""
    ends, at = _texts(batch.column("text"))[1], 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + 8 * BLOCK, "right")))
        yield batch.slice(at, to - at)
        at = to


def _firsts(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by keys, then position; in that order: first of its keys, and the same row once more."""
    order = np.lexsort((start, doc, *keys[::-1]))
    new = np.ones(len(order), bool)
    moved = np.ones(len(order), bool)
    for k in keys:
        k = k[order]
        new[1:] &= k[1:] == k[:-1]
    new[1:] = ~new[1:]
    moved[1:] = (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1])
    return order, new, ~new & ~moved


def _parse(n_buckets: int):
    """Texts to their parse, dealt by trigger. Of a phrase that a batch holds more than once, only
    the first goes there; the others are known repeats, which go along under any key."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            data, ends = _texts(batch.column("text"))
            start, count, trigger, print_ = phrases(data, ends)
            if not len(start):
                continue
            row = np.searchsorted(ends, start, "right")
            doc = batch.column("doc_id").to_numpy()[row]
            start = start - np.append(0, ends)[row]
            order, new, again = _firsts([trigger, print_], doc, start)
            rows: dict[str, list] = {"bucket": [], "known": [], "entries": []}
            for known, chosen in ((False, order[new]), (True, order[~new & ~again])):
                to = (doc[chosen] if known else trigger[chosen]) % n_buckets
                chosen = chosen[np.argsort(to, kind="stable")]
                columns = [x[chosen] for x in ((doc, start, count) if known else (doc, start, count, trigger, print_))]
                edges = np.searchsorted(np.sort(to), np.arange(n_buckets + 1))
                for k in np.flatnonzero(np.diff(edges)):
                    rows["bucket"].append(int(k))
                    rows["known"].append(known)
                    rows["entries"].append(_packed([x[edges[k] : edges[k + 1]] for x in columns]))
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("entries", pa.binary())]))

    return parse


_RUN = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("count", pa.int64()), ("kind", pa.int8()), ("trigger", pa.int64())])


def _runs(doc, start, count, kind, trigger) -> pa.Table:
    return pa.table([np.asarray(doc, np.int64), np.asarray(start, np.int64), np.asarray(count, np.int64), np.asarray(kind, np.int8), np.ascontiguousarray(trigger).view(np.int64)], schema=_RUN)


def _judge(group: pa.Table, crowd: int) -> pa.Table:
    """Of the phrases of some triggers: the repeats, and the dictionary phrases that share a trigger."""
    known = [[], [], []]
    entries: list[list] = [[] for _ in _ENTRY]
    for is_known, data in zip(group["known"].to_pylist(), group["entries"].to_pylist(), strict=True):
        for to, x in zip(known if is_known else entries, _unpacked(data, _ENTRY[:3] if is_known else _ENTRY), strict=True):
            to.append(x)
    doc, start, count = (np.concatenate(x) if x else np.empty(0, np.int64) for x in known)
    repeats = _runs(doc, start, count, np.full(len(doc), REMOVED), np.zeros(len(doc), np.int64))
    if not entries[0]:
        return repeats
    doc, start, count, trigger, print_ = (np.concatenate(x) for x in entries)
    order, new, again = _firsts([trigger, print_], doc, start)
    of = trigger[order]
    group_of = np.cumsum(np.append(True, of[1:] != of[:-1])) - 1
    distinct = np.bincount(group_of, new)[group_of]
    kind = np.where(new, np.where(distinct > crowd, CROWDED, np.where(distinct > 1, SHARED, 0)), np.where(again, 0, REMOVED))
    keep = kind > 0
    order = order[keep]
    return pa.concat_tables([repeats, _runs(doc[order], start[order], count[order], kind[keep], trigger[order])])


_PART = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of dictionary phrases that share a trigger; of crowded ones, each string on its own.

    Strings that a batch holds more than once go along once, the others as known repeats (no text).
    """
    for batch in batches:
        keys, docs, starts, texts = [], [], [], []
        single: list[list] = [[], [], [], []]
        for doc, text, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("runs").to_pylist(), strict=True):
            text = text.as_buffer()
            for run in runs:
                at, count = run["start"], run["count"]
                if at + count + MIN_BYTES - 1 > len(text):
                    continue  # of another row with this id
                part = text[at : at + count + MIN_BYTES - 1].to_pybytes()
                if run["kind"] == SHARED:
                    keys.append(run["trigger"]), docs.append(doc), starts.append(at), texts.append(part)
                    continue
                for k in range(0, count, BLOCK):
                    piece = np.frombuffer(part, np.uint8)[k : k + BLOCK + MIN_BYTES - 1]
                    i = np.arange(len(piece) - MIN_BYTES + 1)
                    single[0].append(_hashes(_sums(piece), i, i + MIN_BYTES).view(np.int64))
                    single[1].append(np.full(len(i), doc))
                    single[2].append(at + k + i)
                    single[3].extend(part[k + j : k + j + MIN_BYTES] for j in i.tolist())
        if single[0]:
            key, doc, start = (np.concatenate(x) for x in single[:3])
            order, new, again = _firsts([key], doc, start)
            for j, first in zip(order[~again].tolist(), new[~again].tolist(), strict=True):
                keys.append(int(key[j]) if first else int(doc[j])), docs.append(int(doc[j])), starts.append(int(start[j])), texts.append(single[3][j] if first else None)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((keys, docs, starts, texts), _PART.types, strict=True)], schema=_PART)


def _sort_suffixes(group: pa.Table, at_once: int) -> pa.Table:
    """Sort the suffixes of dictionary phrases; of those that agree in ``MIN_BYTES`` bytes, all but the first are repeats.

    Such suffixes have the same trigger, so the triggers' phrases are sorted one after another, small ones together.
    """
    known = group.filter(group["text"].is_null())
    group = group.filter(group["text"].is_valid())
    out = [_runs(known["doc_id"], known["start"], np.ones(len(known)), np.full(len(known), REMOVED), np.zeros(len(known), np.int64))]
    key = group["key"].to_numpy()
    order = np.argsort(key, kind="stable")
    last = np.flatnonzero(np.append(np.diff(key[order]) != 0, True)[: len(key)]) + 1
    strings = np.cumsum(pc.binary_length(group["text"]).to_numpy()[order].astype(np.int64) - MIN_BYTES + 1)
    at = 0
    while at < len(order):
        before = strings[at - 1] if at else 0
        to = int(last[max(np.searchsorted(strings[last - 1], before + at_once, "right") - 1, np.searchsorted(last, at, "right"))])
        out.append(_repeated_suffixes(group.take(order[at:to]).combine_chunks()))
        at = to
    return pa.concat_tables(out)


def _repeated_suffixes(group: pa.Table) -> pa.Table:
    data, ends = _texts(group["text"].chunk(0))
    sizes = np.diff(ends, prepend=0) - MIN_BYTES + 1
    phrase = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, MIN_BYTES)[(ends - np.diff(ends, prepend=0))[phrase] + within].view(f"S{MIN_BYTES}").reshape(-1)
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
    doc, start = group["doc_id"].to_numpy()[phrase], group["start"].to_numpy()[phrase] + within
    order, new, again = _firsts([rank], doc, start)
    gone = order[~new & ~again]
    gone = gone[np.lexsort((start[gone], doc[gone]))]
    doc, start = doc[gone], start[gone]
    head = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(gone)])
    return _runs(doc[head], start[head], np.diff(np.append(head, len(gone))), np.full(len(head), REMOVED), np.zeros(len(head), np.int64))


def _rest(texts: pa.Array, found: pa.Array, as_text: bool) -> pa.Array:
    kept, removed, spans = [], [], []
    for text, runs in zip(texts.to_pylist(), found.to_pylist(), strict=True):
        parts, at, n = [], 0, 0
        for start, count in sorted((r["start"], r["count"]) for r in runs or ()):
            end = min(start + count + MIN_BYTES - 1, len(text))
            if start >= len(text) or end <= at:
                continue
            if start > at or not n:
                parts.append(text[at:start])
                n += 1
            at = end
        parts.append(text[at:])
        rest = b"".join(parts)
        kept.append(rest.decode("utf-8", "ignore") if as_text else rest), removed.append(len(text) - len(rest)), spans.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])


def repeated_runs(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Per document with repeats: ``doc_id`` and ``runs``, the starts of repeated strings as ``(start, count)``.

    ``crowd`` is how many phrases of one trigger may meet in one task; it never changes the result.
    """
    spark = docs.sparkSession
    known = id_and_text(docs).where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    known = known.where(F.octet_length("text") >= MIN_BYTES)
    at_once = SORTED
    n = buckets(spark, known.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)
    run = "doc_id long, start long, count long, kind byte, trigger long"
    parse = known.mapInArrow(_parse(n), "bucket int, known boolean, entries binary")
    runs = staged(parse.groupBy("bucket").applyInArrow(lambda group: _judge(group, crowd), run), "phrases")

    shared = runs.where(F.col("kind") > REMOVED).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "kind", "trigger")).alias("runs"))
    parts = known.join(shared, "doc_id").mapInArrow(_cut_out, "key long, doc_id long, start long, text binary")
    sorted_ = parts.groupBy(F.pmod("key", F.lit(n)).alias("bucket")).applyInArrow(lambda group: _sort_suffixes(group, at_once), run)
    repeats = runs.where(F.col("kind") == REMOVED).unionAll(staged(sorted_, "suffixes"))
    return repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))


def remove_repeats(docs: DataFrame, crowd: int = CROWD, as_text: bool = False) -> DataFrame:
    """Per document: ``row``, a struct of all its columns, ``kept`` (binary: the bytes left), ``n_removed`` and ``n_spans``.

    Null texts count as empty. Texts under ``MIN_BYTES`` bytes are always kept whole, as are documents
    without an id. Rows that repeat an id count as one document, so an exact copy of a row removes nothing.
    Cuts fall between bytes, so ``kept`` can start or end within a character. With ``as_text`` it is a string, and
    characters that a cut splits are gone.
    """
    text = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")

    def rest(texts: pa.Array, found: pa.Array) -> pa.Array:
        return _rest(texts, found, as_text)

    keep_rest = F.arrow_udf(rest, f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    found = attached(docs, repeated_runs(docs, crowd)).select("row", keep_rest(text, "runs").alias("rest"))
    return found.select("row", "rest.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, the bytes and runs removed, and a digest of the bytes left."""
    out = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
