"""WARC archives compressed with Zstandard: writer and reader.

An archive begins with a skippable frame that holds the compression dictionary. Each record
that follows is a frame of its own, so a reader can start at any record. Of captures with equal
payloads one is stored in full; the others are revisit records, which only refer to it.

Spark's text writer puts the frames into files, so archives can be written to any storage that Spark
reaches, and a lost task leaves no half archive. It ends every row with a separator; an empty skippable
frame serves as one, which every Zstandard reader passes over. A task that has written enough to one archive
begins another.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import staged, table
from barlens.storage import work_path

#: Shortest payload for which a revisit record pays off.
MIN_REVISIT = 1000
#: Size of the dictionary, and how many payloads (of each at most that size) it is made from.
DICTIONARY_BYTES, DICTIONARY_PAGES = 16_384, 400
#: An archive ends with the record that takes it to this size.
ARCHIVE_BYTES = 128_000_000
CAPTURED = "1970-01-01T00:00:00Z"

_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME = 0x184D2A5D
_FRAME = 0xFD2FB528
_SEPARATOR = struct.pack("<II", _SKIPPABLE[0], 0).decode("ascii")
_ID = "urn:page:"


class InvalidArchive(ValueError):
    """An archive whose frames, headers or lengths aren't as they should be."""


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from about ``DICTIONARY_PAGES`` payloads, drawn by a hash of the id; empty if there are too few to learn from."""
    known = pages.where("html IS NOT NULL")
    share = DICTIONARY_PAGES / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) / (1 << 40) < share)
    samples = [r[0].encode() for r in drawn.select(F.substring("html", 1, DICTIONARY_BYTES // 4)).limit(2 * DICTIONARY_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 10 else b""
    except zstandard.ZstdError:  # payloads too short or too alike
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, captured: str = CAPTURED) -> bytes:
    """One WARC record with its HTTP headers; of a revisit the payload is left out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    name = lambda x: f"<{_ID}{'' if x is None else x}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers["WARC-Refers-To"] = name(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(dictionary: bytes):
    """Each row's frame, with the number of its archive within the task and its place there; the dictionary comes first."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        archive, place, size = 0, 0, 0
        for batch in batches:
            out = []
            for i, u, h, d, r, v in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to", "revisit")), strict=True):
                if size >= ARCHIVE_BYTES:
                    archive, place, size = archive + 1, 0, 0
                if dictionary and not place:
                    out.append((archive, place, struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary))
                    place += 1
                frame = packer.compress(record(i.as_py(), u.as_py(), h.as_buffer().to_pybytes(), d.as_py(), r.as_py(), v.as_py()))
                out.append((archive, place, frame))
                place, size = place + 1, size + len(frame)
            columns = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int64(), pa.binary()), strict=True)], names=["archive", "place", "frame"])

    return write


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``page_id, url, html`` to archives in the new folder ``folder``.

    Null payloads count as empty. Of equal payloads of at least ``MIN_REVISIT`` bytes, the row with the
    largest id is stored and the others revisit it; rows that repeat that id are all stored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html")).withColumn("digest", F.sha1("html"))
    large = pages.select(F.col("page_id").cast("long").alias("page_id"), payload.alias("html")).where(F.octet_length("html") >= MIN_REVISIT)
    equal = large.select("page_id", F.sha1("html").alias("digest")).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    rows = rows.join(staged(equal.where("n > 1").drop("n"), "payloads"), "digest", "left")
    rows = rows.withColumn("revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull(), F.lit(False)))
    frames = rows.mapInArrow(_write(train_dictionary(pages)), "archive int, place long, frame binary").sortWithinPartitions("archive", "place")
    frames.select("archive", F.col("frame").cast("string")).write.partitionBy("archive").option("lineSep", _SEPARATOR).option("maxRecordsPerFile", 0).text(folder)


def frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Each record's offset and content. The dictionary is in the leading skippable frame, itself compressed or not."""
    view, at, unpacker = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise InvalidArchive(f"{len(view) - at} stray bytes at {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in _SKIPPABLE:
            if at + 8 + size > len(view):
                raise InvalidArchive(f"skippable frame at {at} is cut off")
            if magic == _DICTIONARY_FRAME and at == 0:
                dictionary = bytes(view[8 : 8 + size])
                if dictionary[:4] == struct.pack("<I", _FRAME):
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        if magic != _FRAME:
            raise InvalidArchive(f"no frame at {at}")
        one, parts, end = unpacker.decompressobj(), [], at
        while not one.eof:
            if end >= len(view):
                raise InvalidArchive(f"frame at {at} is cut off")
            step = view[end : end + 65536]
            try:
                parts.append(one.decompress(step))
            except zstandard.ZstdError as e:
                raise InvalidArchive(f"frame at {at}: {e}") from e
            end += len(step) - len(one.unused_data)
        yield at, b"".join(parts)
        at = end


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's headers, its HTTP headers (names in lower case) and its payload, after checking lengths and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise InvalidArchive("no WARC headers")
    read = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    headers = read(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise InvalidArchive(f"headers missing: {sorted(missing)}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise InvalidArchive(f"record {headers['warc-record-id']} isn't as long as it says")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    http_headers = read(http.decode("utf-8", "replace").split("\r\n")[1:])
    if headers["warc-type"] == "response":
        if http_headers.get("content-length", str(len(payload))) != str(len(payload)):
            raise InvalidArchive(f"payload of {headers['warc-record-id']} isn't as long as it says")
        if headers.get("warc-payload-digest", "").startswith("sha1:") and headers["warc-payload-digest"][5:] != hashlib.sha1(payload).hexdigest():
            raise InvalidArchive(f"payload of {headers['warc-record-id']} doesn't fit its digest")
    return headers, http_headers, payload


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
)


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_ID)
    return int(number) if number.lstrip("-").isdigit() else None


def _read(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for _, data in frames(content.as_buffer()):
                    headers, http, payload = parse_record(data)
                    kind = headers["warc-type"]
                    size = int(http.get("content-length", 0)) if kind == "revisit" else len(payload)
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append((_page(headers["warc-record-id"]), size, digest, kind, _page(headers.get("warc-refers-to")), headers.get("warc-target-uri"), payload if with_payload and kind == "response" else None))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _RECORD.types, strict=True)], schema=_RECORD)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """A row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload``.

    A revisit has the size and digest of the payload it refers to, and no payload. Any archive whose frames,
    headers, lengths or digests are wrong fails the job with ``InvalidArchive``. A task holds one archive at
    a time, which Spark reads whole, so archives must be under 2 GB; ``write_archives`` keeps them far smaller.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read(with_payload), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives in the work folder, and list what they hold."""
    archives = work_path(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, with_payload=False).drop("payload")
