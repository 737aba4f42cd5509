"""Web archives: Zstandard-compressed WARC files with their own dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record after it is a frame of its own.  Spark's text writer writes the files,
with an empty skippable frame as its line separator, so lost tasks leave no
partial archives on any file system.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insidertrail.llm.texts import stored

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: A skippable frame without content, as text.
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 32 << 10
#: Records at the start of an archive that its dictionary is built from.
SAMPLE_BYTES = 100 * DICTIONARY_BYTES
_PAGE = "urn:x-page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload when `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = lambda i: f"<{_PAGE}{'' if i is None else i}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": refers_to is not None
        and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to is not None and name(refers_to),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary built from the records, or made of their text where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        text = b"".join(records)[:DICTIONARY_BYTES].ljust(8, b" ")
        return zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive; nothing for no records."""
    first, size = [], 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = _dictionary(first)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
    yield from map(compress, first)
    yield from map(compress, records)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record of an archive: its WARC fields, its HTTP fields and the payload it holds."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(archive)[8 + size :], read_across_frames=True
    )
    with io.BufferedReader(reader, 1 << 20) as stream:
        while stream.readline():
            fields = _fields(stream)
            block = io.BytesIO(stream.read(int(fields["Content-Length"])))
            block.readline()
            http = _fields(block)
            yield fields, http, block.read()
            stream.read(4)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode("utf-8", "surrogatepass").split(": ", 1) for line in lines)


def write_archives(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row of `pages` to archives in the new folder `path`.

    Of pages with equal payloads of at least `least_revisit_bytes`, the one
    with the smallest id has the payload; the others are revisit records that
    refer to it.  A null payload is empty.  Rows that repeat the smallest id
    all have the payload; rows without an id refer to a page that has one, or
    else have the payload.  `date` is the capture time that all records state.
    """
    text = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), text.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copies = rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
    copies = copies.agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    placed = rows.join(stored(copies.where("copies > 1"), "payload-copies"), "digest", "left").select(
        "page_id", "url", "html", F.expr("if(page_id <=> first_id, null, first_id)").alias("refers_to")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (
            record(i.as_py(), u.as_py(), h.as_py().encode("utf-8", "surrogatepass"), r.as_py(), date)
            for batch in batches
            for i, u, h, r in zip(*batch.columns, strict=True)
        )
        held, size = [], 0
        for frame in frames(made):
            held.append(frame)
            size += len(frame)
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["frame"])

    written = placed.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string"))
    written.write.option("lineSep", _EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in `path`.

    `page_id`, `url`, `record_type`, `refers_to` (a page id), `payload_bytes`
    and `payload_digest` of the full payload, and with `payloads` the `payload`
    that a response record holds.  A payload that does not match its digest is an error.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    number = lambda field: int(field[len(_PAGE) + 1 : -1]) if field and field != f"<{_PAGE}>" else None

    def row(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        response = fields["WARC-Type"] == "response"
        if response and payload_digest(payload) != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        return (
            number(fields["WARC-Record-ID"]),
            fields.get("WARC-Target-URI"),
            fields["WARC-Type"],
            number(fields.get("WARC-Refers-To")),
            int(http["Content-Length"]),
            digest,
            payload if response and payloads else None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for one in records(content.as_py()) if len(content.as_buffer()) else ():
                    held.append(row(*one))
                    size += len(held[-1][-1] or b"") + 200
                    if size > 8 << 20:
                        yield _batch(held, types, names)
                        held, size = [], 0
                yield _batch(held, types, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = files.mapInArrow(read, f"{schema}, payload binary")
    return found if payloads else found.drop("payload")


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
