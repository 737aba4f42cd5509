"""Exact duplicates by composable fingerprints, confirmed on the texts themselves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insidertrail.llm.texts import map_texts, stored

#: Bytes that one chunk hash covers.
CHUNK = 1 << 15
#: Two primes below 2^31 with a base each; a fingerprint joins both remainders.
FIELDS = ((2147483647, 1103515245), (2147483629, 69069 * 31337))
#: Copies of a text that are compared in one run of rows.
RUN = 500

_PRINT = "n_bytes long, fingerprint long, text_sha256 string"
_GROUP = ["n_bytes", "fingerprint", "variant"]


def _descending_powers(prime: int, base: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], np.uint64)


_POWERS = [_descending_powers(prime, base) for prime, base in FIELDS]


def chunk_hashes(data: bytes) -> list[tuple[int, int, int]]:
    """Length and the two remainders of each chunk; chunks may be hashed anywhere."""
    found = []
    for start in range(0, len(data), CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK, len(data) - start), start).astype(np.uint64)
        sums = (int(part @ powers[CHUNK - len(part) :]) for powers in _POWERS)
        found.append((len(part), *(s % prime for s, (prime, _) in zip(sums, FIELDS, strict=True))))
    return found


def joined(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """The hash of two neighbouring pieces: the left one is shifted by the right one's length."""
    shifted = (
        (a * pow(base, right[0], prime) + b) % prime
        for a, b, (prime, base) in zip(left[1:], right[1:], FIELDS, strict=True)
    )
    return left[0] + right[0], *shifted


def fingerprint(data: bytes) -> tuple[int, int]:
    """Length and 62-bit fingerprint of a text."""
    whole = 0, 0, 0
    for chunk in chunk_hashes(data):
        whole = joined(whole, chunk)
    return whole[0], whole[1] << 31 | whole[2]


def normalised(text: str | None) -> bytes:
    """What is compared: the text in UTF-8 with A-Z lower-cased, null as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _fingerprints(texts: list[str | None]) -> list[pa.Array]:
    data = [normalised(t) for t in texts]
    prints = [fingerprint(d) for d in data]
    return [
        pa.array([n for n, _ in prints], pa.int64()),
        pa.array([f for _, f in prints], pa.int64()),
        pa.array([hashlib.sha256(d).hexdigest() for d in data]),
    ]


def _same(a: bytes, b: bytes) -> bool:
    """Compare two texts chunk by chunk, up to the first difference."""
    left, right = memoryview(a), memoryview(b)
    return len(a) == len(b) and all(
        left[i : i + CHUNK] == right[i : i + CHUNK] for i in range(0, len(a), CHUNK)
    )


def _unequal(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Members (doc_id, text_hash) of a group whose text is not that of the row that stays.

    The texts of a group stream through runs of bounded length, each led by
    the text of the row that stays.
    """
    runs = F.when(F.col("keep_id").isNull(), 1).otherwise(F.ceil(F.col("copies") / RUN)).cast("int")
    lead = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    own = F.pmod(F.xxhash64("doc_id"), runs).cast("int")
    placed = members.select(
        "*",
        lead.alias("lead"),
        F.explode(F.when(lead, F.sequence(F.lit(0), runs - 1)).otherwise(F.array(own))).alias("run"),
    ).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    texts = docs.join(placed, docs.doc_id.eqNullSafe(placed.id) & (docs.text_hash == placed.hash))
    key = [*_GROUP, "run"]
    in_order = texts.select(*key, "lead", "doc_id", "text_hash", "text").repartition(*key)
    in_order = in_order.sortWithinPartitions(*key, F.desc("lead"), "text_hash")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = None, b""
        for batch in batches:
            differs = []
            for *now, text in zip(*(batch[k].to_pylist() for k in key), batch["text"], strict=True):
                data = normalised(text.as_py())
                if now != group:
                    group, first = now, data
                differs.append(not _same(first, data))
            yield batch.select(["doc_id", "text_hash"]).filter(pa.array(differs, pa.bool_()))

    return in_order.mapInArrow(compare, "doc_id long, text_hash long").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z.

    Returns one row per row of `docs`: `doc_id`, `keep_id` (the largest id of
    the group), `group_size`, `kept` and `text_sha256` of the lower-cased text.
    Null counts as empty.  Rows that repeat the id that stays are all kept.  A
    row without an id stays only where its whole group has none.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    rows = map_texts(docs, _PRINT, _fingerprints, "text", ["doc_id", "text_hash"])
    rows = stored(rows.select("row.*", "n_bytes", "fingerprint", "text_sha256", F.lit(0).alias("variant")), "fingerprints")
    while True:
        groups = rows.groupBy(*_GROUP).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        groups = stored(groups.where("copies > 1"), "copies")
        members = rows.join(groups, _GROUP).select(*_GROUP, "doc_id", "text_hash", "keep_id", "copies").distinct()
        unequal = stored(_unequal(members, docs), "unequal")
        if unequal.isEmpty():
            break
        # Different texts with one fingerprint: those unlike the first form a group of their own.
        other = unequal.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        rows = rows.join(other, rows.doc_id.eqNullSafe(other.id) & (rows.text_hash == other.hash), "left")
        rows = rows.withColumn("variant", F.col("variant") + F.col("hash").isNotNull().cast("int")).drop("id", "hash")
        rows = stored(rows, "fingerprints")
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, _GROUP, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, keep_id.isNull()).alias("kept"),
        "text_sha256",
    )
