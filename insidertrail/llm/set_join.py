"""Exact similarity join of documents by their word shingles.

Two sets of similarity s differ in few members.  The members' hash space is cut
into segments, more of them than two similar sets can differ in, so the sets
agree in at least one segment whole.  Each set is indexed under what it holds
in every segment; some segments are indexed once more without each of their
members, which lets them stand one difference and make up for segments that are
empty.  How many segments of either kind there are depends on the size of the
sets and is chosen by the cost of the index rows and of chance matches.

The index is far larger than what comes of it, as few keys belong to several
sets.  So its keys travel packed, in six bytes each, and only those that several
sets have become rows.

Sets under a common key become links only after their full sets are compared.
A parity sketch, which never overstates how far two sets differ, spares most
pairs that comparison.  A key of many sets never yields all its pairs: each of
them is tried with the first one, and afterwards only sets that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insidertrail.llm.components import components
from insidertrail.llm.sketches import shingles
from insidertrail.llm.texts import blocks, map_texts, stored
from insidertrail.llm.words import mixed

#: Largest size in a band over the smallest.
BAND = 1.4
#: Keys brought together in one task.
PART_KEYS = 1 << 20
#: A key of so many members yields all its pairs.
PAIRED = 8
#: Members of a larger key compared in one block.
BLOCK = 1000
#: Bytes of sketches compared in one task, and at once.
PART_BYTES = 16 << 20

_SIGNED = "n_shingles long, set_hash long, parity binary, keys array<long>"


class Scheme(NamedTuple):
    """How sets from `low` to `high` members, and larger ones similar to them, are indexed."""

    low: int
    high: int
    need: int  #: differences that similar sets cannot have
    segments: int
    doubled: int  #: the first segments, indexed without each member too


def _shortage(lost: float, spare: int) -> float:
    """Chance that more than `spare` of many unlikely events happen, `lost` being expected."""
    term = total = exp(-lost)
    for k in range(1, spare + 1):
        term *= lost / k
        total += term
    return max(0.0, 1 - total)


def _allocated(low: int, high: int, need: int) -> Scheme:
    """The cheapest numbers of segments that bear `need` differences together."""

    def cost(segments: int, doubled: int) -> float:
        each = low / segments
        empty = exp(-each)
        lost = segments * empty + doubled * empty * (1 + each)
        rows = segments + doubled * each
        # Sets that have half of their members in common by chance meet in so many segments.
        return rows + 20 * segments * empty + 1000 * _shortage(lost, segments + doubled - need)

    options = [
        (need - fewer, fewer + more)
        for fewer in {0, need // 8, need // 4, need // 2}
        for more in (0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89)
        if fewer + more <= need - fewer
    ]
    return Scheme(low, high, need, *min(options, key=lambda o: cost(*o)))


@lru_cache
def schemes(percent: int) -> tuple[Scheme, ...]:
    """The schemes of all sizes in which two different sets can reach the similarity."""
    found, low = [], 1
    while low < 1 << 31:
        high = max(low, int(low * BAND))
        need = (high + high * 100 // percent) * (100 - percent) // (100 + percent) + 1
        if need > 1:
            found.append(_allocated(low, high, need))
        low = high + 1
    return tuple(found)


def _scheme_keys(found: np.ndarray, values: np.ndarray, number: int, scheme: Scheme) -> np.ndarray:
    """The index keys of a sorted set under one scheme.

    A set that has too many empty segments for the scheme is indexed under
    these as well; two such sets then meet like any others.
    """
    segment = (found >> np.uint64(32)) * np.uint64(scheme.segments) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    sums, held = np.add.reduceat(values, starts), segment[starts]
    sizes = np.diff(starts, append=len(found))
    doubled = held < scheme.doubled
    short = len(starts) + np.count_nonzero(doubled & (sizes > 1)) < scheme.need
    again = doubled if short else doubled & (sizes > 1)
    repeated = np.repeat(again, sizes)
    whole = np.repeat(sums, sizes)[repeated]
    keys, places = [sums, whole - values[repeated]], [held, segment[repeated]]
    if short:
        empty = np.setdiff1d(np.arange(scheme.segments, dtype=np.uint64), held)
        keys.append(np.zeros(len(empty), np.uint64))
        places.append(empty)
    place = np.concatenate(places) + np.uint64(number << 40)
    return mixed(np.concatenate(keys) ^ mixed(place + np.uint64(1)))


def index_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a sorted set: it shares one, at least, with every other set of the similarity."""
    values = mixed(found.copy())
    keys = [
        _scheme_keys(found, values, number, scheme)
        for number, scheme in enumerate(schemes(percent))
        if scheme.low <= len(found) <= scheme.high * 100 // percent
    ]
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def parity(found: np.ndarray) -> bytes:
    """One bit for each cell of the hash space: whether it holds an odd number of members.

    Each member in which two sets differ changes one bit, so they differ in at
    least as many members as bits.
    """
    cells = 1 << max(6, (len(found) - 1).bit_length())
    counts = np.bincount((found & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits(counts & 1).tobytes()


def signed(docs: DataFrame, shingle: int, percent: int, id_col: str, text: str) -> DataFrame:
    """Per document its id, number of shingles, set hash, parity sketch and index keys."""

    def sign(texts: list[str | None]) -> list[pa.Array]:
        sets = list(shingles(texts, shingle))
        keys = [index_keys(s, percent) for s in sets]
        ends = np.cumsum([0, *map(len, keys)])
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_set_hash(s) for s in sets], pa.int64()),
            pa.array([parity(s) if len(s) else None for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64))),
        ]

    found = map_texts(docs, _SIGNED, sign, text, [id_col])
    return found.select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), "n_shingles", "set_hash", "parity", "keys")


def _set_hash(found: np.ndarray) -> int | None:
    return int.from_bytes(xxhash.xxh3_64_digest(found.tobytes()), "big", signed=True) if len(found) else None


def _bits(positions: DataFrame) -> DataFrame:
    """The column `at` as a set of bits, in rows of 32,768: `bucket`, `bits`."""
    return positions.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
    )


def _with_bit(rows: DataFrame, at: Column, bits: DataFrame, wanted: bool = True) -> DataFrame:
    """The rows whose position `at` is in the set, or is not.

    Only the bits are sent around, so wide rows stay where they are.
    """
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0, F.lit(False))
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(at) == F.col("bucket"), "left")
    return joined.where(bit == F.lit(wanted)).select(*rows.columns)


def packed_keys(sets: DataFrame, parts: int) -> DataFrame:
    """The index keys of many sets (`node`, `keys`) in a row for each part of the key space.

    A key leaves its part and 32 bits, `marks`, and its node the number `high`
    and 16 bits, `lows`.  Different keys may so become one, which costs a
    comparison and loses nothing.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy().view(np.uint64)
            nodes = np.repeat(batch["node"].to_numpy(), batch["keys"].value_lengths().to_numpy())
            for high in np.unique(nodes >> 16):
                own = np.flatnonzero(nodes >> 16 == high)
                part = (keys[own] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                ends = pa.array(np.append(starts, len(own)), pa.int32())
                marks = (keys[own[order]] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                lows = nodes[own[order]].astype(np.uint16).view(np.int16)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (marks, lows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), high)), *lists], ["part", "high", "marks", "lows"]
                )

    return sets.select("node", "keys").mapInArrow(pack, "part long, high long, marks array<int>, lows array<short>")


def _meetings(group: pa.Table) -> pa.Table:
    """What the keys of one part bring together: pairs (a, b), and of large keys also their members (key, a)."""
    lists = group["marks"].combine_chunks()
    marks = lists.flatten().to_numpy().view(np.uint32)
    nodes = np.repeat(group["high"].to_numpy() << 16, lists.value_lengths().to_numpy())
    nodes |= group["lows"].combine_chunks().flatten().to_numpy().view(np.uint16)
    order = np.argsort(marks)
    marks, nodes = marks[order], nodes[order]
    again = marks[1:] == marks[:-1]
    several = np.flatnonzero(np.r_[again, False] | np.r_[False, again])
    order = several[np.lexsort((nodes[several], marks[several]))]
    marks, nodes = marks[order], nodes[order]
    new = np.r_[True, (marks[1:] != marks[:-1]) | (nodes[1:] != nodes[:-1])][: len(marks)]
    marks, nodes = marks[new], nodes[new]
    _, starts, sizes = np.unique(marks, return_index=True, return_counts=True)
    large = np.repeat(sizes > PAIRED, sizes)
    first = np.repeat(nodes[starts], sizes)
    pairs = [np.stack([first, nodes])[:, large & (first != nodes)]]
    for apart in range(1, PAIRED):
        both = np.flatnonzero((marks[apart:] == marks[:-apart]) & ~large[apart:])
        pairs.append(np.stack([nodes[both], nodes[both + apart]]))
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
    key = marks[large].astype(np.int64) | group["part"][0].as_py() << 32
    return pa.table(
        {
            "key": pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(key)]),
            "a": np.concatenate([a, nodes[large]]),
            "b": pa.concat_arrays([pa.array(b), pa.nulls(len(key), pa.int64())]),
        }
    )


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose sketches allow the similarity, and in how many bits they differ: `a`, `b`, `differing`."""
    sketch = sets.select("node", "n_shingles", "parity")
    both = pairs.join(sketch.toDF("a", "left_size", "left"), "a").join(sketch.toDF("b", "right_size", "right"), "b")
    fits = 100 * F.least("left_size", "right_size") >= percent * F.greatest("left_size", "right_size")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = _differing(batch["left"].to_pylist(), batch["right"].to_pylist())
            near = differing * (100 + percent) <= batch["sizes"].to_numpy() * (100 - percent)
            found = [batch["a"], batch["b"], pa.array(differing)]
            yield pa.RecordBatch.from_arrays(found, ["a", "b", "differing"]).filter(pa.array(near))

    rows = both.where(fits).select("a", "b", "left", "right", (F.col("left_size") + F.col("right_size")).alias("sizes"))
    return rows.mapInArrow(compare, "a long, b long, differing long")


def _linked(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those pairs whose full sets share at least `percent` of their union."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(texts, "node")
    both = sides.groupBy("a", "b").agg(F.min("text").alias("left"), F.max("text").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch["right"]):
                part = batch.slice(start, end - start)
                sets = zip(*(shingles(part[side].to_pylist(), shingle) for side in ("left", "right")), strict=True)
                counts = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
                similar = [100 * shared >= percent * (sizes - shared) for shared, sizes in counts]
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _whole_texts(docs: DataFrame, wanted: DataFrame, shingle: int, id_col: str, text: str) -> DataFrame:
    """The texts of the wanted nodes (`doc_id`, `set_hash`, `node`, a stored table): `node`, `text`."""
    buckets = min(4096, wanted.count() // 256 + 1)
    at = F.pmod(F.xxhash64("doc_id"), F.lit(buckets << 15))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = _with_bit(rows.where("doc_id is not null"), at, _bits(wanted.select(at.alias("at"))))

    def hashed(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([_set_hash(s) for s in shingles(texts, shingle)], pa.int64())]

    found = map_texts(rows, "set_hash long", hashed, "text").select("row.doc_id", "row.text", "set_hash")
    keys = ["doc_id", "set_hash"]
    return found.join(wanted, keys).dropDuplicates([*keys, "node"]).select("node", "text")


def _folded(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches as rows of `width` 64-bit words; larger ones are folded, smaller ones left out as zeros."""
    out = np.zeros((len(sketches), width), np.uint64)
    for i, sketch in enumerate(sketches):
        words = np.frombuffer(sketch, np.uint64)
        if len(words) >= width:
            out[i] = words if len(words) == width else np.bitwise_xor.reduce(words.reshape(-1, width))
    return out


def _differing(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """In how many bits the sketches of each pair differ, the larger one folded."""
    widths = np.array([min(len(x), len(y)) // 8 for x, y in zip(left, right, strict=True)], np.int64)
    out = np.empty(len(left), np.int64)
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        x, y = (_folded([side[i] for i in same], int(width)) for side in (left, right))
        out[same] = np.bitwise_count(x ^ y).sum(axis=1)
    return out


def _near_apart(group: pa.Table, percent: int, best_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs from common blocks, in different components, that the sketches allow to be similar."""
    group = group.sort_by("block")
    block, nodes = group["block"].to_numpy(), group["node"].to_numpy()
    parts, sizes = group["component"].to_numpy(), group["n_shingles"].to_numpy()
    apart = group["apart"].to_numpy(zero_copy_only=False)
    sketches = group["parity"].to_pylist()
    widths = np.array([len(s) // 8 for s in sketches])
    folded = {int(w): _folded(sketches, int(w)) for w in np.unique(widths)}
    others, asking = np.flatnonzero(~apart), np.flatnonzero(apart)
    low, high = np.searchsorted(block[others], block[asking]), np.searchsorted(block[others], block[asking], "right")
    found = []
    at_once = max(1, PART_BYTES // (8 * int(widths.max())))
    done = np.cumsum(high - low) // at_once
    for chunk in np.unique(done):
        rows = np.flatnonzero(done == chunk)
        counts = high[rows] - low[rows]
        left = np.repeat(asking[rows], counts)
        right = others[np.arange(len(left)) + np.repeat(low[rows] - (np.cumsum(counts) - counts), counts)]
        fits = (parts[left] != parts[right]) & (
            100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
        )
        left, right = left[fits], right[fits]
        width = np.minimum(widths[left], widths[right])
        differing = np.empty(len(left), np.int64)
        for w, rows_of in folded.items():
            same = np.flatnonzero(width == w)
            for start in range(0, len(same), at_once):
                some = same[start : start + at_once]
                differing[some] = np.bitwise_count(rows_of[left[some]] ^ rows_of[right[some]]).sum(axis=1)
        near = differing * (100 + percent) <= (sizes[left] + sizes[right]) * (100 - percent)
        left, right, differing = left[near], right[near], differing[near]
        if best_only and len(left):
            order = np.lexsort((differing, parts[right], left))
            left, right = left[order], right[order]
            first = np.r_[True, (left[1:] != left[:-1]) | (parts[right][1:] != parts[right][:-1])]
            left, right = left[first], right[first]
        found.append(np.stack([nodes[left], nodes[right]]))
    pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return np.unique(np.sort(pairs, axis=0), axis=1)


def _apart(shared: DataFrame, joined: DataFrame, sets: DataFrame, percent: int, best_only: bool) -> DataFrame:
    """Pairs (a, b) with a common key and different components that may be similar.

    Of each key, the members outside its largest component are compared with
    all its members.  Both sides are cut into blocks, so no task grows with a
    key.  With `best_only` each set brings its closest partner of every
    component in a block, which joins most of what belongs together.
    """
    rows = shared.select("key", "node").join(joined, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    several = rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rows = stored(rows.join(several.select("key"), "key", "left_semi"), "keys-apart")
    keys = (
        rows.groupBy("key", "component").count()
        .groupBy("key")
        .agg(F.sum("count").alias("members"), F.max_by("component", "count").alias("main"), F.max("count").alias("most"))
        .select(
            "key",
            "main",
            F.ceil((F.col("members") - F.col("most")) / BLOCK).cast("int").alias("apart_blocks"),
            F.ceil(F.col("members") / BLOCK).cast("int").alias("all_blocks"),
        )
    )
    rows = rows.join(keys, "key").join(sets.select("node", "n_shingles", "parity"), "node")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = ["key", "node", "component", "n_shingles", "parity"]
    asking = rows.where("component != main").select(*row, own("apart_blocks").alias("i"), each("all_blocks").alias("j"), F.lit(True).alias("apart"))
    every = rows.select(*row, each("apart_blocks").alias("i"), own("all_blocks").alias("j"), F.lit(False).alias("apart"))
    dealt = stored(
        asking.union(every).select(F.xxhash64("key", "i", "j").alias("block"), "node", "component", "n_shingles", "parity", "apart"),
        "blocks-apart",
    )
    size = dealt.agg(F.sum(F.octet_length("parity") + 100)).first()[0] or 0

    def compare(group: pa.Table) -> pa.Table:
        a, b = _near_apart(group, percent, best_only)
        return pa.table({"a": a, "b": b})

    part = F.pmod("block", F.lit(size // PART_BYTES + 1))
    return dealt.groupBy(part.alias("part")).applyInArrow(compare, "a long, b long").distinct()


def _unconnected(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """Those pairs (a, b) that lie in different components."""
    both = pairs.join(joined.toDF("a", "a_part"), "a", "left").join(joined.toDF("b", "b_part"), "b", "left")
    return both.where(F.coalesce("a_part", "a") != F.coalesce("b_part", "b")).select("a", "b")


def similar_documents(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents connected by sets of `shingle` words that share at least `percent` per cent of their union.

    Returns one row per row of `docs`: `doc_id`, `n_shingles` and
    `component_id`, the smallest id that links lead to, the row's own included.
    No link is lost: the index holds a common key for every similar pair.

    Null and blank texts have no shingles and no links, and each is its own
    component.  Rows that repeat an id are linked each by its own text.  Rows
    without an id are never linked and have no component.
    """
    rows = stored(signed(docs, shingle, percent, id_col, text).withColumn("node", F.monotonically_increasing_id()), "signed")
    filled = rows.where("set_hash is not null and doc_id is not null")
    classes = stored(
        filled.groupBy("set_hash").agg(F.min("node").alias("node"), F.min("doc_id").alias("least_id")), "equal-sets"
    )
    copies = filled.select("node").join(classes.select("node"), "node", "left_anti")
    sets = _with_bit(filled, F.col("node"), _bits(copies.select(F.col("node").alias("at"))), wanted=False)
    n_keys = rows.agg(F.sum(F.size("keys"))).first()[0] or 0
    meetings = packed_keys(sets, n_keys // PART_KEYS + 1).groupBy("part").applyInArrow(_meetings, "key long, a long, b long")
    meetings = stored(meetings, "meetings")
    shared = meetings.where("key is not null").select("key", F.col("a").alias("node"))
    possible = stored(_possible(meetings.where("key is null").select("a", "b").distinct(), filled, percent), "possible-pairs")
    nodes = possible.select(F.explode(F.array("a", "b")).alias("node")).union(shared.select("node")).distinct()
    wanted = stored(filled.drop("keys").join(nodes, "node"), "wanted")
    texts = stored(_whole_texts(docs, wanted.select("doc_id", "set_hash", "node"), shingle, id_col, text), "texts")
    best = possible.groupBy("b").agg(F.min_by("a", "differing").alias("a"))
    links = stored(_linked(best, texts, shingle, percent), "links")
    joined = components(links)
    for best_only in (True, False):
        near = _apart(shared, joined, wanted, percent, best_only)
        if best_only:
            near = near.union(_unconnected(possible, joined)).distinct()
        more = stored(_linked(stored(near, "pairs-apart"), texts, shingle, percent), "links")
        if not more.isEmpty():
            links = links.union(more)
            joined = components(links)
    joined = stored(joined, "joined")
    label = F.coalesce("component", "node").alias("component")
    labelled = classes.join(joined, "node", "left").select("set_hash", "least_id", label)
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = labelled.select("set_hash", "component").join(least, "component").select("set_hash", "component_id")
    return rows.join(by_set, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
