"""Near-duplicate documents by word-shingle similarity.

Every document gets a HyperMinHash sketch.  Documents with equal shingle sets
form a class at once; one of each class goes on.  Bands of registers put
similar classes into common buckets.  Pairs from a bucket are kept when their
sketches make the wanted similarity possible, and become links only after
their full shingle sets have been compared.

A bucket never yields all its pairs.  First each class is tried with the one
before it and with the first one of its bucket; this joins most large groups.
Only classes that are still apart from others of their bucket are then
compared with those others, in blocks of bounded size, and a class yields one
link for each group that it joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.llm import sketches
from insidertrail.llm.components import components
from insidertrail.llm.texts import map_texts, stored

#: Registers in a band: two sets of similarity s share a given band with chance s^6.
BAND = 6
BANDS = sketches.BUCKETS // BAND
#: Members of a bucket compared in one group of rows.
BLOCK = 1000
#: Sets of fewer shingles are compared without an estimate, which would be too rough.
SMALL = 24

_SKETCH = "n_shingles long, set_hash binary, registers binary"


def sketched(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, number of distinct shingles, hash of the set, and sketch."""

    def sketch(texts: list[str | None]) -> list[pa.Array]:
        counts, hashes, registers = [], [], []
        for found in sketches.shingles(texts, shingle):
            counts.append(len(found))
            hashes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            registers.append(sketches.registers(found).tobytes() if len(found) else None)
        return [pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()), pa.array(registers, pa.binary())]

    found = map_texts(docs, _SKETCH, sketch, text, [id_col])
    return found.select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), "n_shingles", "set_hash", "registers")


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Rows (band, bucket, id, before, first) of the buckets that hold several classes."""
    bytes_each = 2 * BAND
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * bytes_each + 1, F.lit(bytes_each))),
    )
    rows = classes.select("id", F.posexplode(bands).alias("band", "bucket"))
    in_order = Window.partitionBy("bucket").orderBy("id")
    return (
        rows.withColumn("before", F.lag("id").over(in_order))
        .withColumn("after", F.lead("id").over(in_order))
        .withColumn("first", F.first("id").over(in_order))
        .where("before is not null or after is not null")
        .drop("after")
    )


def _possible(share: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets of the wanted similarity can have this share of equal registers.

    The bound lies five standard errors of the estimate below the similarity.
    """
    error = (similarity * (1 - similarity) / sketches.BUCKETS) ** 0.5
    return sketches.jaccard_estimate(share) >= similarity - 5 * error


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), sketches.BUCKETS)


def _promising(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (a, b) whose sketches allow the similarity."""
    sketch = classes.select("id", "registers", "n_shingles")
    both = pairs.join(sketch.toDF("a", "left", "left_size"), "a").join(sketch.toDF("b", "right", "right_size"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = (_sketch_matrix(batch["left"]) == _sketch_matrix(batch["right"])).mean(axis=1)
            chosen = _possible(share, similarity) | (batch["size"].to_numpy() < SMALL)
            yield batch.select(["a", "b"]).filter(pa.array(chosen))

    return both.select("a", "b", "left", "right", F.least("left_size", "right_size").alias("size")).mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets share at least `percent` of their union."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    return (
        both.withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared")))
        .select("a", "b")
    )


def _shared_sizes(one: np.ndarray, sets: pa.ListArray) -> np.ndarray:
    """How many members each of the non-empty sets has in common with the sorted set `one`."""
    ends = sets.offsets.to_numpy()
    members = sets.values.to_numpy()[ends[0] : ends[-1]].view(np.uint64)
    place = np.minimum(np.searchsorted(one, members), len(one) - 1)
    return np.add.reduceat((one[place] == members).astype(np.int64), ends[:-1] - ends[0])


def _links_apart(shared: DataFrame, joined: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links in common buckets between classes that are not yet connected.

    Of each bucket, the members outside its largest component are compared with
    all its members.  Both sides are cut into blocks, so no group of rows grows
    with the bucket.  A pair is compared in the first band that it shares.
    Buckets of up to three have had all their pairs tried.
    """
    rows = shared.select("band", "bucket", "id").join(joined.toDF("id", "component"), "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    buckets = (
        rows.groupBy("bucket", "component").count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("members"), F.max_by("component", "count").alias("main"), F.max("count").alias("most"))
        .where("members > 3 and most < members")
        .select(
            "bucket",
            "main",
            F.ceil((F.col("members") - F.col("most")) / BLOCK).cast("int").alias("apart_blocks"),
            F.ceil(F.col("members") / BLOCK).cast("int").alias("all_blocks"),
        )
    )
    rows = rows.join(stored(buckets, "buckets-apart"), "bucket")
    rows = rows.join(classes.select("id", "registers").join(sets, "id"), "id")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = ["band", "bucket", "id", "component", "registers", "shingles"]
    apart = rows.where("component != main").select(
        *row, block("apart_blocks").alias("i"), each("all_blocks").alias("j"), F.lit(True).alias("apart")
    )
    every = rows.select(*row, each("apart_blocks").alias("i"), block("all_blocks").alias("j"), F.lit(False).alias("apart"))

    def compare(group: pa.Table) -> pa.Table:
        band, ids, parts = group["band"][0].as_py(), group["id"].to_numpy(), group["component"].to_numpy()
        sketch, sets = _sketch_matrix(group["registers"]), group["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        apart = group["apart"].to_numpy(zero_copy_only=False)
        others, links = np.flatnonzero(~apart), {"a": [], "b": []}
        for x in np.flatnonzero(apart):
            near = others[parts[others] != parts[x]]
            same = sketch[near] == sketch[x]
            earlier = same[:, : band * BAND].reshape(len(near), band, BAND).all(axis=2).any(axis=1)
            small = np.minimum(sizes[near], sizes[x]) < SMALL
            near = near[(_possible(same.mean(axis=1), percent / 100) | small) & ~earlier]
            if not len(near):
                continue
            common = _shared_sizes(sets[int(x)].values.to_numpy().view(np.uint64), sets.take(pa.array(near)))
            near = near[100 * common >= percent * (sizes[near] + sizes[x] - common)]
            near = near[np.unique(parts[near], return_index=True)[1]]
            links["a"].extend([ids[x]] * len(near))
            links["b"].extend(ids[near])
        return pa.table(links, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return apart.union(every).groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Groups of documents connected by similar sets of `shingle` words.

    Two documents are linked when their sets share at least `percent` per cent
    of their union.  Returns one row per row of `docs`: `doc_id`,
    `n_shingles`, `component_id` (the smallest id that links lead to, the row's
    own included) and `kept` (whether that is the row itself).

    Null and blank texts have no shingles and no links.  Rows that repeat an id
    count as one document for links that any of them has; rows without an id
    are never linked, have no component and are kept.
    """
    similarity = percent / 100
    rows = stored(sketched(docs, shingle, id_col, text), "sketches")
    filled = rows.where("set_hash is not null and doc_id is not null")
    equal = stored(
        filled.groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("registers").alias("registers"), F.min("n_shingles").alias("n_shingles")),
        "shingle-classes",
    )
    # An id may stand for several sets only where ids repeat; one of them carries it on.
    classes = equal.groupBy("id").agg(F.min("registers").alias("registers"), F.min("n_shingles").alias("n_shingles"))
    shared = stored(_shared_buckets(classes), "buckets")
    first_tries = (
        shared.select(F.col("before").alias("a"), F.col("id").alias("b"))
        .union(shared.select(F.col("first").alias("a"), F.col("id").alias("b")))
        .where("a < b")
        .distinct()
    )
    candidates = stored(_promising(first_tries, classes, similarity), "pairs")
    sets = stored(_full_sets(docs, shared.select("id").distinct(), shingle, id_col, text), "sets")
    links = stored(_links(candidates, sets, percent), "links")
    links = links.union(_links_apart(shared, components(links), classes, sets, percent))
    copies = (
        filled.join(equal.where("copies > 1").select("set_hash", "id"), "set_hash")
        .select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    )
    found = stored(components(links.union(copies)), "components")
    component = F.coalesce("component", "doc_id")
    return rows.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _full_sets(docs: DataFrame, ids: DataFrame, shingle: int, id_col: str, text: str) -> DataFrame:
    """The whole shingle sets of the documents with these ids: `id`, `shingles`."""

    def full(texts: list[str | None]) -> list[pa.Array]:
        found = [one.view(np.int64) for one in sketches.shingles(texts, shingle)]
        ends = np.cumsum([0, *map(len, found)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))]

    wanted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi")
    found = map_texts(wanted, "shingles array<long>", full, "text", ["id"])
    return found.select("row.id", "shingles").groupBy("id").agg(F.first("shingles").alias("shingles"))
