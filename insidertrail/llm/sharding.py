"""Shards of near equal size by way of fixed virtual slots.

A record's slot never changes.  A small versioned table maps slots to shards;
rebalancing writes its next version and moves only the slots it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slots that records are hashed into; it bounds the size of the slot map.
SLOTS = 4096


def slotted(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per record: `doc_id`, `size` in UTF-8 bytes plus one, `text_crc32` and `virtual_slot`.

    A null text has no bytes and the checksum of an empty one.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones included."""
    filled = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(F.broadcast(filled), "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def _least_loaded(loads: Column) -> Column:
    return (F.array_position(loads, F.array_min(loads)) - 1).cast("int")


def balanced(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.001) -> DataFrame:
    """A shard for each slot so that the shards hold about equally many bytes.

    Slots are placed from the largest to the smallest, each on the shard with
    the fewest bytes so far.  With a `previous` map (virtual_slot, shard) a slot
    stays where it was unless its shard would exceed an equal part of all bytes by more than
    the share `slack`.  One row per slot passes through one task.
    """
    if previous is None:
        slots = sizes.withColumn("was", F.lit(None).cast("int"))
    else:
        slots = sizes.join(previous.select("virtual_slot", F.col("shard").alias("was")), "virtual_slot", "left")
    entry = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "rows", "was")
    whole = slots.agg(F.array_sort(F.collect_list(entry)).alias("slots"), F.sum("bytes").alias("total"))
    limit = F.col("total") / shards * (1 + slack)

    def place(state: Column, slot: Column) -> Column:
        stays = (slot["was"] < shards) & (F.get(state["loads"], slot["was"]) - slot["less"] <= limit)
        shard = F.when(F.coalesce(stays, F.lit(False)), slot["was"]).otherwise(_least_loaded(state["loads"]))
        loads = F.transform(state["loads"], lambda load, i: load - F.when(i == shard, slot["less"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards")
    )
    chosen = F.aggregate("slots", start, place)["shards"]
    return whole.select(F.explode(F.arrays_zip("slots", chosen.alias("shard"))).alias("placed")).select(
        "placed.slots.virtual_slot",
        (-F.col("placed.slots.less")).alias("bytes"),
        "placed.slots.rows",
        "placed.shard",
    )


def write_slot_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Add a version of the map; an existing one is never changed."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The map of a version, or else the newest."""
    versions = spark.read.parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def sharded(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add `shard` and `position`: each shard counts its records from 0 without a gap.

    Records are numbered within their slot; the slots of a shard follow each
    other, so no task sees a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("number", F.row_number().over(in_slot))
    return (
        numbered.join(F.broadcast(offsets), "virtual_slot")
        .withColumn("position", (F.col("offset") + F.col("number") - 1).cast("long"))
        .drop("number", "offset")
    )
