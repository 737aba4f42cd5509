"""Streaming load: as index segments land, ingest their whole dates.

Index segments are read as a file stream from their landing folder; each
micro-batch re-ingests every filed date it touches, using all segments of
that date streamed so far, and replaces those dates' partitions.  There is no
lateness limit: a segment landing days later simply re-ingests its date.

The stream keeps its segments by filed date in ``segments`` of the checkpoint
folder, so a micro-batch reads only its own dates, however much has landed.
A new checkpoint starts a new store.

Progress lives in the checkpoint.  A micro-batch is idempotent — it replaces
its dates' partitions of the lake, the quarantine and the status table, and
empties them where a late segment makes a date fail — so a restart from the
checkpoint neither loses nor doubles rows or records.  Resolution and the
marts stay batch jobs (ranking windows are not streaming operators).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from insidertrail import schemas
from insidertrail.plans import workspace
from insidertrail.plans.ingest import IngestPlan, LandedTables
from insidertrail.sources import lake as L


def keep_segments(batch: DataFrame, batch_id: int, store_path: str) -> None:
    """Add a micro-batch to the store of segments; a repeated batch replaces itself."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .repartition("filed_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("filed_date", "batch_id")
        .parquet(store_path)
    )


def kept_segments(spark: SparkSession, store_path: str, dates: list) -> DataFrame:
    """All stored segments of these filed dates; other dates' folders are not read."""
    stored = spark.read.schema(StructType([*schemas.INDEX_SEGMENTS, StructField("batch_id", LongType())])).parquet(store_path)
    return stored.filter(F.col("filed_date").isin(dates)).select(*schemas.INDEX_SEGMENTS.names)


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    store_path: str,
    listings: DataFrame,
    documents: DataFrame,
    lake_path: str,
    status_path: str,
    quarantine_path: str,
) -> None:
    dates = sorted({r.filed_date for r in batch.select("filed_date").distinct().collect()})
    if not dates:
        return
    keep_segments(batch, batch_id, store_path)
    segments = kept_segments(spark, store_path, dates)
    written_at = batch.agg(F.max("fetched_at")).first()[0]
    landed = LandedTables(segments, listings, documents).only(dates)
    plan = IngestPlan.build(landed).staged(spark, workspace.fresh_dir(spark, f"stream-batch-{batch_id}"))
    written = sorted(r.filed_date for r in plan.written_dates().collect())
    L.write_partitions(plan.lake_rows(), lake_path, written)
    L.replace_partitions(plan.skipped(), quarantine_path, written, schemas.QUARANTINE)
    L.replace_partitions(plan.status(written_at), status_path, written, schemas.PARTITION_STATUS)
    # A late segment may make a date fail that an earlier batch wrote.
    failed = [d for d in dates if d not in written]
    for path, schema in (
        (status_path, schemas.PARTITION_STATUS), (lake_path, schemas.LAKE), (quarantine_path, schemas.QUARANTINE)
    ):
        L.withdraw_partitions(spark, path, failed, schema)


def incremental_ingest(
    spark: SparkSession,
    segments_path: str,
    listings: DataFrame,
    documents: DataFrame,
    lake_path: str,
    status_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    files_per_batch: int = 4,
    available_now: bool = True,
):
    """Start the stream; with ``available_now`` it processes everything
    landed and stops (returns after termination), else it keeps running and
    the query handle is returned."""
    stream = (
        spark.readStream.schema(schemas.INDEX_SEGMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(segments_path)
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(
            spark, batch, batch_id, f"{checkpoint_path.rstrip('/')}/segments", listings, documents,
            lake_path, status_path, quarantine_path,
        )

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_stream_status(spark: SparkSession, status_path: str) -> DataFrame:
    """The status records written by the stream (one per written date)."""
    return L.read_status(spark, status_path)
