"""The raw lake and its status log.

A dated table (the lake, its quarantine) replaces whole filed dates at once.
Each write goes to a batch folder of its own, ``batch=<id>/filed_date=<date>``,
and one record in ``commits`` then makes it the current one for its dates.
Readers see the old dates until that record is there, also if a write stops on
the way, and a reader that has already begun keeps its files.  Dates without
rows become empty, typed partitions.  Reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insidertrail import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


# Which batch holds a filed date; the greatest commit is current.
COMMITS = T.StructType(
    [T.StructField("commit", T.LongType()), T.StructField("batch", T.StringType()), T.StructField("filed_date", T.DateType())]
)


def _commits(spark: SparkSession, path: str) -> DataFrame:
    folder = f"{path.rstrip('/')}/commits"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(folder)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a dated table; one not yet written reads as empty.

    The batch of each date is looked up first (one row for each calendar date),
    so only current partitions are listed, and filters on ``filed_date`` prune them.
    """
    root = path.rstrip("/")
    current = _commits(spark, root).groupBy("filed_date").agg(F.max_by("batch", F.struct("commit", "batch")).alias("batch"))
    folders = [f"{root}/batch={r.batch}/filed_date={r.filed_date}" for r in current.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema, T.StructField("batch", T.StringType())])
    return spark.read.schema(stored).option("basePath", root).parquet(*folders).select(*schema.names)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every current row of the lake with its 22 columns."""
    return read_partitions(spark, lake_path, schemas.LAKE)


def _as_dates(dates: Iterable) -> list[dt.date]:
    out = []
    for d in dates:
        out.append(dt.date.fromisoformat(d) if isinstance(d, str) else d)
    return sorted(set(out))


def replace_partitions(rows: DataFrame, path: str, dates: Iterable, schema: T.StructType) -> list[dt.date]:
    """Replace the ``filed_date`` partitions of ``dates`` under ``path`` with
    ``rows`` (rows of other dates are ignored), leaving every other date
    untouched; dates without rows become empty, typed partitions.  Returns
    the dates written empty.

    ``rows`` is computed once.  All dates change together, with the commit at the
    end.  ``rebalance`` on the partition column lets adaptive execution split a
    date holding a large share of the rows over several writers and merge
    small dates, so file sizes stay even without a hand-tuned repartition.
    """
    spark = rows.sparkSession
    days = _as_dates(dates)
    if not days:
        return []
    root, batch = path.rstrip("/"), uuid.uuid4().hex
    folder = f"{root}/batch={batch}"
    data = rows.select(*schema.names).filter(F.col("filed_date").isin(days))
    data.hint("rebalance", "filed_date").write.partitionBy("filed_date").parquet(folder)
    written = spark.read.schema(schema).parquet(folder).select("filed_date").distinct().collect()
    empty = sorted(set(days) - {r.filed_date for r in written})
    _write_empty(spark, folder, empty, schema)
    last = _commits(spark, root).agg(F.max("commit")).first()[0] or 0
    commit = spark.createDataFrame([(last + 1, batch, day) for day in days], COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return empty


def write_partitions(rows: DataFrame, lake_path: str, dates: Iterable) -> list[dt.date]:
    """Replace the lake partitions of ``dates`` with ``rows``; see
    ``replace_partitions``."""
    return replace_partitions(rows, lake_path, dates, schemas.LAKE)


def withdraw_partitions(spark: SparkSession, path: str, dates: Iterable, schema: T.StructType) -> None:
    """Empty those of the dates' partitions that exist."""
    days = _as_dates(dates)
    if not days:
        return
    known = _commits(spark, path).filter(F.col("filed_date").isin(days)).select("filed_date").distinct()
    replace_partitions(spark.createDataFrame([], schema), path, [r.filed_date for r in known.collect()], schema)


def _write_empty(spark: SparkSession, folder: str, days: list, schema: T.StructType, concurrency: int = 8) -> None:
    """Each empty partition is a tiny write job of its own, so they are
    submitted concurrently."""
    if not days:
        return
    no_rows = spark.createDataFrame([], schema).drop("filed_date")

    def write(day: dt.date) -> None:
        no_rows.write.parquet(f"{folder}/filed_date={day}")

    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(days)))) as pool:
        list(pool.map(write, days))


# --- status log --------------------------------------------------------------


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    """The status log: appended records, or the dated table that the streaming load keeps."""
    if path_exists(spark, f"{status_path.rstrip('/')}/commits"):
        return read_partitions(spark, status_path, schemas.PARTITION_STATUS)
    if not path_exists(spark, status_path):
        return spark.createDataFrame([], schemas.PARTITION_STATUS)
    return spark.read.schema(schemas.PARTITION_STATUS).parquet(status_path)


def append_status(status: DataFrame, status_path: str) -> None:
    """Append ingest records; written after the partitions they describe."""
    status.select(*[f.name for f in schemas.PARTITION_STATUS.fields]).coalesce(1).write.mode(
        "append"
    ).parquet(status_path)


def latest_status(status: DataFrame) -> DataFrame:
    """The freshness record: the record of the greatest filed date, and of
    that date the latest write.  An older date never replaces it, however late
    it was written.  No rows for an empty log."""
    best = status.agg(
        F.max_by(F.struct(*status.columns), F.struct("filed_date", "written_at")).alias("r")
    ).filter(F.col("r").isNotNull())
    return best.select(
        F.date_format("r.filed_date", "yyyy-MM-dd").alias("partition"),
        "r.rows",
        "r.filings_attempted",
        "r.unparseable_filings",
        "r.skip_rate",
        "r.written_at",
    )


def latest_status_json(status: DataFrame) -> DataFrame:
    """The freshness record as one JSON object (column ``json``), its time in
    UTC to the second."""
    in_utc = F.to_utc_timestamp("written_at", F.current_timezone())
    record = latest_status(status).withColumn("written_at", F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss'+00:00'"))
    return record.select("partition", F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json"))


def read_freshness(spark: SparkSession, path: str) -> DataFrame:
    """The stored freshness record, or no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.FRESHNESS)
    return spark.read.schema(schemas.FRESHNESS).json(path)


def publish_freshness(status: DataFrame, path: str) -> None:
    """Store the latest of the status records as one JSON object, unless the
    stored one is of a later date.  Times are UTC, to the second."""
    spark = status.sparkSession
    new, stored = latest_status_json(status).first(), read_freshness(spark, path).first()
    if new and not (stored and stored.partition > new.partition):
        spark.createDataFrame([(new.json,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def missing_partitions(status: DataFrame, start="2024-07-22", end="2026-06-30") -> DataFrame:
    """Monday-to-Friday dates in ``[start, end]`` with no status record,
    oldest first.  Any record (even of 0 rows) makes a date present; lake
    rows are not consulted, since empty partitions have none."""
    spark = status.sparkSession
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))).alias("filed_date")
    )
    weekdays = days.filter(F.dayofweek("filed_date").between(2, 6))
    present = status.select("filed_date").distinct()
    return weekdays.join(present, "filed_date", "left_anti").orderBy("filed_date")


def partition_fingerprints(lake: DataFrame) -> DataFrame:
    """Per filed date: rows, distinct filings, amendment rows and an
    order-independent content hash (two 64-bit row hashes summed exactly as
    decimals), equal for equal multisets of rows."""
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    cols = [*schemas.LAKE_NAMES, F.array(*[F.col(c).isNull() for c in schemas.LAKE_NAMES])]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("salt"), *cols).cast("decimal(38,0)")
    per = lake.groupBy("filed_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("accession_number").cast("long").alias("filings"),
        F.count_if(F.col("is_amendment")).cast("long").alias("amendment_rows"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    )
    return per.select(
        "filed_date", "rows", "filings", "amendment_rows",
        F.sha2(F.concat_ws(":", F.col("_h1").cast("string"), F.col("_h2").cast("string")), 256).alias("content_hash"),
    ).orderBy("filed_date")


# --- calendar ---------------------------------------------------------------

SEC_BASE = "https://www.sec.gov"
SCHEDULE_ZONE = "America/New_York"


def eastern_date(instant) -> "F.Column":
    """The US/Eastern calendar date of a UTC instant (a timestamp column)."""
    return F.to_date(F.from_utc_timestamp(instant, SCHEDULE_ZONE))


def partition_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day in ``[start, end]``: the date, whether it is a
    weekday, and the daily form index location
    ``/Archives/edgar/daily-index/{year}/QTR{q}/form.{yyyyMMdd}.idx``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias(
            "filed_date"
        )
    )
    return days.select(
        "filed_date",
        F.dayofweek("filed_date").between(2, 6).alias("is_weekday"),
        F.concat(
            F.lit(SEC_BASE + "/Archives/edgar/daily-index/"),
            F.year("filed_date").cast("string"),
            F.lit("/QTR"),
            F.quarter("filed_date").cast("string"),
            F.lit("/form."),
            F.date_format("filed_date", "yyyyMMdd"),
            F.lit(".idx"),
        ).alias("index_url"),
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of skipped entries, with its fixed schema."""
    return read_partitions(spark, path, schemas.QUARANTINE)


def read_derivatives(spark: SparkSession, path: str) -> DataFrame:
    """The table of derivative lines, with its fixed schema."""
    return read_partitions(spark, path, schemas.DERIVATIVES)
