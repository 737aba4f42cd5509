"""The stored market-index series: one Parquet dataset replaced whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insidertrail import schemas
from insidertrail.operators.market import MIN_ROWS, index_download_report, latest_accepted_levels


def read_index_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The stored series, read with its fixed schema, values unchanged."""
    return spark.read.schema(schemas.INDEX_LEVELS).parquet(path)


def _stored(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def refresh_index_snapshot(
    spark: SparkSession, downloads: DataFrame, path: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Replay downloads in arrival order against the series stored at ``path``.

    Each accepted download (status 200, no bad value or date, at least
    ``min_rows`` rows) replaces the series whole; a failed, bad or short one
    leaves it as it was.  Replaying a batch in order leaves exactly the last
    accepted download stored, so that one is written, once, and only after
    the guard has been evaluated.  Returns the per-download report with the
    row count and latest date of each accepted download.
    """
    report = index_download_report(downloads, min_rows).cache()
    if report.filter("accepted").limit(1).count() > 0:
        latest_accepted_levels(downloads, min_rows).write.mode("overwrite").parquet(path)
    return report


def stored_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if _stored(spark, path):
        return read_index_snapshot(spark, path)
    return spark.createDataFrame([], schemas.INDEX_LEVELS)
