"""The daily end-to-end run: ingest the new filed date, record its status,
rebuild the models, run the checks and publish the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insidertrail.plans.ingest import LandedTables, ingest_filings
from insidertrail.plans.publish import publish_marts
from insidertrail.sources import lake as L

DAILY = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def daily_run(
    spark: SparkSession,
    landed: LandedTables,
    downloads: DataFrame,
    lake_path: str,
    status_path: str,
    quarantine_path: str,
    publish_root: str,
    filed_date=None,
    written_at=None,
    freshness_path: str | None = None,
) -> DataFrame:
    """(step, item, rows): the ingested date's outcome, then each published
    dataset (none when a check blocked publication).  The new date defaults
    to the latest landed one.  With ``freshness_path`` the public freshness
    record is renewed there."""
    if filed_date is None:
        filed_date = landed.segments.agg(F.max("filed_date")).first()[0]
    result = ingest_filings(
        spark, landed, lake_path, status_path, quarantine_path,
        dates=[filed_date], written_at=written_at, raise_on_failure=False,
        freshness_path=freshness_path,
    )
    written_rows = {r.filed_date: r.rows for r in result.status.collect()}
    steps = [
        ("ingest", f"{filed_date.isoformat()} written", int(written_rows.get(filed_date, 0)))
        if filed_date in result.written
        else ("ingest", f"{filed_date.isoformat()} failed", 0)
    ]
    published = publish_marts(spark, L.read_lake(spark, lake_path), downloads, publish_root).collect()
    steps += [("publish", r.dataset, r.rows) for r in published]
    if not published:
        steps.append(("publish", "blocked by a failed check", 0))
    return spark.createDataFrame(steps, DAILY)
