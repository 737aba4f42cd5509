"""Backfill: ingest the weekdays that have no written partition.

Missing dates come from the status log (empty partitions have status records
but no lake rows).  Dates are ingested oldest first in batches; each batch
writes its partitions and then its status records, so a stopped backfill
resumes with exactly the dates still missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from insidertrail.plans.ingest import LandedTables, ingest_filings
from insidertrail.sources import lake as L

BACKFILL = T.StructType(
    [
        T.StructField("filed_date", T.DateType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def backfill_missing(
    spark: SparkSession,
    landed: LandedTables,
    prior_status: DataFrame,
    lake_path: str,
    status_path: str,
    quarantine_path: str,
    start="2024-07-22",
    end="2026-06-30",
    batch_days: int = 20,
    written_at=None,
) -> DataFrame:
    """(filed_date, outcome, rows) per missing date: ``not_landed`` when no
    index segment was landed for it, ``failed`` when its ingest fails (both
    stay missing), else ``written`` with the rows written."""
    known = prior_status.unionByName(L.read_status(spark, status_path))
    missing = [r.filed_date for r in L.missing_partitions(known, start, end).collect()]
    landed_days = {
        r.filed_date
        for r in landed.segments.select("filed_date").distinct().filter(
            landed.segments.filed_date.isin(missing) if missing else "false"
        ).collect()
    }
    out: list[tuple[dt.date, str, int]] = []
    todo = [d for d in missing if d in landed_days]
    for i in range(0, len(todo), batch_days):
        batch = todo[i : i + batch_days]
        result = ingest_filings(
            spark, landed, lake_path, status_path, quarantine_path,
            dates=batch, written_at=written_at, raise_on_failure=False,
        )
        rows = {r.filed_date: r.rows for r in result.status.select("filed_date", "rows").collect()}
        out += [(d, "written", int(rows.get(d, 0))) for d in result.written]
        out += [(d, "failed", 0) for d in result.failed]
    out += [(d, "not_landed", 0) for d in missing if d not in landed_days]
    return spark.createDataFrame(sorted(out), BACKFILL)
