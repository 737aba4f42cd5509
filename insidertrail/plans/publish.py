"""Nightly publication: rebuild both marts in full from the raw lake, build
the market-index series, run all fifteen checks, and publish only if every
check passes.

Staging is written once to the run's folder and both marts are built from
that stored copy (each mart would otherwise re-run resolution).  Checks that
only count rows do so while the models are written; the others read the stored
models.  A failing check publishes nothing.

A publication is a release: its datasets are written to a folder of their own,
and one record in the list of releases then makes them current together.
Readers see the whole old release or the whole new one, also if a write fails
on the way.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insidertrail.operators import market, models, quality
from insidertrail.plans import workspace
from insidertrail.sources.lake import path_exists

DATASETS = ("insider_flows", "owner_transactions", "index_levels")
RELEASES = T.StructType([T.StructField("release", T.LongType()), T.StructField("folder", T.StringType())])
PUBLISHED = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType())])


class Models(NamedTuple):
    """The stored models of one rebuild, and what the checks counted while they were written."""

    staged: DataFrame
    flows: DataFrame
    txns: DataFrame
    levels: DataFrame
    counts: dict[str, int]


def build_marts(spark: SparkSession, lake: DataFrame, downloads: DataFrame, min_rows: int = market.MIN_ROWS) -> Models:
    """Store staging, the marts and the index series of one rebuild."""
    run = workspace.fresh_dir(spark, "rebuild")
    counts: dict[str, int] = {}

    def store(df: DataFrame, name: str) -> DataFrame:
        seen = Observation(name)
        df.observe(seen, *quality.counts_while_writing(name)).write.mode("errorifexists").parquet(f"{run}/{name}")
        counts.update(seen.get)
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    staged = store(models.staging(lake), "staging")
    flows = store(models.insider_flows(staged), "insider_flows")
    txns = store(models.owner_transactions(staged), "owner_transactions")
    levels = store(models.index_daily_returns(market.latest_accepted_levels(downloads, min_rows)), "index_levels")
    return Models(staged, flows, txns, levels, counts)


def publish_marts(
    spark: SparkSession,
    lake: DataFrame,
    downloads: DataFrame,
    publish_root: str,
    min_rows: int = market.MIN_ROWS,
) -> DataFrame:
    """(dataset, rows) for the three published datasets, or no rows when a
    check failed (then nothing is published or replaced)."""
    built = build_marts(spark, lake, downloads, min_rows)
    report = quality.quality_report(*built).collect()
    if not all(r.passed for r in report):
        return spark.createDataFrame([], PUBLISHED)
    root = publish_root.rstrip("/")
    folder = f"{root}/{uuid.uuid4().hex}"
    frames = dict(zip(DATASETS, (built.flows, built.txns, built.levels), strict=True))
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}")
    last = releases(spark, publish_root).agg(F.max("release")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], RELEASES).coalesce(1).write.mode("append").parquet(f"{root}/releases")
    return spark.createDataFrame(
        [(name, published_view(spark, publish_root, name, df.schema).count()) for name, df in frames.items()], PUBLISHED
    )


def releases(spark: SparkSession, publish_root: str) -> DataFrame:
    """Every release so far with its folder; the greatest number is current."""
    path = f"{publish_root.rstrip('/')}/releases"
    return spark.read.schema(RELEASES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RELEASES)


def published_view(spark: SparkSession, publish_root: str, name: str, schema: T.StructType) -> DataFrame:
    """A dataset of the current release, also registered as a temporary view by name."""
    folder = releases(spark, publish_root).agg(F.max_by("folder", F.struct("release", "folder"))).first()[0]
    df = spark.read.schema(schema).parquet(f"{folder}/{name}")
    df.createOrReplaceTempView(name)
    return df
