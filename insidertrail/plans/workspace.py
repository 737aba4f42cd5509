"""Where jobs write: a fresh folder that all machines of the session share.

``spark.checkpoint.dir`` names that storage; a session without it uses its
warehouse folder, which executors share as well.  Each run takes a new,
uniquely named subfolder, so nothing a job writes can collide with or remove
anything it did not make in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or else one in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path (not yet created) for one run's output."""
    return f"{checkpoint_root(spark)}/insidertrail/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder and go on from the stored copy."""
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
