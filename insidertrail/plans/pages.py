"""Data of every issuer and owner page, built in one run.

The owner mart is stored once; each page dataset is then a single
aggregation or sort over it, keyed by the entity so a page reads one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from insidertrail.operators import analytics as A

PAGE_DATASETS = T.StructType(
    [
        T.StructField("page", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def entity_pages(spark: SparkSession, txns: DataFrame, pages_root: str) -> DataFrame:
    """Write the page datasets under ``pages_root`` and return (page,
    dataset, rows) for each."""
    root = pages_root.rstrip("/")
    stored_path = f"{root}/_owner_mart"
    txns.write.mode("overwrite").parquet(stored_path)
    mart = spark.read.schema(txns.schema).parquet(stored_path)
    datasets = [
        ("issuer", "info", A.issuer_info(mart)),
        ("issuer", "daily_net", A.issuer_daily_net(mart)),
        ("issuer", "running_flow", A.issuer_running_flow(A.daily_net(mart))),
        ("issuer", "owners", A.issuer_owners(mart)),
        ("issuer", "history", A.issuer_history(mart)),
        ("owner", "info", A.owner_info(mart)),
        ("owner", "positions", A.owner_positions(mart)),
        ("owner", "history", A.owner_history(mart)),
    ]
    out = []
    for page, name, df in datasets:
        target = f"{root}/{page}_{name}"
        df.write.mode("overwrite").parquet(target)
        out.append((page, name, spark.read.schema(df.schema).parquet(target).count()))
    return spark.createDataFrame(out, PAGE_DATASETS)
