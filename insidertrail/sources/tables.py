"""Scans of the stored tables, always with their fixed schema.

A *tables folder* holds one Parquet dataset per table, named
``{table}.parquet`` (a single file or a folder of files).  Every reader takes
the folder as an argument and never infers a schema, so filters and column
pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insidertrail import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def index_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_segments", schemas.INDEX_SEGMENTS)


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings", schemas.LISTINGS)


def filing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "filing_documents", schemas.FILING_DOCUMENTS)


def market_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_downloads", schemas.MARKET_DOWNLOADS)


def partition_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "partition_status", schemas.PARTITION_STATUS)


def filing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers of filings from before the lake begins."""
    return read_table(spark, tables_dir, "filing_headers", schemas.FILING_HEADERS)


def lake_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lake stored in a tables folder."""
    return read_table(spark, tables_dir, "lake_transactions", schemas.LAKE)
