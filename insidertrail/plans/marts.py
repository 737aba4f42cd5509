"""The model graph over a tables folder: lake → staging → marts, plus the
market-index series.  Plain function composition; Catalyst plans it whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from insidertrail.operators import market, models
from insidertrail.plans import workspace
from insidertrail.sources import tables


@dataclass
class ModelGraph:
    lake: DataFrame
    staged: DataFrame
    flows: DataFrame
    lines: DataFrame
    txns: DataFrame

    @classmethod
    def from_lake(cls, lake: DataFrame, staged: DataFrame | None = None) -> "ModelGraph":
        staged = staged or models.staging(lake)
        return cls(
            lake,
            staged,
            models.insider_flows(staged),
            models.owner_lines(staged),
            models.owner_transactions(staged),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "ModelGraph":
        return cls.from_lake(tables.lake_transactions(spark, tables_dir))

    @classmethod
    def with_stored_staging(cls, spark: SparkSession, tables_dir: str) -> "ModelGraph":
        """For the owner mart, which reads its rows, their purchases and the first
        buys: the lake is scanned and resolved once, and all three read the result."""
        lake = tables.lake_transactions(spark, tables_dir)
        return cls.from_lake(lake, workspace.stored(models.staging(lake), "staging"))


def index_levels(spark: SparkSession, tables_dir: str, min_rows: int = market.MIN_ROWS) -> DataFrame:
    """The series a replay of every landed download would leave stored."""
    return market.latest_accepted_levels(tables.market_downloads(spark, tables_dir), min_rows)
