"""Trailing windows anchored on the data's own latest date.

"Last N days" means ``transaction_date > anchor - N``: N calendar days that
include the anchor, with no upper bound.  The anchor is a scalar subquery, so
the date bound is a plain filter that Spark moves below amendment resolution
and into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anchor_frame(df: DataFrame, date_col: str = "transaction_date", as_of=None) -> DataFrame:
    """One row, column ``anchor``: the greatest ``date_col`` of ``df`` (NULL
    when empty), or the given ``as_of`` date."""
    if as_of is not None:
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return df.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("anchor"))
    return df.agg(F.max(date_col).alias("anchor"))


def trailing(df: DataFrame, anchor: DataFrame, days: int, date_col: str = "transaction_date") -> DataFrame:
    """Rows of ``df`` with ``date_col > anchor - days``."""
    return df.filter(F.col(date_col) > F.date_sub(anchor.scalar(), int(days)))
