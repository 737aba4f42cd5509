"""Index rows, listings and lake hashes whose text is unusual; all of it is made up."""

import datetime as dt
import time

import pytest

from insidertrail import schemas
from insidertrail.sources import lake
from rows import lake_row

DAY = dt.date(2026, 4, 1)
TAIL = "  77  20260401  edgar/data/77/0000000077-26-000001.txt"


def test_fingerprint_tells_columns_apart(spark):
    prints = [
        lake.partition_fingerprints(spark.createDataFrame([lake_row(**values)], schemas.LAKE)).first().content_hash
        for values in ({"shares": 5.0, "price_per_share": None}, {"shares": None, "price_per_share": 5.0})
    ]
    assert prints[0] != prints[1]
