"""Ingest parsers and the whole ingest on hand-written landed responses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from insidertrail.plans.ingest import FailedDatesError, IngestPlan, LandedTables, ingest_filings
from insidertrail.sources import lake as L
from landed import FETCHED, frames, index_body, listing_body, ownership_xml, transaction

DAY = dt.date(2026, 4, 1)
DAY2 = dt.date(2026, 4, 2)


def _landed_day(spark, listing=None, doc_status=200, doc_body=None, repeat=1):
    idx_rows = [("4", "ISSUER ONE", "1001", "20260401", "edgar/data/1001/0000001001-26-000001.txt")] * repeat
    segs = [(DAY, 0, 200, FETCHED, index_body(idx_rows))]
    d = "/Archives/edgar/data/1001/000000100126000001"
    lst = [(DAY, d, 200, FETCHED, listing if listing is not None else listing_body(["primary_doc.xml", "form4.xml"]))]
    docs = [(DAY, d, "form4.xml", doc_status, FETCHED, doc_body or ownership_xml(txns=[transaction(), transaction(code="S", ad="D")]))]
    return LandedTables(*frames(spark, segs, lst, docs))


def test_repeated_entry_doubles_rows(spark, scratch):
    landed = _landed_day(spark, repeat=2)
    res = ingest_filings(spark, landed, f"{scratch}/lake", f"{scratch}/status", f"{scratch}/q")
    assert res.written == [DAY] and L.read_lake(spark, f"{scratch}/lake").count() == 4
    st = res.status.first()
    assert (st.rows, st.filings_attempted, st.unparseable_filings, st.skip_rate) == (4, 2, 0, 0.0)


def test_comma_number_skips_filing(spark, scratch):
    landed = _landed_day(spark, doc_body=ownership_xml(txns=[transaction(), transaction(shares="1,000"), transaction()]))
    res = ingest_filings(spark, landed, f"{scratch}/lake", f"{scratch}/status", f"{scratch}/q")
    assert res.written == [DAY]
    st = res.status.first()
    assert (st.rows, st.unparseable_filings, st.skip_rate) == (0, 1, 1.0)
    assert L.read_quarantine(spark, f"{scratch}/q").first().reason == "unparseable document"


@pytest.mark.parametrize("kind", ["listing_not_json", "document_403"])
def test_failed_date_is_not_written(spark, scratch, kind):
    landed = _landed_day(spark, listing="<html/>") if kind == "listing_not_json" else _landed_day(spark, doc_status=403)
    with pytest.raises(FailedDatesError) as err:
        ingest_filings(spark, landed, f"{scratch}/lake", f"{scratch}/status", f"{scratch}/q")
    assert err.value.dates == [DAY]
    assert L.read_lake(spark, f"{scratch}/lake").count() == 0
    plan = IngestPlan.build(landed)
    assert [(r.cause, r.failed_entries) for r in plan.failed_dates().collect()] == [("filing", 1)]


def test_rerun_changes_nothing(spark, scratch):
    landed = _landed_day(spark)
    args = (spark, landed, f"{scratch}/lake", f"{scratch}/status", f"{scratch}/q")
    ingest_filings(*args)
    first = L.partition_fingerprints(L.read_lake(spark, f"{scratch}/lake")).collect()
    ingest_filings(*args)
    assert L.partition_fingerprints(L.read_lake(spark, f"{scratch}/lake")).collect() == first


def test_rerun_replaces_quarantine_of_fixed_date(spark, scratch):
    paths = (f"{scratch}/lake", f"{scratch}/status", f"{scratch}/q")
    bad = _landed_day(spark, doc_body=ownership_xml(txns=[transaction(shares="1,000")]))
    ingest_filings(spark, bad, *paths)
    assert L.read_quarantine(spark, paths[2]).count() == 1
    ingest_filings(spark, _landed_day(spark), *paths)
    assert L.read_quarantine(spark, paths[2]).count() == 0
    assert L.read_lake(spark, paths[0]).count() == 2


@pytest.fixture()
def plain_plans(spark):
    """Keep small shuffles in parts, so that a test sees how rows are dealt out."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)
