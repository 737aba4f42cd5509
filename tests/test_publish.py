"""Publication gate, backfill resumption, the daily run and entity pages on hand-made data."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from insidertrail import schemas
from insidertrail.operators import models
from insidertrail.operators.quality import quality_report
from insidertrail.plans.backfill import backfill_missing
from insidertrail.plans.daily import daily_run
from insidertrail.plans.ingest import LandedTables
from insidertrail.plans.pages import entity_pages
from insidertrail.plans.publish import build_marts, publish_marts, published_view, releases
from insidertrail.sources import lake as L
from landed import FETCHED, frames, index_body, listing_body, ownership_xml, transaction
from rows import D, lake, lake_row


def _downloads(spark, status=200):
    body = "observation_date,SP500\r\n2026-03-02,5000.5\r\n2026-03-03,.\r\n2026-03-04,5010\r\n"
    return spark.createDataFrame([(1, FETCHED, status, body)], schemas.MARKET_DOWNLOADS)


def test_publish_only_when_checks_pass(spark, scratch):
    root = f"{scratch}/published"
    good = lake(spark, [lake_row(), lake_row(transaction_seq=1, transaction_code="S", acquired_disposed="D")])
    out = {r.dataset: r.rows for r in publish_marts(spark, good, _downloads(spark), root, min_rows=2).collect()}
    assert out == {"insider_flows": 1, "owner_transactions": 2, "index_levels": 2}
    assert spark.table("owner_transactions").count() == 2
    bad = lake(spark, [lake_row(acquired_disposed="")] * 3)
    assert publish_marts(spark, bad, _downloads(spark), root, min_rows=2).count() == 0
    assert spark.table("owner_transactions").count() == 2 and releases(spark, root).count() == 1


def test_failed_write_leaves_the_old_release(spark, scratch, monkeypatch):
    root = f"{scratch}/published"
    publish_marts(spark, lake(spark, [lake_row()]), _downloads(spark), root, min_rows=2)
    write = DataFrameWriter.parquet

    def full_disk(self, path, *args, **options):
        if path.startswith(root) and path.endswith("owner_transactions"):
            raise OSError("disk full")
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", full_disk)
    two = lake(spark, [lake_row(), lake_row(transaction_seq=1)])
    with pytest.raises(OSError):
        publish_marts(spark, two, _downloads(spark), root, min_rows=2)
    schema = spark.table("owner_transactions").schema
    assert published_view(spark, root, "owner_transactions", schema).count() == 1


@pytest.mark.parametrize("rows", [
    [],
    [lake_row()],
    # Made-up faults: two unknown codes (one twice) and a missing accession number and date.
    [lake_row(), *[lake_row(transaction_seq=i + 1, acquired_disposed=code) for i, code in enumerate("XXY")],
     lake_row(transaction_seq=5, accession_number=None, transaction_date=None)],
])
def test_counts_taken_while_writing_equal_the_checks(spark, rows):
    built = build_marts(spark, lake(spark, rows), _downloads(spark), min_rows=2)
    report = quality_report(*built).collect()
    assert len(built.counts) == 12 and len(report) == 15
    assert report == quality_report(*built[:4]).collect()


def _landed(spark, days, **line):
    segs, lst, docs = [], [], []
    for i, day in enumerate(days):
        acc = f"0000001001-26-00000{i}"
        path = f"edgar/data/1001/{acc}.txt"
        segs.append((day, 0, 200, FETCHED, index_body([("4", "ISSUER ONE", "1001", day.strftime("%Y%m%d"), path)])))
        d = f"/Archives/edgar/data/1001/{acc.replace('-', '')}"
        lst.append((day, d, 200, FETCHED, listing_body(["form4.xml"])))
        docs.append((day, d, "form4.xml", 200, FETCHED, ownership_xml(txns=[transaction(**line)])))
    return LandedTables(*frames(spark, segs, lst, docs))


def test_backfill_resumes_with_missing_dates(spark, scratch):
    mon, tue, wed = D(2026, 3, 2), D(2026, 3, 3), D(2026, 3, 4)
    landed = _landed(spark, [mon, tue])
    prior = spark.createDataFrame([(mon, 1, 1, 0, 0.0, dt.datetime(2026, 3, 3))], schemas.PARTITION_STATUS)
    paths = dict(lake_path=f"{scratch}/lake", status_path=f"{scratch}/status", quarantine_path=f"{scratch}/q")
    first = backfill_missing(spark, landed, prior, start=mon, end=wed, **paths).collect()
    assert [(r.filed_date, r.outcome, r.rows) for r in first] == [(tue, "written", 1), (wed, "not_landed", 0)]
    again = backfill_missing(spark, landed, prior, start=mon, end=wed, **paths).collect()
    assert [(r.filed_date, r.outcome) for r in again] == [(wed, "not_landed")]
    assert L.read_lake(spark, paths["lake_path"]).count() == 1


def test_daily_run_publishes_unless_a_check_fails(spark, scratch):
    days = [D(2022, 1, 3) + dt.timedelta(n) for n in range(1000)]
    body = "observation_date,SP500\n" + "".join(f"{d},5000.5\n" for d in days)
    downloads = spark.createDataFrame([(1, FETCHED, 200, body)], schemas.MARKET_DOWNLOADS)
    paths = [f"{scratch}/{name}" for name in ("lake", "status", "quarantine", "published")]

    def run(landed):
        steps = daily_run(spark, landed, downloads, *paths, freshness_path=f"{scratch}/fresh").collect()
        return [(r.step, r.item, r.rows) for r in steps]

    published = [("publish", "insider_flows", 1), ("publish", "owner_transactions", 1), ("publish", "index_levels", 1000)]
    mon, tue, wed = D(2026, 3, 2), D(2026, 3, 3), D(2026, 3, 4)
    assert run(_landed(spark, [mon, tue])) == [("ingest", "2026-03-03 written", 1), *published]
    refused = _landed(spark, [wed])
    refused.segments = refused.segments.withColumn("status", F.lit(500))
    assert run(refused) == [("ingest", "2026-03-04 failed", 0), *published]
    assert json.loads(spark.read.text(f"{scratch}/fresh").first()[0])["partition"] == "2026-03-03"
    # A line that states neither acquired nor disposed fails the check of accepted values.
    assert run(_landed(spark, [wed], ad=None)) == [
        ("ingest", "2026-03-04 written", 1), ("publish", "blocked by a failed check", 0),
    ]
    assert spark.table("owner_transactions").count() == 1


def test_entity_pages(spark, scratch):
    mon, tue = D(2026, 3, 2), D(2026, 3, 3)
    rows = [
        lake_row(),
        lake_row(transaction_seq=1, transaction_code="S", acquired_disposed="D", transaction_date=tue),
        lake_row(issuer_cik=1002, accession_number="0000000001-26-000002"),
    ]
    mart = models.owner_transactions(models.staging(lake(spark, rows)))
    found = {(r.page, r.dataset): r.rows for r in entity_pages(spark, mart, f"{scratch}/pages").collect()}
    assert found == {
        ("issuer", "info"): 2, ("issuer", "daily_net"): 3, ("issuer", "running_flow"): 3, ("issuer", "owners"): 2,
        ("issuer", "history"): 3, ("owner", "info"): 1, ("owner", "positions"): 2, ("owner", "history"): 3,
    }
    flow = spark.read.parquet(f"{scratch}/pages/issuer_running_flow").collect()
    assert {(r.issuer_cik, r.transaction_date): r.cumulative_net for r in flow} == {
        (1001, mon): 1000.0, (1001, tue): 0.0, (1002, mon): 1000.0,
    }
