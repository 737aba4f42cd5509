"""The streaming load on hand-made landed segments: restart from the
checkpoint, a late segment re-ingesting its date, equality with batch."""

import datetime as dt
from pathlib import Path

from insidertrail import schemas
from insidertrail.plans.ingest import LandedTables, ingest_filings
from insidertrail.sources import lake as L
from insidertrail.streaming.incremental import incremental_ingest, keep_segments, kept_segments, read_stream_status
from landed import FETCHED, frames, index_body, listing_body, ownership_xml, transaction

MON, TUE = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def _filing(day, n):
    acc = f"0000001001-26-00001{n}"
    row = ("4", "ISSUER ONE", "1001", day.strftime("%Y%m%d"), f"edgar/data/1001/{acc}.txt")
    d = f"/Archives/edgar/data/1001/{acc.replace('-', '')}"
    listing = (day, d, 200, FETCHED, listing_body(["form4.xml"]))
    doc = (day, d, "form4.xml", 200, FETCHED, ownership_xml(txns=[transaction()] * n))
    return row, listing, doc


def test_stream_restart_and_late_segment(spark, scratch):
    f1, f2, f3 = _filing(MON, 1), _filing(TUE, 2), _filing(MON, 3)
    seg_mon0 = (MON, 0, 200, FETCHED, index_body([f1[0]]))
    seg_tue0 = (TUE, 0, 200, FETCHED, index_body([f2[0]]))
    seg_mon1 = (MON, 1, 200, FETCHED + dt.timedelta(days=2), index_body([f3[0]]))  # lands late
    _, listings, documents = frames(spark, [], [f1[1], f2[1], f3[1]], [f1[2], f2[2], f3[2]])
    landing = f"{scratch}/landing"
    args = dict(
        listings=listings, documents=documents, lake_path=f"{scratch}/lake",
        status_path=f"{scratch}/status", quarantine_path=f"{scratch}/q",
        checkpoint_path=f"{scratch}/ckpt", files_per_batch=1,
    )

    def land(name, rows):
        spark.createDataFrame(rows, schemas.INDEX_SEGMENTS).coalesce(1).write.parquet(f"{landing}/{name}")

    land("a0", [seg_mon0])
    land("a1", [seg_tue0])
    incremental_ingest(spark, f"{landing}/*", **args)
    assert L.read_lake(spark, args["lake_path"]).count() == 3
    land("a2", [seg_mon1])
    incremental_ingest(spark, f"{landing}/*", **args)
    streamed = sorted(L.read_lake(spark, args["lake_path"]).collect(), key=str)
    landed = LandedTables(*frames(spark, [seg_mon0, seg_tue0, seg_mon1], [f1[1], f2[1], f3[1]], [f1[2], f2[2], f3[2]]))
    ingest_filings(spark, landed, f"{scratch}/batch", f"{scratch}/bstatus", f"{scratch}/bq")
    assert streamed == sorted(L.read_lake(spark, f"{scratch}/batch").collect(), key=str)
    assert len(streamed) == 6
    status = read_stream_status(spark, args["status_path"]).collect()
    # The late segment re-ingested Monday: its newest record counts both filings.
    newest_monday = max((r for r in status if r.filed_date == MON), key=lambda r: r.written_at)
    assert (newest_monday.rows, newest_monday.filings_attempted) == (4, 2)
    assert [r.partition for r in L.latest_status(read_stream_status(spark, args["status_path"])).collect()] == ["2026-03-03"]


def test_late_failure_withdraws_the_date(spark, scratch):
    f1, f2 = _filing(MON, 1), _filing(TUE, 2)
    _, listings, documents = frames(spark, [], [f1[1], f2[1]], [f1[2], f2[2]])
    landing, lake_path, status_path = f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/status"
    batches = [
        [(MON, 0, 200, FETCHED, index_body([f1[0]])), (TUE, 0, 200, FETCHED, index_body([f2[0]]))],
        [(MON, 1, 500, FETCHED + dt.timedelta(days=2), None)],
    ]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.INDEX_SEGMENTS).coalesce(1).write.parquet(f"{landing}/a{n}")
        incremental_ingest(
            spark, f"{landing}/*", listings, documents, lake_path, status_path, f"{scratch}/q", f"{scratch}/ckpt"
        )
    assert {r.filed_date for r in L.read_lake(spark, lake_path).collect()} == {TUE}
    assert [r.filed_date for r in read_stream_status(spark, status_path).collect()] == [TUE]


def test_a_batch_reads_only_its_dates_and_may_be_repeated(spark, scratch):
    rows = [(day, n, 200, FETCHED, index_body([])) for n, day in enumerate([MON, MON, TUE])]
    first, late = (spark.createDataFrame(part, schemas.INDEX_SEGMENTS) for part in (rows[1:], rows[:1]))
    store = f"{scratch}/segments"
    for batch_id, batch in [(0, first), (0, first), (1, late)]:
        keep_segments(batch, batch_id, store)
    # Tuesday gets a made-up broken file, which nothing that reads Monday alone may open.
    (Path(store) / "filed_date=2026-03-03" / "batch_id=0" / "broken.parquet").write_text("no Parquet")
    assert sorted(kept_segments(spark, store, [MON]).collect()) == sorted(rows[:2])
