"""Partition replacement, status log, backfill list and fingerprints."""

import datetime as dt

import pytest

from insidertrail import schemas
from insidertrail.sources import lake as L
from rows import D, lake, lake_row


def test_write_replaces_only_given_dates(spark, scratch):
    path = f"{scratch}/lake"
    base = lake(spark, [lake_row(filed_date=D(2026, 3, 2)), lake_row(filed_date=D(2026, 3, 3)), lake_row(filed_date=D(2026, 3, 3), transaction_seq=1)])
    L.write_partitions(base, path, [D(2026, 3, 2), D(2026, 3, 3)])
    assert L.read_lake(spark, path).count() == 3
    empty = lake(spark, [])
    assert L.write_partitions(empty, path, [D(2026, 3, 3), D(2026, 3, 4)]) == [D(2026, 3, 3), D(2026, 3, 4)]
    back = L.read_lake(spark, path).collect()
    assert [r.filed_date for r in back] == [D(2026, 3, 2)]
    assert L.read_lake(spark, path).schema == schemas.LAKE
    again = lake(spark, [lake_row(filed_date=D(2026, 3, 2), shares=7.0)])
    L.write_partitions(again, path, [D(2026, 3, 2)])
    L.write_partitions(again, path, [D(2026, 3, 2)])
    assert [r.shares for r in L.read_lake(spark, path).collect()] == [7.0]


def test_a_write_that_stops_leaves_the_old_dates(spark, scratch, monkeypatch):
    path, days = f"{scratch}/lake", [D(2026, 3, 2), D(2026, 3, 3)]
    L.write_partitions(lake(spark, [lake_row(filed_date=day) for day in days]), path, days)
    begun = L.read_lake(spark, path)

    def stop(*_):
        raise OSError("made-up failure of the storage")

    new = lake(spark, [lake_row(filed_date=days[0], shares=7.0)])
    with monkeypatch.context() as patched:
        patched.setattr(L, "_write_empty", stop)
        with pytest.raises(OSError):
            L.write_partitions(new, path, days)
    assert [r.shares for r in L.read_lake(spark, path).collect()] == [100.0, 100.0]
    assert L.write_partitions(new, path, days) == [days[1]]
    assert [r.shares for r in L.read_lake(spark, path).collect()] == [7.0]
    assert begun.count() == 2


def test_rows_are_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    rows = lake(spark, [lake_row(transaction_seq=i) for i in range(3)]).mapInArrow(count, schemas.LAKE)
    L.write_partitions(rows, f"{scratch}/lake", [D(2026, 3, 4)])
    assert seen.value == 3


def test_withdrawn_dates_are_empty(spark, scratch):
    path = f"{scratch}/lake"
    L.write_partitions(lake(spark, [lake_row()]), path, [D(2026, 3, 4)])
    L.withdraw_partitions(spark, path, [D(2026, 3, 4), D(2026, 3, 5)], schemas.LAKE)
    assert L.read_lake(spark, path).count() == 0


def _status(spark, rows):
    return spark.createDataFrame(rows, schemas.PARTITION_STATUS)


def test_latest_status_moves_forward_only(spark):
    t = dt.datetime
    st = _status(spark, [
        (D(2026, 3, 3), 5, 2, 1, 0.5, t(2026, 3, 3, 22)),
        (D(2026, 3, 3), 6, 2, 0, 0.0, t(2026, 3, 4, 1)),
        (D(2026, 3, 2), 9, 9, 0, 0.0, t(2026, 5, 1, 1)),
    ])
    r = L.latest_status(st).collect()
    assert [(x.partition, x.rows) for x in r] == [("2026-03-03", 6)]
    assert '"partition":"2026-03-03"' in L.latest_status_json(st).first().json
    assert L.latest_status(_status(spark, [])).count() == 0


def test_missing_partitions(spark):
    t = dt.datetime(2026, 1, 1)
    st = _status(spark, [(D(2026, 3, 2), 0, 0, 0, 0.0, t), (D(2026, 3, 2), 0, 0, 0, 0.0, t), (D(2026, 3, 4), 3, 1, 0, 0.0, t)])
    got = [r.filed_date for r in L.missing_partitions(st, "2026-02-28", "2026-03-09").collect()]
    assert got == [D(2026, 3, 3), D(2026, 3, 5), D(2026, 3, 6), D(2026, 3, 9)]


def test_fingerprints_ignore_order_and_see_changes(spark):
    rows = [lake_row(transaction_seq=i) for i in range(5)]
    a = L.partition_fingerprints(lake(spark, rows)).first()
    b = L.partition_fingerprints(lake(spark, list(reversed(rows)))).first()
    c = L.partition_fingerprints(lake(spark, rows[:4] + [lake_row(transaction_seq=4, shares=1.0)])).first()
    assert a.content_hash == b.content_hash != c.content_hash
    assert (a.rows, a.filings, a.amendment_rows) == (5, 1, 0)


def test_calendar(spark):
    cal = L.partition_calendar(spark, "2026-03-31", "2026-04-04").collect()
    assert cal[1].index_url.endswith("/2026/QTR2/form.20260401.idx")
    assert [r.is_weekday for r in cal] == [True, True, True, True, False]


def test_eastern_date_of_an_instant(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 3, 3, 30),), (dt.datetime(2026, 7, 2, 2, 30),)], "t timestamp")
    got = [r.d for r in df.select(L.eastern_date("t").alias("d")).collect()]
    # 22:30 Eastern on the previous evening, in winter and in summer time
    assert got == [D(2026, 3, 2), D(2026, 7, 1)]
