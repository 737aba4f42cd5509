"""The stored market-index series: replaced whole by an accepted download,
kept on a short, failed or malformed one."""

import datetime as dt

from insidertrail import schemas
from insidertrail.operators import market
from insidertrail.sources import snapshot

T0 = dt.datetime(2026, 4, 1, 3, 0)
GOOD = "observation_date,SP500\n2026-03-30,5000\n2026-03-31,.\n2026-04-01,5010.25\n"
LATER = "observation_date,SP500\r\n2026-03-30,5000\r\n2026-04-01,5010.25\r\n2026-04-02,5020\r\n"
SHORT = "observation_date,SP500\n2026-04-02,5020\n"
BAD = "observation_date,SP500\n2026-04-01,5010\n2026-04-02,n/a\n2026-04-03,5030\n"


def _downloads(spark, rows):
    return spark.createDataFrame(rows, schemas.MARKET_DOWNLOADS)


def _stored(spark, path):
    return sorted(tuple(r) for r in snapshot.read_index_snapshot(spark, path).collect())


def test_refresh_replaces_and_keeps(spark, scratch):
    path = f"{scratch}/levels"
    first = _downloads(spark, [(1, T0, 200, GOOD)])
    report = snapshot.refresh_index_snapshot(spark, first, path, min_rows=2).collect()
    assert [(r.accepted, r.rows, r.latest_date) for r in report] == [(True, 2, dt.date(2026, 4, 1))]
    assert _stored(spark, path) == [(dt.date(2026, 3, 30), 5000.0), (dt.date(2026, 4, 1), 5010.25)]
    refused = _downloads(spark, [
        (2, T0 + dt.timedelta(days=1), 200, SHORT),
        (3, T0 + dt.timedelta(days=2), 500, "<html>busy</html>"),
        (4, T0 + dt.timedelta(days=3), 200, BAD),
    ])
    report = {r.download_id: r.reason for r in snapshot.refresh_index_snapshot(spark, refused, path, min_rows=2).collect()}
    assert report == {2: "too short", 3: "failed download", 4: "bad value or date"}
    assert len(_stored(spark, path)) == 2
    snapshot.refresh_index_snapshot(spark, _downloads(spark, [(5, T0 + dt.timedelta(days=4), 200, LATER)]), path, min_rows=2)
    assert [d for d, _ in _stored(spark, path)] == [dt.date(2026, 3, 30), dt.date(2026, 4, 1), dt.date(2026, 4, 2)]


def test_bad_download_yields_no_rows(spark):
    dl = _downloads(spark, [(1, T0, 200, GOOD), (2, T0, 200, BAD), (3, T0, 200, None)])
    assert {r.download_id for r in market.parse_index_levels(dl).collect()} == {1}
    assert {r.download_id: r.error for r in market.download_errors(dl).collect()} == {2: "bad value or date", 3: "bad header"}
