"""Totals as they stood after each filed date, against the lake cut at that date."""

import datetime as dt
import random

import pytest

from insidertrail import schemas
from insidertrail.operators import analytics, history, models
from insidertrail.plans import jobs
from rows import lake_row

COLUMNS = ["filed_date", "anchor", "buys", "sells", "net", "issuers"]


def by_cutting(lake, dates):
    found = []
    for date in dates:
        flows = models.insider_flows(models.staging(lake.where(lake.filed_date <= date)))
        row, anchor = analytics.flow_kpis(flows).first(), analytics.anchor_date(flows).first()[0]
        found.append((date, anchor, row.buys, row.sells, row.net, row.issuers))
    return found


def assert_equal_rows(got, expected):
    assert [(r[0], r[1], r[5]) for r in got] == [(r[0], r[1], r[5]) for r in expected]
    for g, e in zip(got, expected, strict=True):
        assert list(g[2:5]) == [x if x is None else pytest.approx(x, rel=1e-9, abs=1e-3) for x in e[2:5]]


def test_lines_late_amended_and_superseded(spark):
    rng = random.Random(12)
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(260):
        filed = rng.randrange(40)
        # Some lines are dated far ahead or long before; later versions replace many of them.
        made = filed + rng.choice([0, -1, -2, -5, -45, 30])
        line = dict(
            issuer_cik=rng.randrange(4), owner_cik=rng.randrange(3), transaction_seq=rng.randrange(2), transaction_date=day(made),
            transaction_code=rng.choice("PPSSA"), period_of_report=day(0),
        )
        for n in range(rng.choice([1, 1, 2, 3])):
            rows.append(
                lake_row(
                    **line, accession_number=f"{i:04}-{n}", is_amendment=n > 0 and rng.random() < 0.8,
                    filed_date=day(max(0, filed + n * rng.randrange(-2, 12))), shares=rng.choice([None, 10.0, 2000.0]),
                    price_per_share=rng.choice([None, 1.0, 3.5, 5e6]),
                )
            )
    rows += rows[::5]
    lake = spark.createDataFrame(rows, schemas.LAKE).repartition(3).cache()
    spans = history.issuer_day_spans(history.open_market_versions(lake)).cache()
    got = history.point_in_time_kpis(lake.select("filed_date").distinct(), spans).orderBy("filed_date").collect()
    dates = sorted({r.filed_date for r in got})
    assert len(got) == len(dates)
    assert_equal_rows([tuple(r) for r in got], by_cutting(lake, dates))


def test_last_date_shows_the_dashboard_of_today(spark, sf001):
    got = jobs.point_in_time_kpis(spark, sf001).select(COLUMNS).orderBy("filed_date").collect()
    today = jobs.flow_kpis(spark, sf001).first()
    assert_equal_rows([tuple(got[-1])], [(got[-1].filed_date, jobs.anchor_date(spark, sf001).first()[0], *today)])
