"""Late reports and short-swing profits, on made-up trades, against plain loops."""

import datetime as dt
import random
import time
from collections import defaultdict

from dateutil.relativedelta import relativedelta

from insidertrail.operators import compliance, models
from rows import D, lake, lake_row


def _days(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "date date")


def test_late_from_the_third_business_day(spark):
    # Friday's trade: Monday is a holiday, so Wednesday is the second business day.
    calendar = _days(spark, [D(2026, 3, 5), D(2026, 3, 6), D(2026, 3, 10), D(2026, 3, 11), D(2026, 3, 11), D(2026, 3, 12)])
    friday = dict(transaction_date=D(2026, 3, 6))
    in_time = lake_row(**friday, filed_date=D(2026, 3, 11), accession_number="a")
    late = lake_row(**friday, filed_date=D(2026, 3, 12), accession_number="b", transaction_seq=1)
    again = lake_row(**friday, filed_date=D(2026, 3, 20), accession_number="c")
    amended = lake_row(**friday, filed_date=D(2026, 3, 20), accession_number="d", transaction_seq=2, is_amendment=True)
    unstated = lake_row(**friday, filed_date=D(2026, 3, 20), accession_number="e", owner_cik=0)
    rows = [in_time, late, late, again, amended, unstated]
    found = compliance.late_reports(lake(spark, rows), calendar).collect()
    assert [tuple(r) for r in found] == [(1001, 5001, 2026, 2, 1, 1)]
    assert compliance.late_reports(lake(spark, [in_time, again]), calendar).count() == 0
    assert compliance.late_reports(lake(spark, []), calendar).count() == 0
    assert compliance.late_reports(lake(spark, rows), _days(spark, [])).count() == 0


def test_late_reports_equal_a_plain_count(spark):
    rng = random.Random(5)
    start = D(2025, 12, 1)
    calendar = [start + dt.timedelta(i) for i in range(10, 60) if (start + dt.timedelta(i)).weekday() < 5]
    rows = []
    for i in range(400):
        traded = start + dt.timedelta(rng.randrange(70))
        rows.append(dict(
            owner_cik=rng.randrange(4), transaction_seq=rng.randrange(3), transaction_date=traded,
            filed_date=traded + dt.timedelta(rng.randrange(8)), accession_number=f"{rng.randrange(60):03}",
            is_amendment=rng.random() < 0.2,
        ))
    first = {}
    for r in rows:
        if not r["is_amendment"] and r["owner_cik"]:
            key = r["owner_cik"], r["transaction_seq"], r["transaction_date"]
            report = r["filed_date"], r["accession_number"]
            first[key] = min(first.get(key, report), report)
    expected = defaultdict(lambda: [0, 0, set()])
    for (owner, _, traded), (filed, accession) in first.items():
        count = expected[owner, filed.year]
        count[0] += 1
        if sum(traded < day < filed for day in calendar) >= 2:
            count[1] += 1
            count[2].add(accession)
    found = compliance.late_reports(lake(spark, [lake_row(**r) for r in rows]), _days(spark, calendar)).collect()
    assert {(r.owner_cik, r.year): (r.transactions, r.late_transactions, r.late_reports) for r in found} == {
        key: (n, late, len(reports)) for key, (n, late, reports) in expected.items() if late
    }


def _profit_by_share(trades):
    """Match share by share: (shares, profit)."""
    buys = sorted((p, d) for code, d, p, n in trades if code == "P" for _ in range(n))
    sales = sorted((-p, d) for code, d, p, n in trades if code == "S" for _ in range(n))
    matched, profit = 0, 0.0
    for price, day in buys:
        for sale in sales:
            first, last = sorted((day, sale[1]))
            if -sale[0] > price and last < first + relativedelta(months=6):
                sales.remove(sale)
                matched, profit = matched + 1, profit - sale[0] - price
                break
    return matched, profit


def test_profits_equal_matching_share_by_share(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for owner in range(1, 13):
        trades = [
            (rng.choice("PS"), D(2024, 1, 31) + dt.timedelta(rng.randrange(900)), float(rng.randrange(5, 15)), rng.randrange(1, 9))
            for _ in range(25)
        ]
        rows += [
            lake_row(owner_cik=owner, transaction_seq=i, transaction_code=c, transaction_date=d, price_per_share=p, shares=float(n))
            for i, (c, d, p, n) in enumerate(trades)
        ]
        expected[owner] = _profit_by_share(trades)
    lines = models.owner_lines(models.staging(lake(spark, rows + rows)))
    found = compliance.short_swing_profits(compliance.match_short_swings(lines)).collect()
    assert {r.owner_cik: (r.matched_shares, r.profit) for r in found} == {o: m for o, m in expected.items() if m[0]}


def test_spells_may_span_batches(spark):
    rng = random.Random(3)
    rows = [
        (owner, 1, rng.choice("PS"), D(2020, 1, 1) + dt.timedelta(rng.randrange(1500)), float(rng.randrange(5, 15)), 1.0 * rng.randrange(1, 9))
        for owner in range(1, 9) for _ in range(20 * owner)
    ]
    lines = spark.createDataFrame(
        rows, "owner_cik long, issuer_cik long, transaction_code string, transaction_date date, price_per_share double, shares double"
    )
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    whole = sorted(compliance.match_short_swings(lines).collect())
    try:
        for few in (1, 7):
            spark.conf.set(size, few)
            assert sorted(compliance.match_short_swings(lines).collect()) == whole
    finally:
        spark.conf.set(size, usual)
    assert {r.owner_cik for r in whole} == set(range(1, 9))


def test_many_insiders_take_little_time(spark):
    """A cost for each insider would add up: here a millisecond makes 30 seconds."""
    lines = spark.range(60_000).selectExpr(
        "id div 2 + 1 as owner_cik", "1L as issuer_cik", "if(id % 2 = 0, 'P', 'S') as transaction_code",
        "date'2025-03-03' as transaction_date", "10D + id % 2 as price_per_share", "5D as shares",
    )
    began = time.monotonic()
    found = compliance.short_swing_profits(compliance.match_short_swings(lines))
    assert found.filter("matched_shares = 5 and profit = 5").count() == 30_000
    assert time.monotonic() - began < 30


def test_six_months_end_with_the_month(spark):
    def matches(sold_on, **more):
        rows = [
            lake_row(transaction_date=D(2025, 8, 31), price_per_share=10.0, **more),
            lake_row(transaction_date=sold_on, transaction_code="S", price_per_share=12.0, shares=30.0, **more),
        ]
        return compliance.match_short_swings(models.owner_lines(models.staging(lake(spark, rows)))).collect()

    assert [tuple(r) for r in matches(D(2026, 2, 27))] == [(5001, 1001, D(2025, 8, 31), 10.0, D(2026, 2, 27), 12.0, 30.0)]
    assert matches(D(2026, 2, 28)) == []
    assert matches(D(2026, 2, 27), issuer_cik=0) == []
