"""Amendment resolution, implausibility flags and the two marts on small
hand-made lakes."""

import datetime as dt

from pyspark.sql import functions as F

from insidertrail.operators import models
from rows import D, lake, lake_row

ORIG = "0000000001-26-000001"
AMEND = "0000000001-26-000099"


def resolved(spark, rows):
    return models.resolve_amendments(lake(spark, rows)).collect()


def test_amendment_replaces_same_line(spark):
    out = resolved(spark, [
        lake_row(accession_number=ORIG, shares=100.0),
        lake_row(accession_number=AMEND, is_amendment=True, shares=200.0, filed_date=D(2026, 3, 9)),
    ])
    assert [(r.accession_number, r.shares) for r in out] == [(AMEND, 200.0)]


def test_amendment_changing_date_keeps_both(spark):
    out = resolved(spark, [
        lake_row(accession_number=ORIG),
        lake_row(accession_number=AMEND, is_amendment=True, transaction_date=D(2026, 3, 1)),
    ])
    assert len(out) == 2


def test_shorter_amendment_keeps_original_tail(spark):
    out = resolved(spark, [
        lake_row(accession_number=ORIG, transaction_seq=0),
        lake_row(accession_number=ORIG, transaction_seq=1),
        lake_row(accession_number=AMEND, is_amendment=True, transaction_seq=0),
    ])
    assert sorted((r.transaction_seq, r.accession_number) for r in out) == [(0, AMEND), (1, ORIG)]


def test_amendment_filed_before_original_wins(spark):
    out = resolved(spark, [
        lake_row(accession_number=ORIG, filed_date=D(2026, 3, 20)),
        lake_row(accession_number=AMEND, is_amendment=True, filed_date=D(2026, 3, 5)),
    ])
    assert [r.accession_number for r in out] == [AMEND]


def test_two_originals_collapse_and_repeats_vanish(spark):
    other = "0000000001-26-000050"
    out = resolved(spark, [lake_row(accession_number=ORIG)] * 3 + [lake_row(accession_number=other)])
    assert [r.accession_number for r in out] == [other]


def test_resolution_is_idempotent_and_order_free(spark):
    rows = [
        lake_row(accession_number=ORIG, transaction_seq=i % 3, shares=float(i)) for i in range(9)
    ] + [lake_row(accession_number=AMEND, is_amendment=True, transaction_seq=1)]
    once = models.resolve_amendments(lake(spark, rows))
    twice = models.resolve_amendments(once)
    backwards = models.resolve_amendments(lake(spark, list(reversed(rows))))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert len(once.collect()) == len(backwards.collect()) == 3


def _flag(spark, price, shares):
    df = lake(spark, [lake_row(price_per_share=price, shares=shares)])
    return models.flag_implausible(df).first().is_implausible


def test_implausible_thresholds(spark):
    for price, shares in [(10_000.0, 100.0), (10_001.0, 99.0), (50_000.0, None), (None, 5.0), (10_000.0, 2_000_000.0)]:
        assert _flag(spark, price, shares) is False, (price, shares)
    for price, shares in [(10_001.0, 100.0), (2_000_001.0, None), (10_000.0, 2_000_001.0)]:
        assert _flag(spark, price, shares) is True, (price, shares)


def test_implausible_amendment_still_displaces_original(spark):
    staged = models.staging(lake(spark, [
        lake_row(accession_number=ORIG, price_per_share=10.0),
        lake_row(accession_number=AMEND, is_amendment=True, price_per_share=5_000_000.0),
    ]))
    assert models.owner_transactions(staged).count() == 0


def test_flows_day_with_only_sales(spark):
    staged = models.staging(lake(spark, [
        lake_row(transaction_code="S", acquired_disposed="D", owner_cik=1, transaction_seq=0),
        lake_row(transaction_code="P", owner_cik=2, price_per_share=None, transaction_seq=1),
    ]))
    r = models.insider_flows(staged).first()
    assert r.buy_value is None and r.sell_value == 1000.0 and r.net_flow == -1000.0
    assert (r.distinct_buyers, r.distinct_sellers) == (0, 1)


def test_owner_role_and_sign(spark):
    staged = models.staging(lake(spark, [
        lake_row(is_officer=True, is_director=True, officer_title=None, acquired_disposed="D"),
    ]))
    r = models.owner_transactions(staged).first()
    assert r.owner_role == "Officer" and r.signed_value == 1000.0


def test_first_buy_flags(spark):
    rows = [
        lake_row(transaction_seq=0, transaction_date=D(2026, 3, 2)),
        lake_row(transaction_seq=1, transaction_date=D(2026, 3, 2)),
        lake_row(transaction_seq=2, transaction_date=D(2026, 3, 3)),
        # an implausible earlier buy takes no part
        lake_row(owner_cik=6001, transaction_seq=0, transaction_date=D(2026, 3, 1), price_per_share=3e6),
        lake_row(owner_cik=6001, transaction_seq=1, transaction_date=D(2026, 3, 5)),
        # an unpriced earliest buy is still the first
        lake_row(owner_cik=7001, transaction_seq=0, transaction_date=D(2026, 3, 1), price_per_share=None),
        lake_row(owner_cik=7001, transaction_seq=1, transaction_date=D(2026, 3, 2)),
    ]
    txns = models.owner_transactions(models.staging(lake(spark, rows)))
    flagged = sorted((r.owner_cik, r.transaction_date) for r in txns.filter("is_first_buy").collect())
    assert flagged == [
        (5001, D(2026, 3, 2)), (5001, D(2026, 3, 2)), (6001, D(2026, 3, 5)), (7001, D(2026, 3, 1)),
    ]
    firsts = {r.owner_cik: (r.first_buy_date, r.first_buy_rows) for r in models.flag_first_buys(models.staging(lake(spark, rows))).collect()}
    assert firsts[5001] == (D(2026, 3, 2), 2)


def test_superseded_lines_is_raw_minus_kept(spark):
    rows = [lake_row(accession_number=ORIG)] * 4 + [
        lake_row(accession_number=AMEND, is_amendment=True),
        lake_row(accession_number=AMEND, is_amendment=True),
        lake_row(accession_number=ORIG, transaction_seq=1),
    ]
    df = lake(spark, rows)
    sup = models.superseded_lines(df).collect()
    assert len(sup) == len(rows) - models.resolve_amendments(df).count()
    assert sum(r.accession_number == AMEND for r in sup) == 1
    assert all(r.winning_accession == AMEND for r in sup if r.transaction_seq == 0)


def test_index_daily_returns(spark):
    levels = spark.createDataFrame(
        [(dt.date(2026, 1, 2), 100.0), (dt.date(2026, 1, 5), 0.0), (dt.date(2026, 1, 6), 50.0), (dt.date(2026, 1, 7), 55.0)],
        "date date, close double",
    )
    got = [r.daily_return for r in models.index_daily_returns(levels).orderBy("date").collect()]
    assert got[0] is None and got[1] == -1.0 and got[2] is None and abs(got[3] - 0.1) < 1e-12
