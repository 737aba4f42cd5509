"""Dashboard queries and checks on small hand-made lakes."""

import datetime as dt

from insidertrail.operators import analytics as A
from insidertrail.operators import models, quality
from rows import D, lake, lake_row


def marts(spark, rows):
    staged = models.staging(lake(spark, rows))
    return staged, models.insider_flows(staged), models.owner_transactions(staged)


def test_flow_window_bound_is_strict(spark):
    anchor = D(2026, 3, 31)
    rows = [
        lake_row(transaction_date=anchor, owner_cik=1, transaction_seq=0),
        lake_row(transaction_date=anchor - dt.timedelta(days=29), owner_cik=2, transaction_seq=0, issuer_cik=2002),
        lake_row(transaction_date=anchor - dt.timedelta(days=30), owner_cik=3, transaction_seq=0, issuer_cik=3003),
    ]
    _, flows, _ = marts(spark, rows)
    r = A.flow_kpis(flows).first()
    assert r.issuers == 2 and r.buys == 2000.0


def test_cluster_buys_rules(spark):
    anchor = D(2026, 3, 31)
    rows = []
    # issuer 10: two buyers totalling exactly 100,000 -> kept
    rows += [lake_row(issuer_cik=10, owner_cik=o, owner_name=f"Owner {o}", shares=500.0, price_per_share=100.0, transaction_date=anchor) for o in (1, 2)]
    # issuer 20: one buyer twice -> dropped
    rows += [lake_row(issuer_cik=20, owner_cik=1, shares=1000.0, price_per_share=100.0, transaction_date=anchor, transaction_seq=s) for s in (0, 1)]
    # issuer 30: five buyers -> four names and an ellipsis
    rows += [lake_row(issuer_cik=30, owner_cik=o, owner_name=f"N{o}", shares=1000.0, price_per_share=100.0, transaction_date=anchor) for o in range(1, 6)]
    # issuer 40: all unpriced -> total NULL -> dropped
    rows += [lake_row(issuer_cik=40, owner_cik=o, price_per_share=None, transaction_date=anchor) for o in (1, 2)]
    _, _, txns = marts(spark, rows)
    out = {r.issuer_cik: r for r in A.cluster_buys(txns).collect()}
    assert set(out) == {10, 30}
    assert out[30].who == "N1, N2, N3, N4, …" and out[30].buyers == 5
    assert out[10].who == "Owner 1, Owner 2" and out[10].total_bought == 100000.0


def test_unknown_issuer_and_owner(spark):
    _, _, txns = marts(spark, [lake_row()])
    info = A.issuer_info(txns, issuer_cik=999).collect()
    assert len(info) == 1 and all(v is None for v in info[0])
    assert A.owner_info(txns, owner_cik=999).count() == 0
    assert A.issuer_info(txns, issuer_cik=1001).first().yahoo == "https://finance.yahoo.com/quote/ONE"


def test_running_flow_carries_unpriced_day(spark):
    rows = [
        lake_row(transaction_date=D(2026, 3, 2), transaction_seq=0),
        lake_row(transaction_date=D(2026, 3, 3), transaction_seq=0, price_per_share=None),
        lake_row(transaction_date=D(2026, 3, 4), transaction_seq=0, transaction_code="S", acquired_disposed="D"),
    ]
    _, flows, txns = marts(spark, rows)
    run = [r.cumulative_net for r in A.issuer_running_flow(A.issuer_daily_net(txns)).collect()]
    assert run == [1000.0, 1000.0, 0.0]
    assert sum(r.net_flow for r in flows.collect()) == run[-1]


def test_daily_flows_keeps_null_side_and_exact_close(spark):
    rows = [lake_row(transaction_date=D(2026, 3, 7), transaction_code="S", acquired_disposed="D")]  # a Saturday
    _, flows, _ = marts(spark, rows)
    levels = spark.createDataFrame([(D(2026, 3, 6), 5000.0)], "date date, close double")
    out = A.daily_flows_vs_index(flows, levels).collect()
    assert [(r.side, r.value, r.sp500_close) for r in out] == [("Buys", None, None), ("Sells", 1000.0, None)]


def test_checks_pass_on_clean_data(spark):
    staged, flows, txns = marts(spark, [lake_row(), lake_row(transaction_seq=1, transaction_code="S", acquired_disposed="D")])
    levels = spark.createDataFrame([(D(2026, 3, 6), 5000.0)], "date date, close double")
    report = quality.quality_report(staged, flows, txns, levels).collect()
    assert len(report) == 15 and all(r.passed for r in report)


def test_checks_report_planted_faults(spark):
    staged, flows, txns = marts(spark, [lake_row(acquired_disposed=""), lake_row(transaction_seq=1, acquired_disposed=" D")])
    levels = spark.createDataFrame([(D(2026, 3, 6), 1.0), (D(2026, 3, 6), 2.0), (None, None)], "date date, close double")
    assert quality.check_unique(levels).count() == 1
    assert sorted(r.acquired_disposed for r in quality.check_accepted_values(staged).collect()) == ["", " D"]
    dup = staged.unionByName(staged)
    assert quality.check_supersession(dup).count() == 2
    bad = txns.withColumn("is_first_buy", txns.transaction_code != "P")
    kinds = {r.violation for r in quality.check_first_buy(bad).collect()}
    assert kinds == {"bad_p_flagging", "earliest_p_not_flagged"}
    planted = txns.withColumn("price_per_share", txns.price_per_share * 1e6)
    assert quality.check_no_implausible(planted).count() == 2
    report = {r.check_name: r.violations for r in quality.quality_report(staged, flows, txns, levels).collect()}
    assert report["not_null:index_levels.date"] == 1 and report["unique:index_levels.date"] == 1
    assert report["accepted_values:staging.acquired_disposed"] == 2


def test_code_summary_counts_raw_repeats(spark):
    df = lake(spark, [lake_row()] * 3 + [lake_row(transaction_code="", price_per_share=None)])
    out = {r.transaction_code: (r.n, r.gross_value) for r in A.code_summary(df).collect()}
    assert out == {"P": (3, 3000.0), "": (1, None)}


def test_as_of_overrides_the_data_anchor(spark):
    rows = [
        lake_row(transaction_date=D(2026, 3, 31), owner_cik=1, transaction_seq=0),
        lake_row(transaction_date=D(2026, 2, 20), owner_cik=2, transaction_seq=0, issuer_cik=2002),
    ]
    _, flows, txns = marts(spark, rows)
    assert A.flow_kpis(flows).first().issuers == 1
    assert A.flow_kpis(flows, as_of="2026-03-01").first().issuers == 2
    assert A.anchor_date(flows, as_of="2026-03-01").first().max_date == D(2026, 3, 1)
    assert A.net_flow_leaders(flows, days=90).count() == 2


def test_entity_queries_restricted_to_one_cik(spark):
    rows = [
        lake_row(issuer_cik=10, owner_cik=1, transaction_seq=0),
        lake_row(issuer_cik=20, owner_cik=1, transaction_seq=0, transaction_code="A", price_per_share=None),
        lake_row(issuer_cik=20, owner_cik=2, transaction_seq=1, transaction_code="S", acquired_disposed="D"),
    ]
    _, _, txns = marts(spark, rows)
    assert {r.owner_cik for r in A.issuer_owners(txns, issuer_cik=20).collect()} == {1, 2}
    positions = {r.issuer_cik: (r.bought, r.sold, r.net) for r in A.owner_positions(txns, owner_cik=1).collect()}
    assert positions == {10: (1000.0, None, 1000.0), 20: (None, None, None)}
    assert sorted(r.flag for r in A.owner_history(txns, owner_cik=1).collect()) == ["", "FIRST BUY"]
    assert A.issuer_history(txns, issuer_cik=20).count() == 2
