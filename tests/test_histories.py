"""Name spellings, role changes, skips per agent, the freshness record and
derivative lines, on invented rows with expected values worked out by hand."""

import datetime as dt
import json

from insidertrail import schemas
from insidertrail.operators import analytics as A
from insidertrail.operators import models, quality
from insidertrail.plans.ingest import IngestPlan, LandedTables, ingest_derivatives
from insidertrail.sources import lake as L
from landed import FETCHED, frames, index_body, listing_body, ownership_xml, transaction
from rows import D, lake, lake_row

MON, TUE = D(2026, 3, 2), D(2026, 3, 3)


def test_name_variants(spark):
    names = [(1, "Acme Co"), (1, "ACME CO"), (1, "ACME CO"), (1, "Newname"), (2, "Old"), (2, "New"), (0, "X"), (0, "x")]
    rows = lake(spark, [lake_row(issuer_cik=cik, issuer_name=name) for cik, name in names])
    found = {(r.issuer_cik, r.issuer_name): (r.rows, r.is_display) for r in A.issuer_name_variants(rows).collect()}
    assert found == {(1, "ACME CO"): (2, True), (1, "Acme Co"): (1, False), (1, "Newname"): (1, False)}


def test_role_changes(spark):
    rows = lake(spark, [
        lake_row(filed_date=D(2026, 3, 4), is_officer=True, officer_title="chief  financial officer"),
        lake_row(filed_date=D(2026, 3, 5), is_officer=True, officer_title="CEO"),
        lake_row(filed_date=D(2026, 3, 5), is_officer=True, officer_title="CEO"),
    ])
    headers = lake(spark, [
        lake_row(filed_date=D(2026, 1, 5), is_director=True),
        lake_row(filed_date=D(2026, 1, 6), is_officer=True, officer_title="Chief Financial Officer"),
    ]).select(*schemas.FILING_HEADERS.names)
    found = A.owner_role_changes(rows, headers).orderBy("filed_date").collect()
    assert [(r.filed_date, r.previous_filed_date, r.officer_title) for r in found] == [
        (D(2026, 1, 6), D(2026, 1, 5), "Chief Financial Officer"),
        (D(2026, 3, 5), D(2026, 3, 4), "CEO"),
    ]
    assert found[0].previous_is_director and found[1].previous_officer_title == "chief  financial officer"


def test_first_buy_flag_outside_purchases_is_reported(spark):
    staged = models.staging(lake(spark, [lake_row(), lake_row(transaction_seq=1, transaction_code="S")]))
    bad = models.owner_transactions(staged).withColumn("is_first_buy", models.F.lit(True))
    assert [r.violation for r in quality.check_first_buy(bad).collect()] == ["non_p_flagged"]


def test_return_against_the_next_lower_date(spark):
    levels = spark.createDataFrame([(MON, 10.0), (TUE, 11.0), (TUE, 12.0)], schemas.INDEX_LEVELS)
    found = models.index_daily_returns(levels).orderBy("close").collect()
    assert [r.daily_return and round(r.daily_return, 6) for r in found] == [None, 0.1, 0.2]


def _landed(spark, bodies):
    """One filing a day; a missing body is a listing that was not found."""
    segments, listings, documents = [], [], []
    for day, body in bodies:
        acc = f"0000000077-26-0000{day.day:02d}"
        path = f"/Archives/edgar/data/1001/{acc.replace('-', '')}"
        row = ("4", "ISSUER ONE", "1001", day.strftime("%Y%m%d"), f"edgar/data/1001/{acc}.txt")
        segments.append((day, 0, 200, FETCHED, index_body([row])))
        listings.append((day, path, 200 if body else 404, FETCHED, listing_body(["f.xml"]) if body else None))
        documents.append((day, path, "f.xml", 200, FETCHED, body))
    return LandedTables(*frames(spark, segments, listings, documents))


def test_skips_by_agent(spark):
    plan = IngestPlan.build(_landed(spark, [(MON, None), (TUE, ownership_xml())]))
    found = plan.skips_by_agent().orderBy("filed_date").collect()
    assert [(r.agent, r.no_listing, r.bad_document, r.skip_rate, r.prior_skip_rate) for r in found] == [
        ("0000000077", 1, 0, 1.0, None),
        ("0000000077", 0, 0, 0.0, 1.0),
    ]


def test_derivative_lines(spark, scratch):
    line = transaction(shares="7").replace("nonDerivativeTransaction", "derivativeTransaction")
    priced = line.replace("<transactionCoding>", "<conversionOrExercisePrice><value>0</value></conversionOrExercisePrice><transactionCoding>")
    bad = line.replace(">7<", ">seven<")
    landed = _landed(spark, [(MON, ownership_xml(txns=[transaction(), line, priced])), (TUE, ownership_xml(txns=[line, bad]))])
    for _ in range(2):
        assert ingest_derivatives(spark, landed, f"{scratch}/lines", f"{scratch}/q") == [MON, TUE]
    found = L.read_derivatives(spark, f"{scratch}/lines").orderBy("transaction_seq").collect()
    assert [(r.filed_date, r.transaction_seq, r.shares, r.exercise_price) for r in found] == [(MON, 0, 7.0, None), (MON, 1, 7.0, 0.0)]
    assert [r.filed_date for r in L.read_quarantine(spark, f"{scratch}/q").collect()] == [TUE]


def test_freshness_is_never_rolled_back(spark, scratch):
    path = f"{scratch}/fresh"

    def offer(day, rows):
        status = spark.createDataFrame([(day, rows, 1, 0, 0.0, FETCHED)], schemas.PARTITION_STATUS)
        L.publish_freshness(status, path)
        return json.loads(spark.read.text(path).first()[0])

    assert offer(TUE, 5) == {
        "partition": "2026-03-03", "rows": 5, "filings_attempted": 1, "unparseable_filings": 0,
        "skip_rate": 0.0, "written_at": FETCHED.replace(tzinfo=dt.timezone.utc).isoformat(),
    }
    assert offer(MON, 6)["rows"] == 5
    assert offer(TUE, 7)["rows"] == 7
