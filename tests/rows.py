"""Builders of small hand-made inputs (names and numbers are invented)."""

from __future__ import annotations

import datetime as dt

from insidertrail import schemas

D = dt.date

_DEFAULT = dict(
    accession_number="0000000001-26-000001",
    is_amendment=False,
    period_of_report=D(2026, 3, 2),
    issuer_cik=1001,
    issuer_name="Issuer One",
    issuer_symbol="ONE",
    owner_cik=5001,
    owner_name="Owner A",
    is_director=False,
    is_officer=False,
    is_ten_percent_owner=False,
    officer_title=None,
    transaction_seq=0,
    security_title="Common Stock",
    transaction_date=D(2026, 3, 2),
    transaction_code="P",
    shares=100.0,
    price_per_share=10.0,
    acquired_disposed="A",
    shares_owned_after=1000.0,
    ownership_form="D",
    filed_date=D(2026, 3, 4),
)


def lake_row(**kw):
    row = dict(_DEFAULT)
    row.update(kw)
    return tuple(row[n] for n in schemas.LAKE_NAMES)


def lake(spark, rows):
    return spark.createDataFrame(rows, schemas.LAKE)
