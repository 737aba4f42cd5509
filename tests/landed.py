"""Hand-written landed responses (all names, numbers and paths invented)."""

from __future__ import annotations

import datetime as dt
import json

from insidertrail import schemas

FETCHED = dt.datetime(2026, 4, 1, 22, 0, 0)


def index_body(rows) -> str:
    head = [
        "Description:           Daily index of filings, sorted by form type",
        "Last Data Received:    April 1, 2026",
        "",
        "",
        "Form Type   Company Name                                                  CIK         Date Filed  File Name",
        "-" * 120,
    ]
    lines = [f"{f:<12}{c:<62}{cik:<12}{d:<12}{path}" for f, c, cik, d, path in rows]
    return "\n".join(head + lines) + "\n"


def listing_body(names) -> str:
    return json.dumps({"directory": {"item": [{"name": n, "type": "file"} for n in names], "name": "x"}})


def leaf(tag, value, wrapped=False):
    if value is None:
        return ""
    return f"<{tag}><value>{value}</value></{tag}>" if wrapped else f"<{tag}>{value}</{tag}>"


def transaction(date="2026-03-30", code="P", shares="100", price="12.5", ad="A", after="1000", holding=False):
    tag = "nonDerivativeHolding" if holding else "nonDerivativeTransaction"
    return (
        f"<{tag}>"
        + leaf("securityTitle", "Common Stock", wrapped=True)
        + leaf("transactionDate", date, wrapped=True)
        + f"<transactionCoding>{leaf('transactionCode', code)}</transactionCoding>"
        + "<transactionAmounts>"
        + leaf("transactionShares", shares, wrapped=True)
        + (leaf("transactionPricePerShare", price, wrapped=True) if price is not None else '<transactionPricePerShare><footnoteId id="F1"/></transactionPricePerShare>')
        + leaf("transactionAcquiredDisposedCode", ad, wrapped=True)
        + "</transactionAmounts>"
        + f"<postTransactionAmounts>{leaf('sharesOwnedFollowingTransaction', after, wrapped=True)}</postTransactionAmounts>"
        + f"<ownershipNature>{leaf('directOrIndirectOwnership', 'D', wrapped=True)}</ownershipNature>"
        + f"</{tag}>"
    )


def owner(cik="0000005001", name="Owner A", director="0", officer="1", title="CFO"):
    return (
        "<reportingOwner><reportingOwnerId>"
        + leaf("rptOwnerCik", cik) + leaf("rptOwnerName", name)
        + "</reportingOwnerId><reportingOwnerRelationship>"
        + leaf("isDirector", director) + leaf("isOfficer", officer) + leaf("officerTitle", title)
        + "</reportingOwnerRelationship></reportingOwner>"
    )


def ownership_xml(doc_type="4", period="2026-03-30", issuer=True, owners=None, txns=None):
    owners = [owner()] if owners is None else owners
    txns = [transaction()] if txns is None else txns
    issuer_xml = (
        "<issuer>" + leaf("issuerCik", "0000001001") + leaf("issuerName", "Issuer One")
        + leaf("issuerTradingSymbol", "ONE") + "</issuer>"
        if issuer else ""
    )
    return (
        '<?xml version="1.0"?>\n<ownershipDocument>'
        + leaf("documentType", doc_type) + leaf("periodOfReport", period)
        + issuer_xml + "".join(owners)
        + "<nonDerivativeTable>" + "".join(txns) + "</nonDerivativeTable>"
        + "</ownershipDocument>\n"
    )


def frames(spark, segments, listings, documents):
    seg = spark.createDataFrame(segments, schemas.INDEX_SEGMENTS)
    lst = spark.createDataFrame(listings, schemas.LISTINGS)
    doc = spark.createDataFrame(documents, schemas.FILING_DOCUMENTS)
    return seg, lst, doc
