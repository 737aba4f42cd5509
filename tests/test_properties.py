"""Properties of resolution on random small lakes: it ignores input order and resolving twice changes nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from insidertrail import schemas
from insidertrail.operators import models
from rows import lake_row

line = st.fixed_dictionaries(
    {
        "accession_number": st.sampled_from(["0000000001-26-000001", "0000000001-26-000002", "0000000002-26-000001"]),
        "is_amendment": st.booleans(),
        "issuer_cik": st.sampled_from([1, 2]),
        "owner_cik": st.sampled_from([7, 8]),
        "transaction_seq": st.integers(0, 2),
        "transaction_code": st.sampled_from(["P", "S", ""]),
        "transaction_date": st.sampled_from([dt.date(2026, 3, 1), dt.date(2026, 3, 2)]),
        "filed_date": st.sampled_from([dt.date(2026, 3, 3), dt.date(2026, 3, 9)]),
        "shares": st.one_of(st.none(), st.sampled_from([1.0, 100.0])),
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_resolution_properties(spark, lines):
    # Rows equal in accession, filed date and position are copies, as in the lake.
    canon = {}
    rows = []
    for ln in lines:
        key = (ln["accession_number"], ln["filed_date"], ln["transaction_seq"])
        rows.append(lake_row(**canon.setdefault(key, ln)))
    df = spark.createDataFrame(rows, schemas.LAKE)
    once = sorted(models.resolve_amendments(df).collect(), key=str)
    assert sorted(models.resolve_amendments(spark.createDataFrame(rows[::-1], schemas.LAKE)).collect(), key=str) == once
    assert sorted(models.resolve_amendments(models.resolve_amendments(df)).collect(), key=str) == once
