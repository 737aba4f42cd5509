"""Lake queries against their reference SQL."""

import pytest

from insidertrail.plans import jobs
from insidertrail.sources import lake_sql as LS

from oracle import assert_same

CASES = [
    ("read_lake", jobs.read_lake, LS.LAKE_ROWS_SQL, False),
    ("latest_status", jobs.latest_status, LS.LATEST_STATUS_SQL, False),
    ("missing_partitions", jobs.missing_partitions, LS.MISSING_WEEKDAYS_SQL, True),
    ("partition_calendar", jobs.partition_calendar, LS.CALENDAR_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, ordered):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), tables_dir, sql, ordered=ordered)
