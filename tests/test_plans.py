"""Physical-plan properties: no Python UDF nodes, filters and columns reach
the scan, resolution limits groups on both sides of its shuffle."""

import re

from insidertrail.plans import jobs
from insidertrail.plans.marts import ModelGraph


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_query_plans(spark, sf001):
    for job in (jobs.cluster_buys, jobs.notable_trades, jobs.parse_filings, jobs.filing_outcomes,
                jobs.daily_flows_vs_index, jobs.superseded_lines, jobs.parse_daily_index):
        plan = _plan(job(spark, sf001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def test_resolution_limits_groups_before_and_after_shuffle(spark, sf001):
    plan = _plan(jobs.resolve_amendments(spark, sf001))
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_open_market_filter_and_pruning_reach_scan(spark, sf001):
    df = ModelGraph.from_tables(spark, sf001).flows
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(transaction_code, [P,S])" in text
    assert "officer_title" not in text.split("ReadSchema:")[1].split("\n")[0]


def _windows_over_single_partition(plan: str) -> int:
    """Count Window operators whose nearest exchange below is SinglePartition."""
    lines = plan.split("\n")
    found = 0
    for i, line in enumerate(lines):
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1 :]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "Exchange" in below:
                found += "SinglePartition" in below
                break
    return found


def test_no_single_partition_window_outside_index_series(spark, sf001):
    for job in (jobs.resolve_amendments, jobs.owner_transactions, jobs.cluster_buys, jobs.issuer_running_flow,
                jobs.superseded_lines, jobs.parse_index_levels, jobs.notable_trades):
        assert _windows_over_single_partition(_plan(job(spark, sf001))) == 0, job.__name__
    assert _windows_over_single_partition(_plan(jobs.index_daily_returns(spark, sf001))) == 1


def test_window_bound_reaches_the_scan(spark, sf001):
    # Plans print a scan's filters only up to this length.
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    try:
        for job in (jobs.flow_kpis, jobs.notable_trades, jobs.cluster_buys):
            filters = [line.split("DataFilters:")[1].split("Format:")[0] for line in _plan(job(spark, sf001)).split("\n") if "FileScan" in line]
            assert any("(transaction_date" in f and "> date_sub(" in f for f in filters), job.__name__
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_documents_are_parsed_once_for_their_lines(spark, sf001):
    parsers = [len(re.findall("XmlToStructs|from_xml", _plan(job(spark, sf001)))) for job in (jobs.parse_filings, jobs.flatten_transactions)]
    assert 0 < parsers[1] <= parsers[0]


def test_owner_mart_reads_the_lake_once(spark, sf001):
    plan = jobs.issuer_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "lake_transactions" not in plan and "/staging-" in plan
