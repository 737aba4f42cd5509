"""Entry points: one job per question, each reading a tables folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that must store something write under a fresh folder of the session's
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insidertrail.operators import analytics as A
from insidertrail.operators import compliance, history, ingest, market, models, quality
from insidertrail.plans import backfill, pages, publish, workspace
from insidertrail.plans.ingest import IngestPlan, LandedTables
from insidertrail.plans.ingest import ingest_derivatives as run_derivatives
from insidertrail.plans.ingest import ingest_filings as run_ingest
from insidertrail.plans.marts import ModelGraph, index_levels
from insidertrail.sources import lake as L
from insidertrail.sources import snapshot, tables

# --- models ----------------------------------------------------------------


def resolve_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.resolve_amendments(tables.lake_transactions(spark, tables_dir))


def flag_implausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelGraph.from_tables(spark, tables_dir).staged


def superseded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.superseded_lines(tables.lake_transactions(spark, tables_dir))


def flag_first_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.flag_first_buys(ModelGraph.from_tables(spark, tables_dir).staged)


def insider_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow mart, written as a table and read back."""
    return workspace.stored(ModelGraph.from_tables(spark, tables_dir).flows, "insider_flows")


def owner_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner mart, written as a table and read back."""
    return workspace.stored(ModelGraph.with_stored_staging(spark, tables_dir).txns, "owner_transactions")


def index_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.index_daily_returns(index_levels(spark, tables_dir))


# --- dashboard -------------------------------------------------------------


def anchor_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.anchor_date(ModelGraph.from_tables(spark, tables_dir).flows)


def lake_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lake_status(ModelGraph.from_tables(spark, tables_dir).lines)


def flow_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.flow_kpis(ModelGraph.from_tables(spark, tables_dir).flows)


def point_in_time_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals of ``flow_kpis`` after each filed date, from what had been filed by then."""
    lake = tables.lake_transactions(spark, tables_dir)
    spans = workspace.stored(history.issuer_day_spans(history.open_market_versions(lake)), "issuer_day_spans")
    dates = lake.select("filed_date").where("filed_date is not null").distinct()
    return history.point_in_time_kpis(dates, spans)


def daily_flows_vs_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = ModelGraph.from_tables(spark, tables_dir)
    return A.daily_flows_vs_index(g.flows, index_levels(spark, tables_dir))


def notable_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = ModelGraph.with_stored_staging(spark, tables_dir)
    return A.notable_trades(g.txns, g.flows)


def net_flow_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.net_flow_leaders(ModelGraph.from_tables(spark, tables_dir).flows)


def top_net_buying(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_net_buying(A.net_flow_leaders(ModelGraph.from_tables(spark, tables_dir).flows))


def top_net_selling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_net_selling(A.net_flow_leaders(ModelGraph.from_tables(spark, tables_dir).flows))


def filing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.filing_volume(ModelGraph.from_tables(spark, tables_dir).lines)


def cluster_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cluster_buys(ModelGraph.with_stored_staging(spark, tables_dir).txns)


def issuer_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issuer_info(ModelGraph.from_tables(spark, tables_dir).lines)


def issuer_daily_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issuer_daily_net(ModelGraph.from_tables(spark, tables_dir).lines)


def issuer_running_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issuer_running_flow(A.daily_net(ModelGraph.from_tables(spark, tables_dir).lines))


def issuer_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issuer_owners(ModelGraph.from_tables(spark, tables_dir).lines)


def issuer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issuer_history(ModelGraph.with_stored_staging(spark, tables_dir).txns)


def owner_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.owner_info(ModelGraph.from_tables(spark, tables_dir).lines)


def owner_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.owner_positions(ModelGraph.from_tables(spark, tables_dir).lines)


def owner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.owner_history(ModelGraph.with_stored_staging(spark, tables_dir).txns)


def code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.code_summary(tables.lake_transactions(spark, tables_dir))


def issuer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issuer_name_variants(ModelGraph.from_tables(spark, tables_dir).lines)


def owner_role_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.owner_role_changes(
        tables.lake_transactions(spark, tables_dir), tables.filing_headers(spark, tables_dir)
    )


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insiders who reported trades after the deadline; the market index tells the business days."""
    return compliance.late_reports(tables.lake_transactions(spark, tables_dir), index_levels(spark, tables_dir))


def short_swing_profits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profits that issuers may reclaim; the matched trades are written as a table first."""
    lines = ModelGraph.from_tables(spark, tables_dir).lines
    return compliance.short_swing_profits(workspace.stored(compliance.match_short_swings(lines), "short_swing_matches"))


# --- checks ----------------------------------------------------------------


def _stored_models(spark: SparkSession, tables_dir: str) -> publish.Models:
    """Staging, both marts and the index series of one rebuild, as stored: the
    checks look at what was written, and each model is computed once."""
    return publish.build_marts(
        spark, tables.lake_transactions(spark, tables_dir), tables.market_downloads(spark, tables_dir)
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(*_stored_models(spark, tables_dir)[:4])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(index_levels(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(ModelGraph.from_tables(spark, tables_dir).staged)


def check_supersession(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_supersession(ModelGraph.from_tables(spark, tables_dir).staged)


def check_first_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_first_buy(owner_transactions(spark, tables_dir))


def check_no_implausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_no_implausible(owner_transactions(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(*_stored_models(spark, tables_dir))


# --- market index ----------------------------------------------------------


def parse_index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.parse_index_levels(tables.market_downloads(spark, tables_dir))


def refresh_index_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every landed download into a fresh stored series; the result
    is the series stored at the end."""
    path = workspace.fresh_dir(spark, "index_levels")
    snapshot.refresh_index_snapshot(spark, tables.market_downloads(spark, tables_dir), path)
    return snapshot.stored_or_empty(spark, path)


def read_index_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_index_snapshot(spark, tables_dir)


# --- ingest ----------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> LandedTables:
    return LandedTables(
        tables.index_segments(spark, tables_dir),
        tables.listings(spark, tables_dir),
        tables.filing_documents(spark, tables_dir),
    )


def _plan(spark: SparkSession, tables_dir: str) -> IngestPlan:
    return IngestPlan.build(_landed(spark, tables_dir))


def _run_time(spark: SparkSession, tables_dir: str):
    """A replay's run time: the latest fetch time among the landed index
    segments, so that a rerun over the same landed data writes the same
    records."""
    return tables.index_segments(spark, tables_dir).agg(F.max("fetched_at")).first()[0]


def parse_daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_daily_index(tables.index_segments(spark, tables_dir))


def index_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.index_outcomes(ingest.read_index(tables.index_segments(spark, tables_dir)))


def form4_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = workspace.stored(ingest.read_index(tables.index_segments(spark, tables_dir)), "index")
    return ingest.form4_entries(index, ingest.index_outcomes(index))


def pick_ownership_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.pick_ownership_document(tables.listings(spark, tables_dir))


def parse_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_filings(tables.filing_documents(spark, tables_dir))


def flatten_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flatten_transactions(ingest.parse_filings(tables.filing_documents(spark, tables_dir)))


def filing_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).outcomes.select(
        "filed_date", "segment", "line_no", "accession_number", "filing_dir", "outcome", "reason"
    )


def failed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).failed_dates().orderBy("filed_date")


def _ingest_everything(spark: SparkSession, tables_dir: str, freshness_path: str | None = None) -> str:
    """Ingest every landed date into fresh lake, status and quarantine
    folders under one run folder, which is returned."""
    root = workspace.fresh_dir(spark, "ingest_filings")
    run_ingest(
        spark,
        _landed(spark, tables_dir),
        lake_path=f"{root}/lake",
        status_path=f"{root}/status",
        quarantine_path=f"{root}/quarantine",
        written_at=_run_time(spark, tables_dir),
        raise_on_failure=False,
        freshness_path=freshness_path,
    )
    return root


def skipped_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine an ingest of every landed date writes, read back."""
    root = _ingest_everything(spark, tables_dir)
    return L.read_quarantine(spark, f"{root}/quarantine").select(
        "filed_date", "segment", "line_no", "accession_number", "filing_dir", "reason"
    )


def ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status records an ingest of every landed date appends, read back."""
    root = _ingest_everything(spark, tables_dir)
    return L.read_status(spark, f"{root}/status").orderBy("filed_date")


def ingest_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed date into a fresh lake; the lake read back.  The
    failed dates are left unwritten (the plan function raises with their
    list; here they are reported by the failed_dates job instead)."""
    return L.read_lake(spark, f"{_ingest_everything(spark, tables_dir)}/lake")


def publish_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freshness record after an ingest of every landed date, on top of the
    record that the stored status log gives."""
    path = workspace.fresh_dir(spark, "freshness")
    L.publish_freshness(tables.partition_status(spark, tables_dir), path)
    _ingest_everything(spark, tables_dir, path)
    return L.read_freshness(spark, path)


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped filings per filing agent and date, beside the agent's earlier skip rate."""
    plan = _plan(spark, tables_dir).staged(spark, workspace.fresh_dir(spark, "quarantine_history"))
    return plan.skips_by_agent()


def ingest_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derivative lines of every landed date, written as their own table and read back."""
    root = workspace.fresh_dir(spark, "derivatives")
    run_derivatives(spark, _landed(spark, tables_dir), f"{root}/lines", f"{root}/quarantine")
    return L.read_derivatives(spark, f"{root}/lines")


# --- lake and status -------------------------------------------------------


def read_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.lake_transactions(spark, tables_dir)


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_status(tables.partition_status(spark, tables_dir))


def missing_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.missing_partitions(tables.partition_status(spark, tables_dir))


def partition_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.partition_fingerprints(tables.lake_transactions(spark, tables_dir))


# --- publication, pages, backfill ------------------------------------------


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.publish_marts(
        spark,
        tables.lake_transactions(spark, tables_dir),
        tables.market_downloads(spark, tables_dir),
        workspace.fresh_dir(spark, "published"),
    )


def entity_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.entity_pages(spark, ModelGraph.with_stored_staging(spark, tables_dir).txns, workspace.fresh_dir(spark, "pages"))


def backfill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the default range from the landed tables into a fresh lake;
    the stored status log says which dates are already present."""
    root = workspace.fresh_dir(spark, "backfill")
    return backfill.backfill_missing(
        spark,
        _landed(spark, tables_dir),
        tables.partition_status(spark, tables_dir),
        lake_path=f"{root}/lake",
        status_path=f"{root}/status",
        quarantine_path=f"{root}/quarantine",
        written_at=_run_time(spark, tables_dir),
    )


def partition_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar from the first recorded lake date through the last landed
    index date (the span the backfill and daily run walk)."""
    first = tables.partition_status(spark, tables_dir).agg(F.min("filed_date")).first()[0]
    last = tables.index_segments(spark, tables_dir).agg(F.max("filed_date")).first()[0]
    if first is None or last is None:
        return L.partition_calendar(spark, "1970-01-01", "1970-01-01").limit(0)
    return L.partition_calendar(spark, min(first, last), max(first, last))


def index_download_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.index_download_report(tables.market_downloads(spark, tables_dir))
