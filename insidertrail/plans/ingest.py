"""Whole ingest of a set of filed dates, as one Spark plan for all dates.

landed index → entries → listings → chosen document → parse → outcomes,
staged once as a table in the run's folder, then:

* lake rows of every written date (dates that neither fail nor lack a
  landed index) replace those partitions, empty dates included;
* skipped entries of written dates go to the quarantine table;
* one status record per written date is appended, after its partition;
* failed dates are left untouched, and the job raises with their list after
  the good dates are written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insidertrail import schemas
from insidertrail.operators import ingest as I
from insidertrail.plans import workspace
from insidertrail.sources import lake as L


class FailedDatesError(RuntimeError):
    """Raised after an ingest wrote its good dates; lists the failed ones."""

    def __init__(self, dates: list[dt.date]):
        super().__init__("ingest failed for filed dates: " + ", ".join(d.isoformat() for d in dates))
        self.dates = dates


@dataclass
class LandedTables:
    segments: DataFrame
    listings: DataFrame
    documents: DataFrame

    def only(self, dates) -> "LandedTables":
        if dates is None:
            return self
        days = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates]
        keep = F.col("filed_date").isin(days)
        return LandedTables(self.segments.filter(keep), self.listings.filter(keep), self.documents.filter(keep))


@dataclass
class IngestPlan:
    """Frames of one ingest; ``outcomes`` carries each entry's parse."""

    day_outcomes: DataFrame
    entries: DataFrame
    outcomes: DataFrame

    @classmethod
    def build(cls, landed: LandedTables, derivatives: bool = False) -> "IngestPlan":
        """The index is parsed once and stored, since days and entries both
        need it; listings and documents are read once, by the outcomes."""
        index = workspace.stored(I.read_index(landed.segments), "index")
        days = I.index_outcomes(index)
        entries = I.form4_entries(index, days)
        outcomes = I.filing_outcomes(
            entries, I.read_listings(landed.listings), I.read_documents(landed.documents, derivatives)
        )
        return cls(days, entries, outcomes)

    def staged(self, spark: SparkSession, folder: str) -> "IngestPlan":
        """Write the outcomes once (cutting the lineage of the parse) and
        continue from the stored copy."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            writes = [
                pool.submit(self.outcomes.write.mode("errorifexists").parquet, f"{folder}/outcomes"),
                pool.submit(self.day_outcomes.write.mode("errorifexists").parquet, f"{folder}/days"),
            ]
            for w in writes:
                w.result()
        stored = spark.read.schema(self.outcomes.schema).parquet(f"{folder}/outcomes")
        days = spark.read.schema(self.day_outcomes.schema).parquet(f"{folder}/days")
        return IngestPlan(days, self.entries, stored)

    # -- derived views ------------------------------------------------------

    def failed_dates(self) -> DataFrame:
        """(filed_date, cause, failed_entries): ``index`` when the day's index
        failed, else ``filing`` with its count of failed entries."""
        by_index = self.day_outcomes.filter(F.col("outcome") == "failed").select(
            "filed_date", F.lit("index").alias("cause"), F.lit(0).cast("long").alias("failed_entries")
        )
        by_filing = (
            self.outcomes.filter(F.col("outcome") == "failed")
            .groupBy("filed_date")
            .agg(F.count(F.lit(1)).cast("long").alias("failed_entries"))
            .join(by_index.select("filed_date"), "filed_date", "left_anti")
            .select("filed_date", F.lit("filing").alias("cause"), "failed_entries")
        )
        return by_index.unionByName(by_filing)

    def written_dates(self) -> DataFrame:
        """Landed dates that do not fail (ok or empty days)."""
        return self.day_outcomes.select("filed_date").join(
            self.failed_dates().select("filed_date"), "filed_date", "left_anti"
        )

    def lake_rows(self) -> DataFrame:
        """One lake row per transaction of each parsed entry of a written
        date; an entry listed n times yields its rows n times."""
        parsed = self.outcomes.filter(F.col("outcome") == "parsed").join(
            F.broadcast(self.written_dates()), "filed_date", "left_semi"
        )
        exploded = parsed.select(
            "accession_number", "filed_date", *schemas.FILING_HEADER,
            F.posexplode("transactions").alias("transaction_seq", "t"),
        )
        return exploded.select("*", "t.*").select(*schemas.LAKE_NAMES)

    def derivative_rows(self) -> DataFrame:
        """One row per derivative line of each parsed entry of a written date;
        documents with a bad derivative line give none."""
        parsed = self.outcomes.filter(F.col("outcome") == "parsed").join(
            F.broadcast(self.written_dates()), "filed_date", "left_semi"
        )
        exploded = parsed.select(
            "accession_number", "filed_date", *schemas.FILING_HEADER,
            F.posexplode("derivatives").alias("transaction_seq", "t"),
        )
        return exploded.select("*", "t.line.*", "t.exercise_price").select(*schemas.DERIVATIVES.names)

    def bad_derivatives(self) -> DataFrame:
        """Quarantine: parsed entries of written dates with a bad derivative line."""
        return (
            self.outcomes.filter((F.col("outcome") == "parsed") & F.col("derivatives").isNull())
            .join(F.broadcast(self.written_dates()), "filed_date", "left_semi")
            .select("filed_date", "segment", "line_no", "accession_number", "filing_dir", F.lit("bad derivative line").alias("reason"))
        )

    def skipped(self) -> DataFrame:
        """Quarantine: skipped entries of written dates, with the reason."""
        return (
            self.outcomes.filter(F.col("outcome") == "skipped")
            .join(F.broadcast(self.written_dates()), "filed_date", "left_semi")
            .select("filed_date", "segment", "line_no", "accession_number", "filing_dir", "reason")
        )

    def status(self, written_at) -> DataFrame:
        """One record per written date: rows, entries attempted (repeats
        included), entries skipped and the skip rate rounded half up to four
        places in integer arithmetic (0.0 when nothing was attempted)."""
        per = self.outcomes.groupBy("filed_date").agg(
            F.sum(F.when(F.col("outcome") == "parsed", F.size("transactions")).otherwise(0)).alias("rows"),
            F.count(F.lit(1)).alias("filings_attempted"),
            F.count_if(F.col("outcome") == "skipped").alias("unparseable_filings"),
        )
        base = self.written_dates().join(per, "filed_date", "left").select(
            "filed_date",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("filings_attempted", F.lit(0)).cast("long").alias("filings_attempted"),
            F.coalesce("unparseable_filings", F.lit(0)).cast("long").alias("unparseable_filings"),
        )
        rate = F.coalesce(skip_rate(F.col("unparseable_filings"), F.col("filings_attempted")), F.lit(0.0))
        return base.select(
            "*", rate.alias("skip_rate"), F.lit(written_at).cast("timestamp").alias("written_at")
        )


    def skips_by_agent(self) -> DataFrame:
        """Per filing agent (the accession number's first part) and written date:
        entries attempted, entries skipped by reason, the skip rate, and the rate
        over all the agent's earlier dates (NULL on its first)."""
        reasons = {"no_listing": I.NO_LISTING, "no_xml": I.NO_XML, "no_document": I.NO_DOCUMENT, "bad_document": I.BAD_DOCUMENT}
        skipped = F.col("outcome") == "skipped"
        per = (
            self.outcomes.join(F.broadcast(self.written_dates()), "filed_date", "left_semi")
            .groupBy(F.substring_index("accession_number", "-", 1).alias("agent"), "filed_date")
            .agg(
                F.count(F.lit(1)).alias("filings_attempted"),
                F.count_if(skipped).alias("unparseable_filings"),
                *[F.count_if(skipped & (F.col("reason") == text)).alias(name) for name, text in reasons.items()],
            )
        )
        earlier = Window.partitionBy("agent").orderBy("filed_date").rowsBetween(Window.unboundedPreceding, -1)
        return per.select(
            "*",
            skip_rate(F.col("unparseable_filings"), F.col("filings_attempted")).alias("skip_rate"),
            skip_rate(
                F.sum("unparseable_filings").over(earlier), F.sum("filings_attempted").over(earlier)
            ).alias("prior_skip_rate"),
        )


def skip_rate(skipped: Column, attempted: Column) -> Column:
    """Their ratio, rounded half up to four places in integer arithmetic; NULL when nothing was attempted."""
    doubled = skipped * 20000 + attempted
    return F.when(attempted > 0, (doubled - doubled % (attempted * 2)) / (attempted * 2) / F.lit(10000.0))


@dataclass
class IngestResult:
    written: list[dt.date]
    failed: list[dt.date]
    status: DataFrame
    lake_path: str


def ingest_filings(
    spark: SparkSession,
    landed: LandedTables,
    lake_path: str,
    status_path: str,
    quarantine_path: str,
    dates=None,
    written_at=None,
    raise_on_failure: bool = True,
    freshness_path: str | None = None,
) -> IngestResult:
    """Ingest ``dates`` (default: every landed date) into the lake, and store the
    public freshness record at ``freshness_path`` if that is given."""
    written_at = written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    run = workspace.fresh_dir(spark, "ingest")
    plan = IngestPlan.build(landed.only(dates)).staged(spark, run)
    per_date = plan.day_outcomes.select("filed_date").join(
        plan.failed_dates().select("filed_date", F.lit(True).alias("failed")), "filed_date", "left"
    )
    decided = per_date.collect()
    failed = sorted(r.filed_date for r in decided if r.failed)
    written = sorted(r.filed_date for r in decided if not r.failed)
    if written:
        # The quarantine is independent of the lake partitions and is written
        # alongside them; status records follow only once both are in place.
        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(
                L.replace_partitions, plan.skipped(), quarantine_path, written, schemas.QUARANTINE
            )
            L.write_partitions(plan.lake_rows(), lake_path, written)
            pending.result()
        status = plan.status(written_at)
        L.append_status(status, status_path)
        if freshness_path:
            L.publish_freshness(status, freshness_path)
    else:
        status = spark.createDataFrame([], schemas.PARTITION_STATUS)
    if failed and raise_on_failure:
        raise FailedDatesError(failed)
    return IngestResult(written, failed, status, lake_path)


def ingest_derivatives(
    spark: SparkSession, landed: LandedTables, table_path: str, quarantine_path: str, dates=None
) -> list[dt.date]:
    """Write the derivative lines of ``dates`` (default: every landed date) to a
    table of their own, partitioned by filed date; returns the dates written.

    Dates that fail in ``ingest_filings`` are left untouched here too.  A document
    with a bad derivative line gives no rows and goes to the quarantine.
    """
    run = workspace.fresh_dir(spark, "derivatives-run")
    plan = IngestPlan.build(landed.only(dates), derivatives=True).staged(spark, run)
    written = sorted(r.filed_date for r in plan.written_dates().collect())
    L.replace_partitions(plan.bad_derivatives(), quarantine_path, written, schemas.QUARANTINE)
    L.replace_partitions(plan.derivative_rows(), table_path, written, schemas.DERIVATIVES)
    return written
