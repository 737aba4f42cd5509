"""The lake as it stood after each filed date, without looking ahead.

A transaction line holds its values from the date they are filed until a better
version is filed.  Resolution runs once and gives every version with these two
dates; what the dashboard showed on any date is a sum over the versions that
held then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.operators.models import OPEN_MARKET, implausible
from insidertrail.schemas import LINE_KEY


def open_market_versions(lake: DataFrame) -> DataFrame:
    """Every version of an open-market line that ever held, from `since` until before `until` (NULL: still).

    Among what has been filed, amendments win, then later filed dates, then
    greater accession numbers.  Versions of one key and date are reduced before
    the shuffle, so a key has one row for each date on which it was filed.
    """
    rows = lake.where(F.col("transaction_code").isin(*OPEN_MARKET) & F.col("filed_date").isNotNull())
    version = F.struct("is_amendment", "filed_date", "accession_number", "shares", "price_per_share")
    filed = rows.groupBy(*LINE_KEY, F.col("filed_date").alias("since")).agg(F.max(version).alias("version"))
    in_order = Window.partitionBy(*LINE_KEY).orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    won = filed.withColumn("version", F.max("version").over(so_far)).where("version.filed_date = since")
    return won.select(
        *LINE_KEY, "since", F.lead("since").over(in_order).alias("until"), "version.shares", "version.price_per_share"
    )


def issuer_day_spans(versions: DataFrame) -> DataFrame:
    """What plausible, priced versions add to an issuer's day, for each span of filed dates in which they held."""
    code, value = F.col("transaction_code"), F.col("shares") * F.col("price_per_share")
    return (
        versions.where(F.col("price_per_share").isNotNull() & ~implausible())
        .groupBy("issuer_cik", "transaction_date", "since", "until")
        .agg(F.sum(F.when(code == "P", value)).alias("buys"), F.sum(F.when(code == "S", value)).alias("sells"))
    )


def _anchors(dates: DataFrame, spans: DataFrame) -> DataFrame:
    """Per filed date the latest transaction date of the versions that held: `filed_date`, `anchor`.

    Versions that still hold give a running maximum.  Only a later date that was
    superseded can exceed it, and only those few spans are spelt out by day.
    The unpartitioned window orders one row for each filed date.
    """
    days = spans.groupBy("since", "until").agg(F.max("transaction_date").alias("latest"))
    lasting = days.where("until is null").select(F.col("since").alias("filed_date"), "latest")
    so_far = Window.orderBy("filed_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = dates.join(lasting, "filed_date", "left").select("filed_date", F.max("latest").over(so_far).alias("anchor"))
    ended = days.where("until is not null").join(running.withColumnRenamed("filed_date", "since"), "since")
    later = (
        ended.where(F.col("anchor").isNull() | (F.col("latest") > F.col("anchor")))
        .select("latest", F.explode(F.sequence("since", F.date_sub("until", 1))).alias("filed_date"))
        .groupBy("filed_date")
        .agg(F.max("latest").alias("latest"))
    )
    return running.join(later, "filed_date", "left").select("filed_date", F.greatest("anchor", "latest").alias("anchor"))


def point_in_time_kpis(dates: DataFrame, spans: DataFrame, days: int = 30) -> DataFrame:
    """Per `filed_date` of `dates` the totals of the trailing `days` as they stood then.

    `spans` comes from `issuer_day_spans`.  Returns `anchor`, `buys`, `sells`,
    `net` and `issuers`; while nothing has been filed that counts, `issuers` is 0
    and the others are NULL.  No transaction is later than its date's anchor, so
    each filed date meets `days` transaction dates at most.
    """
    anchors = _anchors(dates, spans)
    window = anchors.where("anchor is not null").select(
        "filed_date", F.explode(F.sequence(F.date_sub("anchor", days - 1), "anchor")).alias("transaction_date")
    )
    held = (F.col("since") <= F.col("filed_date")) & F.coalesce(F.col("filed_date") < F.col("until"), F.lit(True))
    per_issuer = (
        spans.join(window, "transaction_date")
        .where(held)
        .groupBy("filed_date", "issuer_cik")
        .agg(F.sum("buys").alias("buys"), F.sum("sells").alias("sells"))
    )
    totals = per_issuer.groupBy("filed_date").agg(
        F.sum("buys").alias("buys"), F.sum("sells").alias("sells"), F.count("issuer_cik").alias("issuers")
    )
    amount = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    return anchors.join(totals, "filed_date", "left").select(
        "filed_date",
        "anchor",
        "buys",
        "sells",
        F.when(F.col("anchor").isNotNull(), amount("buys") - amount("sells")).alias("net"),
        F.coalesce("issuers", F.lit(0)).cast("long").alias("issuers"),
    )
