"""Models: amendment resolution, filer-error flags and the two marts.

Order matters and is fixed: resolve, then flag, then filter.  An implausible
amendment still displaces the original line it supersedes and is then itself
excluded from the marts; first buys are computed after implausible rows are
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.schemas import LAKE_NAMES, LINE_KEY

# Filer-error thresholds: a price above PRICE_CAP on at least LOT_MIN shares,
# any price above PRICE_HARD_CAP, or a total above VALUE_CAP.
PRICE_CAP = 1e4
LOT_MIN = 100
PRICE_HARD_CAP = 2e6
VALUE_CAP = 20e9

OPEN_MARKET = ("P", "S")
REPEATS_AT_ONCE = 10_000

# Winner of a line key: amendments first, then the latest filed date, then the
# greatest accession number.
def _recency():
    return [
        F.col("is_amendment").desc_nulls_last(),
        F.col("filed_date").desc_nulls_last(),
        F.col("accession_number").desc_nulls_last(),
    ]


def resolve_amendments(lake: DataFrame) -> DataFrame:
    """One row per line key (issuer, owner, period, position, date, code).

    Supersession is per line, not per filing.  ``row_number() == 1`` over the
    key is planned as a WindowGroupLimit on both sides of the shuffle, so even
    a key holding a huge group of exact repeats reaches the exchange as one
    row per map partition.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(*_recency())
    ranked = lake.select(*LAKE_NAMES, F.row_number().over(w).alias("_rank"))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def implausible(shares="shares", price="price_per_share"):
    """The filer-error flag, never NULL (a comparison with NULL is false)."""
    s, p = F.col(shares), F.col(price)
    cond = ((p > PRICE_CAP) & (s >= LOT_MIN)) | (p > PRICE_HARD_CAP) | ((s * p) > VALUE_CAP)
    return F.coalesce(cond, F.lit(False))


def flag_implausible(resolved: DataFrame) -> DataFrame:
    """Staging: resolved rows plus ``is_implausible``; rows are never removed."""
    return resolved.withColumn("is_implausible", implausible())


def staging(lake: DataFrame) -> DataFrame:
    """Raw lake → resolved and flagged staging rows."""
    return flag_implausible(resolve_amendments(lake))


def insider_flows(staged: DataFrame) -> DataFrame:
    """Flow mart: one row per (issuer_cik, transaction_date) over plausible,
    priced open-market rows.

    Aggregated in two levels: first per (issuer, date, owner), which combines
    map-side and makes the distinct buyer and seller counts plain counts, then
    per (issuer, date) over that much smaller frame.  A hot issuer is reduced
    by partial aggregation before any shuffle.
    """
    value = F.col("shares") * F.col("price_per_share")
    code = F.col("transaction_code")
    rows = staged.filter(
        code.isin(*OPEN_MARKET) & F.col("price_per_share").isNotNull() & ~F.col("is_implausible")
    )
    per_owner = rows.groupBy("issuer_cik", "transaction_date", "owner_cik").agg(
        F.sum(F.when(code == "P", value)).alias("buy"),
        F.sum(F.when(code == "S", value)).alias("sell"),
        F.max(code == "P").alias("has_buy"),
        F.max(code == "S").alias("has_sell"),
        F.min("issuer_name").alias("issuer_name"),
        F.min("issuer_symbol").alias("issuer_symbol"),
    )
    known = F.col("owner_cik").isNotNull()
    per_day = per_owner.groupBy("issuer_cik", "transaction_date").agg(
        F.min("issuer_name").alias("issuer_name"),
        F.min("issuer_symbol").alias("issuer_symbol"),
        F.sum("buy").alias("buy_value"),
        F.sum("sell").alias("sell_value"),
        F.count_if(F.col("has_buy") & known).cast("long").alias("distinct_buyers"),
        F.count_if(F.col("has_sell") & known).cast("long").alias("distinct_sellers"),
    )
    return per_day.select(
        "issuer_cik",
        "issuer_name",
        "issuer_symbol",
        "transaction_date",
        "buy_value",
        "sell_value",
        (F.coalesce("buy_value", F.lit(0.0)) - F.coalesce("sell_value", F.lit(0.0))).alias("net_flow"),
        "distinct_buyers",
        "distinct_sellers",
    )


def flag_first_buys(staged: DataFrame) -> DataFrame:
    """Per (owner_cik, issuer_cik) with a plausible P row: the earliest P date
    and how many P rows fall on it.  Priced or not, every P row takes part.

    Counted per (owner, issuer, date) first, so the result is a pair of
    partial aggregations, never a whole (owner, issuer) group in one task.
    """
    buys = staged.filter(~F.col("is_implausible") & (F.col("transaction_code") == "P"))
    per_day = buys.groupBy("owner_cik", "issuer_cik", "transaction_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("owner_cik", "issuer_cik").agg(
        F.min("transaction_date").alias("first_buy_date"),
        F.min_by("n", "transaction_date").cast("long").alias("first_buy_rows"),
    )


def owner_role() -> "F.Column":
    return (
        F.when(F.col("is_officer"), F.coalesce(F.col("officer_title"), F.lit("Officer")))
        .when(F.col("is_director"), F.lit("Director"))
        .when(F.col("is_ten_percent_owner"), F.lit("10% owner"))
        .otherwise(F.lit("Other"))
    )


OWNER_MART_COLUMNS = [
    "accession_number",
    "issuer_cik",
    "issuer_name",
    "issuer_symbol",
    "owner_cik",
    "owner_name",
    "owner_role",
    "filed_date",
    "transaction_date",
    "transaction_code",
    "acquired_disposed",
    "security_title",
    "shares",
    "price_per_share",
    "gross_value",
    "signed_value",
    "is_first_buy",
    "shares_owned_after",
    "is_amendment",
]


def owner_lines(staged: DataFrame) -> DataFrame:
    """The owner mart without its first-buy flag: every resolved, plausible row
    with role, gross and signed value (the sign follows the code, never
    ``acquired_disposed``)."""
    gross = F.col("shares") * F.col("price_per_share")
    code = F.col("transaction_code")
    made = {
        "owner_role": owner_role(),
        "gross_value": gross,
        "signed_value": F.when(code == "P", gross).when(code == "S", -gross),
    }
    return staged.filter(~F.col("is_implausible")).select(
        *[made.get(c, F.col(c)).alias(c) for c in OWNER_MART_COLUMNS if c != "is_first_buy"]
    )


def owner_transactions(staged: DataFrame) -> DataFrame:
    """Owner mart: ``owner_lines`` with the first-buy flag.

    Only purchases can be flagged, so only they are joined with the first-buy
    dates of their (owner, issuer); the rest passes through.  The keys are
    null-safe, so that a NULL CIK groups like a value, and adaptive skew handling
    may split a pair with many purchases.
    """
    lines = owner_lines(staged)
    is_buy = F.col("transaction_code").eqNullSafe("P")
    buys = lines.filter(is_buy)
    firsts = flag_first_buys(staged).select(
        F.col("owner_cik").alias("_fo"), F.col("issuer_cik").alias("_fi"), "first_buy_date"
    )
    flagged = buys.join(
        firsts,
        F.col("owner_cik").eqNullSafe(F.col("_fo")) & F.col("issuer_cik").eqNullSafe(F.col("_fi")),
        "left",
    ).withColumn("is_first_buy", F.coalesce(F.col("transaction_date") == F.col("first_buy_date"), F.lit(False)))
    others = lines.filter(~is_buy).withColumn("is_first_buy", F.lit(False))
    return flagged.select(*OWNER_MART_COLUMNS).union(others.select(*OWNER_MART_COLUMNS))


def index_daily_returns(levels: DataFrame, series_keys: list[str] | None = None) -> DataFrame:
    """``close / previous close - 1`` per stored day; NULL for the first day
    and when the previous close is 0 or NULL.

    The previous close is that of the next lower date, so rows that repeat a
    date all compare with the day before it (with its highest close, should that
    day repeat too).  One series is a few thousand rows (one per trading day), so
    a single ordered window is right; pass ``series_keys`` to partition many series.
    """
    keys = list(series_keys or [])
    earlier = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    prev = F.when(F.col("date").isNotNull(), F.max(F.struct("date", "close")).over(earlier)["close"])
    ret = F.when(prev != 0, F.try_divide(F.col("close"), prev) - F.lit(1.0))
    return levels.select(*keys, "date", "close", ret.alias("daily_return"))


def superseded_lines(lake: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Raw rows that resolution drops, as a multiset, each with its winner.

    For a key with n raw rows the n-1 rows other than one copy of the kept row
    are returned, so repeats of the winner appear here too.  Exact repeats are
    first counted per (row, salt) — partial aggregation collapses even a huge
    group of copies map-side, and the salt keeps its re-expansion spread over
    ``salt_buckets`` tasks — then one copy of each winner is subtracted and the
    counts are expanded back into rows.
    """
    cols = [
        "accession_number",
        "is_amendment",
        "filed_date",
        "issuer_cik",
        "owner_cik",
        "period_of_report",
        "transaction_seq",
        "transaction_date",
        "transaction_code",
        "shares",
        "price_per_share",
    ]
    salted = lake.select(*cols, F.pmod(F.spark_partition_id(), F.lit(salt_buckets)).alias("_salt"))
    counted = salted.groupBy(*cols, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    winners = resolve_amendments(lake).select(
        *[F.col(k).alias(f"_w_{k}") for k in LINE_KEY],
        F.col("accession_number").alias("winning_accession"),
        F.col("is_amendment").alias("winning_is_amendment"),
        F.col("filed_date").alias("_w_filed"),
    )
    cond = None
    for k in LINE_KEY:
        c = counted[k].eqNullSafe(winners[f"_w_{k}"])
        cond = c if cond is None else cond & c
    joined = counted.join(winners, cond, "inner")
    # Rows equal to the winner in accession and filed date are its copies.
    is_copy = F.col("accession_number").eqNullSafe(F.col("winning_accession")) & F.col(
        "filed_date"
    ).eqNullSafe(F.col("_w_filed"))
    first_copy = F.row_number().over(
        Window.partitionBy(*LINE_KEY, "accession_number", "filed_date").orderBy("_salt")
    )
    with_rank = joined.withColumn(
        "_keep", F.col("_n") - F.when(is_copy & (first_copy == 1), 1).otherwise(0)
    )
    # Repeats are expanded in two steps, so that no array grows with their number.
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_keep") - 1) / REPEATS_AT_ONCE))
    rest = F.least(F.lit(REPEATS_AT_ONCE), F.col("_keep") - F.col("_chunk") * REPEATS_AT_ONCE)
    row = [*cols, "winning_accession", "winning_is_amendment"]
    return (
        with_rank.filter(F.col("_keep") > 0)
        .select(*row, "_keep", F.explode(chunks).alias("_chunk"))
        .select(*row, F.explode(F.array_repeat(F.lit(0), rest.cast("int"))).alias("_i"))
        .drop("_i")
    )
