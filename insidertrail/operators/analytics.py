"""Dashboard analytics over the two marts.

``flows`` is the flow mart (``insider_flows``) and ``txns`` the owner mart
(``owner_transactions``).  Trailing windows are anchored on the data, never on
the clock; every anchor can be overridden with ``as_of``.  Per-entity queries
take an optional CIK: without one they answer every entity in one job and
carry the key column; with one they are restricted to it.

Where the dashboard took "any value" of a group we take ``min``, and name
lists are sorted, so each answer is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.functions import links
from insidertrail.functions import values as V
from insidertrail.functions.windows import anchor_frame, trailing

OPEN_MARKET = ("P", "S")
FIRST_BUY = "FIRST BUY"


def _nz(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


# --- home page -------------------------------------------------------------


def anchor_date(flows: DataFrame, as_of=None) -> DataFrame:
    """One row: ``max_date``, the latest transaction date of the flow mart."""
    return anchor_frame(flows, as_of=as_of).select(F.col("anchor").alias("max_date"))


def lake_status(txns: DataFrame) -> DataFrame:
    """Status line: latest date of any code, row count, distinct issuers."""
    return txns.agg(
        F.max("transaction_date").alias("through_date"),
        F.count(F.lit(1)).cast("long").alias("rows_total"),
        F.count_distinct("issuer_cik").cast("long").alias("issuers_total"),
    )


def flow_kpis(flows: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Totals of buys, sells and net flow, and active issuers, over the
    trailing ``days``."""
    win = trailing(flows, anchor_frame(flows, as_of=as_of), days)
    return win.agg(
        F.sum("buy_value").alias("buys"),
        F.sum("sell_value").alias("sells"),
        F.sum("net_flow").alias("net"),
        F.count_distinct("issuer_cik").cast("long").alias("issuers"),
    )


def daily_flows_vs_index(flows: DataFrame, levels: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Per active date of the window a ``Buys`` and a ``Sells`` row (value
    NULL when that side has no value) beside the index close of exactly that
    date.  Gaps are never filled.

    The mart is aggregated once and unpivoted with ``stack``, which keeps NULL
    values.  The index side is cut to the same window and reduced to one close
    per date, so it holds at most ``days`` rows and is broadcast.
    """
    anchor = anchor_frame(flows, as_of=as_of)
    per_day = (
        trailing(flows, anchor, days)
        .groupBy("transaction_date")
        .agg(F.sum("buy_value").alias("b"), F.sum("sell_value").alias("s"))
    )
    sides = per_day.select(
        "transaction_date", F.expr("stack(2, 'Buys', b, 'Sells', s) as (side, value)")
    )
    closes = (
        trailing(levels.withColumnRenamed("date", "transaction_date"), anchor, days)
        .groupBy("transaction_date")
        .agg(F.min("close").alias("sp500_close"))
    )
    return sides.join(F.broadcast(closes), "transaction_date", "left").orderBy(
        F.col("transaction_date").asc_nulls_last(), "side"
    )


def notable_trades(txns: DataFrame, flows: DataFrame, days: int = 7, limit: int = 10, as_of=None) -> DataFrame:
    """The ``limit`` largest open-market trades of the trailing ``days`` (the
    flow mart's anchor), lines of one filing summed; planned as a top-k."""
    rows = trailing(
        txns.filter(F.col("transaction_code").isin(*OPEN_MARKET)), anchor_frame(flows, as_of=as_of), days
    )
    grouped = rows.groupBy(
        "accession_number", "transaction_code", "issuer_cik", "owner_cik", "owner_name", "transaction_date"
    ).agg(
        F.sum("gross_value").alias("value"),
        F.max("is_first_buy").alias("_first"),
        F.min("issuer_symbol").alias("symbol"),
    )
    top = grouped.orderBy(
        F.col("value").desc_nulls_last(),
        "accession_number",
        "transaction_code",
        "owner_cik",
        "owner_name",
        "transaction_date",
    ).limit(limit)
    return top.select(
        F.col("transaction_code").alias("code"),
        "symbol",
        "owner_name",
        "transaction_date",
        "value",
        F.when(F.col("_first"), F.lit(FIRST_BUY)).otherwise(F.lit("")).alias("flag"),
        links.issuer_link().alias("issuer_link"),
        links.owner_link().alias("owner_link"),
        links.filing_link().alias("filing"),
    )


def net_flow_leaders(flows: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Per issuer active in the trailing window: buys, sells and net."""
    win = trailing(flows, anchor_frame(flows, as_of=as_of), days)
    return win.groupBy("issuer_cik").agg(
        F.min("issuer_name").alias("issuer"),
        F.min("issuer_symbol").alias("symbol"),
        F.sum("buy_value").alias("buys"),
        F.sum("sell_value").alias("sells"),
        F.sum("net_flow").alias("net"),
    ).select("issuer_cik", "issuer", "symbol", "buys", "sells", "net", links.issuer_link().alias("issuer_link"))


def top_net_buying(leaders: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` highest nets, no sign filter (ties broken by CIK)."""
    return leaders.orderBy(F.col("net").desc_nulls_last(), "issuer_cik").limit(limit)


def top_net_selling(leaders: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` lowest nets, NULL last, no sign filter."""
    return leaders.orderBy(F.col("net").asc_nulls_last(), "issuer_cik").limit(limit)


def filing_volume(txns: DataFrame) -> DataFrame:
    """Distinct accessions per filed date among rows left in the owner mart."""
    per = txns.select("filed_date", "accession_number").distinct()
    return (
        per.groupBy("filed_date")
        .agg(F.count("accession_number").cast("long").alias("filings"))
        .orderBy(F.col("filed_date").asc_nulls_last())
    )


# --- cluster buys ----------------------------------------------------------


def cluster_buys(
    txns: DataFrame,
    days: int = 14,
    min_buyers: int = 2,
    min_total: float = 100_000.0,
    names_shown: int = 4,
    as_of=None,
) -> DataFrame:
    """Issuers where ``min_buyers`` or more insiders bought (code P) for at
    least ``min_total`` in the trailing ``days``, anchored on the latest P
    date.  Unpriced buyers count as buyers; ``first_buys`` counts rows.

    ``who`` lists the ``names_shown`` smallest distinct owner names.  Names
    are first made distinct per issuer and cut to the few shown with a ranked
    window (planned as a group limit on both sides of its shuffle), so no
    issuer's whole buyer list is ever collected into one task.
    """
    buys = txns.filter(F.col("transaction_code") == "P")
    win = trailing(buys, anchor_frame(buys, as_of=as_of), days)
    # One aggregate per (issuer, buyer, name) feeds both the issuer totals and
    # the names shown, so the window rows are shuffled once.
    per_buyer = win.groupBy("issuer_cik", "owner_cik", "owner_name").agg(
        F.min("issuer_symbol").alias("symbol"),
        F.min("issuer_name").alias("issuer"),
        F.count_if(F.col("is_first_buy")).alias("first_rows"),
        F.sum("gross_value").alias("bought"),
        F.max("transaction_date").alias("latest"),
    )
    stats = per_buyer.groupBy("issuer_cik").agg(
        F.min("symbol").alias("symbol"),
        F.min("issuer").alias("issuer"),
        F.count_distinct("owner_cik").cast("long").alias("buyers"),
        F.sum("first_rows").cast("long").alias("first_buys"),
        F.sum("bought").alias("total_bought"),
        F.max("latest").alias("latest_buy"),
    )
    kept = stats.filter((F.col("buyers") >= min_buyers) & (F.col("total_bought") >= min_total))
    names = per_buyer.filter(F.col("owner_name").isNotNull()).select("issuer_cik", "owner_name").distinct()
    ranked = names.withColumn(
        "_r", F.row_number().over(Window.partitionBy("issuer_cik").orderBy("owner_name"))
    ).filter(F.col("_r") <= names_shown)
    shown = ranked.groupBy("issuer_cik").agg(
        F.array_join(F.array_sort(F.collect_list("owner_name")), ", ").alias("_names")
    )
    out = kept.join(shown, "issuer_cik", "left")
    who = F.concat(
        F.coalesce(F.col("_names"), F.lit("")),
        F.when(F.col("buyers") > names_shown, F.lit(", …")).otherwise(F.lit("")),
    )
    return out.select(
        "issuer_cik",
        "symbol",
        "issuer",
        "buyers",
        "first_buys",
        "total_bought",
        "latest_buy",
        who.alias("who"),
        links.issuer_link().alias("issuer_link"),
    ).orderBy(F.col("total_bought").desc_nulls_last(), F.col("buyers").desc_nulls_last(), "issuer_cik")


# --- issuer pages ----------------------------------------------------------


def _only(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.filter(F.col(col) == F.lit(value))


def issuer_info(txns: DataFrame, issuer_cik=None) -> DataFrame:
    """Name, symbol and links per issuer.  With a CIK that has no rows the
    answer is one all-NULL row (a global aggregate over nothing)."""
    rows = _only(txns, "issuer_cik", issuer_cik)
    aggs = [
        F.min("issuer_name").alias("issuer_name"),
        F.min("issuer_symbol").alias("issuer_symbol"),
    ]
    if issuer_cik is None:
        base = rows.groupBy("issuer_cik").agg(*aggs)
    else:
        base = rows.agg(F.min("issuer_cik").alias("issuer_cik"), *aggs)
    return base.select(
        "issuer_cik",
        "issuer_name",
        "issuer_symbol",
        links.edgar_company_link("issuer_cik").alias("edgar_issuer"),
        links.quote_link("issuer_symbol").alias("yahoo"),
    )


def daily_net(txns: DataFrame, issuer_cik=None) -> DataFrame:
    """Per issuer and date, in no order: the sum of signed values of P and S
    rows (NULL on a day with no priced row)."""
    rows = _only(txns, "issuer_cik", issuer_cik).filter(F.col("transaction_code").isin(*OPEN_MARKET))
    return rows.groupBy("issuer_cik", "transaction_date").agg(F.sum("signed_value").alias("net"))


def issuer_daily_net(txns: DataFrame, issuer_cik=None) -> DataFrame:
    """``daily_net``, by issuer and date."""
    return daily_net(txns, issuer_cik).orderBy(
        F.col("issuer_cik").asc_nulls_last(), F.col("transaction_date").asc_nulls_last()
    )


def issuer_running_flow(daily_net: DataFrame) -> DataFrame:
    """Running total of the daily net per issuer.  A NULL day repeats the
    previous total; days before the first value stay NULL.  Each window
    partition holds one row per active day of one issuer."""
    w = (
        Window.partitionBy("issuer_cik")
        .orderBy(F.col("transaction_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_net.select(
        "issuer_cik", "transaction_date", F.sum("net").over(w).alias("cumulative_net")
    ).orderBy(F.col("issuer_cik").asc_nulls_last(), F.col("transaction_date").asc_nulls_last())


def _bought_sold():
    code = F.col("transaction_code")
    return [
        F.sum(F.when(code == "P", F.col("gross_value"))).alias("bought"),
        F.sum(F.when(code == "S", F.col("gross_value"))).alias("sold"),
    ]


def issuer_owners(txns: DataFrame, issuer_cik=None) -> DataFrame:
    """Per issuer and owner: bought, sold and last activity of any code,
    largest (bought + sold, NULL as 0) first within each issuer."""
    rows = _only(txns, "issuer_cik", issuer_cik)
    per = rows.groupBy("issuer_cik", "owner_cik").agg(
        F.min("owner_name").alias("owner"),
        F.min("owner_role").alias("role"),
        *_bought_sold(),
        F.max("transaction_date").alias("last_activity"),
    )
    return per.select(
        "issuer_cik", "owner_cik", "owner", "role", "bought", "sold", "last_activity",
        links.owner_link().alias("owner_link"),
    ).orderBy(
        F.col("issuer_cik").asc_nulls_last(), (_nz("bought") + _nz("sold")).desc(), "owner_cik"
    )


def _flag():
    return F.when(F.col("is_first_buy"), F.lit(FIRST_BUY)).otherwise(F.lit("")).alias("flag")


def issuer_history(txns: DataFrame, issuer_cik=None) -> DataFrame:
    """Every owner-mart row of each issuer, newest first, then by owner."""
    rows = _only(txns, "issuer_cik", issuer_cik)
    return rows.select(
        "issuer_cik", "transaction_date", "owner_name", "transaction_code", "acquired_disposed",
        "shares", "price_per_share", "gross_value", _flag(), links.filing_link().alias("filing"),
    ).orderBy(
        F.col("issuer_cik").asc_nulls_last(),
        F.col("transaction_date").desc_nulls_last(),
        F.col("owner_name").asc_nulls_last(),
    )


def issuer_name_variants(txns: DataFrame) -> DataFrame:
    """Every name of the issuers that spell one name in several ways, with its
    row count and whether it is the one to display: the most frequent, on a tie
    the first.

    Spellings differ in case or white space only.  Rows without a stated issuer
    or name are left out; an issuer that only took another name is not listed.
    The windows hold one row per name of an issuer.
    """
    name = F.col("issuer_name")
    names = (
        txns.filter((F.col("issuer_cik") != 0) & ~V.is_blank(name))
        .groupBy("issuer_cik", "issuer_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_folded", V.folded(name))
    )
    issuer = Window.partitionBy("issuer_cik")
    spelled = names.withColumns({
        "_spellings": F.count(F.lit(1)).over(Window.partitionBy("issuer_cik", "_folded")),
        "_place": F.row_number().over(issuer.orderBy(F.desc("rows"), "issuer_name")),
    })
    return (
        spelled.withColumn("_most", F.max("_spellings").over(issuer))
        .filter("_most > 1")
        .select("issuer_cik", "issuer_name", "rows", (F.col("_place") == 1).alias("is_display"))
    )


# --- owner pages -----------------------------------------------------------


def owner_info(txns: DataFrame, owner_cik=None) -> DataFrame:
    """Per owner: a name, the distinct roles held joined by `` · `` (sorted)
    and a link.  Roles are made distinct per owner before they are gathered."""
    rows = _only(txns, "owner_cik", owner_cik)
    per_role = rows.groupBy("owner_cik", "owner_role").agg(F.min("owner_name").alias("owner_name"))
    roles = F.array_sort(F.collect_list("owner_role"))
    return per_role.groupBy("owner_cik").agg(
        F.min("owner_name").alias("owner_name"), F.array_join(roles, " · ").alias("roles")
    ).select("owner_cik", "owner_name", "roles", links.edgar_company_link("owner_cik").alias("edgar_owner"))


def owner_positions(txns: DataFrame, owner_cik=None) -> DataFrame:
    """Per owner and issuer, all codes: bought, sold, net and last activity."""
    rows = _only(txns, "owner_cik", owner_cik)
    per = rows.groupBy("owner_cik", "issuer_cik").agg(
        F.min("issuer_symbol").alias("symbol"),
        F.min("issuer_name").alias("issuer"),
        *_bought_sold(),
        F.sum("signed_value").alias("net"),
        F.max("transaction_date").alias("last_activity"),
    )
    return per.select(
        "owner_cik", "issuer_cik", "symbol", "issuer", "bought", "sold", "net", "last_activity",
        links.issuer_link().alias("issuer_link"),
    ).orderBy(
        F.col("owner_cik").asc_nulls_last(), (_nz("bought") + _nz("sold")).desc(), "issuer_cik"
    )


def owner_history(txns: DataFrame, owner_cik=None) -> DataFrame:
    """Every owner-mart row of each owner across issuers, newest first."""
    rows = _only(txns, "owner_cik", owner_cik)
    return rows.select(
        "owner_cik", "transaction_date", F.col("issuer_symbol").alias("symbol"), "transaction_code",
        "acquired_disposed", "shares", "price_per_share", "gross_value", _flag(),
        links.filing_link().alias("filing"),
    ).orderBy(F.col("owner_cik").asc_nulls_last(), F.col("transaction_date").desc_nulls_last())


RELATIONSHIP = ["is_director", "is_officer", "is_ten_percent_owner", "officer_title"]


def owner_role_changes(lake: DataFrame, headers: DataFrame) -> DataFrame:
    """Filed dates on which an owner reported another relationship to an issuer
    than on the pair's previous reported date, with both relationships.

    Reports are the lake's rows, superseded ones too, and the headers of earlier
    filings.  Of a date's reports the last accession number counts, and of its
    lines the last.  Titles matter for officers only, their case and white space
    do not.  Rows without a stated owner or issuer are left out.
    """
    pair = ["owner_cik", "issuer_cik"]
    cols = [*pair, "filed_date", "accession_number"]
    reports = lake.select(*cols, "transaction_seq", *RELATIONSHIP).unionByName(
        headers.select(*cols, F.lit(None).cast("int").alias("transaction_seq"), *RELATIONSHIP)
    )
    daily = (
        reports.filter("owner_cik != 0 and issuer_cik != 0")
        .groupBy(*pair, "filed_date")
        .agg(F.max(F.struct("accession_number", "transaction_seq", *RELATIONSHIP)).alias("now"))
    )
    title = F.when(F.col("now.is_officer"), V.blank_to_null(V.folded(F.col("now.officer_title"))))
    compared = F.struct("now.is_director", "now.is_officer", "now.is_ten_percent_owner", title.alias("title"))
    before = F.lag(F.struct("filed_date", "now", "compared")).over(Window.partitionBy(*pair).orderBy("filed_date"))
    return (
        daily.withColumn("compared", compared)
        .withColumn("before", before)
        .filter(F.col("before").isNotNull() & ~F.col("compared").eqNullSafe(F.col("before.compared")))
        .select(
            *pair,
            "filed_date",
            *[F.col(f"now.{c}") for c in RELATIONSHIP],
            F.col("before.filed_date").alias("previous_filed_date"),
            *[F.col(f"before.now.{c}").alias(f"previous_{c}") for c in RELATIONSHIP],
        )
    )


# --- raw lake --------------------------------------------------------------


def code_summary(lake: DataFrame) -> DataFrame:
    """Row count and rounded gross value per code over the raw lake, so
    repeats, superseded and implausible rows all count."""
    priced = F.col("shares").isNotNull() & F.col("price_per_share").isNotNull()
    return (
        lake.groupBy("transaction_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.round(F.sum(F.when(priced, F.col("shares") * F.col("price_per_share"))), 0).alias("gross_value"),
        )
        .orderBy(F.col("n").desc(), F.col("transaction_code").asc_nulls_last())
    )
