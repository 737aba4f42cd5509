"""Two duties of insiders, checked against the lake.

A trade must be reported within two business days; issuers disclose who was
late.  Profit from purchases and sales less than six months apart belongs to the
issuer, which may reclaim it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.operators.models import OPEN_MARKET
from insidertrail.schemas import LINE_KEY


def _stated() -> "F.Column":
    """A CIK of 0 stands for one that the filing does not state."""
    return (F.col("issuer_cik") != 0) & (F.col("owner_cik") != 0)


# --- late reports ------------------------------------------------------------


def report_deadlines(dates: DataFrame, business_days: DataFrame) -> DataFrame:
    """Per `transaction_date` of `dates` the second business day after it, `deadline`
    (NULL where fewer are known).

    The unpartitioned windows order one row for each calendar date.
    """
    days = business_days.select("date").filter("date is not null").distinct()
    pairs = days.select("date", F.struct("date", F.lead("date").over(Window.orderBy("date")).alias("second")).alias("next"))
    all_dates = dates.select(F.col("transaction_date").alias("date")).distinct().join(pairs, "date", "full")
    later = Window.orderBy(F.unix_date("date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return all_dates.select(F.col("date").alias("transaction_date"), F.min("next").over(later)["second"].alias("deadline"))


def late_reports(lake: DataFrame, business_days: DataFrame) -> DataFrame:
    """Per issuer, insider and year of filing with a late report: `transactions`,
    `late_transactions` and `late_reports` (filings with a late transaction).

    A transaction counts for the first original report that states it, whatever
    was filed again or amended later.  `business_days` has a column `date`.
    Repeated rows are reduced before the shuffle, so none weighs on a task.
    """
    reports = (
        lake.filter(~F.col("is_amendment") & _stated())
        .groupBy(*LINE_KEY)
        .agg(F.min(F.struct("filed_date", "accession_number")).alias("report"))
        .select("issuer_cik", "owner_cik", "transaction_date", "report.*")
    )
    # One row for each calendar date.
    deadlines = F.broadcast(report_deadlines(lake.select("transaction_date"), business_days))
    per_report = (
        reports.join(deadlines, "transaction_date", "left")
        .groupBy("issuer_cik", "owner_cik", F.year("filed_date").alias("year"), "accession_number")
        .agg(F.count(F.lit(1)).alias("stated"), F.count_if(F.col("filed_date") > F.col("deadline")).alias("late"))
    )
    return (
        per_report.groupBy("issuer_cik", "owner_cik", "year")
        .agg(
            F.sum("stated").alias("transactions"),
            F.sum("late").alias("late_transactions"),
            F.count_if(F.col("late") > 0).alias("late_reports"),
        )
        .filter("late_transactions > 0")
    )


# --- short-swing profits -------------------------------------------------------

MATCHES = "owner_cik long, issuer_cik long, bought int, purchase_price double, sold int, sale_price double, shares double"


def _starts(trades: pd.DataFrame) -> np.ndarray:
    """Which trades, sorted by pair and day, no earlier one can match: those of a new
    pair, or six months after the one before."""
    owner, issuer, day, until = (trades[c].to_numpy() for c in ("owner_cik", "issuer_cik", "day", "until"))
    return np.r_[True, (owner[1:] != owner[:-1]) | (issuer[1:] != issuer[:-1]) | (day[1:] >= until[:-1])]


def _match(trades: pd.DataFrame) -> pd.DataFrame:
    """Match the trades of each insider and issuer, lowest purchase with highest sale.

    Sales lie by pair and day, the dearest first, and `top` has the price of each
    day's next one.  The sales near a purchase are a range of such days, so its next
    match is the first highest `top` there, however many trades a day has.
    """
    spell = _starts(trades).cumsum() << 32  # keeps the days of different spells apart
    trades = trades.assign(day_key=spell + trades.day.to_numpy(), until_key=spell + trades.until.to_numpy())
    buys = trades[trades.is_purchase].sort_values(["price_per_share", "day"])
    sales = trades[~trades.is_purchase].sort_values(["day_key", "price_per_share"], ascending=[True, False])
    days, at = np.unique(sales.day_key.to_numpy(), return_index=True)
    first = np.searchsorted(sales.until_key.to_numpy()[at], buys.day_key.to_numpy(), "right")
    last = np.searchsorted(days, buys.until_key.to_numpy(), "left")
    top = sales.price_per_share.to_numpy()[at]
    ends, at = [*at[1:].tolist(), len(sales)], at.tolist()
    prices, left = sales.price_per_share.tolist(), sales.shares.tolist()
    paid, bought = buys.price_per_share.tolist(), buys.shares.tolist()
    found = []
    for buy in np.flatnonzero(first < last).tolist():
        start, wanted = int(first[buy]), bought[buy]
        near = top[start : last[buy]]
        while wanted > 0:
            day = start + int(near.argmax())
            if not top[day] > paid[buy]:
                break
            sale = at[day]
            taken = min(wanted, left[sale])
            found.append((buy, sale, taken))
            left[sale] -= taken
            wanted -= taken
            if left[sale] <= 0:
                at[day] += 1
                top[day] = prices[sale + 1] if sale + 1 < ends[day] else -np.inf
    buy, sale, shares = zip(*found) if found else ((), (), ())
    buys, sales = buys.iloc[list(buy)], sales.iloc[list(sale)]
    return pd.DataFrame({
        "owner_cik": buys.owner_cik.to_numpy(),
        "issuer_cik": buys.issuer_cik.to_numpy(),
        "bought": buys.day.to_numpy(),
        "purchase_price": buys.price_per_share.to_numpy(),
        "sold": sales.day.to_numpy(),
        "sale_price": sales.price_per_share.to_numpy(),
        "shares": np.array(shares, "float64"),
    })


def _match_whole_spells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match trades that come sorted by pair and day, holding back the last spell
    of a batch until its end has come."""
    held = []
    for trades in batches:
        if trades.empty:
            continue
        joined = pd.concat([held[-1].tail(1), trades]) if held else trades
        start = int(np.flatnonzero(_starts(joined))[-1])
        if start:
            cut = start - 1 if held else start
            yield _match(pd.concat([*held, trades.iloc[:cut]]))
            held = []
            trades = trades.iloc[cut:]
        held.append(trades)
    if held:
        yield _match(pd.concat(held))


def match_short_swings(lines: DataFrame) -> DataFrame:
    """Purchases matched with dearer sales less than six months before or after.

    `lines` are resolved, plausible transactions.  Each share is matched once: the
    cheapest purchases first (then the earliest), each with the dearest sales left.

    Matching is a sequence of choices, so it runs in Python, on little data: trades
    of one day and price are summed first, and no more is held than a pair's trades
    without a gap of six months, since no match can span such a gap.
    """
    pair = ["owner_cik", "issuer_cik"]
    trades = (
        lines.filter(F.col("transaction_code").isin(*OPEN_MARKET) & F.col("price_per_share").isNotNull())
        .filter((F.col("shares") > 0) & F.col("transaction_date").isNotNull() & _stated())
        .groupBy(*pair, "transaction_code", "transaction_date", "price_per_share")
        .agg(F.sum("shares").alias("shares"))
        .select(
            *pair,
            (F.col("transaction_code") == "P").alias("is_purchase"),
            "price_per_share",
            "shares",
            F.unix_date("transaction_date").alias("day"),
            F.unix_date(F.add_months("transaction_date", 6)).alias("until"),
        )
    )
    in_order = trades.repartition(*pair).sortWithinPartitions(*pair, "day")
    return in_order.mapInPandas(_match_whole_spells, MATCHES).select(
        *pair,
        F.date_from_unix_date("bought").alias("bought_on"),
        "purchase_price",
        F.date_from_unix_date("sold").alias("sold_on"),
        "sale_price",
        "shares",
    )


def short_swing_profits(matches: DataFrame) -> DataFrame:
    """Per insider and issuer the matched shares and the profit that the issuer may reclaim."""
    gain = F.col("shares") * (F.col("sale_price") - F.col("purchase_price"))
    return matches.groupBy("owner_cik", "issuer_cik").agg(F.sum("shares").alias("matched_shares"), F.sum(gain).alias("profit"))
