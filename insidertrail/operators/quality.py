"""Data-quality checks of the models.

Each check returns its violating rows; an empty result passes.  The quality
report runs all fifteen and decides whether the marts may be published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insidertrail.operators.models import implausible
from insidertrail.schemas import LINE_KEY

# Columns each model promises are always filled, in report order.
NOT_NULL = (
    ("staging", ("accession_number", "issuer_cik", "transaction_date")),
    ("insider_flows", ("issuer_cik", "net_flow")),
    ("owner_transactions", ("issuer_cik", "owner_cik", "is_first_buy")),
    ("index_levels", ("date", "close")),
)
ACCEPTED_ACQUIRED_DISPOSED = ("A", "D")


def check_not_null(staged: DataFrame, flows: DataFrame, txns: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per checked column with its NULL count: a single aggregate
    pass per model, unpivoted."""
    frames = {"staging": staged, "insider_flows": flows, "owner_transactions": txns, "index_levels": levels}
    parts = []
    for order, (model, cols) in enumerate(NOT_NULL):
        counts = frames[model].agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols]
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.select(
                F.lit(model).alias("model"),
                F.lit(order).alias("_o"),
                F.expr(f"stack({len(cols)}, {pairs}) as (column_name, violations)"),
            )
        )
    return reduce(DataFrame.unionByName, parts).drop("_o")


def check_unique(levels: DataFrame, column: str = "date") -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with n."""
    return (
        levels.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .filter(F.col("n") > 1)
    )


def check_accepted_values(staged: DataFrame, column: str = "acquired_disposed", values=ACCEPTED_ACQUIRED_DISPOSED) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (compared exactly), with n."""
    return (
        staged.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def check_supersession(staged: DataFrame) -> DataFrame:
    """Line keys still holding more than one staging row."""
    return (
        staged.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .filter(F.col("n") > 1)
    )


def check_first_buy(txns: DataFrame) -> DataFrame:
    """(owner_cik, issuer_cik, violation) where the first-buy flags break the
    rule: flagged rows are exactly the P rows on the pair's earliest P date.

    One aggregate per pair gives E (earliest P date) and the flag summary;
    the per-row test joins that aggregate back, so no pair is ever held whole.
    """
    code_p = F.col("transaction_code") == "P"
    flagged = F.col("is_first_buy")
    pairs = txns.groupBy("owner_cik", "issuer_cik").agg(
        F.min(F.when(code_p, F.col("transaction_date"))).alias("_e"),
        F.count_if(code_p).alias("_p"),
        F.count_if(code_p & flagged).alias("_pf"),
        F.min(F.when(code_p & flagged, F.col("transaction_date"))).alias("_fmin"),
        F.max(F.when(code_p & flagged, F.col("transaction_date"))).alias("_fmax"),
        F.count_if(~F.col("transaction_code").eqNullSafe(F.lit("P")) & flagged).alias("_nf"),
    )
    bad_p = pairs.filter(
        (F.col("_p") > 0)
        & (
            (F.col("_pf") == 0)
            | ~F.col("_fmin").eqNullSafe(F.col("_e"))
            | ~F.col("_fmax").eqNullSafe(F.col("_e"))
        )
    ).select("owner_cik", "issuer_cik", F.lit("bad_p_flagging").alias("violation"))
    non_p = pairs.filter(F.col("_nf") > 0).select(
        "owner_cik", "issuer_cik", F.lit("non_p_flagged").alias("violation")
    )
    firsts = pairs.filter(F.col("_p") > 0).select(
        F.col("owner_cik").alias("_o"), F.col("issuer_cik").alias("_i"), "_e"
    )
    p_rows = txns.filter(code_p)
    missed = (
        p_rows.join(
            firsts,
            p_rows["owner_cik"].eqNullSafe(firsts["_o"]) & p_rows["issuer_cik"].eqNullSafe(firsts["_i"]),
        )
        .filter(F.col("transaction_date").eqNullSafe(F.col("_e")) & ~F.coalesce(flagged, F.lit(False)))
        .select("owner_cik", "issuer_cik", F.lit("earliest_p_not_flagged").alias("violation"))
        .distinct()
    )
    return bad_p.unionByName(non_p).unionByName(missed)


def check_no_implausible(txns: DataFrame) -> DataFrame:
    """Owner-mart rows that still meet the implausibility thresholds."""
    return txns.filter(implausible()).select(
        "accession_number", "issuer_cik", "owner_cik", "transaction_date", "transaction_code",
        "shares", "price_per_share",
    )


CHECK_NAMES = [f"not_null:{m}.{c}" for m, cols in NOT_NULL for c in cols] + [
    "unique:index_levels.date",
    "accepted_values:staging.acquired_disposed",
    "supersession:staging",
    "first_buy:owner_transactions",
    "no_implausible:owner_transactions",
]


def counts_while_writing(model: str) -> list[Column]:
    """The checks of a model that are plain counts of its rows, named for the
    check, to be observed while the model is written."""
    counts = {f"not_null:{model}.{c}": F.col(c).isNull() for m, cols in NOT_NULL if m == model for c in cols}
    if model == "staging":
        code = F.col("acquired_disposed")
        counts["accepted_values:staging.acquired_disposed"] = code.isNotNull() & ~code.isin(*ACCEPTED_ACQUIRED_DISPOSED)
    if model == "owner_transactions":
        counts["no_implausible:owner_transactions"] = implausible()
    return [F.count_if(bad).alias(name) for name, bad in counts.items()]


def quality_report(
    staged: DataFrame, flows: DataFrame, txns: DataFrame, levels: DataFrame, counts: dict[str, int] | None = None
) -> DataFrame:
    """Fifteen rows (check_name, violations, passed), in a fixed order.

    ``counts`` holds what ``counts_while_writing`` found for each check; those
    checks then read nothing.  Only bad codes are read again, to count each once.
    """
    counts = dict(counts or {})
    if counts.get("accepted_values:staging.acquired_disposed"):
        del counts["accepted_values:staging.acquired_disposed"]

    def counted(name, df):
        return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    checks = {
        "unique:index_levels.date": lambda: check_unique(levels),
        "accepted_values:staging.acquired_disposed": lambda: check_accepted_values(staged),
        "supersession:staging": lambda: check_supersession(staged),
        "first_buy:owner_transactions": lambda: check_first_buy(txns),
        "no_implausible:owner_transactions": lambda: check_no_implausible(txns),
    }
    parts = [counted(name, check()) for name, check in checks.items() if name not in counts]
    if counts:
        parts.append(staged.sparkSession.createDataFrame(list(counts.items()), "check_name string, violations long"))
    if any(name.startswith("not_null:") and name not in counts for name in CHECK_NAMES):
        parts.append(
            check_not_null(staged, flows, txns, levels)
            .select(F.concat(F.lit("not_null:"), "model", F.lit("."), "column_name").alias("check_name"), "violations")
            .filter(~F.col("check_name").isin(*counts))
        )
    report = reduce(DataFrame.unionByName, parts)
    order = F.array_position(F.array(*[F.lit(n) for n in CHECK_NAMES]), F.col("check_name"))
    return report.select(
        "check_name", "violations", (F.col("violations") == 0).alias("passed")
    ).orderBy(order)
