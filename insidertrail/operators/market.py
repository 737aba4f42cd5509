"""Market-index downloads: CSV parsing, error report and snapshot choice.

A download is CSV with header ``observation_date,SP500`` and LF or CRLF line
ends.  Holidays carry ``.`` and the newest value may be blank; those lines are
dropped.  Any other non-numeric value or a bad date makes the whole download an
error, which yields no rows.  Bodies are exploded into lines once; each line is
assessed by plain column expressions, and one small aggregate per download
(combined map-side) decides whether the download is usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insidertrail.functions import values as V

HEADER = "observation_date,SP500"
HOLIDAY_MARKER = "."
MIN_ROWS = 1000


def download_lines(downloads: DataFrame) -> DataFrame:
    """One row per line of each status-200 body, assessed: (download_id,
    fetched_at, line_no, is_header_ok, kept, bad, date, close)."""
    lines = downloads.filter(F.col("status") == 200).select(
        "download_id",
        "fetched_at",
        F.posexplode_outer(F.split(F.col("body"), "\n")).alias("line_no", "raw"),
    )
    line = F.regexp_replace(F.col("raw"), "\r$", "")
    staged = lines.select(
        "download_id",
        "fetched_at",
        "line_no",
        line.alias("l"),
        F.instr(line, ",").alias("comma"),
    )
    # Each text piece is computed once, in its own projection, and the flags
    # below read the materialised columns instead of repeating the regexes.
    pieces = staged.select(
        "download_id",
        "fetched_at",
        "line_no",
        "comma",
        (F.col("line_no") == 0).alias("is_first"),
        ((F.col("line_no") > 0) & ~V.is_blank(F.col("l"))).alias("data"),
        V.strip(F.col("l")).alias("stripped"),
        V.strip(F.substring_index(F.col("l"), ",", 1)).alias("date_text"),
        V.strip(F.substring_index(F.expr("substring(l, comma + 1)"), ",", 1)).alias("value"),
    )
    value = F.col("value")
    assessed = pieces.select(
        "download_id",
        "fetched_at",
        "line_no",
        (F.col("is_first") & (F.col("stripped") == HEADER)).alias("is_header_ok"),
        (F.col("data") & (F.col("comma") > 0) & (value != "") & (value != HOLIDAY_MARKER)).alias("kept"),
        (F.col("data") & (F.col("comma") == 0)).alias("no_value"),
        value.rlike(V.NUMBER_PATTERN).alias("numeric"),
        "value",
        V.iso_date(F.col("date_text")).alias("date"),
    )
    bad = F.col("no_value") | (F.col("kept") & (~F.col("numeric") | F.col("date").isNull()))
    return assessed.select(
        "download_id",
        "fetched_at",
        "line_no",
        "is_header_ok",
        "kept",
        bad.alias("bad"),
        "date",
        F.when(F.col("kept") & F.col("numeric"), F.col("value").try_cast("double")).alias("close"),
    )


def _error_column():
    error = (
        F.when(~F.coalesce(F.col("_header"), F.lit(False)), F.lit("bad header"))
        .when(F.col("_bad"), F.lit("bad value or date"))
    )
    return error


def _assessment(lines: DataFrame) -> DataFrame:
    """One row per download: error (NULL when usable), kept rows, latest date."""
    per = lines.groupBy("download_id").agg(
        F.max("is_header_ok").alias("_header"),
        F.max("bad").alias("_bad"),
        F.count_if("kept").cast("long").alias("_rows"),
        F.max(F.when(F.col("kept"), F.col("date"))).alias("_latest"),
    )
    return per.select("download_id", _error_column().alias("error"), "_rows", "_latest")


def parse_index_levels(downloads: DataFrame) -> DataFrame:
    """(download_id, date, close) per kept line of each good status-200
    download; an erroneous download yields no rows; repeats are kept.

    The assessment is a window over each download's lines; the lines are already
    partitioned by download, so it needs no further exchange and each body is
    parsed once.
    """
    w = Window.partitionBy("download_id")
    lines = download_lines(downloads).select(
        "*",
        F.max("is_header_ok").over(w).alias("_header"),
        F.max("bad").over(w).alias("_bad"),
    )
    return lines.filter(F.col("kept") & _error_column().isNull()).select("download_id", "date", "close")


def index_download_report(downloads: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row per download in arrival order: whether it replaces the stored
    series, why not, and (when accepted) its row count and latest date."""
    return _report(downloads, min_rows).orderBy("fetched_at", "download_id")


def _report(downloads: DataFrame, min_rows: int) -> DataFrame:
    assessed = _assessment(download_lines(downloads))
    rep = downloads.select("download_id", "fetched_at", "status").join(assessed, "download_id", "left")
    reason = (
        F.when(F.col("status") != 200, F.lit("failed download"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("_rows") < min_rows, F.lit("too short"))
    )
    accepted = reason.isNull()
    return rep.select(
        "download_id",
        "fetched_at",
        "status",
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, F.col("_rows")).alias("rows"),
        F.when(accepted, F.col("_latest")).alias("latest_date"),
    )


def download_errors(downloads: DataFrame) -> DataFrame:
    """Status-200 downloads that are errors, with the reason."""
    return _assessment(download_lines(downloads)).filter(F.col("error").isNotNull()).select(
        "download_id", "error"
    )


def latest_accepted_levels(downloads: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The series left after replaying the downloads in arrival order: the
    rows of the last accepted download (each acceptance replaces the series
    whole, refusals keep it), or no rows when none qualified.

    Every download is assessed once; only the chosen one is parsed again for
    its rows (the choice is a single row, broadcast into a semi-join on the
    raw downloads).
    """
    report = _report(downloads, min_rows).filter("accepted")
    last = report.agg(
        F.max_by("download_id", F.struct("fetched_at", "download_id")).alias("download_id")
    ).filter(F.col("download_id").isNotNull())
    chosen = downloads.join(F.broadcast(last), "download_id", "left_semi")
    return download_lines(chosen).filter("kept").select("date", "close")
