"""Fixed schemas of every stored and landed table.

Nothing is ever inferred: each read passes one of these ``StructType``s.
"""

from pyspark.sql import types as T

_S, _B, _D, _I, _L, _F, _TS = (
    T.StringType(),
    T.BooleanType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw lake: one row per non-derivative transaction line; filed_date is the
# load partition (the day whose index listed the filing).
LAKE_COLUMNS = (
    ("accession_number", _S),
    ("is_amendment", _B),
    ("period_of_report", _D),
    ("issuer_cik", _L),
    ("issuer_name", _S),
    ("issuer_symbol", _S),
    ("owner_cik", _L),
    ("owner_name", _S),
    ("is_director", _B),
    ("is_officer", _B),
    ("is_ten_percent_owner", _B),
    ("officer_title", _S),
    ("transaction_seq", _I),
    ("security_title", _S),
    ("transaction_date", _D),
    ("transaction_code", _S),
    ("shares", _F),
    ("price_per_share", _F),
    ("acquired_disposed", _S),
    ("shares_owned_after", _F),
    ("ownership_form", _S),
    ("filed_date", _D),
)
LAKE = _struct(*LAKE_COLUMNS)
LAKE_NAMES = [n for n, _ in LAKE_COLUMNS]

# Key of amendment resolution: one surviving row per transaction line.
LINE_KEY = [
    "issuer_cik",
    "owner_cik",
    "period_of_report",
    "transaction_seq",
    "transaction_date",
    "transaction_code",
]

INDEX_SEGMENTS = _struct(
    ("filed_date", _D), ("segment", _L), ("status", _I), ("fetched_at", _TS), ("body", _S)
)
LISTINGS = _struct(
    ("filed_date", _D), ("filing_dir", _S), ("status", _I), ("fetched_at", _TS), ("body", _S)
)
FILING_DOCUMENTS = _struct(
    ("filed_date", _D),
    ("filing_dir", _S),
    ("name", _S),
    ("status", _I),
    ("fetched_at", _TS),
    ("body", _S),
)
MARKET_DOWNLOADS = _struct(
    ("download_id", _L), ("fetched_at", _TS), ("status", _I), ("body", _S)
)
PARTITION_STATUS = _struct(
    ("filed_date", _D),
    ("rows", _L),
    ("filings_attempted", _L),
    ("unparseable_filings", _L),
    ("skip_rate", _F),
    ("written_at", _TS),
)
INDEX_LEVELS = _struct(("date", _D), ("close", _F))

TRANSACTION = _struct(
    ("security_title", _S),
    ("transaction_date", _D),
    ("transaction_code", _S),
    ("shares", _F),
    ("price_per_share", _F),
    ("acquired_disposed", _S),
    ("shares_owned_after", _F),
    ("ownership_form", _S),
)

# Header fields of a parsed filing, in lake order (transaction fields follow).
FILING_HEADER = [
    "is_amendment",
    "period_of_report",
    "issuer_cik",
    "issuer_name",
    "issuer_symbol",
    "owner_cik",
    "owner_name",
    "is_director",
    "is_officer",
    "is_ten_percent_owner",
    "officer_title",
]
TRANSACTION_FIELDS = [f.name for f in TRANSACTION.fields]

# Quarantine beside the lake: index entries of written dates whose filing
# could not be read, with the deciding reason.
QUARANTINE = _struct(
    ("segment", _L),
    ("line_no", _I),
    ("accession_number", _S),
    ("filing_dir", _S),
    ("reason", _S),
    ("filed_date", _D),
)

FILING_HEADERS = _struct(*[(n, t) for n, t in LAKE_COLUMNS if n in {"accession_number", "filed_date", *FILING_HEADER}])

# Derivative lines have the lake's columns and the price of conversion or exercise.
DERIVATIVES = _struct(*LAKE_COLUMNS[:-1], ("exercise_price", _F), LAKE_COLUMNS[-1])

# The public freshness record.
FRESHNESS = _struct(
    ("partition", _S),
    ("rows", _L),
    ("filings_attempted", _L),
    ("unparseable_filings", _L),
    ("skip_rate", _F),
    ("written_at", _S),
)
