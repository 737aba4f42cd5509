"""Link columns of the dashboard.  Every link is NULL when any part is NULL,
because Spark's ``concat`` propagates NULL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEC_ARCHIVES = "https://www.sec.gov/Archives/edgar/data/"
SEC_BROWSE = "https://www.sec.gov/cgi-bin/browse-edgar?action=getcompany&CIK="
QUOTE_PAGE = "https://finance.yahoo.com/quote/"


def _decimal(cik) -> Column:
    return F.col(cik).cast("string") if isinstance(cik, str) else cik.cast("string")


def issuer_link(cik="issuer_cik") -> Column:
    return F.concat(F.lit("/issuers/"), _decimal(cik))


def owner_link(cik="owner_cik") -> Column:
    return F.concat(F.lit("/owners/"), _decimal(cik))


def filing_link(cik="issuer_cik", accession="accession_number") -> Column:
    acc = F.col(accession)
    return F.concat(
        F.lit(SEC_ARCHIVES),
        _decimal(cik),
        F.lit("/"),
        F.replace(acc, F.lit("-"), F.lit("")),
        F.lit("/"),
        acc,
        F.lit("-index.htm"),
    )


def edgar_company_link(cik) -> Column:
    return F.concat(F.lit(SEC_BROWSE), _decimal(cik), F.lit("&type=4"))


def quote_link(symbol="issuer_symbol") -> Column:
    return F.concat(F.lit(QUOTE_PAGE), F.col(symbol))
