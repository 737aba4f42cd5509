"""Strict text-to-value rules shared by the parsers.

Casting alone is too lenient (``CAST`` accepts ``1d``, ``NaN``, ``inf`` and
``2021-03`` as values), so text is validated by pattern first.  Stripping
removes every kind of white space, not just spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation, optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Every character Python's str.strip removes: ASCII and Unicode white space
# and the ASCII information separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.trim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True for NULL or white-space-only text."""
    return c.isNull() | (strip(c) == "")


def blank_to_null(c: Column) -> Column:
    s = strip(c)
    return F.when(s != "", s)


def folded(c: Column) -> Column:
    """Text without its white space and differences of case, for comparison."""
    return F.lower(F.upper(F.translate(c, WHITESPACE, "")))


def number_ok(c: Column) -> Column:
    """NULL text is fine (absent); present text must be a plain number."""
    return c.isNull() | c.rlike(NUMBER_PATTERN)


def to_number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def integer_ok(c: Column) -> Column:
    return c.isNull() | (c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull())


def to_integer(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL when malformed or nonexistent."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
