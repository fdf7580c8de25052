"""Strict text-to-type parsing for till exports.

Each parser returns the typed value, or NULL when the text does not parse.
Together with `parses_or_null` this tells a genuinely missing field (NULL
stays NULL) from a field that is present but malformed (quarantined).
The shape of the text is checked with a regular expression first, because
Spark's casts are lenient (they trim blanks, accept exponents, and the date
parser accepts a three-digit day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
DAY_FIRST_DATE_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
DAY_FIRST_DATE_PATTERN = "d-M-yyyy"

MONEY = "decimal(18,4)"
FRACTION = "decimal(18,6)"


def parse_int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_decimal(c: Column, dtype: str = MONEY) -> Column:
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def parse_day_first_date(c: Column) -> Column:
    """d-M-yyyy with one or two digits for day and month; impossible days are NULL."""
    return F.when(c.rlike(DAY_FIRST_DATE_TEXT), F.try_to_date(c, DAY_FIRST_DATE_PATTERN))


def strip_percent(c: Column) -> Column:
    """Removes every % sign; empty text becomes NULL."""
    return F.nullif(F.replace(c, F.lit("%"), F.lit("")), F.lit(""))


def parse_percent_fraction(c: Column) -> Column:
    """'82.35%' -> 0.823500 (a fraction with 6 places)."""
    points = parse_decimal(strip_percent(c), "decimal(30,10)")
    return (points / F.lit(100).cast("decimal(3,0)")).cast(FRACTION)


def parse_percent(c: Column, as_fraction: bool = True) -> Column:
    """A percentage text such as '82.35%': a fraction (0.823500) or, with
    `as_fraction=False`, the points as a double (82.35)."""
    if as_fraction:
        return parse_percent_fraction(c)
    return parse_decimal(strip_percent(c), "decimal(30,10)").cast("double")


def parses_or_null(raw: Column, parsed: Column) -> Column:
    """True when the field is NULL in the input or parses; never NULL itself."""
    return raw.isNull() | parsed.isNotNull()
