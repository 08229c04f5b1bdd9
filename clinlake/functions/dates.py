"""Date parsing rules.

Every parse matches the whole, untrimmed value against a fixed shape before Spark's
parser validates it, so ``"2001-04-03 junk"``, ``" 2001-04-03"`` and ``"2001"`` give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried, in order, when a value has no declared format: ISO, day-month-name-year
# with an English month abbreviation, and US month/day/year.
AUTO_FORMATS = (
    ("yyyy-MM-dd", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("dd-MMM-yyyy", r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"),
    ("MM/dd/yyyy", r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
)

DAY_FIRST_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_with(c: Column, fmt: str, shape: str) -> Column:
    # A cast reads this format as well, and several times faster.
    return F.when(c.rlike(shape), c.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(c, fmt))


def parse_date(c: Column | str) -> Column:
    """First of the automatic formats that matches the whole value as a valid date, else NULL."""
    c = _col(c)
    return F.coalesce(*[_parse_with(c, fmt, shape) for fmt, shape in AUTO_FORMATS])


def parse_day_first(c: Column | str) -> Column:
    """``dd/MM/yyyy`` when the value has exactly that shape and is a valid date, else NULL."""
    return _parse_with(_col(c), "dd/MM/yyyy", DAY_FIRST_SHAPE)


def is_impossible_day_first(c: Column | str) -> Column:
    """True when the value is shaped ``dd/dd/dddd`` but is not a valid day/month/year date."""
    c = _col(c)
    return c.rlike(DAY_FIRST_SHAPE) & F.try_to_date(c, "dd/MM/yyyy").isNull()


def parse_dob(c: Column | str) -> Column:
    """Birth date of the untrusted register: a valid day-first date wins, else the automatic formats."""
    c = _col(c)
    return F.coalesce(parse_day_first(c), parse_date(c))
