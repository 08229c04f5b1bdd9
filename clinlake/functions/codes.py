"""Normalisation of coded values: gender, phone, email, payment mode and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.text import trim_spaces, upper_trim

# Accepted payment modes after trim and upper case; anything else is UNKNOWN.
PAYMENT_MODES = ("CASH", "CARD", "UPI", "INSURANCE")
# Accepted appointment statuses after trim and upper case; anything else is UNKNOWN.
APPOINTMENT_STATUSES = ("SCHEDULED", "COMPLETED", "CANCELLED", "NO-SHOW")
UNKNOWN = "UNKNOWN"

# A valid mobile number: exactly ten ASCII digits, the first one 6 to 9.
PHONE_SHAPE = r"\A[6-9][0-9]{9}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_gender(c: Column | str) -> Column:
    """M or MALE gives MALE, F or FEMALE gives FEMALE (after trim and upper case); else UNKNOWN."""
    u = upper_trim(_col(c))
    return (F.when(u.isin("M", "MALE"), F.lit("MALE"))
            .when(u.isin("F", "FEMALE"), F.lit("FEMALE"))
            .otherwise(F.lit(UNKNOWN)))


def validate_phone(c: Column | str) -> Column:
    """The raw value if it is a valid ten-digit mobile number, untrimmed; else NULL."""
    c = _col(c)
    return F.when(c.rlike(PHONE_SHAPE), c)


def normalize_email(c: Column | str, repair: bool = False) -> Column:
    """Trim and lower-case; with ``repair`` each ``[at]`` becomes ``@``. No validation."""
    e = F.lower(trim_spaces(_col(c)))
    if repair:
        e = F.replace(e, F.lit("[at]"), F.lit("@"))
    return e


def _closed_set(c: Column, allowed: tuple[str, ...]) -> Column:
    u = upper_trim(c)
    return F.when(u.isin(*allowed), u).otherwise(F.lit(UNKNOWN))


def normalize_payment_mode(c: Column | str) -> Column:
    """Trim and upper-case, keeping only the accepted payment modes; else UNKNOWN."""
    return _closed_set(_col(c), PAYMENT_MODES)


def normalize_status(c: Column | str) -> Column:
    """Trim and upper-case, keeping only the accepted appointment statuses; else UNKNOWN."""
    return _closed_set(_col(c), APPOINTMENT_STATUSES)


def payment_type(c: Column | str) -> Column:
    """INSURANCE for insurance payments, SELF_PAY for everything else, NULL included."""
    return F.when(_col(c) == "INSURANCE", F.lit("INSURANCE")).otherwise(F.lit("SELF_PAY"))
