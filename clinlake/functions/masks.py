"""Role-dependent masks for contact columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN_ROLE = "ADMIN_ROLE"
ANALYST_ROLE = "ANALYST_ROLE"
DOCTOR_ROLE = "DOCTOR_ROLE"

PHONE_MASK_PREFIX = "XXXXXX"
EMAIL_MASK = "***@***.com"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(c: Column | str, role: str) -> Column:
    """Admins see the phone; others see XXXXXX and its last four characters (NULL stays NULL)."""
    c = _col(c)
    if role == ADMIN_ROLE:
        return c
    return F.concat(F.lit(PHONE_MASK_PREFIX), F.right(c, F.lit(4)))


def mask_email(c: Column | str, role: str) -> Column:
    """Admins see the email; others see a constant placeholder on every row, NULL included."""
    c = _col(c)
    if role == ADMIN_ROLE:
        return c
    return F.lit(EMAIL_MASK)
