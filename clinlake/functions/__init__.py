"""Column -> Column rules. Everything here is a built-in Spark expression (no Python UDF)."""

from clinlake.functions.text import trim_spaces, title_case, tidy_title, upper_trim
from clinlake.functions.dates import parse_date, parse_day_first, is_impossible_day_first, parse_dob
from clinlake.functions.numbers import parse_amount, non_negative, recompute_net, exact_ratio
from clinlake.functions.codes import (
    normalize_gender,
    validate_phone,
    normalize_email,
    normalize_payment_mode,
    normalize_status,
    payment_type,
)
from clinlake.functions.masks import mask_phone, mask_email, ADMIN_ROLE, ANALYST_ROLE, DOCTOR_ROLE

__all__ = [
    "trim_spaces", "title_case", "tidy_title", "upper_trim",
    "parse_date", "parse_day_first", "is_impossible_day_first", "parse_dob",
    "parse_amount", "non_negative", "recompute_net", "exact_ratio",
    "normalize_gender", "validate_phone", "normalize_email", "normalize_payment_mode",
    "normalize_status", "payment_type",
    "mask_phone", "mask_email", "ADMIN_ROLE", "ANALYST_ROLE", "DOCTOR_ROLE",
]
