"""Cleansing and quarantine of the staging tables.

Each cleanser is one ``where`` plus one ``select`` of column rules: a narrow, codegen-only
stage that Spark fuses with the scan. Ids pass through untouched. The quarantine jobs copy
suspicious raw rows; they do not remove them from the cleaned output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import (normalize_email, normalize_gender, normalize_payment_mode,
                                      normalize_status, validate_phone)
from clinlake.functions.dates import is_impossible_day_first, parse_date, parse_dob
from clinlake.functions.numbers import non_negative, parse_amount, recompute_net
from clinlake.functions.text import tidy_title, trim_spaces, upper_trim

TRUSTED = "clean_source"
UNTRUSTED = "dirty_source"

CLEAN_PATIENT_COLUMNS = ("patient_id", "full_name", "dob", "gender", "phone", "email", "city", "state",
                         "registration_date", "data_source")
CLEAN_BILLING_COLUMNS = ("bill_id", "bill_date", "patient_id", "service_code", "service_desc", "department",
                         "gross_amount", "discount_amount", "tax_amount", "net_amount", "payment_mode",
                         "insurer_name", "data_source")
CLEAN_APPOINTMENT_COLUMNS = ("appt_id", "appt_date", "patient_id", "doctor_id", "doctor_name", "department",
                             "slot", "status")


def clean_patients_dirty(stg: DataFrame) -> DataFrame:
    """Untrusted register: validate phones, repair ``[at]`` in emails, day-first birth dates."""
    return stg.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id"),
        trim_spaces("full_name").alias("full_name"),
        parse_dob("dob").alias("dob"),
        normalize_gender("gender").alias("gender"),
        validate_phone("phone").alias("phone"),
        normalize_email("email", repair=True).alias("email"),
        tidy_title("city").alias("city"),
        tidy_title("state").alias("state"),
        parse_date("registration_date").alias("registration_date"),
        F.lit(UNTRUSTED).alias("data_source"),
    )


def clean_patients_trusted(stg: DataFrame) -> DataFrame:
    """Trusted register: lighter rules; the phone is kept as supplied and emails are not repaired."""
    return stg.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id"),
        trim_spaces("full_name").alias("full_name"),
        parse_date("dob").alias("dob"),
        normalize_gender("gender").alias("gender"),
        F.col("phone"),
        normalize_email("email").alias("email"),
        tidy_title("city").alias("city"),
        tidy_title("state").alias("state"),
        parse_date("registration_date").alias("registration_date"),
        F.lit(TRUSTED).alias("data_source"),
    )


def _billing_text(stg: DataFrame):
    return [
        F.col("bill_id"),
        parse_date("bill_date").alias("bill_date"),
        F.col("patient_id"),
        upper_trim("service_code").alias("service_code"),
        trim_spaces("service_desc").alias("service_desc"),
        tidy_title("department").alias("department"),
    ]


def clean_billing_dirty(stg: DataFrame, scale: int = 2) -> DataFrame:
    """Untrusted bills: negative amounts become NULL and the net is recomputed from its parts."""
    parsed = stg.where(F.col("bill_id").isNotNull()).select(
        *_billing_text(stg),
        non_negative(parse_amount("gross_amount", scale)).alias("gross_amount"),
        non_negative(parse_amount("discount_amount", scale)).alias("discount_amount"),
        non_negative(parse_amount("tax_amount", scale)).alias("tax_amount"),
        F.col("payment_mode"), F.col("insurer_name"),
    )
    return parsed.select(
        *CLEAN_BILLING_COLUMNS[:9],
        recompute_net(F.col("gross_amount"), F.col("discount_amount"), F.col("tax_amount"), scale).alias("net_amount"),
        normalize_payment_mode("payment_mode").alias("payment_mode"),
        trim_spaces("insurer_name").alias("insurer_name"),
        F.lit(UNTRUSTED).alias("data_source"),
    )


def clean_billing_trusted(stg: DataFrame, scale: int = 2) -> DataFrame:
    """Trusted bills: all four amounts parsed as supplied (negatives and the net kept)."""
    return stg.where(F.col("bill_id").isNotNull()).select(
        *_billing_text(stg),
        parse_amount("gross_amount", scale).alias("gross_amount"),
        parse_amount("discount_amount", scale).alias("discount_amount"),
        parse_amount("tax_amount", scale).alias("tax_amount"),
        parse_amount("net_amount", scale).alias("net_amount"),
        upper_trim("payment_mode").alias("payment_mode"),
        trim_spaces("insurer_name").alias("insurer_name"),
        F.lit(TRUSTED).alias("data_source"),
    )


def clean_appointments(stg: DataFrame) -> DataFrame:
    """Appointment export: needs both ids; repeats are kept (no deduplication)."""
    return stg.where(F.col("appt_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        F.col("appt_id"),
        parse_date("appt_date").alias("appt_date"),
        F.col("patient_id"),
        F.col("doctor_id"),
        tidy_title("doctor_name").alias("doctor_name"),
        tidy_title("department").alias("department"),
        trim_spaces("slot").alias("slot"),
        normalize_status("status").alias("status"),
    )


def quarantine_patients(stg: DataFrame) -> DataFrame:
    """Raw untrusted patient rows with no id or an impossible day-first birth date."""
    return stg.where(F.col("patient_id").isNull() | is_impossible_day_first("dob"))


def quarantine_billing(stg: DataFrame, scale: int = 2) -> DataFrame:
    """Raw untrusted bill rows with no id or a negative gross amount."""
    return stg.where(F.col("bill_id").isNull() | (parse_amount("gross_amount", scale) < 0))
