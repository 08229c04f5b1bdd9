"""Staging table layouts and readers.

Staging tables hold every field as a nullable string, exactly as loaded by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PATIENT_COLUMNS = ("patient_id", "full_name", "dob", "gender", "phone", "email", "city", "state",
                   "registration_date")
APPOINTMENT_COLUMNS = ("appt_id", "appt_date", "patient_id", "doctor_id", "doctor_name", "department",
                       "slot", "status")
BILLING_COLUMNS = ("bill_id", "bill_date", "patient_id", "service_code", "service_desc", "department",
                   "gross_amount", "discount_amount", "tax_amount", "net_amount", "payment_mode",
                   "insurer_name")

STAGING_LAYOUTS = {
    "stg_patients_clean": PATIENT_COLUMNS,
    "stg_patients_dirty": PATIENT_COLUMNS,
    "stg_appointments": APPOINTMENT_COLUMNS,
    "stg_billing_clean": BILLING_COLUMNS,
    "stg_billing_dirty": BILLING_COLUMNS,
}

ID_COLUMNS = {
    "stg_patients_clean": "patient_id",
    "stg_patients_dirty": "patient_id",
    "stg_appointments": "appt_id",
    "stg_billing_clean": "bill_id",
    "stg_billing_dirty": "bill_id",
}


def string_schema(columns) -> StructType:
    """All-string, all-nullable schema for a staging layout."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str, name: str, stored_as: str | None = None) -> DataFrame:
    """Read a staging table with its declared all-string layout, in declared column order."""
    cols = STAGING_LAYOUTS[name]
    df = read_table(spark, folder, stored_as or name)
    return df.select(*[F.col(c).cast(StringType()).alias(c) for c in cols])
