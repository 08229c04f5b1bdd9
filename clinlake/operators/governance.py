"""Masking and per-role datasets.

These functions transform data; access itself is enforced by the storage and catalog that
hold their output. Masks are applied in the projection that produces a dataset, ahead of
any filter a reader adds, and stored source values never change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.masks import ADMIN_ROLE, ANALYST_ROLE, DOCTOR_ROLE, mask_email, mask_phone

PHONE_COLUMNS = ("phone",)
EMAIL_COLUMNS = ("email",)
CONTACT_COLUMNS = PHONE_COLUMNS + EMAIL_COLUMNS

# Tables every full-access role receives, in publication order.
PUBLISHED_TABLES = ("stg_patients_clean", "stg_patients_dirty", "stg_appointments", "stg_billing_clean",
                    "stg_billing_dirty", "patients_error", "billing_error", "patients_master", "billing_master",
                    "fact_appointment_cleaned", "dim_patient", "dim_doctor", "fact_appointment", "fact_billing")
DOCTOR_TABLES = ("fact_appointment", "doctor_patient_view")


def has_contacts(df: DataFrame) -> bool:
    return any(c in CONTACT_COLUMNS for c in df.columns)


def apply_masks(df: DataFrame, role: str) -> DataFrame:
    """Mask every phone and email column of ``df`` for ``role`` (admins see raw values)."""
    masks = {c: mask_phone(c, role) for c in PHONE_COLUMNS if c in df.columns}
    masks.update({c: mask_email(c, role) for c in EMAIL_COLUMNS if c in df.columns})
    return df.withColumns(masks) if masks else df


def doctor_patient_view(dim_patient: DataFrame) -> DataFrame:
    """Patient listing for doctors: identity, gender and place; no key, dates or contacts."""
    return dim_patient.select("patient_id", "full_name", "gender", "city", "state")


def role_datasets(tables: dict[str, DataFrame], role: str) -> dict[str, DataFrame]:
    """The datasets a role receives: doctors get two narrow ones, other roles every table."""
    if role == DOCTOR_ROLE:
        return {"fact_appointment": tables["fact_appointment"],
                "doctor_patient_view": doctor_patient_view(tables["dim_patient"])}
    return {name: apply_masks(tables[name], role) for name in PUBLISHED_TABLES}


def raw_contacts(sources: list[DataFrame]) -> DataFrame:
    """Every distinct non-NULL phone or email value of the given tables."""
    parts = [df.select(F.col(c).alias("value")) for df in sources for c in CONTACT_COLUMNS if c in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def count_contact_cells(published: dict[tuple[str, str], DataFrame]) -> DataFrame | None:
    """Per role, table and value how many phone or email cells hold it; None without such columns.

    Masked cells have few values, one of them in every row, so each is looked up once and not per cell.
    """
    counts = [df.where(F.col(c).isNotNull()).groupBy(F.lit(role).alias("role"), F.lit(table).alias("table_name"), F.col(c).alias("value"))
              .agg(F.count(F.lit(1)).alias("cells"))
              for (role, table), df in published.items() for c in CONTACT_COLUMNS if c in df.columns]
    return reduce(DataFrame.unionByName, counts) if counts else None


def contact_exposure_audit(spark: SparkSession, published: dict[tuple[str, str], DataFrame],
                           contacts: DataFrame) -> DataFrame:
    """Per published (role, table): cells of its phone/email columns equal to a raw contact."""
    cells = count_contact_cells(published)
    listing = spark.createDataFrame(list(published.keys()), "role string, table_name string")
    if cells is None:
        return listing.withColumn("leaked_values", F.lit(0).cast("long"))
    leaks = (cells.join(contacts, "value", "left_semi")
             .groupBy("role", "table_name").agg(F.sum("cells").alias("leaked_values")))
    return listing.join(leaks, ["role", "table_name"], "left").select(
        "role", "table_name", F.coalesce(F.col("leaked_values"), F.lit(0)).cast("long").alias("leaked_values"))


ROLES = (ANALYST_ROLE, DOCTOR_ROLE, ADMIN_ROLE)
