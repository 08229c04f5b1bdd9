"""Visits for research: no names, no contacts, and no patient who stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.star import dim_doctor_one_row
from clinlake.operators.visits import one_row_per_appointment

#: Patients who have to share each released combination of decade of birth, gender and state.
LEAST_GROUP = 10
TRAITS = ["birth_decade", "gender", "state"]


def patient_token(patient_id: Column, secret: str) -> Column:
    """A name for a patient that nobody can work out without the secret: a keyed hash (HMAC) of the id."""
    key = secret.encode().ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret may take 64 bytes at most")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(patient_id, "UTF-8")), 256))), 256)


def _group_sizes(patients: DataFrame) -> DataFrame:
    """``patients`` (one row each) with the number that share all traits, NULL counting as a value."""
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"key_{c}") for c in TRAITS]
    keys += [F.col(c).isNull().alias(f"no_{c}") for c in TRAITS]
    keyed = patients.select("*", F.struct(*keys).alias("traits"))
    sizes = keyed.groupBy("traits").agg(F.count(F.lit(1)).alias("size"))
    return keyed.join(sizes, "traits").drop("traits")


def research_visits(cleaned: DataFrame, patients_master: DataFrame, secret: str, least: int = LEAST_GROUP) -> DataFrame:
    """One row per completed visit of a known patient: token, month, department, decade of birth, gender and state.

    Where fewer than ``least`` patients share decade, gender and state, the state is withheld; visits of
    patients who still stand out are left out.
    """
    visits = one_row_per_appointment(cleaned).where(F.col("status") == "COMPLETED")
    seen = visits.select("patient_id").distinct()
    year = F.year("dob")
    patients = patients_master.join(seen, "patient_id", "left_semi").select(
        "patient_id", (year - year % 10).alias("birth_decade"), "gender", "state")
    withheld = _group_sizes(patients).withColumn("state", F.when(F.col("size") >= least, F.col("state"))).drop("size")
    released = _group_sizes(withheld).where(F.col("size") >= least)
    departments = dim_doctor_one_row(cleaned).select("doctor_id", "department")
    return visits.join(released, "patient_id").join(departments, "doctor_id", "left").select(
        patient_token(F.col("patient_id"), secret).alias("patient_token"), F.trunc("appt_date", "month").alias("visit_month"),
        "department", *TRAITS)
