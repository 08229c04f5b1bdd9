"""KPIs over cleaned appointments that count each appointment, doctor and visit once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.numbers import exact_ratio
from clinlake.operators.star import dim_doctor_one_row

#: Of several rows of an appointment, the one with the first of these statuses stands for it.
STATUS_ORDER = ("COMPLETED", "NO-SHOW", "CANCELLED", "SCHEDULED", "UNKNOWN")


def one_row_per_appointment(cleaned: DataFrame) -> DataFrame:
    """appt_id, appt_date, doctor_id, patient_id and status of the row that stands for each appointment."""
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("status")), F.lit(0))
    values = ["appt_date", "doctor_id", "patient_id"]
    order = F.struct(F.when(rank > 0, rank).otherwise(len(STATUS_ORDER) + 1).alias("rank"),
                     *(x for c in values for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))), F.col("status"))
    picked = cleaned.groupBy("appt_id").agg(F.min(order).alias("row"))
    return picked.select("appt_id", *(f"row.{c}" for c in (*values, "status")))


def _counts() -> tuple:
    status = F.col("status")
    return F.count(F.lit(1)), F.count_if(status == "COMPLETED"), F.count_if(status == "NO-SHOW")


def dept_appt_summary_exact(cleaned: DataFrame) -> DataFrame:
    """Per department: appointments, completed visits, no-shows and completion rate, each appointment once.

    The department is the usual one of the doctor; appointments without one form a NULL group.
    """
    total, completed, missed = _counts()
    per_doctor = one_row_per_appointment(cleaned).groupBy("doctor_id").agg(
        total.alias("total"), completed.alias("completed"), missed.alias("missed"))
    departments = dim_doctor_one_row(cleaned).select("doctor_id", "department")
    summed = per_doctor.join(departments, "doctor_id", "left").groupBy("department").agg(
        F.sum("total").alias("total_appointments"), F.sum("completed").alias("completed_visits"),
        F.sum("missed").alias("no_shows"))
    return summed.select("*", exact_ratio(F.col("completed_visits") * 100, F.col("total_appointments")).alias("completion_rate"))


def daily_opd_trend_exact(cleaned: DataFrame) -> DataFrame:
    """Per date, in order with NULL last: appointments, no-shows and appointments per doctor, each counted once."""
    total, _, missed = _counts()
    per_doctor = one_row_per_appointment(cleaned).groupBy("appt_date", "doctor_id").agg(total.alias("n"), missed.alias("missed"))
    per_day = per_doctor.groupBy("appt_date").agg(
        F.sum("n").alias("total_visits"), F.sum("missed").alias("no_shows"), F.count("doctor_id").alias("doctors"))
    return per_day.select(
        "appt_date", "total_visits", "no_shows",
        exact_ratio(F.col("total_visits"), F.col("doctors")).alias("avg_appointments_per_doctor"),
    ).orderBy(F.col("appt_date").asc_nulls_last())


def readmission_within_30_days(cleaned: DataFrame) -> DataFrame:
    """Per department: patients with a completed visit and how many came back 1 to 30 days later.

    Several appointments of a patient in a department on one day are one visit.
    """
    visits = cleaned.where((F.col("status") == "COMPLETED") & F.col("appt_date").isNotNull()).select(
        "patient_id", "department", "appt_date").distinct()
    later = F.lead("appt_date").over(Window.partitionBy("patient_id", "department").orderBy("appt_date"))
    followed = F.col("patient_id").isNotNull() & F.coalesce(F.date_diff(later, "appt_date") <= 30, F.lit(False))
    per_patient = visits.withColumn("followed", followed).groupBy("patient_id", "department").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("followed").alias("followed"))
    summed = per_patient.groupBy("department").agg(
        F.count("patient_id").alias("patients"), F.count_if(F.col("followed") > 0).alias("readmitted_patients"),
        F.sum("visits").alias("visits"), F.sum("followed").alias("followed_visits"))
    return summed.select("*", exact_ratio(F.col("readmitted_patients") * 100, F.col("patients")).alias("readmission_rate"))


def link_bills_to_visits(billing_master: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Each master bill with the latest completed visit of its patient on or before the bill's date.

    Of several appointments on that date the smallest appt_id is taken. Bills without such a visit, a
    patient or a date stay, unlinked, so amounts still add up. Visits and bills are first reduced to one
    row per patient and day, so that a pass over a patient's days in order finds the visits: a patient
    with very many bills has few days, and no range of dates is joined.
    """
    visits = cleaned.where((F.col("status") == "COMPLETED") & F.col("appt_date").isNotNull()).groupBy(
        "patient_id", F.col("appt_date").alias("day")).agg(F.min("appt_id").alias("appt_id"))
    billed = billing_master.where(F.col("patient_id").isNotNull() & F.col("bill_date").isNotNull()).select(
        "patient_id", F.col("bill_date").alias("day"), F.lit(None).cast("string").alias("appt_id")).distinct()
    days = visits.unionByName(billed).groupBy("patient_id", "day").agg(F.max("appt_id").alias("appt_id"))
    visit = F.when(F.col("appt_id").isNotNull(), F.struct("appt_id", F.col("day").alias("visit_date")))
    latest = F.last(visit, ignorenulls=True).over(Window.partitionBy("patient_id").orderBy("day"))
    linked = days.select("patient_id", F.col("day").alias("bill_date"), latest.alias("visit")).where(F.col("visit").isNotNull())
    return billing_master.select("bill_id", "patient_id", "bill_date", "net_amount").join(
        linked, ["patient_id", "bill_date"], "left").select(
        "bill_id", "patient_id", "bill_date", "net_amount", "visit.appt_id", "visit.visit_date",
        F.date_diff("bill_date", "visit.visit_date").alias("days_after_visit"))


def care_episodes(billing_master: DataFrame, cleaned: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's completed visits as episodes of care, with their length and billed revenue.

    An episode goes on as long as the next visit day comes at most ``gap_days`` later, in any department. A
    bill counts in the episode of the visit that ``link_bills_to_visits`` gives it. Visits and bills are first
    reduced to one row per patient and day, so a patient's bills never come together in one task.
    """
    visited = cleaned.where((F.col("status") == "COMPLETED") & F.col("appt_date").isNotNull()).select(
        "patient_id", F.col("appt_date").alias("day"), F.lit(0).alias("bill"), F.lit(None).alias("net_amount"))
    billed = link_bills_to_visits(billing_master, cleaned).where(F.col("visit_date").isNotNull()).select(
        "patient_id", F.col("visit_date").alias("day"), F.lit(1).alias("bill"), "net_amount")
    days = visited.distinct().union(billed).groupBy("patient_id", "day").agg(
        F.sum("bill").alias("bills"), F.sum("net_amount").alias("revenue"))
    in_order = Window.partitionBy("patient_id").orderBy("day")
    goes_on = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) <= gap_days, F.lit(False))
    numbered = days.withColumn("begins", (~goes_on).cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("visit_days"),
        F.sum("bills").alias("bills"), F.sum("revenue").cast("decimal(28,2)").alias("net_revenue")).drop("episode")
