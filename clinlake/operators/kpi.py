"""KPI queries over the star schema.

Aggregation is pushed below joins wherever the grouping allows it (eager aggregation):
facts are reduced per doctor key or per patient key first, so joins see one row per key
instead of one row per fact, and hot keys are absorbed by map-side partial aggregation.
The two KPIs defined over a fact-times-fact product are computed from per-patient
aggregates with the same result, however large the product is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clinlake.functions.codes import payment_type
from clinlake.functions.numbers import exact_ratio
from clinlake.operators.star import lookup, nth_doctor_key

REVENUE = DecimalType(28, 2)


def _per_doctor_key(fact_appointment: DataFrame) -> DataFrame:
    known = fact_appointment.where(F.col("doctor_key").isNotNull())
    if "doctor_rows" not in known.columns:
        return known.groupBy("doctor_key").agg(F.count(F.lit(1)).alias("total"),
                                               F.count_if(F.col("status") == "COMPLETED").alias("completed"),
                                               F.count_if(F.col("status") == "NO-SHOW").alias("no_shows"))
    counted = lambda condition: F.sum(F.when(condition, F.col("copies")).otherwise(0))
    per_doctor = known.groupBy("doctor_key", "doctor_rows", "doctor_steps").agg(
        F.sum("copies").alias("total"), counted(F.col("status") == "COMPLETED").alias("completed"),
        counted(F.col("status") == "NO-SHOW").alias("no_shows"))
    places = per_doctor.select("*", F.explode(F.sequence(F.lit(0), F.col("doctor_rows") - 1)).alias("nth"))
    return places.select(nth_doctor_key(F.col("nth")).alias("doctor_key"), "total", "completed", "no_shows")


def dept_appt_summary(fact_appointment: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Per raw doctor department: appointments, completed visits, no-shows and completion rate.

    A folded fact gives the same figures; its appointments are counted before they are repeated per doctor row.
    """
    per_key = _per_doctor_key(fact_appointment)
    joined = per_key.join(lookup(dim_doctor, "doctor_key", "department"), "doctor_key")
    agg = joined.groupBy("department").agg(F.sum("total").alias("total_appointments"),
                                           F.sum("completed").alias("completed_visits"),
                                           F.sum("no_shows").alias("no_shows"))
    return agg.select(
        "department",
        F.col("total_appointments").cast("long"), F.col("completed_visits").cast("long"),
        F.col("no_shows").cast("long"),
        exact_ratio(F.col("completed_visits") * 100, F.col("total_appointments")).alias("completion_rate"))


def dept_appt_summary_steps(history: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """The department summary of the starting fact, and after each merge batch the departments that it changed.

    ``history`` holds the versions of the fact's rows. A batch takes away the versions that it ends and
    adds those that it begins; the totals go on from there, so the fact is counted once and not per batch.
    """
    def counted(when: str, sign: int) -> DataFrame:
        number = lambda condition: F.sum(F.when(condition, sign).otherwise(0))
        return history.where(F.col("doctor_key").isNotNull()).groupBy(F.col(when).alias("window_start"), "doctor_key").agg(
            number(F.lit(True)).alias("total"), number(F.col("status") == "COMPLETED").alias("completed"),
            number(F.col("status") == "NO-SHOW").alias("missed"))

    figures = ["total", "completed", "missed"]
    ended = counted("valid_to", -1).where(F.col("window_start").isNotNull())
    changes = (counted("valid_from", 1).unionByName(ended).join(lookup(dim_doctor, "doctor_key", "department"), "doctor_key")
               .groupBy("window_start", "department").agg(*(F.sum(c).alias(c) for c in figures)))
    so_far = Window.partitionBy("department").orderBy(F.col("window_start").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    changed = changes.where(F.greatest(*(F.abs(c) for c in figures)) > 0)
    totals = changed.select("window_start", "department", *(F.sum(c).over(so_far).alias(c) for c in figures))
    return totals.select(
        "window_start", "department", F.col("total").alias("total_appointments"), F.col("completed").alias("completed_visits"),
        F.col("missed").alias("no_shows"), exact_ratio(F.col("completed") * 100, F.col("total")).alias("completion_rate"))


def daily_opd_trend(fact_appointment: DataFrame) -> DataFrame:
    """Per appointment date, in date order: visits, no-shows and appointments per distinct doctor."""
    per_day_doctor = fact_appointment.groupBy("appt_date", "doctor_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "NO-SHOW").alias("ns"))
    per_day = per_day_doctor.groupBy("appt_date").agg(
        F.sum("n").cast("long").alias("total_visits"), F.sum("ns").cast("long").alias("no_shows"),
        F.count("doctor_key").alias("doctors"))
    return per_day.select(
        "appt_date", "total_visits", "no_shows",
        exact_ratio(F.col("total_visits"), F.col("doctors")).alias("avg_appointments_per_doctor"),
    ).orderBy(F.col("appt_date").asc_nulls_last())


def revenue_by_dept(fact_billing: DataFrame, dim_patient: DataFrame, fact_appointment: DataFrame,
                    dim_doctor: DataFrame) -> DataFrame:
    """Revenue per doctor department, each bill counted once per appointment of its patient.

    Equal to the four-way inner join (bills x patient x appointments x doctor) grouped by
    department: with n appointments of a patient in a department and the patient's bills
    having net sum S, count b and c non-NULL nets, the join contributes n*S, n*b and n*c.
    """
    known = dim_patient.select("patient_key")
    bills = (fact_billing.where(F.col("patient_key").isNotNull())
             .groupBy("patient_key")
             .agg(F.sum("net_amount").alias("s"), F.count("bill_id").alias("b"), F.count("net_amount").alias("c"))
             .join(known, "patient_key"))
    appts = (fact_appointment.where(F.col("patient_key").isNotNull() & F.col("doctor_key").isNotNull())
             .groupBy("patient_key", "doctor_key").agg(F.count(F.lit(1)).alias("k"))
             .join(lookup(dim_doctor, "doctor_key", "department"), "doctor_key")
             .groupBy("patient_key", "department").agg(F.sum("k").alias("n")))
    joined = appts.join(bills, "patient_key")
    agg = joined.groupBy("department").agg(
        F.sum(F.col("s") * F.col("n")).cast(REVENUE).alias("net_revenue"),
        F.sum(F.col("b") * F.col("n")).cast("long").alias("total_bills"),
        F.sum(F.col("c") * F.col("n")).cast("long").alias("priced_rows"))
    return agg.select("department", "net_revenue", "total_bills",
                      exact_ratio(F.col("net_revenue"), F.col("priced_rows"), numerator_scale=2).alias("avg_bill_value"))


def revenue_by_dept_exact(billing_master: DataFrame) -> DataFrame:
    """Revenue per billing department with each master bill counted once, unknown patients included."""
    agg = billing_master.groupBy("department").agg(
        F.sum("net_amount").cast(REVENUE).alias("net_revenue"),
        F.count(F.lit(1)).alias("total_bills"),
        F.count("net_amount").alias("priced"))
    return agg.select("department", "net_revenue", "total_bills",
                      exact_ratio(F.col("net_revenue"), F.col("priced"), numerator_scale=2).alias("avg_bill_value"))


def _appointments_per_patient(fact_appointment: DataFrame) -> DataFrame:
    return (fact_appointment.where(F.col("patient_key").isNotNull())
            .groupBy("patient_key")
            .agg(F.count("appt_id").alias("a"), F.max("appt_date").alias("last_visit_date")))


def _bills_per_patient(fact_billing: DataFrame) -> DataFrame:
    return (fact_billing.where(F.col("patient_key").isNotNull())
            .groupBy("patient_key")
            .agg(F.count(F.lit(1)).alias("b"), F.sum("net_amount").alias("s")))


def patient_utilization(dim_patient: DataFrame, fact_appointment: DataFrame, fact_billing: DataFrame) -> DataFrame:
    """Per patient, over the appointments-times-bills product of the two left joins.

    A patient with a appointments and b bills spans max(a,1) x max(b,1) joined rows, so
    visits = a x max(b,1) and revenue = S x max(a,1); computed from per-patient aggregates.
    """
    joined = (dim_patient.select("patient_key", "patient_id", "full_name")
              .join(_appointments_per_patient(fact_appointment), "patient_key", "left")
              .join(_bills_per_patient(fact_billing), "patient_key", "left"))
    a = F.coalesce(F.col("a"), F.lit(0))
    b = F.coalesce(F.col("b"), F.lit(0))
    return joined.select(
        "patient_id", "full_name",
        (a * F.greatest(b, F.lit(1))).cast("long").alias("total_visits"),
        "last_visit_date",
        (F.col("s") * F.greatest(a, F.lit(1))).cast(REVENUE).alias("lifetime_revenue"))


def patient_utilization_exact(dim_patient: DataFrame, fact_appointment: DataFrame,
                              fact_billing: DataFrame) -> DataFrame:
    """Per patient: distinct visits, last visit and revenue with each bill counted once."""
    visits = (fact_appointment.where(F.col("patient_key").isNotNull())
              .groupBy("patient_key")
              .agg(F.count_distinct("appt_id").alias("v"), F.max("appt_date").alias("last_visit_date")))
    joined = (dim_patient.select("patient_key", "patient_id", "full_name")
              .join(visits, "patient_key", "left")
              .join(_bills_per_patient(fact_billing), "patient_key", "left"))
    return joined.select("patient_id", "full_name",
                         F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("total_visits"),
                         "last_visit_date", F.col("s").cast(REVENUE).alias("lifetime_revenue"))


def insurance_mix(fact_billing: DataFrame) -> DataFrame:
    """Insurance versus self-pay: bills, revenue and each side's share of total revenue."""
    agg = fact_billing.groupBy(payment_type("payment_mode").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("net_amount").cast(REVENUE).alias("total_revenue"))
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return agg.select("payment_type", "total_transactions", "total_revenue",
                      exact_ratio(F.col("total_revenue") * 100, grand, numerator_scale=2,
                                  denominator_scale=2).alias("revenue_percentage"))


def daily_revenue_trend(fact_billing: DataFrame) -> DataFrame:
    """Per bill date, in date order: bills, net revenue and average bill value."""
    agg = fact_billing.groupBy("bill_date").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("net_amount").cast(REVENUE).alias("net_revenue"),
        F.count("net_amount").alias("priced"))
    return agg.select("bill_date", "bills", "net_revenue",
                      exact_ratio(F.col("net_revenue"), F.col("priced"), numerator_scale=2).alias("avg_bill_value")
                      ).orderBy(F.col("bill_date").asc_nulls_last())


def doctor_workload(fact_appointment: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Per doctor row: appointments, completed, no-shows, distinct patients and active date range."""
    per_key = (fact_appointment.where(F.col("doctor_key").isNotNull())
               .groupBy("doctor_key")
               .agg(F.count(F.lit(1)).alias("appointments"),
                    F.count_if(F.col("status") == "COMPLETED").alias("completed"),
                    F.count_if(F.col("status") == "NO-SHOW").alias("no_shows"),
                    F.count_distinct("patient_key").alias("distinct_patients"),
                    F.min("appt_date").alias("first_date"), F.max("appt_date").alias("last_date")))
    doctors = dim_doctor.select("doctor_key", "doctor_id", "doctor_name", "department")
    return per_key.join(doctors, "doctor_key").select(
        "doctor_key", "doctor_id", "doctor_name", "department",
        F.col("appointments").cast("long"), F.col("completed").cast("long"), F.col("no_shows").cast("long"),
        F.col("distinct_patients").cast("long"), "first_date", "last_date")
