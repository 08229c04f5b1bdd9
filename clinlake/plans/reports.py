"""KPI and approximate dashboard jobs over the star schema of a staging folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import approx, kpi, visits
from clinlake.plans.context import StarBuild


def dept_appt_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return kpi.dept_appt_summary(b.appointment_rows, b.dim_doctor)


def daily_opd_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.daily_opd_trend(StarBuild(spark, folder).appointment_rows)


def revenue_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return kpi.revenue_by_dept(b.billing_rows, b.dim_patient, b.appointment_rows, b.dim_doctor)


def revenue_by_dept_exact(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_dept_exact(StarBuild(spark, folder).billing_master)


def patient_utilization(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return kpi.patient_utilization(b.dim_patient, b.appointment_rows, b.billing_rows)


def patient_utilization_exact(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return kpi.patient_utilization_exact(b.dim_patient, b.appointment_rows, b.billing_rows)


def insurance_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.insurance_mix(StarBuild(spark, folder).billing_rows)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.daily_revenue_trend(StarBuild(spark, folder).billing_rows)


def doctor_workload(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return kpi.doctor_workload(b.appointment_rows, b.dim_doctor)


def daily_distinct_patients_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.daily_distinct_patients_approx(StarBuild(spark, folder).appointments)


def distinct_patients_by_department_approx(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return approx.distinct_patients_by_department_approx(b.appointment_rows, b.dim_doctor)


def bill_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.bill_value_quantiles_approx(StarBuild(spark, folder).billing_master)


def link_bills_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return visits.link_bills_to_visits(b.billing_master, b.appointments)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return visits.care_episodes(b.billing_master, b.appointments)


def dept_appt_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    return visits.dept_appt_summary_exact(StarBuild(spark, folder).appointments)


def daily_opd_trend_exact(spark: SparkSession, folder: str) -> DataFrame:
    return visits.daily_opd_trend_exact(StarBuild(spark, folder).appointments)


def readmission_within_30_days(spark: SparkSession, folder: str) -> DataFrame:
    return visits.readmission_within_30_days(StarBuild(spark, folder).appointments)
