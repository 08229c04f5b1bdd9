"""Drift between a fact that is kept current by merging and one rebuilt from the same export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ("patient_id", "doctor_id", "appt_date", "slot", "status")


def appointments_with_ids(fact: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """fact_appointment with the ids that its keys stand for, so that facts with other keys compare."""
    return (fact.join(dim_patient.select("patient_key", "patient_id"), "patient_key", "left")
            .join(dim_doctor.select("doctor_key", "doctor_id"), "doctor_key", "left").select("appt_id", *COMPARED))


def appointment_drift(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per appointment and column whose sets of values differ between the two facts.

    merged_value and rebuilt_value are the smallest values that only one of them has. An appointment that one
    fact lacks gives a single row, for appt_id. The rows of an appointment meet once, and only those of
    appointments with a row that one fact lacks are taken apart into values.
    """
    columns = ("appt_id", *COMPARED)
    sides = merged.select(*columns, F.lit(True).alias("merged")).unionByName(rebuilt.select(*columns, F.lit(False).alias("merged")))
    of_both = sides.repartition("appt_id").groupBy(*columns).agg(
        F.bool_or("merged").alias("in_merged"), F.bool_and("merged").alias("only_merged"))
    one_lacks = F.bool_or(~F.col("in_merged") | F.col("only_merged")).over(Window.partitionBy("appt_id"))
    suspects = of_both.withColumn("one_lacks", one_lacks).where("one_lacks")
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    held = suspects.select("appt_id", "in_merged", "only_merged", F.inline(values)).groupBy("appt_id", "column_name", "value").agg(
        F.bool_or("in_merged").alias("in_merged"), F.bool_and("only_merged").alias("only_merged"))
    apart = held.where(~F.col("in_merged") | F.col("only_merged"))
    differing = apart.groupBy("appt_id", "column_name").agg(
        F.min(F.when(F.col("in_merged"), F.col("value"))).alias("merged_value"),
        F.min(F.when(~F.col("in_merged"), F.col("value"))).alias("rebuilt_value"))
    one_sided = differing.where(F.col("column_name") == "appt_id")
    return differing.join(one_sided.select("appt_id"), "appt_id", "left_anti").unionByName(one_sided)
