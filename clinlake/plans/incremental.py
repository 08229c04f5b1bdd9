"""Incremental jobs: merging the change feeds into the facts, the merge log, as-of reads,
late-change detection, and the KPIs recomputed after a merge."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import changes, drift, kpi, ordering
from clinlake.operators.star import appointment_rows, doctor_lists, first_rows, unfold_appointments
from clinlake.plans.context import StarBuild
from clinlake.session import sized_shuffles
from clinlake.sources.sinks import RunFolder

# Default point in the change stream for the as-of read.
AS_OF = _dt.datetime(2026, 7, 4, 0, 0, 0, tzinfo=_dt.timezone.utc)


def merged_appointments(b: StarBuild, before=None) -> DataFrame:
    """The merged fact_appointment, folded."""
    return changes.merge_appointment_changes(b.folded_appointments, b.table("appointment_changes"), b.dim_patient,
                                             b.dim_doctor, before=before)


def merged_fact_appointment(b: StarBuild, before=None) -> DataFrame:
    return unfold_appointments(merged_appointments(b, before))


def _write_appointments(run: RunFolder, folded: DataFrame) -> DataFrame:
    return run.write(folded, "fact_appointment", cluster_by="appt_date", unfold=unfold_appointments)


def merged_fact_billing(b: StarBuild, before=None) -> DataFrame:
    return changes.merge_billing_changes(b.fact_billing, b.table("billing_changes"), b.dim_patient, before=before)


def merge_appointment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """fact_appointment after every batch of the appointment change feed, written as a snapshot."""
    return _write_appointments(RunFolder.create(spark, folder, "merge_appointment"), merged_appointments(StarBuild(spark, folder)))


def merge_billing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """fact_billing after every batch of the billing change feed, written as a snapshot."""
    merged = merged_fact_billing(StarBuild(spark, folder))
    return RunFolder.create(spark, folder, "merge_billing").write(merged, "fact_billing", cluster_by="bill_date")


def fact_appointment_as_of(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """fact_appointment with only the batches whose window starts before ``as_of`` applied."""
    return merged_fact_appointment(StarBuild(spark, folder), before=as_of)


def merge_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact and batch: changes, keys, updated, inserted and ignored ids."""
    b = StarBuild(spark, folder)
    appt = changes.merge_batch_log(b.fact_appointment, b.table("appointment_changes"), changes.APPOINTMENT_MERGE)
    bill = changes.merge_batch_log(b.fact_billing, b.table("billing_changes"), changes.BILLING_MERGE)
    return appt.unionByName(bill)


def dept_appt_summary_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return kpi.dept_appt_summary(merged_appointments(b), b.dim_doctor)


def insurance_mix_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.insurance_mix(merged_fact_billing(StarBuild(spark, folder)))


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Appointment changes captured out of order and how late each one is, in microseconds."""
    return ordering.late_changes(StarBuild(spark, folder).table("appointment_changes"), "appt_id")


def refresh_appointments(spark: SparkSession, folder: str, next_export: str, b: StarBuild | None = None) -> tuple[DataFrame, DataFrame]:
    """fact_appointment brought up to date from the next export, a table of the folder: as written, and folded.

    What changed between the cleaned exports is written as a change feed, which the merge then reads.
    """
    b = b or StarBuild(spark, folder)
    new = StarBuild(spark, folder, stored_as={"stg_appointments": next_export}).appointments
    run = RunFolder.create(spark, folder, "refresh_appointments")
    order = ["appt_date", "slot", "status", "patient_id", "doctor_id"]
    with sized_shuffles(spark, b.stg_appointments):
        feed = changes.change_feed(b.appointments, new, "appt_id", order, _dt.datetime.now(_dt.timezone.utc))
    written = run.write(feed, "appointment_changes")
    merged = changes.merge_appointment_changes(b.folded_appointments, written, b.dim_patient, b.dim_doctor)
    return _write_appointments(run, merged), merged


def refresh_appointments_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """fact_appointment after the following day's export has arrived."""
    return refresh_appointments(spark, folder, "stg_appointments_next")[0]


def fact_appointment_drift(spark: SparkSession, folder: str, next_export: str = "stg_appointments_next") -> DataFrame:
    """Where the appointment fact, refreshed from the next export, differs from one rebuilt from that export."""
    b = StarBuild(spark, folder)
    merged = refresh_appointments(spark, folder, next_export, b)[1]
    rebuilt = StarBuild(spark, folder, stored_as={"stg_appointments": next_export})
    rebuilt.dim_patient = b.dim_patient  # both are made from the same registers
    # All rows of an appointment name the same doctor_id, so the first one is enough to compare.
    fact = appointment_rows(rebuilt.appointments, b.dim_patient, doctor_lists(rebuilt.dim_doctor))
    return drift.appointment_drift(drift.appointments_with_ids(first_rows(merged), b.dim_patient, b.dim_doctor),
                                   drift.appointments_with_ids(fact, b.dim_patient, rebuilt.dim_doctor))


def merge_deliveries(spark: SparkSession, folder: str, deliveries: list[DataFrame]) -> DataFrame:
    """fact_appointment after the change feed has arrived in several deliveries, from a compacted log.

    After each delivery the log is compacted and written; delivered rows are not read again.
    """
    b = StarBuild(spark, folder)
    run = RunFolder.create(spark, folder, "merge_compacted")
    log = None
    for number, delivery in enumerate(deliveries, 1):
        known = log.unionByName(delivery) if log else delivery
        log = run.write(changes.compact_changes(known, "appt_id"), f"change_log_{number}")
    return _write_appointments(run, changes.merge_appointment_changes(b.folded_appointments, log, b.dim_patient, b.dim_doctor))


def _history(b: StarBuild) -> DataFrame:
    return unfold_appointments(changes.appointment_history(b.folded_appointments, b.table("appointment_changes"),
                                                           b.dim_patient, b.dim_doctor))


def fact_appointment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each row of fact_appointment with its period of validity."""
    return _history(StarBuild(spark, folder))


def dept_appt_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The department summary, and each department's new figures after every batch that changes them, written."""
    b = StarBuild(spark, folder)
    totals = kpi.dept_appt_summary_steps(_history(b), b.dim_doctor)
    return RunFolder.create(spark, folder, "dept_summary").write(totals, "dept_appt_summary_steps")
