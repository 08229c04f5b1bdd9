"""Batch jobs over a staging folder: cleansing, quarantine, masters, the star schema and audits.

Jobs whose purpose is to produce a table write it into a fresh run folder of the lake and
return it read back, so the caller sees exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import cleanse, quality, star
from clinlake.operators.dedup import priority_merge
from clinlake.plans.context import StarBuild
from clinlake.session import cut_lineage, sized_shuffles
from clinlake.sources.sinks import RunFolder
from clinlake.sources.versions import Version, VersionedPlace


def _written(spark: SparkSession, folder: str, name: str, df: DataFrame, **layout) -> DataFrame:
    return RunFolder.create(spark, folder, label=name).write(df, name, **layout)


# Cleansing and quarantine -------------------------------------------------------------

def clean_patients_dirty(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed untrusted patient register."""
    return StarBuild(spark, folder).patients_untrusted


def clean_patients_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trusted patient register."""
    return StarBuild(spark, folder).patients_trusted


def clean_billing_dirty(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed untrusted bills with the net recomputed."""
    return StarBuild(spark, folder).billing_untrusted


def clean_billing_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed trusted bills, amounts as supplied."""
    return StarBuild(spark, folder).billing_trusted


def clean_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned appointment table, written."""
    return _written(spark, folder, "fact_appointment_cleaned", StarBuild(spark, folder).appointments)


def quarantine_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The patient error table, written."""
    return _written(spark, folder, "patients_error", StarBuild(spark, folder).patients_error)


def quarantine_billing(spark: SparkSession, folder: str) -> DataFrame:
    """The billing error table, written."""
    return _written(spark, folder, "billing_error", StarBuild(spark, folder).billing_error)


# Masters, dimensions and facts ------------------------------------------------------

def patients_master(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "patients_master", StarBuild(spark, folder).patients_master)


def billing_master(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "billing_master", StarBuild(spark, folder).billing_master)


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "dim_patient", StarBuild(spark, folder).dim_patient)


def dim_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "dim_doctor", StarBuild(spark, folder).dim_doctor)


def dim_doctor_one_row(spark: SparkSession, folder: str) -> DataFrame:
    """Doctor dimension with one row per doctor id (most frequent cleaned spelling)."""
    return star.dim_doctor_one_row(StarBuild(spark, folder).appointments)


def fact_appointment(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "fact_appointment", StarBuild(spark, folder).folded_appointments,
                    cluster_by="appt_date", unfold=star.unfold_appointments)


def fact_billing(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "fact_billing", StarBuild(spark, folder).fact_billing, cluster_by="bill_date")


def cluster_fact_appointment(spark: SparkSession, folder: str) -> DataFrame:
    """fact_appointment written in appointment-date order so that date filters skip files."""
    return _written(spark, folder, "fact_appointment", StarBuild(spark, folder).folded_appointments,
                    cluster_by="appt_date", unfold=star.unfold_appointments)


def cluster_fact_billing(spark: SparkSession, folder: str) -> DataFrame:
    """fact_billing written in bill-date order so that date filters skip files."""
    return _written(spark, folder, "fact_billing", StarBuild(spark, folder).fact_billing, cluster_by="bill_date")


def orphan_appointments_patient(spark: SparkSession, folder: str) -> DataFrame:
    return star.orphans(StarBuild(spark, folder).fact_appointment, "patient_key")


def orphan_appointments_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return star.orphans(StarBuild(spark, folder).fact_appointment, "doctor_key")


def orphan_bills_patient(spark: SparkSession, folder: str) -> DataFrame:
    return star.orphans(StarBuild(spark, folder).fact_billing, "patient_key")


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return star.integrity_audit(b.fact_appointment, b.fact_billing, b.dim_doctor, b.dim_patient)


# The whole batch build ----------------------------------------------------------------

STAR_TABLES = ("patients_error", "billing_error", "patients_master", "billing_master", "fact_appointment_cleaned",
               "dim_patient", "dim_doctor", "fact_appointment", "fact_billing")


def build_star_schema(spark: SparkSession, folder: str, out: RunFolder | None = None,
                      stored_as: dict[str, str] | None = None, build: StarBuild | None = None) -> RunFolder:
    """Load staging, cleanse, quarantine, deduplicate, build dimensions and facts, write all.

    Each table is written once into a new run folder (replacing earlier runs for readers)
    and the facts that follow are built from the written dimensions, so nothing is
    computed twice. Facts are written in date order. ``stored_as`` names other tables of the folder
    to take in place of staging tables. A given ``build`` keeps the folded appointments for later steps.
    Returns the run folder.
    """
    b = build or StarBuild(spark, folder, stored_as=stored_as)
    out = out or RunFolder.create(spark, folder, label="star")
    out.write(b.patients_error, "patients_error")
    out.write(b.billing_error, "billing_error")
    master_p = out.write(b.patients_master, "patients_master")
    master_b = out.write(b.billing_master, "billing_master")
    cleaned = out.write(b.appointments, "fact_appointment_cleaned")
    dim_p = out.write(star.dim_patient(master_p), "dim_patient")
    dim_d = out.write(b.dim_doctor, "dim_doctor")
    with sized_shuffles(spark, cleaned):
        b.folded_appointments = star.fold_appointments(cleaned, dim_p, dim_d)
    out.write(b.folded_appointments, "fact_appointment", cluster_by="appt_date", unfold=star.unfold_appointments)
    out.write(star.fact_billing(master_b, dim_p), "fact_billing", cluster_by="bill_date")
    return out


def publish_star_schema(spark: SparkSession, folder: str, place: str, stored_as: dict[str, str] | None = None) -> Version:
    """Run the batch build as the next version of the star schema at ``place``; readers see it once it is complete."""
    versions = VersionedPlace(spark, place)
    return versions.publish(build_star_schema(spark, folder, versions.begin(), stored_as))


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch build; one row per written table with its row count."""
    out = build_star_schema(spark, folder)
    rows = [(name, int(out.written[name])) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Quality reports -----------------------------------------------------------------------

def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return quality.data_quality_summary(b.stg_patients_dirty, b.stg_billing_dirty, b.stg_appointments)


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    from clinlake.sources.tables import ID_COLUMNS
    b = StarBuild(spark, folder)
    return quality.duplicate_id_report({name: (b.staging(name), idc) for name, idc in ID_COLUMNS.items()})


def patient_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return quality.patient_source_conflicts(b.patients_trusted, b.patients_untrusted)


def bill_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    b = StarBuild(spark, folder)
    return quality.bill_source_conflicts(b.billing_trusted, b.billing_untrusted)


def net_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.net_amount_mismatches(StarBuild(spark, folder).stg_billing_dirty)


def doctor_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return star.doctor_spelling_conflicts(StarBuild(spark, folder).stg_appointments)


def insurance_without_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.insurance_without_insurer(StarBuild(spark, folder).billing_master)


def status_mapping_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_mapping_profile(StarBuild(spark, folder).stg_appointments)


# Identity and risk ---------------------------------------------------------------------

def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from clinlake.operators.identity import patient_identity_clusters as clusters
    return clusters(StarBuild(spark, folder).patients_master)


def _all_registers(b: StarBuild) -> DataFrame:
    """One row per patient_id of the trusted, the untrusted and the branch register, in this order of trust."""
    branch = cleanse.clean_patients_dirty(b.table("stg_patients_branch"))
    return priority_merge([b.patients_trusted, b.patients_untrusted, branch], "patient_id", star.PATIENT_TIES)


def patient_identity_clusters_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """People registered under several ids, over all three registers."""
    from clinlake.operators.identity import patient_identity_clusters_with_names as clusters
    return clusters(_all_registers(StarBuild(spark, folder)))


def person_master(spark: SparkSession, folder: str) -> DataFrame:
    """One best record per person over all three registers, written beside a crosswalk from every patient id."""
    from clinlake.operators import identity
    out = RunFolder.create(spark, folder, "person_master")
    patients = cut_lineage(_all_registers(StarBuild(spark, folder)))
    clusters = identity.patient_identity_clusters_with_names(patients)
    crosswalk = out.write(identity.person_crosswalk(patients, clusters), "person_crosswalk")
    return out.write(identity.person_master(patients, crosswalk), "person_master")


def no_show_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled appointments scored by no-show risk learned from finished ones."""
    from clinlake.operators.risk import no_show_risk
    b = StarBuild(spark, folder)
    return no_show_risk(star.first_rows(b.folded_appointments), b.dim_patient, b.dim_doctor)
