"""The star schema of one staging folder, built lazily and at most once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import cleanse, star
from clinlake.session import sized_shuffles
from clinlake.sources.tables import read_staging, read_table


class StarBuild:
    """Staging tables, cleaned views, masters, dimensions and facts of one folder.

    Every attribute is a lazy DataFrame built on first use. Keyed tables (dimensions and
    facts) are pinned by a reliable checkpoint while their keys are assigned, so each is
    computed once per job however often it is read.
    """

    def __init__(self, spark: SparkSession, folder: str, scale: int = 2, stored_as: dict[str, str] | None = None):
        """``stored_as`` names the table of the folder that holds a staging table, where it isn't its own name."""
        self.spark = spark
        self.folder = folder
        self.scale = scale
        self.stored_as = stored_as or {}

    def staging(self, name: str) -> DataFrame:
        return read_staging(self.spark, self.folder, name, self.stored_as.get(name))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def stg_patients_clean(self) -> DataFrame:
        return self.staging("stg_patients_clean")

    @cached_property
    def stg_patients_dirty(self) -> DataFrame:
        return self.staging("stg_patients_dirty")

    @cached_property
    def stg_appointments(self) -> DataFrame:
        return self.staging("stg_appointments")

    @cached_property
    def stg_billing_clean(self) -> DataFrame:
        return self.staging("stg_billing_clean")

    @cached_property
    def stg_billing_dirty(self) -> DataFrame:
        return self.staging("stg_billing_dirty")

    @cached_property
    def patients_trusted(self) -> DataFrame:
        return cleanse.clean_patients_trusted(self.stg_patients_clean)

    @cached_property
    def patients_untrusted(self) -> DataFrame:
        return cleanse.clean_patients_dirty(self.stg_patients_dirty)

    @cached_property
    def billing_trusted(self) -> DataFrame:
        return cleanse.clean_billing_trusted(self.stg_billing_clean, self.scale)

    @cached_property
    def billing_untrusted(self) -> DataFrame:
        return cleanse.clean_billing_dirty(self.stg_billing_dirty, self.scale)

    @cached_property
    def appointments(self) -> DataFrame:
        return cleanse.clean_appointments(self.stg_appointments)

    @cached_property
    def patients_error(self) -> DataFrame:
        return cleanse.quarantine_patients(self.stg_patients_dirty)

    @cached_property
    def billing_error(self) -> DataFrame:
        return cleanse.quarantine_billing(self.stg_billing_dirty, self.scale)

    @cached_property
    def patients_master(self) -> DataFrame:
        return star.patients_master(self.patients_trusted, self.patients_untrusted)

    @cached_property
    def billing_master(self) -> DataFrame:
        return star.billing_master(self.billing_trusted, self.billing_untrusted)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return star.dim_patient(self.patients_master)

    @cached_property
    def dim_doctor(self) -> DataFrame:
        return star.dim_doctor(self.stg_appointments)

    @cached_property
    def folded_appointments(self) -> DataFrame:
        """fact_appointment with one row per appointment."""
        with sized_shuffles(self.spark, self.stg_appointments):
            return star.fold_appointments(self.appointments, self.dim_patient, self.dim_doctor)

    @cached_property
    def fact_appointment(self) -> DataFrame:
        return star.unfold_appointments(self.folded_appointments)

    @cached_property
    def fact_billing(self) -> DataFrame:
        return star.fact_billing(self.billing_master, self.dim_patient)

    @cached_property
    def appointment_rows(self) -> DataFrame:
        """fact_appointment without appt_key."""
        return star.appointment_rows(self.appointments, self.dim_patient, self.dim_doctor)

    @cached_property
    def billing_rows(self) -> DataFrame:
        """fact_billing without bill_key."""
        return star.billing_rows(self.billing_master, self.dim_patient)
