"""Governance jobs: masked reads, the doctor view, per-role publication and its audit."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from clinlake.functions.masks import ADMIN_ROLE, ANALYST_ROLE
from clinlake.operators import governance
from clinlake.operators.research import research_visits
from clinlake.plans.batch import build_star_schema
from clinlake.plans.context import StarBuild
from clinlake.session import lake_root
from clinlake.sources.sinks import RunFolder
from clinlake.sources.tables import STAGING_LAYOUTS


def masked_dim_patient(spark: SparkSession, folder: str, role: str = ANALYST_ROLE) -> DataFrame:
    """The patient dimension as ``role`` reads it."""
    return governance.apply_masks(StarBuild(spark, folder).dim_patient, role)


def doctor_patient_view(spark: SparkSession, folder: str) -> DataFrame:
    return governance.doctor_patient_view(StarBuild(spark, folder).dim_patient)


def research_visit_extract(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Completed visits for researchers. Without a ``secret`` each extract gets tokens of its own."""
    b = StarBuild(spark, folder)
    return research_visits(b.appointments, b.patients_master, secret or secrets.token_hex(24))


def source_tables(spark: SparkSession, folder: str, star: RunFolder) -> dict[str, DataFrame]:
    """The staging tables of a folder and the written tables of its star schema."""
    b = StarBuild(spark, folder)
    tables = {name: b.staging(name) for name in STAGING_LAYOUTS}
    tables.update({name: star.read(name) for name in star.written})
    return tables


def publish(spark: SparkSession, folder: str) -> tuple[RunFolder, dict, DataFrame]:
    """Build the star schema, then write each role's datasets below ``<lake>/published/<role>``.

    No role's folder holds another's data, and only the admins' one has the unmasked tables, so access can be
    given by folder. The star schema is built right there, since admins get its tables as they are.

    Returns the run folder, the published datasets read back keyed by (role, table), and the
    manifest (role, table_name, row_count, masked).
    """
    folders = {role: RunFolder.create(spark, folder, "published", root=f"{lake_root(spark)}/published/{role.lower()}")
               for role in governance.ROLES}
    star = build_star_schema(spark, folder, folders[ADMIN_ROLE])
    tables = source_tables(spark, folder, star)
    published, rows = {}, []
    for role, out in folders.items():
        for name, df in governance.role_datasets(tables, role).items():
            published[(role, name)] = out.read(name) if name in out.written else out.write(df, name)
            rows.append((role, name, int(out.written[name]),
                         role != ADMIN_ROLE and governance.has_contacts(df)))
    manifest = spark.createDataFrame(rows, "role string, table_name string, row_count bigint, masked boolean")
    return star, published, manifest


def publish_role_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-role copies of the tables; one manifest row per published dataset."""
    return publish(spark, folder)[2]


def contact_exposure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked raw phone/email cells per non-admin published dataset (0 when correct)."""
    star, published, _ = publish(spark, folder)
    b = StarBuild(spark, folder)
    contacts = governance.raw_contacts([b.stg_patients_clean, b.stg_patients_dirty, star.read("dim_patient")])
    restricted = {k: v for k, v in published.items() if k[0] != ADMIN_ROLE}
    return governance.contact_exposure_audit(spark, restricted, contacts)
