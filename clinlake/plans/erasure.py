"""Erasing patients who asked for it from the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import changes, erasure
from clinlake.operators.governance import PUBLISHED_TABLES
from clinlake.operators.star import folded_rows, unfold_appointments
from clinlake.plans.batch import build_star_schema
from clinlake.plans.context import StarBuild
from clinlake.plans.governance import source_tables
from clinlake.session import cut_lineage
from clinlake.sources.sinks import RunFolder
from clinlake.sources.tables import read_table


def _fact_rows(fact: DataFrame) -> int:
    """How many rows a fact has, folded or not."""
    return fact.agg(F.sum(folded_rows())).first()[0] or 0 if "doctor_steps" in fact.columns else fact.count()


def erase(spark: SparkSession, folder: str, requests: DataFrame) -> tuple[RunFolder, DataFrame]:
    """Writes all tables without the patients of ``requests`` (patient_id), then merges the change feeds.

    Changes of erased patients are kept out. The star schema that this run builds on the way still holds the
    patients, so its tables are deleted in the end. Checkpoints hold them until Spark cleans these up; sessions
    from ``build_session`` do. The tables of ``folder`` itself are the caller's and stay.

    Returns the run folder and a report: table_name, rows_removed and rows_left.
    """
    patients = cut_lineage(requests.select("patient_id").where("patient_id IS NOT NULL").distinct())
    build = StarBuild(spark, folder)
    star = build_star_schema(spark, folder, build=build)
    tables = source_tables(spark, folder, star) | {"fact_appointment": build.folded_appointments}
    kept = erasure.erase_patients(tables, patients)
    out = RunFolder.create(spark, folder, "erased")
    removed = {}
    for name in PUBLISHED_TABLES:
        if not name.startswith("fact_") or name == "fact_appointment_cleaned":
            out.write(kept[name], name)
            removed[name] = tables[name].count() - out.written[name]
    merges = {
        "fact_appointment": ("appt_id", "appt_date", lambda fact, feed: changes.merge_appointment_changes(
            fact, feed, out.read("dim_patient"), out.read("dim_doctor"))),
        "fact_billing": ("bill_id", "bill_date", lambda fact, feed: changes.merge_billing_changes(
            fact, feed, out.read("dim_patient"))),
    }
    for name, (id_column, date, merge) in merges.items():
        fact = kept[name]
        removed[name] = _fact_rows(tables[name]) - _fact_rows(fact)
        feed = read_table(spark, folder, f"{name.removeprefix('fact_')}_changes")
        out.write(merge(fact, erasure.changes_to_keep(feed, patients, tables[name], fact, id_column)), name, cluster_by=date,
                  unfold=unfold_appointments if name == "fact_appointment" else None)
    star.discard()
    rows = [(name, removed[name], out.written[name]) for name in PUBLISHED_TABLES]
    return out, spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")
