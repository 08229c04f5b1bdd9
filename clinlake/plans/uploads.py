"""Jobs over CSV uploads: manifest, load and reject report from a table of raw lines, and the whole
star schema from folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans.batch import build_star_schema
from clinlake.sources import csv_lines, files
from clinlake.sources.sinks import RunFolder, write_parquet
from clinlake.sources.tables import STAGING_LAYOUTS, read_table, table_path

LINES_TABLE = "bill_upload_lines"


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Upload files that arrived, with line and byte counts, before they are loaded."""
    return csv_lines.file_manifest(read_table(spark, folder, LINES_TABLE))


def load_billing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Billing uploads loaded by position into an all-string staging table, written."""
    loaded = csv_lines.load_csv_lines(read_table(spark, folder, LINES_TABLE))
    return RunFolder.create(spark, folder, "load_billing_csv").write(loaded, "stg_billing_upload")


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed upload records with file, line and reason, written to a quarantine table."""
    rejected = csv_lines.reject_csv_lines(read_table(spark, folder, LINES_TABLE))
    return RunFolder.create(spark, folder, "csv_reject_report").write(rejected, "billing_upload_rejects")


def build_star_schema_from_csv(spark: SparkSession, folder: str) -> RunFolder:
    """Load the CSV files of a folder and build the whole star schema from them.

    Each staging table has a folder of files under its own name. Trusted files may hold records that
    span lines. Those of untrusted bills may not: there a quote that is never closed would join good
    records to a bad one. All malformed records are kept in ``csv_rejects`` with file, line and reason.
    """
    run = RunFolder.create(spark, folder, "star_from_csv")
    rejects = None
    for name, columns in STAGING_LAYOUTS.items():
        lines = files.read_lines(spark, f"{folder.rstrip('/')}/{name}")
        if name != "stg_billing_dirty":
            parts, _ = write_parquet(csv_lines.split_records(lines), f"{run.path}/_split_records/{name}")
            lines = csv_lines.join_split_records(lines, parts)
        loaded = csv_lines.load_csv_lines(lines, columns).select(*columns)
        run.written[name] = write_parquet(loaded, table_path(run.path, name))[1]
        bad = csv_lines.reject_csv_lines(lines, columns)
        rejects = bad if rejects is None else rejects.unionByName(bad)
    run.write(rejects, "csv_rejects")
    return build_star_schema(spark, run.path, run)


def star_schema_from_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table loaded or built from a folder of CSV files, with its row count."""
    written = build_star_schema_from_csv(spark, folder).written
    return spark.createDataFrame([(name, int(rows)) for name, rows in written.items()], "table_name string, row_count bigint")
