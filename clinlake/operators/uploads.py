"""Uploaded bills: what has to be kept of their lines, and how they change the billing fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.cleanse import clean_billing_dirty, quarantine_billing
from clinlake.operators.keys import assign_keys
from clinlake.operators.star import FACT_BILLING_COLUMNS, asc, lookup
from clinlake.sources.csv_lines import load_csv_lines, reject_csv_lines
from clinlake.sources.tables import BILLING_COLUMNS

_PLACE = ("file_name", "line_no")


def latest_uploads(lines: DataFrame) -> DataFrame:
    """Each bill's record from the last file, by name, and there the last line, with its place."""
    bills = load_csv_lines(lines).where(F.col("bill_id").isNotNull())
    last = bills.groupBy("bill_id").agg(F.max(F.struct(*_PLACE, *BILLING_COLUMNS[1:])).alias("last"))
    return last.select("last.file_name", "last.line_no", "bill_id", *(f"last.{c}" for c in BILLING_COLUMNS[1:]))


def compact_upload_lines(lines: DataFrame) -> DataFrame:
    """The lines that still matter, in the same layout: each bill's latest, and all rejected or erroneous ones.

    Compacting again, alone or together with new lines, gives what compacting all lines at once gives.
    """
    bad = reject_csv_lines(lines).select(*_PLACE).union(quarantine_billing(load_csv_lines(lines)).select(*_PLACE))
    return lines.join(bad.union(latest_uploads(lines).select(*_PLACE)).distinct(), list(_PLACE), "left_semi").select(*lines.columns)


def merge_uploads(fact: DataFrame, lines: DataFrame, trusted: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """fact_billing after the uploaded ``lines``: bills of ``trusted`` (bill_id) keep their row, others take the latest record.

    Known bills keep their bill_key, and new ones get keys above those, in the order of bill_id.
    """
    cleaned = clean_billing_dirty(latest_uploads(lines)).join(trusted, "bill_id", "left_anti")
    values = ["patient_key", "bill_date", "net_amount", "payment_mode"]
    uploaded = cleaned.join(lookup(dim_patient, "patient_id", "patient_key"), "patient_id", "left").select(
        "bill_id", F.struct(*values).alias("new"))
    known = fact.join(uploaded, "bill_id", "left").select("bill_key", "bill_id", *(
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in values))
    top = fact.agg(F.max("bill_key")).first()[0] or 0
    added = uploaded.join(fact, "bill_id", "left_anti").select("bill_id", "new.*")
    return known.unionByName(assign_keys(added, "bill_key", asc("bill_id"), start=top)).select(*FACT_BILLING_COLUMNS)
