"""Data-quality reports: defect counts, repeated ids, source conflicts and mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.codes import (UNKNOWN, normalize_gender, normalize_payment_mode, normalize_status,
                                      validate_phone)
from clinlake.functions.dates import is_impossible_day_first, parse_date
from clinlake.functions.numbers import MONEY, non_negative, parse_amount, recompute_net
from clinlake.operators.star import BILLING_TIES, PATIENT_TIES

AMOUNTS = ("gross_amount", "discount_amount", "tax_amount", "net_amount")


def _rules(df: DataFrame, table: str, rules: list[tuple[str, object]]) -> DataFrame:
    """Count rows failing each rule in one scan, then unpivot to (source_table, rule, failures)."""
    counted = df.agg(*[F.count_if(pred).alias(name) for name, pred in rules])
    stacked = ", ".join(f"'{name}', cast(`{name}` as bigint)" for name, _ in rules)
    return counted.selectExpr(f"'{table}' as source_table", f"stack({len(rules)}, {stacked}) as (rule, failures)")


def _recomputed_net(scale: int = 2):
    parts = [non_negative(parse_amount(c, scale)) for c in AMOUNTS[:3]]
    return recompute_net(*parts, scale=scale)


def data_quality_summary(stg_patients_dirty: DataFrame, stg_billing_dirty: DataFrame,
                         stg_appointments: DataFrame) -> DataFrame:
    """Rows failing each cleansing rule per source table, repeats and NULL ids included."""
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    patients = _rules(stg_patients_dirty, "stg_patients_dirty", [
        ("null_id", F.col("patient_id").isNull()),
        ("bad_day_first_dob", is_impossible_day_first("dob")),
        ("invalid_phone", F.col("phone").isNotNull() & validate_phone("phone").isNull()),
        ("email_repaired", F.lower("email").contains("[at]")),
        ("unknown_gender", normalize_gender("gender") == UNKNOWN),
    ])
    supplied_net = parse_amount("net_amount")
    bills = _rules(stg_billing_dirty, "stg_billing_dirty", [
        ("null_id", F.col("bill_id").isNull()),
        ("negative_gross", parse_amount("gross_amount") < 0),
        ("unparsed_amount", F.greatest(*[present(c) & parse_amount(c).isNull() for c in AMOUNTS])),
        ("net_mismatch", supplied_net.isNotNull() & (supplied_net != _recomputed_net())),
        ("unknown_payment_mode", normalize_payment_mode("payment_mode") == UNKNOWN),
    ])
    appts = _rules(stg_appointments, "stg_appointments", [
        ("null_id", F.col("appt_id").isNull()),
        ("null_patient", F.col("patient_id").isNull()),
        ("unparsed_date", present("appt_date") & parse_date("appt_date").isNull()),
        ("unknown_status", normalize_status("status") == UNKNOWN),
    ])
    return patients.unionByName(bills).unionByName(appts)


def duplicate_ids(df: DataFrame, table: str, id_column: str) -> DataFrame:
    """Ids occurring in more than one row, with how many distinct full rows they have.

    Rows are first reduced to distinct (row, count) pairs, so a hot id is pre-aggregated
    map-side and only its distinct versions reach the per-id step.
    """
    versions = df.where(F.col(id_column).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy(id_column).agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("rows") > 1).select(
        F.lit(table).alias("source_table"), F.col(id_column).cast("string").alias("id"),
        F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))


def duplicate_id_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``tables`` maps a table name to (DataFrame, id column)."""
    parts = [duplicate_ids(df, name, idc) for name, (df, idc) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _first_by(df: DataFrame, key: str, ties: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in ties])
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")


def _as_text(c: str, dtype: str):
    col = F.col(c)
    if dtype.startswith("decimal"):
        return col.cast(MONEY).cast("string")
    return col.cast("string")


def source_conflicts(trusted: DataFrame, untrusted: DataFrame, key: str, ties: list[str],
                     compare: list[str]) -> DataFrame:
    """Per id present in both sources (each taken at its first row by ``ties``), one row per
    compared column whose values differ, NULL equal to NULL; values rendered as text."""
    types = dict(trusted.dtypes)
    t = _first_by(trusted, key, ties).select(key, *[_as_text(c, types[c]).alias(f"t_{c}") for c in compare])
    u = _first_by(untrusted, key, ties).select(key, *[_as_text(c, types[c]).alias(f"u_{c}") for c in compare])
    both = t.join(u, key)
    diffs = F.array(*[
        F.when(~F.col(f"t_{c}").eqNullSafe(F.col(f"u_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"t_{c}").alias("trusted_value"),
                        F.col(f"u_{c}").alias("untrusted_value")))
        for c in compare])
    exploded = both.select(key, F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d"))
    return exploded.select(key, "d.column_name", "d.trusted_value", "d.untrusted_value")


def patient_source_conflicts(trusted: DataFrame, untrusted: DataFrame) -> DataFrame:
    return source_conflicts(trusted, untrusted, "patient_id", PATIENT_TIES, PATIENT_TIES)


def bill_source_conflicts(trusted: DataFrame, untrusted: DataFrame) -> DataFrame:
    return source_conflicts(trusted, untrusted, "bill_id", BILLING_TIES, BILLING_TIES)


def net_amount_mismatches(stg_billing_dirty: DataFrame, scale: int = 2) -> DataFrame:
    """Untrusted bills whose supplied net is missing, unparseable or differs from the recomputed net."""
    rows = stg_billing_dirty.where(F.col("bill_id").isNotNull()).select(
        "bill_id", parse_amount("net_amount", scale).alias("supplied_net"),
        _recomputed_net(scale).alias("recomputed_net"))
    out = rows.where(F.col("supplied_net").isNull() | (F.col("supplied_net") != F.col("recomputed_net")))
    return out.select("bill_id", "supplied_net", "recomputed_net",
                      (F.col("recomputed_net") - F.col("supplied_net")).cast(MONEY).alias("difference"))


def insurance_without_insurer(billing_master: DataFrame) -> DataFrame:
    """Master bills paid by insurance that name no insurer."""
    missing = F.col("insurer_name").isNull() | (F.col("insurer_name") == "")
    return billing_master.where((F.col("payment_mode") == "INSURANCE") & missing).select(
        "bill_id", "data_source", "bill_date", "patient_id", "net_amount")


def status_mapping_profile(stg_appointments: DataFrame) -> DataFrame:
    """How each raw status spelling maps to a cleaned status, with row counts."""
    rows = stg_appointments.where(F.col("appt_id").isNotNull() & F.col("patient_id").isNotNull())
    counted = rows.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_status", normalize_status("raw_status").alias("cleaned_status"), "rows")
