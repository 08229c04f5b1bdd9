"""Master data, star schema and referential audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import tidy_title
from clinlake.operators.dedup import priority_merge
from clinlake.operators.keys import assign_keys
from clinlake.session import cut_lineage

PATIENT_TIES = ["full_name", "dob", "gender", "phone", "email", "city", "state", "registration_date"]
BILLING_TIES = ["bill_date", "patient_id", "service_code", "service_desc", "department", "gross_amount",
                "discount_amount", "tax_amount", "net_amount", "payment_mode", "insurer_name"]

DIM_PATIENT_COLUMNS = ["patient_key", "patient_id", "full_name", "dob", "gender", "phone", "email", "city",
                       "state", "registration_date"]
DIM_DOCTOR_COLUMNS = ["doctor_key", "doctor_id", "doctor_name", "department", "specialization"]
FACT_APPOINTMENT_COLUMNS = ["appt_key", "appt_id", "patient_key", "doctor_key", "appt_date", "slot", "status"]
# An appointment with all its rows of the fact: the first of their keys, the first key of its doctor, how many keys the
# doctor has, how far they lie from the first one (NULL where they follow it one by one), and how many equal ones there are.
FOLDED_COLUMNS = ["appt_key", "appt_id", "patient_key", "doctor_key", "doctor_rows", "doctor_steps", "copies", "appt_date",
                  "slot", "status"]
MOST_DOCTORS_SENT = 500_000  # some 50 MB
FACT_BILLING_COLUMNS = ["bill_key", "bill_id", "patient_key", "bill_date", "net_amount", "payment_mode"]


def asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def patients_master(trusted: DataFrame, untrusted: DataFrame) -> DataFrame:
    """One whole row per patient_id; the trusted register wins, ties by the remaining columns."""
    return priority_merge([trusted, untrusted], "patient_id", PATIENT_TIES)


def billing_master(trusted: DataFrame, untrusted: DataFrame) -> DataFrame:
    """One whole row per bill_id; the trusted export wins, ties by the remaining columns."""
    return priority_merge([trusted, untrusted], "bill_id", BILLING_TIES)


def dim_patient(master: DataFrame) -> DataFrame:
    """Patient dimension keyed 1..N in binary patient_id order."""
    keyed = assign_keys(master.drop("data_source", "priority", "rn"), "patient_key", asc("patient_id"),
                        spread_ties=False)
    return keyed.select(*DIM_PATIENT_COLUMNS)


def dim_doctor(stg_appointments: DataFrame) -> DataFrame:
    """Distinct raw (doctor_id, doctor_name, department) triples keyed 1..N in that order.

    The triples come from the export as loaded, so two spellings of one doctor give two rows.
    """
    triples = stg_appointments.select("doctor_id", "doctor_name", "department").distinct()
    keyed = assign_keys(triples, "doctor_key", asc("doctor_id", "doctor_name", "department"), spread_ties=False)
    return keyed.select("doctor_key", "doctor_id", "doctor_name", "department",
                        F.lit(None).cast("string").alias("specialization"))


def _most_frequent(cleaned: DataFrame, value: str) -> DataFrame:
    """Per doctor_id, its most frequent non-NULL value of a column; ties to the smaller value."""
    counts = (cleaned.where(F.col(value).isNotNull())
              .groupBy("doctor_id", value).agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("doctor_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(value).alias("v"))).alias("b"))
    return best.select("doctor_id", F.col("b.v").alias(value))


def dim_doctor_one_row(cleaned_appointments: DataFrame) -> DataFrame:
    """One row per doctor_id with its most frequent cleaned name and department."""
    rows = cleaned_appointments.where(F.col("doctor_id").isNotNull())
    ids = rows.select("doctor_id").distinct()
    picked = (ids.join(_most_frequent(rows, "doctor_name"), "doctor_id", "left")
                 .join(_most_frequent(rows, "department"), "doctor_id", "left"))
    keyed = assign_keys(picked, "doctor_key", asc("doctor_id"), spread_ties=False)
    return keyed.select("doctor_key", "doctor_id", "doctor_name", "department",
                        F.lit(None).cast("string").alias("specialization"))


def lookup(dim: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """The (natural key, surrogate key) pairs of a dimension.

    Spark broadcasts them where their size allows it; otherwise adaptive execution splits skewed keys.
    """
    return dim.select(natural_key, surrogate_key)


def appointment_rows(cleaned: DataFrame, dim_patient_df: DataFrame, dim_doctor_df: DataFrame) -> DataFrame:
    """fact_appointment without its own key, for reports that don't need it: nothing is sorted."""
    return (cleaned
            .join(lookup(dim_patient_df, "patient_id", "patient_key"), "patient_id", "left")
            .join(lookup(dim_doctor_df, "doctor_id", "doctor_key"), "doctor_id", "left")
            .select("appt_id", "patient_key", "doctor_key", "appt_date", "slot", "status"))


def doctor_lists(dim_doctor_df: DataFrame) -> DataFrame:
    """Per doctor_id its first key, how many it has, and how far each lies from the first unless they follow it one by one.

    The dimension numbers the rows of a doctor one by one, so appointments seldom have to carry a list.
    """
    keys = (dim_doctor_df.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
            .agg(F.min("doctor_key").alias("doctor_key"), F.sort_array(F.collect_list("doctor_key")).alias("keys")))
    counted = keys.select("doctor_id", "doctor_key", F.size("keys").alias("doctor_rows"),
                          F.transform("keys", lambda key: key - F.col("doctor_key")).alias("steps"))
    one_by_one = F.sequence(F.lit(0).cast("long"), F.col("doctor_rows").cast("long") - 1)
    return counted.select("doctor_id", "doctor_key", "doctor_rows",
                          F.when(F.col("steps") != one_by_one, F.col("steps")).alias("doctor_steps"))


def _sent_whole(doctors: DataFrame) -> DataFrame:
    """Has every task get all doctors, unless they are very many, so that appointments aren't dealt out by their doctor.

    Left to itself, Spark decides by which side is ready first.
    """
    pinned = cut_lineage(doctors)
    return F.broadcast(pinned) if pinned.count() <= MOST_DOCTORS_SENT else pinned


def folded_rows() -> Column:
    """How many rows of the fact a folded appointment stands for."""
    return (F.greatest("doctor_rows", F.lit(1)) * F.col("copies")).cast("int")


def nth_doctor_key(nth: Column) -> Column:
    """The key of a folded appointment's doctor at a place, counted from 0."""
    return F.col("doctor_key") + F.when(F.col("doctor_steps").isNull(), nth).otherwise(F.get("doctor_steps", nth))


def fold_appointments(cleaned: DataFrame, dim_patient_df: DataFrame, dim_doctor_df: DataFrame) -> DataFrame:
    """fact_appointment with one row per appointment instead of one per row of its doctor.

    Sorting, merging and laying out move these rows, many times fewer than the fact has;
    ``unfold_appointments`` then gives the fact without another shuffle.
    """
    columns = ["appt_id", "appt_date", "slot", "status", "patient_key", "doctor_key"]
    rows = (cleaned.join(lookup(dim_patient_df, "patient_id", "patient_key"), "patient_id", "left")
            .join(_sent_whole(doctor_lists(dim_doctor_df)), "doctor_id", "left").select(*columns, "doctor_rows", "doctor_steps"))
    # Equal rows meet in the range partitions that the sort needs anyway.
    counted = rows.repartitionByRange(*asc(*columns)).groupBy(*columns, "doctor_rows", "doctor_steps").agg(
        F.count(F.lit(1)).alias("copies"))
    return assign_keys(counted, "appt_key", asc(*columns), width=folded_rows()).select(*FOLDED_COLUMNS)


def unfold_appointments(folded: DataFrame) -> DataFrame:
    """The rows of fact_appointment that folded ones stand for, in their order; other columns stay."""
    others = [c for c in folded.columns if c not in FOLDED_COLUMNS]
    nth = F.col("__nth")
    return folded.select("*", F.explode(F.sequence(F.lit(0), folded_rows() - 1)).alias("__nth")).select(
        (F.col("appt_key") + nth).alias("appt_key"), "appt_id", "patient_key",
        nth_doctor_key(F.floor(nth / F.col("copies")).cast("int")).alias("doctor_key"),
        "appt_date", "slot", "status", *others)


def first_rows(folded: DataFrame) -> DataFrame:
    """Of each folded appointment the first row in fact_appointment, for reports that need no more of its doctor."""
    return folded.select(*FACT_APPOINTMENT_COLUMNS)


def billing_rows(master: DataFrame, dim_patient_df: DataFrame) -> DataFrame:
    """fact_billing without its own key."""
    return (master.select("bill_id", "patient_id", "bill_date", "net_amount", "payment_mode")
            .join(lookup(dim_patient_df, "patient_id", "patient_key"), "patient_id", "left")
            .select("bill_id", "patient_key", "bill_date", "net_amount", "payment_mode"))


def fact_appointment(cleaned: DataFrame, dim_patient_df: DataFrame, dim_doctor_df: DataFrame) -> DataFrame:
    """Appointments with patient and doctor keys looked up, keyed 1..N in appt_id order.

    The doctor lookup is on the id only, so an appointment repeats once per doctor row.
    """
    return unfold_appointments(fold_appointments(cleaned, dim_patient_df, dim_doctor_df))


def fact_billing(master: DataFrame, dim_patient_df: DataFrame) -> DataFrame:
    """Master bills with the patient key looked up, keyed 1..N in bill_id order."""
    keyed = assign_keys(billing_rows(master, dim_patient_df), "bill_key", asc("bill_id"), spread_ties=False)
    return keyed.select(*FACT_BILLING_COLUMNS)


def orphans(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows whose dimension key is missing (NULL source id or unknown id)."""
    return fact.where(F.col(key).isNull())


def integrity_audit(fact_appointment_df: DataFrame, fact_billing_df: DataFrame, dim_doctor_df: DataFrame,
                    dim_patient_df: DataFrame) -> DataFrame:
    """One row per referential or key check with its failure count; every check always present."""
    def check(name: str, df: DataFrame, failures) -> DataFrame:
        return df.agg(F.lit(name).alias("check_name"), failures.cast("long").alias("failures"))

    def repeats(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    keys = dim_patient_df.where(F.col("patient_key") >= 1).select("patient_key").distinct()
    parts = [
        check("appointment_no_patient", fact_appointment_df, F.count_if(F.col("patient_key").isNull())),
        check("appointment_no_doctor", fact_appointment_df, F.count_if(F.col("doctor_key").isNull())),
        check("bill_no_patient", fact_billing_df, F.count_if(F.col("patient_key").isNull())),
        check("appointment_id_repeated", repeats(fact_appointment_df, "appt_id"), F.count_if(F.col("n") > 1)),
        check("doctor_id_many_keys", repeats(dim_doctor_df.where(F.col("doctor_id").isNotNull()), "doctor_id"),
              F.count_if(F.col("n") > 1)),
        check("patient_key_gap", keys, F.coalesce(F.max("patient_key"), F.lit(0)) - F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def doctor_spelling_conflicts(stg_appointments: DataFrame) -> DataFrame:
    """Doctor ids recorded with several raw (name, department) pairs, which split the doctor dimension."""
    pairs = (stg_appointments.where(F.col("doctor_id").isNotNull())
             .groupBy("doctor_id", "doctor_name", "department").agg(F.count(F.lit(1)).alias("n")))
    per_doctor = pairs.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct(F.struct(tidy_title("doctor_name").alias("n"), tidy_title("department").alias("d"))).alias("cleaned_variants"),
        F.sum("n").alias("appointments"))
    return per_doctor.where(F.col("variants") > 1).select(
        "doctor_id", F.col("variants").cast("long"), F.col("cleaned_variants").cast("long"),
        F.col("appointments").cast("long"))
