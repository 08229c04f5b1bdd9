"""The appointment fact folded to one row per appointment. All rows here are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.operators import changes, drift, kpi, risk, star

DAY = dt.date(2025, 1, 1)
FEED = "appt_id string, patient_id string, doctor_id string, appt_date date, slot string, status string, action string, seq long, captured_at timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    cleaned = spark.createDataFrame(
        [("a2", DAY, "p1", "D1", "9", "COMPLETED"), ("a1", DAY, "p2", "D2", "9", "NO-SHOW"), ("a1", DAY, "p2", "D2", "9", "NO-SHOW"),
         ("a1", DAY, "p2", "D1", "9", "NO-SHOW"), ("a3", None, "p9", None, None, "SCHEDULED"), ("a4", DAY, "p1", "D9", "8", None)],
        "appt_id string, appt_date date, patient_id string, doctor_id string, slot string, status string")
    patients = spark.createDataFrame([(1, "p1"), (2, "p2")], "patient_key long, patient_id string")
    doctors = spark.createDataFrame([(1, "D1"), (2, "D1"), (3, "D1"), (4, "D2"), (5, "D2"), (6, None)], "doctor_key long, doctor_id string")
    return cleaned, patients, doctors


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_appointments_are_sorted_once_and_not_per_doctor_row(tables):
    folded = star.fold_appointments(*tables)
    assert folded.count() == 5 and folded.agg(F.sum(star.folded_rows())).first()[0] == 12


def test_unfolded_keys_follow_the_order_of_the_whole_fact(tables):
    cleaned, patients, doctors = tables
    joined = star.appointment_rows(cleaned, patients, doctors).collect()
    last = lambda v: (v is None, v)
    order = ("appt_id", "appt_date", "slot", "status", "patient_key", "doctor_key")
    wanted = sorted(joined, key=lambda r: [last(r[c]) if r[c] is not None else (True, 0) for c in order])
    got = star.fact_appointment(*tables).orderBy("appt_key").collect()
    assert [r["appt_key"] for r in got] == list(range(1, 13))
    assert [tuple(r[c] for c in order) for r in got] == [tuple(r[c] for c in order) for r in wanted]


@pytest.fixture(scope="module")
def feed(spark):
    at = lambda minute: dt.datetime(2025, 2, 1, 0, minute, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("a1", "p2", "D2", DAY, "10", "COMPLETED", "INSERT", 1, at(0)), ("n2", "p1", "D1", DAY, "7", "SCHEDULED", "INSERT", 2, at(0)),
         ("n1", "p9", "D9", None, "7", None, "INSERT", 3, at(0)), ("n2", "p1", "D2", DAY, "7", "COMPLETED", "INSERT", 4, at(9)),
         ("n3", "p2", "D2", DAY, "7", "COMPLETED", "INSERT", 5, at(9)), ("a2", "p1", "D1", DAY, "9", "COMPLETED", "DELETE", 6, at(9))], FEED)


@pytest.mark.parametrize("job", [changes.merge_appointment_changes, changes.appointment_history])
def test_folded_facts_merge_to_the_same_rows(tables, feed, job):
    folded = star.fold_appointments(*tables)
    merged = job(folded, feed, *tables[1:])
    assert merged.count() < job(star.unfold_appointments(folded), feed, *tables[1:]).count()
    assert _bag(star.unfold_appointments(merged)) == _bag(job(star.unfold_appointments(folded), feed, *tables[1:]))


def test_first_rows_are_enough_for_the_risk_of_a_no_show(tables):
    folded = star.fold_appointments(*tables)
    assert _bag(risk._one_row_each(star.first_rows(folded))) == _bag(risk._one_row_each(star.unfold_appointments(folded)))


def test_drift_compares_the_values_of_all_rows_of_an_appointment(spark):
    layout = "appt_id string, patient_id string, doctor_id string, appt_date date, slot string, status string"
    merged = spark.createDataFrame([("a", "p", "D1", DAY, "9", "X"), ("a", "p", "D2", DAY, "9", "Y"), ("b", "p", "D1", DAY, "9", None)], layout)
    rebuilt = spark.createDataFrame([("a", "p", "D1", DAY, "9", "X"), ("a", "p", "D2", DAY, "9", "X"), ("b", "p", "D1", DAY, "9", None)], layout)
    assert _bag(drift.appointment_drift(merged, rebuilt)) == {("a", "status", "Y", None): 1}


def test_appointments_carry_no_list_of_keys_that_follow_each_other(spark, tables):
    assert star.fold_appointments(*tables).where("doctor_steps IS NOT NULL").count() == 0
    gaps = spark.createDataFrame([(2, "D1"), (5, "D1"), (6, "D1"), (4, "D2")], "doctor_key long, doctor_id string")
    fact = star.fact_appointment(*tables[:2], gaps)
    assert [r["doctor_key"] for r in fact.where("appt_id = 'a2'").orderBy("appt_key").collect()] == [2, 5, 6]


@pytest.mark.parametrize("keys", [(1, 2, 3), (1, 5, 9)])
def test_departments_are_counted_before_appointments_are_repeated(spark, tables, keys):
    doctors = spark.createDataFrame([(k, "D1", d) for k, d in zip(keys, ("Ent", "Ent ", None))] + [(4, "D2", "Ent")],
                                    "doctor_key long, doctor_id string, department string")
    folded = star.fold_appointments(*tables[:2], doctors)
    summary = kpi.dept_appt_summary(folded, doctors)
    assert _bag(summary) == _bag(kpi.dept_appt_summary(star.unfold_appointments(folded), doctors))
    assert {r["department"]: r["total_appointments"] for r in summary.collect()} == {"Ent": 4, "Ent ": 2, None: 2}
