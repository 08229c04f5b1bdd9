import collections
import datetime as dt
import itertools
import os
from decimal import Decimal

from clinlake.operators.drift import appointment_drift
from clinlake.operators.erasure import changes_to_keep, erase_patients
from clinlake.operators.governance import PUBLISHED_TABLES
from clinlake.operators.visits import care_episodes, link_bills_to_visits
from clinlake.plans.context import StarBuild
from clinlake.plans.erasure import erase

VISITS = "appt_id string, appt_date date, patient_id string, status string"
BILLS = "bill_id string, patient_id string, bill_date date, net_amount decimal(18,2)"
REGISTER = ("patient_id string, priority int, full_name string, dob date, gender string, phone string, email string, city string, "
            "state string, registration_date date")


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def episodes(spark, visits, bills):
    found = care_episodes(spark.createDataFrame(bills, BILLS), spark.createDataFrame(visits, VISITS))
    assert found.schema["net_revenue"].dataType.simpleString() == "decimal(28,2)"
    return {tuple(r) for r in found.collect()}


def test_an_episode_ends_after_thirty_days_without_a_visit(spark):
    visits = [("1", day(0), "p", "COMPLETED"), ("2", day(30), "p", "COMPLETED"), ("2", day(30), "p", "COMPLETED"),
              ("3", day(50), "p", "NO-SHOW"), ("4", day(61), "p", "COMPLETED"), ("5", None, "p", "COMPLETED"),
              ("6", day(61), "q", "COMPLETED")]
    bills = [("a", "p", day(29), Decimal("1.50")), ("b", "p", day(31), Decimal("2.00")), ("c", "p", day(400), None),
             ("d", "q", day(60), Decimal("9.00")), ("e", None, day(60), Decimal("9.00"))]
    assert episodes(spark, visits, bills) == {
        ("p", day(0), day(30), 2, 2, Decimal("3.50")), ("p", day(61), day(61), 1, 1, None), ("q", day(61), day(61), 1, 0, None)}
    assert episodes(spark, [], bills) == set()


def test_episodes_on_odd_rows_equal_a_walk_over_the_days(spark, odd):
    b = StarBuild(spark, odd)
    days = {(r.patient_id, r.appt_date) for r in b.appointments.where("status = 'COMPLETED' AND appt_date IS NOT NULL").collect()}
    billed = collections.defaultdict(list)
    for r in link_bills_to_visits(b.billing_master, b.appointments).where("visit_date IS NOT NULL").collect():
        billed[r.patient_id, r.visit_date].append(r.net_amount)
    want = set()
    for patient, own in itertools.groupby(sorted(days), key=lambda pair: pair[0]):
        runs = []
        for _, at in own:
            if runs and (at - runs[-1][-1]).days <= 30:
                runs[-1].append(at)
            else:
                runs.append([at])
        for run in runs:
            amounts = [a for at in run for a in billed[patient, at]]
            known = [a for a in amounts if a is not None]
            want.add((patient, run[0], run[-1], len(run), len(amounts), sum(known) if known else None))
    assert want and {tuple(r) for r in care_episodes(b.billing_master, b.appointments).collect()} == want


def test_drift_names_the_values_that_one_fact_alone_has(spark):
    schema = "appt_id string, patient_id string, doctor_id string, appt_date date, slot string, status string"
    merged = [("1", "p", "d", day(0), "am", "COMPLETED"), ("1", "p", "d", day(0), "am", "COMPLETED"), ("2", "p", None, day(1), "am", "NO-SHOW"),
              ("2", "p", "d", day(1), "pm", "NO-SHOW"), ("3", "p", "d", None, None, None)]
    rebuilt = [("1", "p", "d", day(0), "am", "COMPLETED"), ("2", "p", "d", day(2), "am", "NO-SHOW"), ("2", "p", "d", day(3), "pm", "NO-SHOW")]
    found = appointment_drift(spark.createDataFrame(merged, schema), spark.createDataFrame(rebuilt, schema))
    assert {tuple(r) for r in found.collect()} == {
        ("2", "doctor_id", None, None), ("2", "appt_date", "2025-01-02", "2025-01-03"), ("3", "appt_id", "3", None)}


def test_later_changes_do_not_bring_an_erased_patient_back(spark):
    patients = spark.createDataFrame([("p",)], "patient_id string")
    tables = {"dim_patient": spark.createDataFrame([(1, "p"), (2, "q")], "patient_key long, patient_id string"),
              "fact": spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", None)], "appt_id string, patient_key long"),
              "register": spark.createDataFrame([("x", "p"), ("y", None)], "name string, patient_id string"),
              "dim_doctor": spark.createDataFrame([("d",)], "doctor_id string")}
    kept = erase_patients(tables, patients)
    assert {name: sorted(map(tuple, df.collect())) for name, df in kept.items()} == {
        "dim_patient": [(2, "q")], "fact": [("b", 2), ("c", None)], "register": [("y", None)], "dim_doctor": [("d",)]}
    feed = spark.createDataFrame([(1, "a", "q"), (2, "b", "q"), (3, "new", "p"), (4, "new", None), (5, None, "q")],
                                 "seq long, appt_id string, patient_id string")
    left = changes_to_keep(feed, patients, tables["fact"], kept["fact"], "appt_id")
    assert sorted(r.seq for r in left.collect()) == [2, 4, 5]


def test_no_written_table_holds_an_erased_patient(spark, odd, scratch):
    b = StarBuild(spark, odd)
    asked = b.patients_master.where("patient_id LIKE '%7'").select("patient_id")
    erased = {r[0] for r in asked.collect()}
    keys = {r[0] for r in b.dim_patient.join(asked, "patient_id", "left_semi").select("patient_key").collect()}
    stars = lambda: {path for path, folders, _ in os.walk(os.path.join(scratch, "lake")) if os.path.basename(path).startswith("star-") and folders}
    before = stars()
    out, report = erase(spark, odd, asked)
    assert erased and stars() == before  # the build that still held them is gone
    counts = {r.table_name: r for r in report.collect()}
    assert set(counts) == set(PUBLISHED_TABLES)
    for name in PUBLISHED_TABLES:
        table = out.read(name)
        assert table.count() == counts[name].rows_left
        for column, gone in (("patient_id", erased), ("patient_key", keys)):
            if column in table.columns:
                assert not gone & {r[0] for r in table.select(column).distinct().collect()}
    assert counts["dim_patient"].rows_removed == len(erased) and counts["dim_doctor"].rows_removed == 0
    assert all(not df.exceptAll(out.read(name)).count() for name, df in erase_patients({n: out.read(n) for n in PUBLISHED_TABLES}, asked).items())
