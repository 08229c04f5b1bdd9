import datetime
from decimal import Decimal

from clinlake.operators import visits
from clinlake.operators.components import connected_components

SCHEMA = ("appt_id string, appt_date date, patient_id string, doctor_id string, doctor_name string, department string, "
          "slot string, status string")


def day(n):
    return datetime.date(2025, 1, 1) + datetime.timedelta(days=n)


def appointments(spark):
    rows = [  # doctor d1 has two spellings of the name and department
        ("1", day(0), "p", "d1", "Ann", "Eye", None, "COMPLETED"),
        ("1", day(0), "p", "d1", "ANN", "Eye", None, "SCHEDULED"),
        ("2", day(30), "p", "d1", "Ann", "Eye", None, "COMPLETED"),
        ("3", day(0), "q", "d1", "Ann", "Eyes", None, "NO-SHOW"),
        ("4", None, "q", None, None, None, None, "UNKNOWN"),
        ("5", day(31), "q", "d2", "Bo", "Ear", None, "COMPLETED"),
        ("6", day(62), "q", "d2", "Bo", "Ear", None, "COMPLETED"),
        ("6", day(62), "q", "d2", "Bo", "Ear", None, "COMPLETED"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_departments_count_each_appointment_once(spark):
    got = {r[0]: tuple(r[1:]) for r in visits.dept_appt_summary_exact(appointments(spark)).collect()}
    assert got == {"Eye": (3, 2, 1, Decimal("66.67")), "Ear": (2, 2, 0, Decimal("100.00")), None: (1, 0, 0, Decimal("0.00"))}


def test_days_count_each_appointment_and_doctor_once(spark):
    got = [tuple(r) for r in visits.daily_opd_trend_exact(appointments(spark)).collect()]
    one = Decimal("1.00")
    assert got == [(day(0), 2, 1, Decimal("2.00")), (day(30), 1, 0, one), (day(31), 1, 0, one), (day(62), 1, 0, one),
                   (None, 1, 0, None)]


def test_return_after_30_days_counts_and_after_31_does_not(spark):
    got = {r[0]: tuple(r[1:]) for r in visits.readmission_within_30_days(appointments(spark)).collect()}
    assert got == {"Eye": (1, 1, 2, 1, Decimal("100.00")), "Ear": (1, 0, 2, 0, Decimal("0.00"))}


def test_long_descending_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(300, 0, -1)] + [(900, 901)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 1 for k in range(1, 302)} | {900: 900, 901: 900}
