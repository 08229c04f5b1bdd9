"""Masters, keys, dimensions, facts and KPIs on hand-written rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from clinlake.operators import cleanse, kpi, star
from clinlake.operators.keys import assign_keys
from clinlake.sources.tables import APPOINTMENT_COLUMNS, PATIENT_COLUMNS, string_schema


def patient(i, phone, city="pune"):
    return (i, "Asha Rao", "1990-01-01", "F", phone, "a@x.com", city, "mh", "2024-01-01")


def test_trusted_row_wins_whole(spark):
    trusted = cleanse.clean_patients_trusted(spark.createDataFrame([patient("7", None)], string_schema(PATIENT_COLUMNS)))
    dirty = cleanse.clean_patients_dirty(spark.createDataFrame([patient("7", "9876543210", "delhi"),
                                                                patient("8", "9876543210")],
                                                               string_schema(PATIENT_COLUMNS)))
    master = {r["patient_id"]: r for r in star.patients_master(trusted, dirty).collect()}
    assert master["7"]["phone"] is None and master["7"]["city"] == "Pune" and master["7"]["priority"] == 1
    assert master["8"]["data_source"] == "dirty_source" and master["8"]["rn"] == 1


def test_keys_follow_binary_order_with_null_last(spark):
    df = spark.createDataFrame([("9",), ("10",), (None,)], "id string")
    keys = {r["id"]: r["k"] for r in assign_keys(df, "k", [F.col("id").asc_nulls_last()]).collect()}
    assert keys == {"10": 1, "9": 2, None: 3}


def test_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("id"))
    expected = None
    for parts in (1, 3, 11):
        got = assign_keys(base.repartition(parts), "k", [F.col("id").asc()]).orderBy("k").collect()
        assert [r["k"] for r in got] == list(range(1, 5001))
        ids = [r["id"] for r in got]
        assert ids == sorted(ids)
        expected = expected or ids
        assert ids == expected


def test_keys_spread_a_hot_value(spark):
    hot = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("v"))
    got = assign_keys(hot, "k", [F.col("v").asc()]).agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(got) == (1, 3000, 3000)


def appointments(spark, rows):
    return spark.createDataFrame(rows, string_schema(APPOINTMENT_COLUMNS))


def test_two_spellings_give_two_doctor_keys_and_duplicate_appointments(spark):
    stg = appointments(spark, [("a1", "2025-01-01", "p1", "D1", "Dr. A", "Cardiology", "9:00", "Completed"),
                               ("a2", "2025-01-02", "p1", "D1", "DR. A", "Cardiology", "9:00", "No-Show")])
    dim = star.dim_doctor(stg)
    assert dim.count() == 2
    dp = spark.createDataFrame([(1, "p1")], "patient_key long, patient_id string")
    fact = star.fact_appointment(cleanse.clean_appointments(stg), dp, dim)
    assert fact.count() == 4 and sorted(r["appt_key"] for r in fact.collect()) == [1, 2, 3, 4]
    assert star.integrity_audit(fact, spark.createDataFrame([], "bill_key long, patient_key long"), dim,
                                dp).where("check_name = 'doctor_id_many_keys'").first()["failures"] == 1


def test_completion_rate_and_null_doctor_average(spark):
    fact = spark.createDataFrame(
        [(i, "x", 1, 1, None, "9", "COMPLETED" if i < 23 else "SCHEDULED") for i in range(160)]
        + [(500, "y", 1, None, None, "9", "NO-SHOW")],
        "appt_key long, appt_id string, patient_key long, doctor_key long, appt_date date, slot string, status string")
    dim = spark.createDataFrame([(1, "D1", "n", "Cardiology", None)],
                                "doctor_key long, doctor_id string, doctor_name string, department string, specialization string")
    row = kpi.dept_appt_summary(fact, dim).first()
    assert (row["total_appointments"], row["completed_visits"], row["completion_rate"]) == (160, 23, Decimal("14.38"))
    only_null = fact.where("doctor_key is null")
    assert kpi.daily_opd_trend(only_null).first()["avg_appointments_per_doctor"] is None


def test_fan_out_kpis_equal_the_plain_joins(spark):
    fa = spark.createDataFrame([(1, "a1", 1, 1, None, "9", "COMPLETED"), (2, "a2", 1, 1, None, "9", "COMPLETED")],
                               "appt_key long, appt_id string, patient_key long, doctor_key long, appt_date date, slot string, status string")
    fb = spark.createDataFrame([(i, f"b{i}", 1, None, Decimal(v), "CASH") for i, v in ((1, "10"), (2, "20"), (3, "30"))],
                               "bill_key long, bill_id string, patient_key long, bill_date date, net_amount decimal(18,2), payment_mode string")
    dp = spark.createDataFrame([(1, "p1", "A"), (2, "p2", "B")], "patient_key long, patient_id string, full_name string")
    dd = spark.createDataFrame([(1, "D1", "n", "Cardiology", None)],
                               "doctor_key long, doctor_id string, doctor_name string, department string, specialization string")
    rev = kpi.revenue_by_dept(fb, dp, fa, dd).first()
    assert (rev["net_revenue"], rev["total_bills"], rev["avg_bill_value"]) == (Decimal("120.00"), 6, Decimal("20.00"))
    util = {r["patient_id"]: r for r in kpi.patient_utilization(dp, fa, fb).collect()}
    assert (util["p1"]["total_visits"], util["p1"]["lifetime_revenue"]) == (6, Decimal("120.00"))
    assert (util["p2"]["total_visits"], util["p2"]["last_visit_date"], util["p2"]["lifetime_revenue"]) == (0, None, None)
    exact = {r["patient_id"]: r for r in kpi.patient_utilization_exact(dp, fa, fb).collect()}
    assert (exact["p1"]["total_visits"], exact["p1"]["lifetime_revenue"]) == (2, Decimal("60.00"))


def test_insurance_share_is_null_when_total_is_zero(spark):
    fb = spark.createDataFrame([(1, "b1", 1, None, Decimal("5"), "INSURANCE"), (2, "b2", 1, None, Decimal("-5"), None)],
                               "bill_key long, bill_id string, patient_key long, bill_date date, net_amount decimal(18,2), payment_mode string")
    got = {r["payment_type"]: r for r in kpi.insurance_mix(fb).collect()}
    assert got["SELF_PAY"]["total_transactions"] == 1 and got["INSURANCE"]["revenue_percentage"] is None


def test_masters_unique_and_keys_gap_free_on_odd_rows(spark, odd):
    from clinlake.plans.context import StarBuild
    b = StarBuild(spark, odd)
    for df, key in ((b.patients_master, "patient_id"), (b.billing_master, "bill_id")):
        assert df.groupBy(key).count().where("count > 1").count() == 0
        assert df.where("rn <> 1").count() == 0
    for df, key in ((b.dim_patient, "patient_key"), (b.dim_doctor, "doctor_key"), (b.fact_billing, "bill_key"),
                    (b.fact_appointment, "appt_key")):
        stats = df.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_rerun_writes_the_same_rows_and_keys(spark, small):
    from collections import Counter

    from clinlake.plans.batch import build_star_schema
    first, second = build_star_schema(spark, small), build_star_schema(spark, small)
    assert first.path != second.path
    for name in ("dim_patient", "dim_doctor", "fact_appointment", "fact_billing"):
        assert Counter(map(tuple, first.read(name).collect())) == Counter(map(tuple, second.read(name).collect()))
