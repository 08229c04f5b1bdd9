"""Column rules and table cleansers on hand-written rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinlake.functions import (exact_ratio, mask_email, mask_phone, normalize_email, normalize_gender,
                                normalize_status, parse_amount, parse_dob, recompute_net, title_case,
                                validate_phone)
from clinlake.functions.masks import ADMIN_ROLE, ANALYST_ROLE
from clinlake.operators import cleanse
from clinlake.sources.tables import BILLING_COLUMNS, PATIENT_COLUMNS, string_schema


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_day_first_birth_dates(spark):
    assert one(spark, "03/04/2001", parse_dob) == dt.date(2001, 4, 3)
    assert one(spark, "30/02/2001", parse_dob) is None
    assert one(spark, "12/25/1990", parse_dob) == dt.date(1990, 12, 25)
    assert one(spark, "2001-02-30", parse_dob) is None
    assert one(spark, " 03/04/2001", parse_dob) is None
    assert one(spark, "05-Jan-2024", parse_dob) == dt.date(2024, 1, 5)
    assert one(spark, "2001-04-03 junk", parse_dob) is None
    assert one(spark, "2001", parse_dob) is None


def test_quarantine_patients_copies_impossible_day_first_dates(spark):
    data = [("1", "30/02/2001"), ("2", "12/25/1990"), ("3", "2001-02-30"), ("4", " 03/04/2001"),
            ("5", "03/04/2001"), (None, "2001-01-01"), ("7", None)]
    stg = spark.createDataFrame([(i, "n", d, "M", None, None, None, None, None) for i, d in data],
                                string_schema(PATIENT_COLUMNS))
    ids = {r["patient_id"] for r in cleanse.quarantine_patients(stg).collect()}
    assert ids == {"1", "2", None}
    cleaned = {r["patient_id"]: r["dob"] for r in cleanse.clean_patients_dirty(stg).collect()}
    assert cleaned["1"] is None and cleaned["2"] == dt.date(1990, 12, 25) and None not in cleaned


def test_gender_phone_email(spark):
    assert [one(spark, v, normalize_gender) for v in (" m ", "female", "Other", None, "")] == \
        ["MALE", "FEMALE", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert one(spark, "6000000000", validate_phone) == "6000000000"
    assert one(spark, "5000000000", validate_phone) is None
    assert one(spark, " 9876543210", validate_phone) is None
    assert one(spark, "9876543210\n", validate_phone) is None
    assert one(spark, "98765-43210", validate_phone) is None
    assert one(spark, " A.B[AT]Example.com ", lambda c: normalize_email(c, repair=True)) == "a.b@example.com"
    assert one(spark, " A.B[AT]Example.com ", normalize_email) == "a.b[at]example.com"


def test_title_case_breaks_at_space_hyphen_and_stop(spark):
    assert one(spark, "dr. jean-paul o'NEIL", title_case) == "Dr. Jean-Paul O'neil"
    assert one(spark, "GENERAL MEDICINE", title_case) == "General Medicine"
    assert one(spark, "", title_case) == ""
    assert one(spark, None, title_case) is None
    assert one(spark, "éva de-la CRUZ", title_case) == "Éva De-La Cruz"
    assert one(spark, "dr. o.k. - LEE\tray", title_case) == "Dr. O.K. - Lee\tray"


def test_amounts(spark):
    assert one(spark, " 12.345 ", parse_amount) == Decimal("12.35")
    assert one(spark, "-12.345", parse_amount) == Decimal("-12.35")
    assert one(spark, "1234.5600000001", parse_amount) == Decimal("1234.56")
    for bad in ("n/a", "12,345.67", "Rs. 5", "", "+5", ".5", "5.", "\t5"):
        assert one(spark, bad, parse_amount) is None, bad
    df = spark.createDataFrame([("100.50", "10.25", "5.40")], "g string, d string, t string")
    two = df.select(recompute_net(parse_amount("g"), parse_amount("d"), parse_amount("t")).alias("n")).first()["n"]
    zero = df.select(recompute_net(parse_amount("g", 0), parse_amount("d", 0), parse_amount("t", 0), 0).alias("n")).first()["n"]
    assert two == Decimal("95.65") and zero == Decimal("96")


def test_dirty_and_trusted_billing(spark):
    def bill(i, gross, disc, tax, mode):
        return (i, "2025-01-01", "p", " svc1 ", " desc ", " cardio-thoracic ", gross, disc, tax, "999.00", mode, " Ins ")
    stg = spark.createDataFrame([bill("1", "-100", "10", "5", "cheque"), bill("2", "n/a", None, None, " upi "),
                                 bill(None, "1", "1", "1", "Cash")], string_schema(BILLING_COLUMNS))
    dirty = {r["bill_id"]: r for r in cleanse.clean_billing_dirty(stg).collect()}
    assert dirty["1"]["gross_amount"] is None and dirty["1"]["net_amount"] == Decimal("-5.00")
    assert dirty["1"]["payment_mode"] == "UNKNOWN" and dirty["2"]["payment_mode"] == "UPI"
    assert dirty["2"]["net_amount"] == Decimal("0.00") and None not in dirty
    assert dirty["1"]["department"] == "Cardio-Thoracic" and dirty["1"]["service_code"] == "SVC1"
    trusted = {r["bill_id"]: r for r in cleanse.clean_billing_trusted(stg).collect()}
    assert trusted["1"]["payment_mode"] == "CHEQUE" and trusted["1"]["gross_amount"] == Decimal("-100.00")
    assert trusted["1"]["net_amount"] == Decimal("999.00")
    assert {r["bill_id"] for r in cleanse.quarantine_billing(stg).collect()} == {"1", None}


def test_status(spark):
    assert one(spark, " no-show ", normalize_status) == "NO-SHOW"
    assert [one(spark, v, normalize_status) for v in ("No Show", "Canceled", "walk-in", "", None)] == ["UNKNOWN"] * 5


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (-1, 8), (5, 0), (None, 3), (2, 3)], "n long, d long")
    got = [r["r"] for r in df.select(exact_ratio(F.col("n") * 100, F.col("d")).alias("r")).collect()]
    assert got == [Decimal("14.38"), Decimal("12.50"), Decimal("-12.50"), None, None, Decimal("66.67")]
    money = spark.createDataFrame([(Decimal("0.05"), 2)], "n decimal(18,2), d long")
    assert money.select(exact_ratio(F.col("n"), F.col("d"), numerator_scale=2).alias("r")).first()["r"] == Decimal("0.03")


def test_masks(spark):
    df = spark.createDataFrame([("9000001234", None), (None, "a@b.com"), ("123", "x")], "phone string, email string")
    masked = df.select(mask_phone("phone", ANALYST_ROLE).alias("p"), mask_email("email", ANALYST_ROLE).alias("e")).collect()
    assert [tuple(r) for r in masked] == [("XXXXXX1234", "***@***.com"), (None, "***@***.com"), ("XXXXXX123", "***@***.com")]
    admin = df.select(mask_phone("phone", ADMIN_ROLE).alias("p"), mask_email("email", ADMIN_ROLE).alias("e")).collect()
    assert [tuple(r) for r in admin] == [tuple(r) for r in df.collect()]


def test_a_net_amount_too_large_for_its_type_is_null(spark):
    top = "9" * 16
    rows = spark.createDataFrame([(top, None, top), ("10", "3", None)], "g string, d string, t string").select(
        recompute_net(*(parse_amount(c) for c in "gdt")).alias("net")).collect()
    assert [r["net"] for r in rows] == [None, 7]
