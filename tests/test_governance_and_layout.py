"""Publication never leaks raw contacts; facts are laid out by date; plans stay in the JVM."""

from pyspark.sql import functions as F

from clinlake.functions.masks import ADMIN_ROLE, ANALYST_ROLE, DOCTOR_ROLE
from clinlake.operators import governance as role_tables
from clinlake.plans import batch, governance, reports
from clinlake.sources.sinks import file_ranges, write_parquet


def test_publication_and_exposure_audit(spark, small):
    manifest = {(r["role"], r["table_name"]): r for r in governance.publish_role_datasets(spark, small).collect()}
    assert {t for r, t in manifest if r == DOCTOR_ROLE} == {"fact_appointment", "doctor_patient_view"}
    assert len([1 for r, _ in manifest if r == ANALYST_ROLE]) == 14 == len([1 for r, _ in manifest if r == ADMIN_ROLE])
    assert manifest[(ANALYST_ROLE, "dim_patient")]["masked"] and not manifest[(ADMIN_ROLE, "dim_patient")]["masked"]
    assert not manifest[(ANALYST_ROLE, "fact_billing")]["masked"]
    audit = governance.contact_exposure_audit(spark, small).collect()
    assert len(audit) == 16 and all(r["leaked_values"] == 0 for r in audit)


def test_facts_written_in_disjoint_date_ranges(spark, small):
    fact = batch.cluster_fact_appointment(spark, small)
    path = fact.inputFiles()[0].rsplit("/", 1)[0]
    ranges = sorted((r["file"], r["min_value"], r["max_value"], r["null_rows"], r["rows"])
                    for r in file_ranges(spark, path, "appt_date").collect())
    dated = [r for r in ranges if r[1] is not None]
    assert all(a[2] < b[1] for a, b in zip(dated, dated[1:]))
    with_nulls = [i for i, r in enumerate(ranges) if r[3] > 0]
    assert all(r[1] is None for r in ranges[with_nulls[0] + 1:]) if with_nulls else True


def test_kpi_plans_have_no_python_and_push_filters(spark, small):
    for fn in (reports.dept_appt_summary, reports.revenue_by_dept, reports.insurance_mix):
        plan = fn(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    plan = batch.clean_billing_dirty(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bill_id)]" in plan


def test_equal_masked_cells_are_looked_up_once(spark):
    # made-up contacts, all masked alike
    masked = spark.range(100).select(F.lit("***@***.com").alias("email"), F.lit("XXXXXX1234").alias("phone"))
    cells = role_tables.count_contact_cells({("R", "t"): masked})
    assert sorted(map(tuple, cells.select("value", "cells").collect())) == [("***@***.com", 100), ("XXXXXX1234", 100)]
    contacts = spark.createDataFrame([("XXXXXX1234",)], "value string")
    assert role_tables.contact_exposure_audit(spark, {("R", "t"): masked}, contacts).first()["leaked_values"] == 100


def test_admins_get_the_star_schema_where_it_was_built(spark, small):
    star, published, manifest = governance.publish(spark, small)
    rows = {(r["role"], r["table_name"]): r["row_count"] for r in manifest.collect()}
    for name in batch.STAR_TABLES:
        folders = {role: published[(role, name)].inputFiles()[0].rsplit("/", 2)[0] for role in (ADMIN_ROLE, ANALYST_ROLE)}
        assert folders[ADMIN_ROLE].endswith(star.path.split(":")[-1]) and folders[ANALYST_ROLE] != folders[ADMIN_ROLE]
        assert published[(ANALYST_ROLE, name)].count() == star.read(name).count() == rows[(ADMIN_ROLE, name)]


def test_following_keys_take_little_space(spark, scratch):
    path = f"{scratch}/keys"
    out, rows = write_parquet(spark.range(500_000, numPartitions=1), path)
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    assert rows == out.distinct().count() == 500_000 and size < 100_000
