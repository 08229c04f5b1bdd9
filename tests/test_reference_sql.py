"""Every job with a plain-SQL statement of its result equals that SQL run in DuckDB."""

import pytest

from clinlake.plans import batch, governance, incremental, reference_sql, reports, uploads
from tests.helpers import assert_same, duck

JOBS = {
    "clean_patients_dirty": batch.clean_patients_dirty,
    "clean_patients_trusted": batch.clean_patients_trusted,
    "clean_billing_dirty": batch.clean_billing_dirty,
    "clean_billing_trusted": batch.clean_billing_trusted,
    "clean_appointments": batch.clean_appointments,
    "quarantine_patients": batch.quarantine_patients,
    "quarantine_billing": batch.quarantine_billing,
    "patients_master": batch.patients_master,
    "billing_master": batch.billing_master,
    "dim_patient": batch.dim_patient,
    "dim_doctor": batch.dim_doctor,
    "dim_doctor_one_row": batch.dim_doctor_one_row,
    "fact_appointment": batch.fact_appointment,
    "fact_billing": batch.fact_billing,
    "orphan_appointments_patient": batch.orphan_appointments_patient,
    "orphan_appointments_doctor": batch.orphan_appointments_doctor,
    "orphan_bills_patient": batch.orphan_bills_patient,
    "integrity_audit": batch.integrity_audit,
    "star_schema_build": batch.star_schema_build,
    "dept_appt_summary": reports.dept_appt_summary,
    "daily_opd_trend": reports.daily_opd_trend,
    "revenue_by_dept": reports.revenue_by_dept,
    "revenue_by_dept_exact": reports.revenue_by_dept_exact,
    "patient_utilization": reports.patient_utilization,
    "patient_utilization_exact": reports.patient_utilization_exact,
    "insurance_mix": reports.insurance_mix,
    "daily_revenue_trend": reports.daily_revenue_trend,
    "doctor_workload": reports.doctor_workload,
    "data_quality_summary": batch.data_quality_summary,
    "duplicate_id_report": batch.duplicate_id_report,
    "patient_source_conflicts": batch.patient_source_conflicts,
    "bill_source_conflicts": batch.bill_source_conflicts,
    "net_amount_mismatches": batch.net_amount_mismatches,
    "doctor_spelling_conflicts": batch.doctor_spelling_conflicts,
    "insurance_without_insurer": batch.insurance_without_insurer,
    "status_mapping_profile": batch.status_mapping_profile,
    "masked_dim_patient": governance.masked_dim_patient,
    "doctor_patient_view": governance.doctor_patient_view,
    "file_manifest": uploads.file_manifest,
    "load_billing_csv": uploads.load_billing_csv,
    "csv_reject_report": uploads.csv_reject_report,
    "late_change_report": incremental.late_change_report,
    "merge_appointment_changes": incremental.merge_appointment_changes,
    "merge_billing_changes": incremental.merge_billing_changes,
    "fact_appointment_as_of": incremental.fact_appointment_as_of,
    "cluster_fact_appointment": batch.cluster_fact_appointment,
    "cluster_fact_billing": batch.cluster_fact_billing,
}

# Jobs also checked on the folder of odd rows (NULLs, repeated rows and repeated keys).
ODD = ["clean_patients_dirty", "clean_billing_dirty", "clean_billing_trusted", "clean_appointments",
       "patients_master", "billing_master", "fact_billing", "data_quality_summary", "duplicate_id_report",
       "patient_source_conflicts", "bill_source_conflicts", "load_billing_csv", "csv_reject_report",
       "late_change_report", "merge_billing_changes", "revenue_by_dept", "patient_utilization", "insurance_mix"]


def test_every_reference_has_a_job():
    assert set(reference_sql.all_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, small, name):
    assert_same(JOBS[name](spark, small), duck(small), reference_sql.all_queries()[name])


@pytest.mark.parametrize("name", ODD)
def test_job_equals_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), reference_sql.all_queries()[name])
