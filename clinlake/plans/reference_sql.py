"""DuckDB reference SQL for the jobs whose result can be stated in plain SQL.

Each constant computes one job's result from the raw tables, registered as views under
their table names. They are written as plain joins and window functions - no eager
aggregation, no sketches, no distributed keys - so that they check the Spark jobs by an
independent route; tests compare the two. Exact ratios use integer arithmetic, because
DuckDB divides decimals as doubles.
"""

from __future__ import annotations


# Rule fragments --------------------------------------------------------------------------

def trim_sql(e: str) -> str:
    return f"trim({e}, ' ')"


def title_sql(e: str) -> str:
    """Trim, lower-case, then upper-case the first letter after a space, hyphen or full stop."""
    return ("list_transform([lower(trim(" + e + ", ' '))], lambda x: CASE WHEN x IS NULL THEN NULL ELSE "
            "array_to_string(list_transform(range(1, length(x) + 1), lambda i: CASE WHEN i = 1 OR "
            "substr(x, i - 1, 1) IN (' ', '.', '-') THEN upper(substr(x, i, 1)) ELSE substr(x, i, 1) END), '') "
            "END)[1]")


def date_sql(e: str) -> str:
    """First of ISO, dd-MMM-yyyy and MM/dd/yyyy matching the whole value as a valid date."""
    forms = [("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
             ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")]
    parts = [f"CASE WHEN regexp_full_match({e}, '{shape}') THEN CAST(try_strptime({e}, '{fmt}') AS DATE) END"
             for shape, fmt in forms]
    return "coalesce(" + ", ".join(parts) + ")"


def day_first_sql(e: str) -> str:
    return (f"CASE WHEN regexp_full_match({e}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({e}, '%d/%m/%Y') AS DATE) END")


def bad_day_first_sql(e: str) -> str:
    return (f"(regexp_full_match({e}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"AND try_strptime({e}, '%d/%m/%Y') IS NULL)")


def amount_sql(e: str) -> str:
    t = trim_sql(e)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


def nonneg_sql(e: str) -> str:
    a = amount_sql(e)
    return f"CASE WHEN {a} >= 0 THEN {a} END"


def net_sql() -> str:
    parts = [f"coalesce({nonneg_sql(c)}, 0)" for c in ("gross_amount", "discount_amount", "tax_amount")]
    return f"CAST({parts[0]} - {parts[1]} + {parts[2]} AS DECIMAL(18,2))"


def gender_sql(e: str) -> str:
    u = f"upper({trim_sql(e)})"
    return f"CASE WHEN {u} IN ('M', 'MALE') THEN 'MALE' WHEN {u} IN ('F', 'FEMALE') THEN 'FEMALE' ELSE 'UNKNOWN' END"


def closed_set_sql(e: str, values: tuple) -> str:
    u = f"upper({trim_sql(e)})"
    listed = ", ".join(f"'{v}'" for v in values)
    return f"CASE WHEN {u} IN ({listed}) THEN {u} ELSE 'UNKNOWN' END"


def status_sql(e: str) -> str:
    return closed_set_sql(e, ("SCHEDULED", "COMPLETED", "CANCELLED", "NO-SHOW"))


def payment_sql(e: str) -> str:
    return closed_set_sql(e, ("CASH", "CARD", "UPI", "INSURANCE"))


def ratio_sql(hundredths_numerator: str, denominator: str) -> str:
    """round_half_away(n / d) / 100 as DECIMAL(18,2); ``n`` is the numerator in hundredths."""
    n, d = f"CAST({hundredths_numerator} AS HUGEINT)", f"CAST({denominator} AS HUGEINT)"
    q = f"sign({n}) * sign({d}) * ((abs({n}) * 2 + abs({d})) // (2 * abs({d})))"
    return f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END"


def cents(e: str) -> str:
    return f"CAST({e} * 100 AS HUGEINT)"


# Cleaned views, masters, dimensions and facts -------------------------------------------

PT = f"""pt AS (SELECT patient_id, {trim_sql('full_name')} AS full_name, {date_sql('dob')} AS dob,
  {gender_sql('gender')} AS gender, phone, lower({trim_sql('email')}) AS email, {title_sql('city')} AS city,
  {title_sql('state')} AS state, {date_sql('registration_date')} AS registration_date,
  'clean_source' AS data_source FROM stg_patients_clean WHERE patient_id IS NOT NULL)"""

PD = f"""pd AS (SELECT patient_id, {trim_sql('full_name')} AS full_name,
  coalesce({day_first_sql('dob')}, {date_sql('dob')}) AS dob, {gender_sql('gender')} AS gender,
  CASE WHEN regexp_full_match(phone, '[6-9][0-9]{{9}}') THEN phone END AS phone,
  replace(lower({trim_sql('email')}), '[at]', '@') AS email, {title_sql('city')} AS city,
  {title_sql('state')} AS state, {date_sql('registration_date')} AS registration_date,
  'dirty_source' AS data_source FROM stg_patients_dirty WHERE patient_id IS NOT NULL)"""

_BILL_TEXT = f"""bill_id, {date_sql('bill_date')} AS bill_date, patient_id, upper({trim_sql('service_code')}) AS service_code,
  {trim_sql('service_desc')} AS service_desc, {title_sql('department')} AS department"""

BT = f"""bt AS (SELECT {_BILL_TEXT}, {amount_sql('gross_amount')} AS gross_amount,
  {amount_sql('discount_amount')} AS discount_amount, {amount_sql('tax_amount')} AS tax_amount,
  {amount_sql('net_amount')} AS net_amount, upper({trim_sql('payment_mode')}) AS payment_mode,
  {trim_sql('insurer_name')} AS insurer_name, 'clean_source' AS data_source
  FROM stg_billing_clean WHERE bill_id IS NOT NULL)"""

BD = f"""bd AS (SELECT {_BILL_TEXT}, {nonneg_sql('gross_amount')} AS gross_amount,
  {nonneg_sql('discount_amount')} AS discount_amount, {nonneg_sql('tax_amount')} AS tax_amount,
  {net_sql()} AS net_amount, {payment_sql('payment_mode')} AS payment_mode,
  {trim_sql('insurer_name')} AS insurer_name, 'dirty_source' AS data_source
  FROM stg_billing_dirty WHERE bill_id IS NOT NULL)"""

CA = f"""ca AS (SELECT appt_id, {date_sql('appt_date')} AS appt_date, patient_id, doctor_id,
  {title_sql('doctor_name')} AS doctor_name, {title_sql('department')} AS department,
  {trim_sql('slot')} AS slot, {status_sql('status')} AS status
  FROM stg_appointments WHERE appt_id IS NOT NULL AND patient_id IS NOT NULL)"""

_PTIES = "full_name, dob, gender, phone, email, city, state, registration_date"
_BTIES = ("bill_date, patient_id, service_code, service_desc, department, gross_amount, discount_amount, "
          "tax_amount, net_amount, payment_mode, insurer_name")


def _nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


PM = f"""pm AS (SELECT *, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY priority, {_nulls_last(_PTIES)})
  AS INTEGER) AS rn FROM (SELECT *, CAST(1 AS INTEGER) AS priority FROM pt UNION ALL
  SELECT *, CAST(2 AS INTEGER) AS priority FROM pd) QUALIFY rn = 1)"""

BM = f"""bm AS (SELECT *, CAST(row_number() OVER (PARTITION BY bill_id ORDER BY priority, {_nulls_last(_BTIES)})
  AS INTEGER) AS rn FROM (SELECT *, CAST(1 AS INTEGER) AS priority FROM bt UNION ALL
  SELECT *, CAST(2 AS INTEGER) AS priority FROM bd) QUALIFY rn = 1)"""

DP = """dp AS (SELECT CAST(row_number() OVER (ORDER BY patient_id ASC NULLS LAST) AS BIGINT) AS patient_key,
  patient_id, full_name, dob, gender, phone, email, city, state, registration_date FROM pm)"""

DD = """dd AS (SELECT CAST(row_number() OVER (ORDER BY doctor_id ASC NULLS LAST, doctor_name ASC NULLS LAST,
  department ASC NULLS LAST) AS BIGINT) AS doctor_key, doctor_id, doctor_name, department,
  CAST(NULL AS VARCHAR) AS specialization
  FROM (SELECT DISTINCT doctor_id, doctor_name, department FROM stg_appointments))"""

FA = """fa AS (SELECT CAST(row_number() OVER (ORDER BY ca.appt_id ASC NULLS LAST, ca.appt_date ASC NULLS LAST,
  ca.slot ASC NULLS LAST, ca.status ASC NULLS LAST, dp.patient_key ASC NULLS LAST, dd.doctor_key ASC NULLS LAST)
  AS BIGINT) AS appt_key, ca.appt_id, dp.patient_key, dd.doctor_key, ca.appt_date, ca.slot, ca.status
  FROM ca LEFT JOIN dp ON ca.patient_id = dp.patient_id LEFT JOIN dd ON ca.doctor_id = dd.doctor_id)"""

FB = """fb AS (SELECT CAST(row_number() OVER (ORDER BY bm.bill_id ASC NULLS LAST) AS BIGINT) AS bill_key,
  bm.bill_id, dp.patient_key, bm.bill_date, bm.net_amount, bm.payment_mode
  FROM bm LEFT JOIN dp ON bm.patient_id = dp.patient_id)"""

_DEPENDS = {"pt": [], "pd": [], "bt": [], "bd": [], "ca": [], "pm": ["pt", "pd"], "bm": ["bt", "bd"],
            "dp": ["pm"], "dd": [], "fa": ["ca", "dp", "dd"], "fb": ["bm", "dp"]}
_CTES = {"pt": PT, "pd": PD, "bt": BT, "bd": BD, "ca": CA, "pm": PM, "bm": BM, "dp": DP, "dd": DD, "fa": FA,
         "fb": FB}


def with_views(body: str, *names: str, more: str = "") -> str:
    """``body`` preceded by the CTEs it names (and their dependencies, in order), then ``more`` CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _DEPENDS[n]:
            visit(d)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    ctes = [_CTES[n] for n in order] + ([more.strip().lstrip(",")] if more else [])
    return "WITH " + ",\n".join(ctes) + "\n" + body


# Job results ---------------------------------------------------------------------------

CLEAN_PATIENTS_DIRTY_SQL = with_views("SELECT * FROM pd", "pd")
CLEAN_PATIENTS_TRUSTED_SQL = with_views("SELECT * FROM pt", "pt")
CLEAN_BILLING_DIRTY_SQL = with_views("SELECT * FROM bd", "bd")
CLEAN_BILLING_TRUSTED_SQL = with_views("SELECT * FROM bt", "bt")
CLEAN_APPOINTMENTS_SQL = with_views("SELECT * FROM ca", "ca")

QUARANTINE_PATIENTS_SQL = f"SELECT * FROM stg_patients_dirty WHERE patient_id IS NULL OR {bad_day_first_sql('dob')}"
QUARANTINE_BILLING_SQL = f"SELECT * FROM stg_billing_dirty WHERE bill_id IS NULL OR {amount_sql('gross_amount')} < 0"

PATIENTS_MASTER_SQL = with_views("SELECT * FROM pm", "pm")
BILLING_MASTER_SQL = with_views("SELECT * FROM bm", "bm")
DIM_PATIENT_SQL = with_views("SELECT * FROM dp", "dp")
DIM_DOCTOR_SQL = with_views("SELECT * FROM dd", "dd")
FACT_APPOINTMENT_SQL = with_views("SELECT * FROM fa", "fa")
FACT_BILLING_SQL = with_views("SELECT * FROM fb", "fb")
ORPHAN_APPOINTMENTS_PATIENT_SQL = with_views("SELECT * FROM fa WHERE patient_key IS NULL", "fa")
ORPHAN_APPOINTMENTS_DOCTOR_SQL = with_views("SELECT * FROM fa WHERE doctor_key IS NULL", "fa")
ORPHAN_BILLS_PATIENT_SQL = with_views("SELECT * FROM fb WHERE patient_key IS NULL", "fb")

DIM_DOCTOR_ONE_ROW_SQL = with_views("""
SELECT CAST(row_number() OVER (ORDER BY i.doctor_id) AS BIGINT) AS doctor_key, i.doctor_id, names.doctor_name,
  depts.department, CAST(NULL AS VARCHAR) AS specialization
FROM (SELECT DISTINCT doctor_id FROM r) i LEFT JOIN names USING (doctor_id) LEFT JOIN depts USING (doctor_id)
""", "ca", more="""
r AS (SELECT * FROM ca WHERE doctor_id IS NOT NULL),
names AS (SELECT doctor_id, doctor_name FROM (SELECT doctor_id, doctor_name, count(*) AS n FROM r
    WHERE doctor_name IS NOT NULL GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY doctor_id
    ORDER BY n DESC, doctor_name ASC) = 1),
depts AS (SELECT doctor_id, department FROM (SELECT doctor_id, department, count(*) AS n FROM r
    WHERE department IS NOT NULL GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY doctor_id
    ORDER BY n DESC, department ASC) = 1)
""")

INTEGRITY_AUDIT_SQL = with_views("""
SELECT 'appointment_no_patient' AS check_name, CAST(count_if(patient_key IS NULL) AS BIGINT) AS failures FROM fa
UNION ALL SELECT 'appointment_no_doctor', CAST(count_if(doctor_key IS NULL) AS BIGINT) FROM fa
UNION ALL SELECT 'bill_no_patient', CAST(count_if(patient_key IS NULL) AS BIGINT) FROM fb
UNION ALL SELECT 'appointment_id_repeated', CAST(count(*) AS BIGINT)
  FROM (SELECT appt_id FROM fa GROUP BY appt_id HAVING count(*) > 1)
UNION ALL SELECT 'doctor_id_many_keys', CAST(count(*) AS BIGINT)
  FROM (SELECT doctor_id FROM dd WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)
UNION ALL SELECT 'patient_key_gap', CAST(coalesce(max(patient_key), 0) - count(DISTINCT patient_key) AS BIGINT)
  FROM dp WHERE patient_key >= 1
""", "fa", "fb", "dd", "dp")

DEPT_APPT_SUMMARY_SQL = with_views(f"""
SELECT dd.department, CAST(count(*) AS BIGINT) AS total_appointments,
  CAST(count_if(fa.status = 'COMPLETED') AS BIGINT) AS completed_visits,
  CAST(count_if(fa.status = 'NO-SHOW') AS BIGINT) AS no_shows,
  {ratio_sql("count_if(fa.status = 'COMPLETED') * 10000", "count(*)")} AS completion_rate
FROM fa JOIN dd ON fa.doctor_key = dd.doctor_key GROUP BY dd.department
""", "fa", "dd")

DAILY_OPD_TREND_SQL = with_views(f"""
SELECT appt_date, CAST(count(*) AS BIGINT) AS total_visits, CAST(count_if(status = 'NO-SHOW') AS BIGINT) AS no_shows,
  {ratio_sql("count(*) * 100", "count(DISTINCT doctor_key)")} AS avg_appointments_per_doctor
FROM fa GROUP BY appt_date ORDER BY appt_date ASC NULLS LAST
""", "fa")

REVENUE_BY_DEPT_SQL = with_views(f"""
SELECT dd.department, CAST(sum(fb.net_amount) AS DECIMAL(28,2)) AS net_revenue,
  CAST(count(fb.bill_id) AS BIGINT) AS total_bills,
  {ratio_sql(cents("sum(fb.net_amount)"), "count(fb.net_amount)")} AS avg_bill_value
FROM fb JOIN dp ON fb.patient_key = dp.patient_key JOIN fa ON dp.patient_key = fa.patient_key
  JOIN dd ON fa.doctor_key = dd.doctor_key
GROUP BY dd.department
""", "fb", "dp", "fa", "dd")

REVENUE_BY_DEPT_EXACT_SQL = with_views(f"""
SELECT department, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_revenue, CAST(count(*) AS BIGINT) AS total_bills,
  {ratio_sql(cents("sum(net_amount)"), "count(net_amount)")} AS avg_bill_value
FROM bm GROUP BY department
""", "bm")

PATIENT_UTILIZATION_SQL = with_views("""
SELECT dp.patient_id, dp.full_name, CAST(count(fa.appt_id) AS BIGINT) AS total_visits,
  max(fa.appt_date) AS last_visit_date, CAST(sum(fb.net_amount) AS DECIMAL(28,2)) AS lifetime_revenue
FROM dp LEFT JOIN fa ON dp.patient_key = fa.patient_key LEFT JOIN fb ON dp.patient_key = fb.patient_key
GROUP BY dp.patient_key, dp.patient_id, dp.full_name
""", "dp", "fa", "fb")

PATIENT_UTILIZATION_EXACT_SQL = with_views("""
SELECT dp.patient_id, dp.full_name, CAST(coalesce(v.n, 0) AS BIGINT) AS total_visits, v.last_visit_date,
  CAST(b.s AS DECIMAL(28,2)) AS lifetime_revenue
FROM dp
LEFT JOIN (SELECT patient_key, count(DISTINCT appt_id) AS n, max(appt_date) AS last_visit_date FROM fa
           GROUP BY patient_key) v ON dp.patient_key = v.patient_key
LEFT JOIN (SELECT patient_key, sum(net_amount) AS s FROM fb GROUP BY patient_key) b ON dp.patient_key = b.patient_key
""", "dp", "fa", "fb")

INSURANCE_MIX_SQL = with_views(f"""
SELECT payment_type, total_transactions, total_revenue,
  {ratio_sql(cents("total_revenue") + " * 10000", cents("sum(total_revenue) OVER ()"))} AS revenue_percentage
FROM (SELECT CASE WHEN payment_mode = 'INSURANCE' THEN 'INSURANCE' ELSE 'SELF_PAY' END AS payment_type,
        CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_revenue
      FROM fb GROUP BY 1)
""", "fb")

DAILY_REVENUE_TREND_SQL = with_views(f"""
SELECT bill_date, CAST(count(*) AS BIGINT) AS bills, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_revenue,
  {ratio_sql(cents("sum(net_amount)"), "count(net_amount)")} AS avg_bill_value
FROM fb GROUP BY bill_date ORDER BY bill_date ASC NULLS LAST
""", "fb")

DOCTOR_WORKLOAD_SQL = with_views("""
SELECT dd.doctor_key, dd.doctor_id, dd.doctor_name, dd.department, CAST(count(*) AS BIGINT) AS appointments,
  CAST(count_if(fa.status = 'COMPLETED') AS BIGINT) AS completed, CAST(count_if(fa.status = 'NO-SHOW') AS BIGINT) AS no_shows,
  CAST(count(DISTINCT fa.patient_key) AS BIGINT) AS distinct_patients, min(fa.appt_date) AS first_date,
  max(fa.appt_date) AS last_date
FROM fa JOIN dd ON fa.doctor_key = dd.doctor_key GROUP BY dd.doctor_key, dd.doctor_id, dd.doctor_name, dd.department
""", "fa", "dd")


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


_AMOUNTS = ("gross_amount", "discount_amount", "tax_amount", "net_amount")
DATA_QUALITY_SUMMARY_SQL = f"""
SELECT 'stg_patients_dirty' AS source_table, r.rule, CAST(r.failures AS BIGINT) AS failures FROM (
  SELECT unnest([
    {{'rule': 'null_id', 'failures': count_if(patient_id IS NULL)}},
    {{'rule': 'bad_day_first_dob', 'failures': count_if({bad_day_first_sql('dob')})}},
    {{'rule': 'invalid_phone', 'failures': count_if(phone IS NOT NULL AND NOT regexp_full_match(phone, '[6-9][0-9]{{9}}'))}},
    {{'rule': 'email_repaired', 'failures': count_if(contains(lower(email), '[at]'))}},
    {{'rule': 'unknown_gender', 'failures': count_if({gender_sql('gender')} = 'UNKNOWN')}}
  ]) AS r FROM stg_patients_dirty)
UNION ALL
SELECT 'stg_billing_dirty', r.rule, CAST(r.failures AS BIGINT) FROM (
  SELECT unnest([
    {{'rule': 'null_id', 'failures': count_if(bill_id IS NULL)}},
    {{'rule': 'negative_gross', 'failures': count_if({amount_sql('gross_amount')} < 0)}},
    {{'rule': 'unparsed_amount', 'failures': count_if({' OR '.join(f"({_present(c)} AND {amount_sql(c)} IS NULL)" for c in _AMOUNTS)})}},
    {{'rule': 'net_mismatch', 'failures': count_if({amount_sql('net_amount')} IS NOT NULL AND {amount_sql('net_amount')} <> {net_sql()})}},
    {{'rule': 'unknown_payment_mode', 'failures': count_if({payment_sql('payment_mode')} = 'UNKNOWN')}}
  ]) AS r FROM stg_billing_dirty)
UNION ALL
SELECT 'stg_appointments', r.rule, CAST(r.failures AS BIGINT) FROM (
  SELECT unnest([
    {{'rule': 'null_id', 'failures': count_if(appt_id IS NULL)}},
    {{'rule': 'null_patient', 'failures': count_if(patient_id IS NULL)}},
    {{'rule': 'unparsed_date', 'failures': count_if({_present('appt_date')} AND {date_sql('appt_date')} IS NULL)}},
    {{'rule': 'unknown_status', 'failures': count_if({status_sql('status')} = 'UNKNOWN')}}
  ]) AS r FROM stg_appointments)
"""


def _dup(table: str, idc: str) -> str:
    return f"""SELECT '{table}' AS source_table, CAST(a.{idc} AS VARCHAR) AS id, CAST(a.n AS BIGINT) AS rows,
  CAST(b.d AS BIGINT) AS distinct_rows
FROM (SELECT {idc}, count(*) AS n FROM {table} WHERE {idc} IS NOT NULL GROUP BY {idc} HAVING count(*) > 1) a
JOIN (SELECT {idc}, count(*) AS d FROM (SELECT DISTINCT * FROM {table} WHERE {idc} IS NOT NULL) GROUP BY {idc}) b
  USING ({idc})"""


DUPLICATE_ID_REPORT_SQL = "\nUNION ALL\n".join(_dup(t, c) for t, c in (
    ("stg_patients_clean", "patient_id"), ("stg_patients_dirty", "patient_id"), ("stg_appointments", "appt_id"),
    ("stg_billing_clean", "bill_id"), ("stg_billing_dirty", "bill_id")))


def _conflicts(key: str, trusted: str, untrusted: str, ties: str, money: tuple = ()) -> str:
    cols = [c.strip() for c in ties.split(",")]

    def text(alias: str, c: str) -> str:
        return f"CAST(CAST({alias}.{c} AS DECIMAL(18,2)) AS VARCHAR)" if c in money else f"CAST({alias}.{c} AS VARCHAR)"

    first = (f"SELECT * FROM {{src}} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_nulls_last(ties)}) = 1")
    parts = [f"""SELECT t.{key}, '{c}' AS column_name, {text('t', c)} AS trusted_value, {text('u', c)} AS untrusted_value
  FROM t JOIN u USING ({key}) WHERE t.{c} IS DISTINCT FROM u.{c}""" for c in cols]
    more = f"t AS ({first.format(src=trusted)}), u AS ({first.format(src=untrusted)})"
    return more, "\nUNION ALL\n".join(parts)


_pc = _conflicts("patient_id", "pt", "pd", _PTIES)
PATIENT_SOURCE_CONFLICTS_SQL = with_views(_pc[1], "pt", "pd", more=_pc[0])
_bc = _conflicts("bill_id", "bt", "bd", _BTIES, _AMOUNTS)
BILL_SOURCE_CONFLICTS_SQL = with_views(_bc[1], "bt", "bd", more=_bc[0])

NET_AMOUNT_MISMATCHES_SQL = f"""
SELECT bill_id, supplied_net, recomputed_net, CAST(recomputed_net - supplied_net AS DECIMAL(18,2)) AS difference
FROM (SELECT bill_id, {amount_sql('net_amount')} AS supplied_net, {net_sql()} AS recomputed_net
      FROM stg_billing_dirty WHERE bill_id IS NOT NULL)
WHERE supplied_net IS NULL OR supplied_net <> recomputed_net
"""

DOCTOR_SPELLING_CONFLICTS_SQL = f"""
SELECT doctor_id, CAST(variants AS BIGINT) AS variants, CAST(cleaned AS BIGINT) AS cleaned_variants,
  CAST(appointments AS BIGINT) AS appointments
FROM (SELECT doctor_id,
        (SELECT count(*) FROM (SELECT DISTINCT doctor_name, department FROM stg_appointments s
                               WHERE s.doctor_id = a.doctor_id)) AS variants,
        (SELECT count(*) FROM (SELECT DISTINCT {title_sql('doctor_name')}, {title_sql('department')}
                               FROM stg_appointments s WHERE s.doctor_id = a.doctor_id)) AS cleaned,
        count(*) AS appointments
      FROM stg_appointments a WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
WHERE variants > 1
"""

INSURANCE_WITHOUT_INSURER_SQL = with_views("""
SELECT bill_id, data_source, bill_date, patient_id, net_amount FROM bm
WHERE payment_mode = 'INSURANCE' AND (insurer_name IS NULL OR insurer_name = '')
""", "bm")

STATUS_MAPPING_PROFILE_SQL = f"""
SELECT status AS raw_status, {status_sql('status')} AS cleaned_status, CAST(count(*) AS BIGINT) AS rows
FROM stg_appointments WHERE appt_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY status
"""

MASKED_DIM_PATIENT_SQL = with_views("""
SELECT patient_key, patient_id, full_name, dob, gender, 'XXXXXX' || right(phone, 4) AS phone,
  '***@***.com' AS email, city, state, registration_date FROM dp
""", "dp")

DOCTOR_PATIENT_VIEW_SQL = with_views("SELECT patient_id, full_name, gender, city, state FROM dp", "dp")

FILE_MANIFEST_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
FROM bill_upload_lines GROUP BY file_name
"""

_Q = '"(?:[^"]|"")*"'
_P = '(?:[^,"][^,]*)?'
_F = f"(?:{_Q}|{_P})"
_CSV_BASE = f"""
WITH r AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS rec FROM bill_upload_lines
           WHERE line_no <> 1),
p AS (SELECT *, CASE WHEN regexp_full_match(rec, '{_F}(?:,{_F})*')
                     THEN regexp_extract_all(',' || rec, ',({_Q}|{_P})', 1) END AS f FROM r),
c AS (SELECT *, CASE WHEN rec = '' THEN 'EMPTY'
                     WHEN regexp_full_match(rec, '(?:{_F},)*"(?:[^"]|"")*') THEN 'UNCLOSED_QUOTE'
                     WHEN f IS NULL OR len(f) <> 12 THEN 'FIELD_COUNT' END AS reason FROM p)
"""


def _unquote_sql(t: str) -> str:
    return (f"CASE WHEN starts_with({t}, '\"') THEN replace(substr({t}, 2, length({t}) - 2), '\"\"', '\"') "
            f"WHEN {t} = '' THEN NULL ELSE {t} END")


_BILL_COLS = ("bill_id", "bill_date", "patient_id", "service_code", "service_desc", "department", "gross_amount",
              "discount_amount", "tax_amount", "net_amount", "payment_mode", "insurer_name")
LOAD_BILLING_CSV_SQL = _CSV_BASE + "SELECT file_name, line_no, " + ", ".join(
    f"{_unquote_sql(f'f[{i + 1}]')} AS {c}" for i, c in enumerate(_BILL_COLS)) + " FROM c WHERE reason IS NULL"
CSV_REJECT_REPORT_SQL = _CSV_BASE + "SELECT file_name, line_no, rec AS line, reason FROM c WHERE reason IS NOT NULL"

STAR_SCHEMA_BUILD_SQL = with_views(f"""
SELECT 'patients_error' AS table_name, CAST((SELECT count(*) FROM ({QUARANTINE_PATIENTS_SQL})) AS BIGINT) AS row_count
UNION ALL SELECT 'billing_error', CAST((SELECT count(*) FROM ({QUARANTINE_BILLING_SQL})) AS BIGINT)
UNION ALL SELECT 'patients_master', CAST((SELECT count(*) FROM pm) AS BIGINT)
UNION ALL SELECT 'billing_master', CAST((SELECT count(*) FROM bm) AS BIGINT)
UNION ALL SELECT 'fact_appointment_cleaned', CAST((SELECT count(*) FROM ca) AS BIGINT)
UNION ALL SELECT 'dim_patient', CAST((SELECT count(*) FROM dp) AS BIGINT)
UNION ALL SELECT 'dim_doctor', CAST((SELECT count(*) FROM dd) AS BIGINT)
UNION ALL SELECT 'fact_appointment', CAST((SELECT count(*) FROM fa) AS BIGINT)
UNION ALL SELECT 'fact_billing', CAST((SELECT count(*) FROM fb) AS BIGINT)
""", "pm", "bm", "ca", "dp", "dd", "fa", "fb")

LATE_CHANGE_REPORT_SQL = """
SELECT appt_id, seq, action, captured_at, CAST(epoch_us(prior) - epoch_us(captured_at) AS BIGINT) AS lateness_us
FROM (SELECT *, max(captured_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT DISTINCT appt_id, seq, action, captured_at FROM appointment_changes))
WHERE captured_at < prior
"""


def _merge_sql(fact: str, changes: str, idc: str, keyc: str, updates: tuple, before: str | None = None) -> str:
    """Set-based equivalent of applying the five-minute batches of a change feed in order."""
    window = "to_timestamp(floor(epoch(captured_at) / 300) * 300)"
    where = f"WHERE w < TIMESTAMPTZ '{before}'" if before else ""
    upd = ", ".join(updates)
    set_cols = ", ".join(f"CASE WHEN l.{idc} IS NOT NULL THEN l.{c} ELSE f.{c} END AS {c}" for c in updates)
    if fact == "fa":
        created = f"""SELECT n.{idc}, n.w0, dp.patient_key, dd.doctor_key, {', '.join('l.' + c for c in updates)}
  FROM n JOIN l USING ({idc}) LEFT JOIN dp ON n.patient_id = dp.patient_id LEFT JOIN dd ON n.doctor_id = dd.doctor_id"""
        order = f"w0, {idc}, doctor_key ASC NULLS LAST"
        cols = f"{keyc}, {idc}, patient_key, doctor_key, appt_date, slot, status"
        keep = "f.patient_key, f.doctor_key"
        first_cols = "patient_id, doctor_id"
    else:
        created = f"""SELECT n.{idc}, n.w0, dp.patient_key, {', '.join('l.' + c for c in updates)}
  FROM n JOIN l USING ({idc}) LEFT JOIN dp ON n.patient_id = dp.patient_id"""
        order = f"w0, {idc}"
        cols = f"{keyc}, {idc}, patient_key, bill_date, net_amount, payment_mode"
        keep = "f.patient_key"
        first_cols = "patient_id"
    more = f"""
b AS (SELECT *, {window} AS w FROM (SELECT DISTINCT * FROM {changes}))
, k AS (SELECT * FROM b {where} QUALIFY row_number() OVER (PARTITION BY {idc}, w ORDER BY seq DESC) = 1)
, ins AS (SELECT * FROM k WHERE action = 'INSERT')
, l AS (SELECT {idc}, {upd} FROM ins QUALIFY row_number() OVER (PARTITION BY {idc} ORDER BY w DESC) = 1)
, n AS (SELECT {idc}, w AS w0, {first_cols} FROM ins WHERE {idc} NOT IN (SELECT {idc} FROM {fact})
        QUALIFY row_number() OVER (PARTITION BY {idc} ORDER BY w ASC) = 1)
, u AS (SELECT f.{keyc}, f.{idc}, {keep}, {set_cols} FROM {fact} f LEFT JOIN l ON f.{idc} = l.{idc})
, created AS ({created})"""
    body = f"""SELECT {cols} FROM u
UNION ALL
SELECT CAST((SELECT coalesce(max({keyc}), 0) FROM {fact}) + row_number() OVER (ORDER BY {order}) AS BIGINT) AS {keyc},
  {', '.join(c for c in cols.split(', ')[1:])} FROM created
"""
    return more, body


def _merged(fact: str, changes: str, idc: str, keyc: str, updates: tuple, views: tuple, before=None) -> str:
    more, body = _merge_sql(fact, changes, idc, keyc, updates, before)
    return with_views(body, *views, more=more)


MERGE_APPOINTMENT_CHANGES_SQL = _merged("fa", "appointment_changes", "appt_id", "appt_key",
                                        ("appt_date", "slot", "status"), ("fa", "dp", "dd"))
MERGE_BILLING_CHANGES_SQL = _merged("fb", "billing_changes", "bill_id", "bill_key",
                                    ("bill_date", "net_amount", "payment_mode"), ("fb", "dp"))
FACT_APPOINTMENT_AS_OF_SQL = _merged("fa", "appointment_changes", "appt_id", "appt_key",
                                     ("appt_date", "slot", "status"), ("fa", "dp", "dd"),
                                     before="2026-07-04 00:00:00+00")


def all_queries() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {
        "clean_patients_dirty": CLEAN_PATIENTS_DIRTY_SQL,
        "clean_patients_trusted": CLEAN_PATIENTS_TRUSTED_SQL,
        "clean_billing_dirty": CLEAN_BILLING_DIRTY_SQL,
        "clean_billing_trusted": CLEAN_BILLING_TRUSTED_SQL,
        "clean_appointments": CLEAN_APPOINTMENTS_SQL,
        "quarantine_patients": QUARANTINE_PATIENTS_SQL,
        "quarantine_billing": QUARANTINE_BILLING_SQL,
        "patients_master": PATIENTS_MASTER_SQL,
        "billing_master": BILLING_MASTER_SQL,
        "dim_patient": DIM_PATIENT_SQL,
        "dim_doctor": DIM_DOCTOR_SQL,
        "dim_doctor_one_row": DIM_DOCTOR_ONE_ROW_SQL,
        "fact_appointment": FACT_APPOINTMENT_SQL,
        "fact_billing": FACT_BILLING_SQL,
        "cluster_fact_appointment": FACT_APPOINTMENT_SQL,
        "cluster_fact_billing": FACT_BILLING_SQL,
        "orphan_appointments_patient": ORPHAN_APPOINTMENTS_PATIENT_SQL,
        "orphan_appointments_doctor": ORPHAN_APPOINTMENTS_DOCTOR_SQL,
        "orphan_bills_patient": ORPHAN_BILLS_PATIENT_SQL,
        "integrity_audit": INTEGRITY_AUDIT_SQL,
        "star_schema_build": STAR_SCHEMA_BUILD_SQL,
        "dept_appt_summary": DEPT_APPT_SUMMARY_SQL,
        "daily_opd_trend": DAILY_OPD_TREND_SQL,
        "revenue_by_dept": REVENUE_BY_DEPT_SQL,
        "revenue_by_dept_exact": REVENUE_BY_DEPT_EXACT_SQL,
        "patient_utilization": PATIENT_UTILIZATION_SQL,
        "patient_utilization_exact": PATIENT_UTILIZATION_EXACT_SQL,
        "insurance_mix": INSURANCE_MIX_SQL,
        "daily_revenue_trend": DAILY_REVENUE_TREND_SQL,
        "doctor_workload": DOCTOR_WORKLOAD_SQL,
        "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
        "duplicate_id_report": DUPLICATE_ID_REPORT_SQL,
        "patient_source_conflicts": PATIENT_SOURCE_CONFLICTS_SQL,
        "bill_source_conflicts": BILL_SOURCE_CONFLICTS_SQL,
        "net_amount_mismatches": NET_AMOUNT_MISMATCHES_SQL,
        "doctor_spelling_conflicts": DOCTOR_SPELLING_CONFLICTS_SQL,
        "insurance_without_insurer": INSURANCE_WITHOUT_INSURER_SQL,
        "status_mapping_profile": STATUS_MAPPING_PROFILE_SQL,
        "masked_dim_patient": MASKED_DIM_PATIENT_SQL,
        "doctor_patient_view": DOCTOR_PATIENT_VIEW_SQL,
        "file_manifest": FILE_MANIFEST_SQL,
        "load_billing_csv": LOAD_BILLING_CSV_SQL,
        "csv_reject_report": CSV_REJECT_REPORT_SQL,
        "late_change_report": LATE_CHANGE_REPORT_SQL,
        "merge_appointment_changes": MERGE_APPOINTMENT_CHANGES_SQL,
        "merge_billing_changes": MERGE_BILLING_CHANGES_SQL,
        "fact_appointment_as_of": FACT_APPOINTMENT_AS_OF_SQL,
    }
