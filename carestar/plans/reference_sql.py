"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`carestar.plans.jobs` return.

Each constant computes one job's result directly from the source tables,
registered as views under their table names.  The star-model queries spell
out the warehouse as common table expressions, numbering keys with a
single ordered ``row_number``: simple to read, and fine for a reference,
but not how the Spark jobs number keys at scale.  Tests run these against
the same tables and compare the results with the jobs' output.
"""

from __future__ import annotations


def _ymd(x: str) -> str:
    """YYYYMMDD integer of a date or timestamp expression."""
    return f"CAST(year(CAST({x} AS DATE)) * 10000 + month(CAST({x} AS DATE)) * 100 + day(CAST({x} AS DATE)) AS INTEGER)"


def _month(x: str) -> str:
    return f"CAST(date_trunc('month', CAST({x} AS DATE)) AS DATE)"


# Dimensions, keyed densely in natural-id order, and the loadable encounters.
DIMENSIONS_CTE = """
dim_patient AS (SELECT CAST(row_number() OVER (ORDER BY patient_id) AS BIGINT) AS patient_key, * FROM patients),
dim_provider AS (SELECT CAST(row_number() OVER (ORDER BY provider_id) AS BIGINT) AS provider_key, * FROM providers),
dim_specialty AS (SELECT CAST(row_number() OVER (ORDER BY specialty_id) AS BIGINT) AS specialty_key, * FROM specialties),
dim_department AS (SELECT CAST(row_number() OVER (ORDER BY department_id) AS BIGINT) AS department_key, * FROM departments),
dim_diagnosis AS (SELECT CAST(row_number() OVER (ORDER BY diagnosis_id) AS BIGINT) AS diagnosis_key, * FROM diagnoses),
dim_procedure AS (SELECT CAST(row_number() OVER (ORDER BY procedure_id) AS BIGINT) AS procedure_key, * FROM procedure_codes),
dim_encounter_type AS (
  SELECT CAST(row_number() OVER (ORDER BY type_name) AS SMALLINT) AS encounter_type_key, type_name
  FROM (SELECT DISTINCT encounter_type AS type_name FROM encounters WHERE encounter_type IS NOT NULL)
)"""

STAY_DAYS = (
    "CASE WHEN e.discharge_date IS NULL THEN NULL ELSE "
    "CAST(greatest(0, coalesce(date_diff('day', CAST(e.encounter_date AS DATE), CAST(e.discharge_date AS DATE)), 0)) AS INTEGER) END"
)

FACT_CTE = (
    DIMENSIONS_CTE
    + f""",
kept AS (
  SELECT e.encounter_id, e.patient_id, e.provider_id, e.encounter_type, e.encounter_date, e.discharge_date,
         e.department_id, pv.specialty_id AS provider_specialty_id,
         p.patient_key, pv.provider_key, s.specialty_key, d.department_key, t.encounter_type_key
  FROM encounters e
  JOIN dim_patient p ON e.patient_id = p.patient_id
  JOIN dim_provider pv ON e.provider_id = pv.provider_id
  JOIN dim_specialty s ON pv.specialty_id = s.specialty_id
  JOIN dim_department d ON e.department_id = d.department_id
  JOIN dim_encounter_type t ON e.encounter_type = t.type_name
  WHERE e.encounter_date IS NOT NULL
),
dx AS (SELECT encounter_id, count(*) AS n FROM encounter_diagnoses WHERE encounter_id IS NOT NULL GROUP BY encounter_id),
px AS (SELECT encounter_id, count(*) AS n FROM encounter_procedures WHERE encounter_id IS NOT NULL GROUP BY encounter_id),
bx AS (
  SELECT encounter_id, count(*) AS n, coalesce(sum(claim_amount), 0) AS c, coalesce(sum(allowed_amount), 0) AS a
  FROM billing WHERE encounter_id IS NOT NULL GROUP BY encounter_id
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY e.encounter_id) AS BIGINT) AS encounter_key, e.encounter_id,
         e.patient_key, e.provider_key, e.specialty_key, e.department_key, e.encounter_type_key,
         {_ymd("e.encounter_date")} AS encounter_date_key,
         {_ymd("e.discharge_date")} AS discharge_date_key,
         CAST(coalesce(dx.n, 0) AS INTEGER) AS diagnosis_count,
         CAST(coalesce(px.n, 0) AS INTEGER) AS procedure_count,
         CAST(coalesce(bx.n, 0) AS INTEGER) AS claim_count,
         CAST(coalesce(bx.c, 0) AS DECIMAL(12,2)) AS total_claim_amount,
         CAST(coalesce(bx.a, 0) AS DECIMAL(12,2)) AS total_allowed_amount,
         {STAY_DAYS} AS length_of_stay_days,
         e.encounter_type = 'Inpatient' AS is_inpatient_flag,
         e.encounter_date, e.discharge_date, e.patient_id
  FROM kept e
  LEFT JOIN dx ON e.encounter_id = dx.encounter_id
  LEFT JOIN px ON e.encounter_id = px.encounter_id
  LEFT JOIN bx ON e.encounter_id = bx.encounter_id
)"""
)

FACT_COLUMNS = (
    "encounter_key, encounter_id, patient_key, provider_key, specialty_key, department_key, encounter_type_key, "
    "encounter_date_key, discharge_date_key, diagnosis_count, procedure_count, claim_count, total_claim_amount, "
    "total_allowed_amount, length_of_stay_days, is_inpatient_flag"
)

BRIDGES_CTE = """,
bridge_d AS (
  SELECT f.encounter_key, dd.diagnosis_key, ed.diagnosis_sequence
  FROM encounter_diagnoses ed JOIN fact f ON ed.encounter_id = f.encounter_id
  JOIN dim_diagnosis dd ON ed.diagnosis_id = dd.diagnosis_id
),
bridge_p AS (
  SELECT f.encounter_key, dp.procedure_key, """ + _ymd("ep.procedure_date") + """ AS procedure_date_key
  FROM encounter_procedures ep JOIN fact f ON ep.encounter_id = f.encounter_id
  JOIN dim_procedure dp ON ep.procedure_id = dp.procedure_id
)"""

SPECIALTY_OF_PROVIDER = "providers pv JOIN specialties s ON pv.specialty_id = s.specialty_id"

MONTHLY_ENCOUNTERS_OLTP = f"""
SELECT {_month("e.encounter_date")} AS month_start, s.specialty_name, e.encounter_type,
       count(*) AS total_encounters, count(DISTINCT e.patient_id) AS unique_patients
FROM encounters e JOIN {SPECIALTY_OF_PROVIDER} ON e.provider_id = pv.provider_id
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

MONTHLY_ENCOUNTERS_STAR = f"""
WITH {FACT_CTE}
SELECT CAST(year(CAST(f.encounter_date AS DATE)) AS SMALLINT) AS year,
       CAST(month(CAST(f.encounter_date AS DATE)) AS SMALLINT) AS month,
       {_month("f.encounter_date")} AS month_start, s.specialty_name, t.type_name AS encounter_type,
       count(*) AS total_encounters, count(DISTINCT f.patient_key) AS unique_patients
FROM fact f JOIN dim_specialty s USING (specialty_key) JOIN dim_encounter_type t USING (encounter_type_key)
GROUP BY 1, 2, 3, 4, 5
ORDER BY 3, 4, 5
"""

_PAIRS = """
SELECT d.icd10_code, p.cpt_code, count(*) AS pair_rows, count(DISTINCT d.enc) AS encounter_count
FROM dlinks d JOIN plinks p ON d.enc = p.enc
GROUP BY 1, 2
ORDER BY encounter_count DESC, pair_rows DESC, icd10_code ASC NULLS LAST, cpt_code ASC NULLS LAST
LIMIT 20
"""

TOP_PAIRS_OLTP = (
    """
WITH dlinks AS (
  SELECT ed.encounter_id AS enc, dg.icd10_code FROM encounter_diagnoses ed JOIN diagnoses dg ON ed.diagnosis_id = dg.diagnosis_id
  WHERE ed.encounter_id IS NOT NULL
),
plinks AS (
  SELECT ep.encounter_id AS enc, pc.cpt_code FROM encounter_procedures ep JOIN procedure_codes pc ON ep.procedure_id = pc.procedure_id
  WHERE ep.encounter_id IS NOT NULL
)"""
    + _PAIRS
)

TOP_PAIRS_STAR = (
    "WITH "
    + FACT_CTE
    + BRIDGES_CTE
    + """,
dlinks AS (SELECT b.encounter_key AS enc, d.icd10_code FROM bridge_d b JOIN dim_diagnosis d USING (diagnosis_key)),
plinks AS (SELECT b.encounter_key AS enc, p.cpt_code FROM bridge_p b JOIN dim_procedure p USING (procedure_key))"""
    + _PAIRS
)

READMISSION_FLAGS_OLTP = """
SELECT s.encounter_id, s.patient_id, s.provider_id, s.discharge_date,
       CAST(CASE WHEN s.patient_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM encounters r
         WHERE r.patient_id = s.patient_id
           AND r.encounter_date > s.discharge_date
           AND r.encounter_date <= s.discharge_date + INTERVAL 30 DAY
       ) THEN 1 ELSE 0 END AS INTEGER) AS is_readmitted_30d
FROM encounters s
WHERE s.encounter_type = 'Inpatient' AND s.discharge_date IS NOT NULL
"""

_FLAGS_STAR_CTE = """,
flags AS (
  SELECT s.encounter_key, s.encounter_id, s.specialty_key,
         CAST(CASE WHEN EXISTS (
           SELECT 1 FROM fact r
           WHERE r.patient_key = s.patient_key
             AND CAST(r.encounter_date AS DATE) > CAST(s.discharge_date AS DATE)
             AND CAST(r.encounter_date AS DATE) <= CAST(s.discharge_date AS DATE) + INTERVAL 30 DAY
         ) THEN 1 ELSE 0 END AS INTEGER) AS is_readmitted_30d
  FROM fact s
  WHERE s.is_inpatient_flag AND s.discharge_date_key IS NOT NULL
)"""

READMISSION_FLAGS_STAR = "WITH " + FACT_CTE + _FLAGS_STAR_CTE + "\nSELECT * FROM flags\n"

_RATE = """
SELECT specialty_name, count(*) AS inpatient_discharges, CAST(sum(is_readmitted_30d) AS BIGINT) AS readmissions_30d,
       CAST(CAST((20000 * sum(is_readmitted_30d) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS readmission_rate_pct
FROM labelled
GROUP BY specialty_name
ORDER BY readmission_rate_pct DESC, inpatient_discharges DESC
"""

READMISSION_RATE_OLTP = (
    "WITH flags AS ("
    + READMISSION_FLAGS_OLTP
    + f"""),
labelled AS (
  SELECT s.specialty_name, f.is_readmitted_30d FROM flags f JOIN {SPECIALTY_OF_PROVIDER} ON f.provider_id = pv.provider_id
)"""
    + _RATE
)

READMISSION_RATE_STAR = (
    "WITH "
    + FACT_CTE
    + _FLAGS_STAR_CTE
    + """,
labelled AS (SELECT s.specialty_name, f.is_readmitted_30d FROM flags f JOIN dim_specialty s USING (specialty_key))"""
    + _RATE
)

REVENUE_OLTP = f"""
SELECT {_month("b.claim_date")} AS month_start, s.specialty_name,
       CAST(sum(b.allowed_amount) AS DECIMAL(22,2)) AS total_allowed_amount, count(*) AS total_claims
FROM billing b JOIN encounters e ON b.encounter_id = e.encounter_id
JOIN {SPECIALTY_OF_PROVIDER} ON e.provider_id = pv.provider_id
GROUP BY 1, 2
ORDER BY 1 ASC NULLS LAST, 3 DESC NULLS FIRST
"""

REVENUE_STAR = f"""
WITH {FACT_CTE}
SELECT {_month("f.encounter_date")} AS month_start, s.specialty_name,
       CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_allowed_amount,
       CAST(sum(f.claim_count) AS BIGINT) AS total_claims
FROM fact f JOIN dim_specialty s USING (specialty_key)
GROUP BY 1, 2
ORDER BY 1 ASC, 3 DESC
"""

REVENUE_BY_CLAIM_STATUS = f"""
SELECT {_month("claim_date")} AS month_start, claim_status, count(*) AS total_claims,
       CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim_amount,
       CAST(sum(allowed_amount) AS DECIMAL(22,2)) AS total_allowed_amount
FROM billing GROUP BY 1, 2
"""

UNIQUE_PATIENTS_BY_PERIOD = f"""
WITH {FACT_CTE},
periods AS (
  SELECT p.period, CAST(date_trunc(p.period, CAST(f.encounter_date AS DATE)) AS DATE) AS period_start, s.specialty_name, f.patient_key
  FROM fact f JOIN dim_specialty s USING (specialty_key) CROSS JOIN (VALUES ('quarter'), ('year')) p(period)
)
SELECT period, period_start, grouping(specialty_name) = 1 AS all_specialties, specialty_name,
       count(*) AS total_encounters, count(DISTINCT patient_key) AS unique_patients
FROM periods GROUP BY GROUPING SETS ((period, period_start, specialty_name), (period, period_start))
"""

MONTHLY_ENCOUNTERS_BY_DEPARTMENT = f"""
WITH {FACT_CTE}
SELECT {_month("f.encounter_date")} AS month_start, d.department_name, t.type_name AS encounter_type,
       count(*) AS total_encounters, count(DISTINCT f.patient_key) AS unique_patients
FROM fact f JOIN dim_department d USING (department_key) JOIN dim_encounter_type t USING (encounter_type_key)
GROUP BY 1, 2, 3
"""

LENGTH_OF_STAY_BY_SPECIALTY = f"""
WITH {FACT_CTE}
SELECT {_month("f.encounter_date")} AS month_start, s.specialty_name, count(*) AS stays,
       CAST(sum(f.length_of_stay_days) AS BIGINT) AS total_days,
       CAST(sum(f.length_of_stay_days) AS DOUBLE) / count(*) AS avg_days
FROM fact f JOIN dim_specialty s USING (specialty_key)
WHERE f.is_inpatient_flag AND f.length_of_stay_days IS NOT NULL
GROUP BY 1, 2
"""

AS_OF = "DATE '2025-01-01'"


def _age(dob: str, as_of: str = AS_OF) -> str:
    return f"CAST(trunc(({_ymd(as_of)} - {_ymd(dob)}) / 10000) AS INTEGER)"


def _age_group(dob: str) -> str:
    a = _age(dob)
    return (
        f"CASE WHEN {dob} IS NULL THEN 'Unknown' WHEN {a} < 18 THEN '0-17' WHEN {a} < 35 THEN '18-34' "
        f"WHEN {a} < 50 THEN '35-49' WHEN {a} < 65 THEN '50-64' ELSE '65+' END"
    )


ENCOUNTERS_BY_AGE_GROUP = f"""
WITH {FACT_CTE}
SELECT {_age_group("p.date_of_birth")} AS age_group, t.type_name AS encounter_type,
       count(*) AS total_encounters, count(DISTINCT f.patient_key) AS unique_patients
FROM fact f JOIN dim_patient p USING (patient_key) JOIN dim_encounter_type t USING (encounter_type_key)
GROUP BY 1, 2
"""

DIM_PATIENT = f"""
SELECT CAST(row_number() OVER (ORDER BY patient_id) AS BIGINT) AS patient_key, patient_id, mrn, first_name, last_name,
       gender, date_of_birth, {_age_group("date_of_birth")} AS age_group
FROM patients
"""

PATIENT_AGE = f"SELECT patient_id, {_age('date_of_birth')} AS age FROM patients"

ENCOUNTERS_PER_MONTH = f"""
SELECT {_month("encounter_date")} AS month_start, count(*) AS encounters
FROM encounters GROUP BY 1 ORDER BY 1 ASC NULLS LAST LIMIT 12
"""

DATE_BOUNDS = """
SELECT least(
         (SELECT min(CAST(encounter_date AS DATE)) FROM encounters), (SELECT min(CAST(discharge_date AS DATE)) FROM encounters),
         (SELECT min(claim_date) FROM billing), (SELECT min(procedure_date) FROM encounter_procedures)) AS min_date,
       greatest(
         (SELECT max(CAST(encounter_date AS DATE)) FROM encounters), (SELECT max(CAST(discharge_date AS DATE)) FROM encounters),
         (SELECT max(claim_date) FROM billing), (SELECT max(procedure_date) FROM encounter_procedures)) AS max_date
"""

DIM_DATE = (
    "WITH bounds AS ("
    + DATE_BOUNDS
    + """),
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(min_date, max_date, INTERVAL 1 DAY) AS g(d))
SELECT """
    + _ymd("calendar_date")
    + """ AS date_key, calendar_date,
       CAST(year(calendar_date) AS SMALLINT) AS year, CAST(quarter(calendar_date) AS SMALLINT) AS quarter,
       CAST(month(calendar_date) AS SMALLINT) AS month, strftime(calendar_date, '%b') AS month_name,
       CAST(day(calendar_date) AS SMALLINT) AS day_of_month, CAST(isodow(calendar_date) AS SMALLINT) AS day_of_week,
       CAST(weekofyear(calendar_date) AS SMALLINT) AS week_of_year, isodow(calendar_date) IN (6, 7) AS is_weekend
FROM days
"""
)

DIM_ENCOUNTER_TYPE = "WITH " + DIMENSIONS_CTE + "\nSELECT * FROM dim_encounter_type\n"

DIM_CLAIM_STATUS = """
SELECT CAST(row_number() OVER (ORDER BY claim_status) AS SMALLINT) AS claim_status_key, claim_status
FROM (SELECT DISTINCT claim_status FROM billing WHERE claim_status IS NOT NULL)
"""


def _copy_dim(table: str, nk: str, key: str, cols: str) -> str:
    return f"SELECT CAST(row_number() OVER (ORDER BY {nk}) AS BIGINT) AS {key}, {nk}, {cols} FROM {table}"


DIM_SPECIALTY = _copy_dim("specialties", "specialty_id", "specialty_key", "specialty_name, specialty_code")
DIM_DEPARTMENT = _copy_dim("departments", "department_id", "department_key", "department_name, floor, capacity")
DIM_PROVIDER = _copy_dim(
    "providers", "provider_id", "provider_key", "first_name, last_name, credential, specialty_id, department_id"
)
DIM_DIAGNOSIS = _copy_dim("diagnoses", "diagnosis_id", "diagnosis_key", "icd10_code, icd10_description")
DIM_PROCEDURE = _copy_dim("procedure_codes", "procedure_id", "procedure_key", "cpt_code, cpt_description")

DIAGNOSIS_COUNTS = "SELECT encounter_id, count(*) AS diagnosis_count FROM encounter_diagnoses WHERE encounter_id IS NOT NULL GROUP BY 1"
PROCEDURE_COUNTS = "SELECT encounter_id, count(*) AS procedure_count FROM encounter_procedures WHERE encounter_id IS NOT NULL GROUP BY 1"
BILLING_ROLLUP = """
SELECT encounter_id, count(*) AS claim_count,
       CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(12,2)) AS total_claim_amount,
       CAST(coalesce(sum(allowed_amount), 0) AS DECIMAL(12,2)) AS total_allowed_amount
FROM billing WHERE encounter_id IS NOT NULL GROUP BY 1
"""
STAY_MEASURES = f"""
SELECT e.encounter_id, {STAY_DAYS} AS length_of_stay_days, e.encounter_type = 'Inpatient' AS is_inpatient_flag
FROM encounters e
"""

FACT_ENCOUNTERS = "WITH " + FACT_CTE + f"\nSELECT {FACT_COLUMNS} FROM fact\n"
BRIDGE_DIAGNOSES = "WITH " + FACT_CTE + BRIDGES_CTE + "\nSELECT * FROM bridge_d\n"
BRIDGE_PROCEDURES = "WITH " + FACT_CTE + BRIDGES_CTE + "\nSELECT * FROM bridge_p\n"

LOAD_ROW_COUNTS = (
    "WITH "
    + FACT_CTE
    + BRIDGES_CTE
    + """
SELECT (SELECT count(*) FROM fact) AS fact_rows, (SELECT count(*) FROM bridge_d) AS diag_bridge_rows,
       (SELECT count(*) FROM bridge_p) AS proc_bridge_rows
"""
)

FACT_DROPPED_ENCOUNTERS = """
SELECT e.encounter_id,
  CASE
    WHEN p.patient_id IS NULL THEN 'no_patient'
    WHEN pv.provider_id IS NULL THEN 'no_provider'
    WHEN s.specialty_id IS NULL THEN 'no_specialty'
    WHEN d.department_id IS NULL THEN 'no_department'
    WHEN e.encounter_type IS NULL THEN 'no_type'
    WHEN e.encounter_date IS NULL THEN 'no_start'
  END AS reason
FROM encounters e
LEFT JOIN patients p ON e.patient_id = p.patient_id
LEFT JOIN providers pv ON e.provider_id = pv.provider_id
LEFT JOIN specialties s ON pv.specialty_id = s.specialty_id
LEFT JOIN departments d ON e.department_id = d.department_id
WHERE p.patient_id IS NULL OR pv.provider_id IS NULL OR s.specialty_id IS NULL OR d.department_id IS NULL
   OR e.encounter_type IS NULL OR e.encounter_date IS NULL
"""

UNKNOWN_MEMBER_FACT = (
    "WITH "
    + DIMENSIONS_CTE
    + f"""
SELECT e.encounter_id,
       coalesce(p.patient_key, -1) AS patient_key,
       coalesce(pv.provider_key, -1) AS provider_key,
       CASE WHEN pv.provider_key IS NULL THEN -1 ELSE coalesce(s.specialty_key, -1) END AS specialty_key,
       coalesce(d.department_key, -1) AS department_key,
       CAST(coalesce(t.encounter_type_key, -1) AS SMALLINT) AS encounter_type_key,
       coalesce({_ymd("e.encounter_date")}, -1) AS encounter_date_key
FROM encounters e
LEFT JOIN dim_patient p ON e.patient_id = p.patient_id
LEFT JOIN dim_provider pv ON e.provider_id = pv.provider_id
LEFT JOIN dim_specialty s ON pv.specialty_id = s.specialty_id
LEFT JOIN dim_department d ON e.department_id = d.department_id
LEFT JOIN dim_encounter_type t ON e.encounter_type = t.type_name
"""
)

READMISSION_MODEL_DIFFERENCES = (
    "WITH "
    + FACT_CTE
    + _FLAGS_STAR_CTE
    + ", oltp AS ("
    + READMISSION_FLAGS_OLTP
    + """)
SELECT o.encounter_id, o.is_readmitted_30d AS flag_timestamp, f.is_readmitted_30d AS flag_date
FROM oltp o JOIN flags f ON o.encounter_id = f.encounter_id
WHERE o.is_readmitted_30d <> f.is_readmitted_30d
"""
)

_CURRENT_CLAIMS_CTE = """
candidates AS (
  SELECT DISTINCT * FROM (
    SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status, CAST(NULL AS TIMESTAMP) AS received_at FROM billing
    UNION ALL
    SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status, received_at FROM claim_feed
  )
),
current_claims AS (
  SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status, received_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY billing_id
      ORDER BY received_at DESC NULLS LAST, claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST,
               allowed_amount DESC NULLS LAST, claim_status DESC NULLS LAST, encounter_id DESC NULLS LAST) AS rn
    FROM candidates
  ) WHERE rn = 1
)"""

CURRENT_CLAIMS = "WITH " + _CURRENT_CLAIMS_CTE + "\nSELECT * FROM current_claims\n"

ORPHAN_CLAIMS = (
    "WITH "
    + _CURRENT_CLAIMS_CTE
    + """
SELECT c.*, CASE WHEN c.encounter_id IS NULL THEN 'no_encounter_id' ELSE 'unknown_encounter' END AS reason
FROM current_claims c
WHERE c.encounter_id IS NULL OR c.encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
"""
)

LATE_BILLING_UPSERT = (
    "WITH "
    + FACT_CTE
    + ","
    + _CURRENT_CLAIMS_CTE
    + """,
totals AS (
  SELECT encounter_id, count(*) AS n, coalesce(sum(claim_amount), 0) AS c, coalesce(sum(allowed_amount), 0) AS a
  FROM current_claims WHERE encounter_id IS NOT NULL GROUP BY encounter_id
)
SELECT f.encounter_id, CAST(coalesce(t.n, 0) AS INTEGER) AS claim_count,
       CAST(coalesce(t.c, 0) AS DECIMAL(12,2)) AS total_claim_amount,
       CAST(coalesce(t.a, 0) AS DECIMAL(12,2)) AS total_allowed_amount
FROM fact f LEFT JOIN totals t ON f.encounter_id = t.encounter_id
"""
)

PROVIDER_UPDATE_REJECTS = """
SELECT DISTINCT u.provider_id, u.changed_at, u.specialty_id, u.department_id,
  CASE
    WHEN u.specialty_id IS NOT NULL AND u.specialty_id NOT IN (SELECT specialty_id FROM specialties)
     AND u.department_id IS NOT NULL AND u.department_id NOT IN (SELECT department_id FROM departments) THEN 'unknown_both'
    WHEN u.specialty_id IS NOT NULL AND u.specialty_id NOT IN (SELECT specialty_id FROM specialties) THEN 'unknown_specialty'
    ELSE 'unknown_department'
  END AS reason
FROM provider_updates u
WHERE (u.specialty_id IS NOT NULL AND u.specialty_id NOT IN (SELECT specialty_id FROM specialties))
   OR (u.department_id IS NOT NULL AND u.department_id NOT IN (SELECT department_id FROM departments))
"""

_IMAGE_ORDER = (
    "first_name DESC NULLS LAST, last_name DESC NULLS LAST, credential DESC NULLS LAST, "
    "specialty_id DESC NULLS LAST, department_id DESC NULLS LAST"
)

SCD1_PROVIDER_MERGE = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY changed_at DESC, {_IMAGE_ORDER}) AS rn
    FROM provider_updates
  ) WHERE rn = 1
),
dim AS (SELECT CAST(row_number() OVER (ORDER BY provider_id) AS BIGINT) AS provider_key, * FROM providers),
top AS (SELECT coalesce(max(provider_key), 0) AS top FROM dim),
new_ids AS (
  SELECT l.provider_id, (SELECT top FROM top) + row_number() OVER (ORDER BY l.provider_id) AS provider_key
  FROM latest l WHERE l.provider_id NOT IN (SELECT provider_id FROM providers)
)
SELECT CAST(coalesce(d.provider_key, n.provider_key) AS BIGINT) AS provider_key, coalesce(d.provider_id, l.provider_id) AS provider_id,
       CASE WHEN l.provider_id IS NOT NULL THEN l.first_name ELSE d.first_name END AS first_name,
       CASE WHEN l.provider_id IS NOT NULL THEN l.last_name ELSE d.last_name END AS last_name,
       CASE WHEN l.provider_id IS NOT NULL THEN l.credential ELSE d.credential END AS credential,
       CASE WHEN l.provider_id IS NOT NULL THEN l.specialty_id ELSE d.specialty_id END AS specialty_id,
       CASE WHEN l.provider_id IS NOT NULL THEN l.department_id ELSE d.department_id END AS department_id
FROM dim d FULL OUTER JOIN latest l ON d.provider_id = l.provider_id
LEFT JOIN new_ids n ON l.provider_id = n.provider_id
"""

SCD2_PROVIDER_HISTORY = f"""
WITH images AS (
  SELECT provider_id, changed_at, first_name, last_name, credential, specialty_id, department_id FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, changed_at ORDER BY {_IMAGE_ORDER}) AS rn FROM provider_updates
  ) WHERE rn = 1
),
rows AS (
  SELECT provider_id, CAST(NULL AS TIMESTAMP) AS changed_at, first_name, last_name, credential, specialty_id, department_id FROM providers
  UNION ALL SELECT * FROM images
),
ordered AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(credential) OVER w AS p3,
    lag(specialty_id) OVER w AS p4, lag(department_id) OVER w AS p5
  FROM rows WINDOW w AS (PARTITION BY provider_id ORDER BY changed_at ASC NULLS FIRST)
),
kept AS (
  SELECT * FROM ordered
  WHERE pos = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2 OR credential IS DISTINCT FROM p3
     OR specialty_id IS DISTINCT FROM p4 OR department_id IS DISTINCT FROM p5
),
versions AS (
  SELECT provider_id, first_name, last_name, credential, specialty_id, department_id, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY provider_id ORDER BY changed_at ASC NULLS FIRST) AS valid_to
  FROM kept
)
SELECT CAST(row_number() OVER (ORDER BY provider_id, valid_from ASC NULLS FIRST) AS BIGINT) AS version_key, *,
       valid_to IS NULL AS is_current
FROM versions
"""

CHECK_NOT_NULL = """
SELECT * FROM (VALUES
  ('patients', 'patient_id', (SELECT count(*) FROM patients WHERE patient_id IS NULL)),
  ('specialties', 'specialty_id', (SELECT count(*) FROM specialties WHERE specialty_id IS NULL)),
  ('specialties', 'specialty_name', (SELECT count(*) FROM specialties WHERE specialty_name IS NULL)),
  ('departments', 'department_id', (SELECT count(*) FROM departments WHERE department_id IS NULL)),
  ('departments', 'department_name', (SELECT count(*) FROM departments WHERE department_name IS NULL)),
  ('providers', 'provider_id', (SELECT count(*) FROM providers WHERE provider_id IS NULL)),
  ('encounters', 'encounter_id', (SELECT count(*) FROM encounters WHERE encounter_id IS NULL)),
  ('encounters', 'encounter_type', (SELECT count(*) FROM encounters WHERE encounter_type IS NULL)),
  ('diagnoses', 'diagnosis_id', (SELECT count(*) FROM diagnoses WHERE diagnosis_id IS NULL)),
  ('diagnoses', 'icd10_code', (SELECT count(*) FROM diagnoses WHERE icd10_code IS NULL)),
  ('encounter_diagnoses', 'encounter_diagnosis_id', (SELECT count(*) FROM encounter_diagnoses WHERE encounter_diagnosis_id IS NULL)),
  ('procedure_codes', 'procedure_id', (SELECT count(*) FROM procedure_codes WHERE procedure_id IS NULL)),
  ('procedure_codes', 'cpt_code', (SELECT count(*) FROM procedure_codes WHERE cpt_code IS NULL)),
  ('encounter_procedures', 'encounter_procedure_id', (SELECT count(*) FROM encounter_procedures WHERE encounter_procedure_id IS NULL)),
  ('billing', 'billing_id', (SELECT count(*) FROM billing WHERE billing_id IS NULL))
) AS t(table_name, column_name, null_rows)
"""

_FK = [
    ("providers", "provider_id", "specialty_id", "specialties", "specialty_id"),
    ("providers", "provider_id", "department_id", "departments", "department_id"),
    ("encounters", "encounter_id", "patient_id", "patients", "patient_id"),
    ("encounters", "encounter_id", "provider_id", "providers", "provider_id"),
    ("encounters", "encounter_id", "department_id", "departments", "department_id"),
    ("encounter_diagnoses", "encounter_diagnosis_id", "encounter_id", "encounters", "encounter_id"),
    ("encounter_diagnoses", "encounter_diagnosis_id", "diagnosis_id", "diagnoses", "diagnosis_id"),
    ("encounter_procedures", "encounter_procedure_id", "encounter_id", "encounters", "encounter_id"),
    ("encounter_procedures", "encounter_procedure_id", "procedure_id", "procedure_codes", "procedure_id"),
    ("billing", "billing_id", "encounter_id", "encounters", "encounter_id"),
]

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {pk} AS row_id, {col} AS value FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
    for c, pk, col, p, pcol in _FK
)

_KEYS = [
    ("patients", ["patient_id"]),
    ("specialties", ["specialty_id"]),
    ("departments", ["department_id"]),
    ("providers", ["provider_id"]),
    ("encounters", ["encounter_id"]),
    ("diagnoses", ["diagnosis_id"]),
    ("encounter_diagnoses", ["encounter_diagnosis_id"]),
    ("procedure_codes", ["procedure_id"]),
    ("encounter_procedures", ["encounter_procedure_id"]),
    ("billing", ["billing_id"]),
    ("patients", ["mrn"]),
    ("encounter_diagnoses", ["encounter_id", "diagnosis_id"]),
    ("encounter_procedures", ["encounter_id", "procedure_id"]),
]

CHECK_UNIQUE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"concat_ws(',', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, count(*) AS n "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in _KEYS
)

_LIMITS = [
    ("patients", "first_name", 100), ("patients", "last_name", 100), ("patients", "gender", 1), ("patients", "mrn", 20),
    ("specialties", "specialty_name", 100), ("specialties", "specialty_code", 10),
    ("departments", "department_name", 100),
    ("providers", "first_name", 100), ("providers", "last_name", 100), ("providers", "credential", 20),
    ("encounters", "encounter_type", 50),
    ("diagnoses", "icd10_code", 10), ("diagnoses", "icd10_description", 200),
    ("procedure_codes", "cpt_code", 10), ("procedure_codes", "cpt_description", 200),
    ("billing", "claim_status", 50),
]

CHECK_DOMAINS = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
        for t, c, n in _LIMITS
    ]
    + [
        f"SELECT 'billing' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND (abs({c}) >= 10000000000 OR {c} <> round({c}, 2))) AS violations FROM billing"
        for c in ("claim_amount", "allowed_amount")
    ]
)

SOURCE_SCAN = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {n} AS column_count FROM {t}"
    for t, n in (
        ("patients", 6), ("specialties", 3), ("departments", 4), ("providers", 6), ("encounters", 7),
        ("diagnoses", 3), ("encounter_diagnoses", 4), ("procedure_codes", 3), ("encounter_procedures", 4), ("billing", 6),
    )
)

TABLE_LAYOUT_FACT = (
    "WITH "
    + FACT_CTE
    + """
SELECT make_date(CAST(encounter_date_key // 10000 AS INTEGER), CAST(encounter_date_key // 100 % 100 AS INTEGER), 1) AS encounter_month,
       count(*) AS fact_rows
FROM fact GROUP BY 1
"""
)

FULL_RELOAD = (
    "WITH "
    + FACT_CTE
    + BRIDGES_CTE
    + ", dim_date AS ("
    + DIM_DATE
    + """)
SELECT * FROM (VALUES
  ('dim_date', (SELECT count(*) FROM dim_date)),
  ('dim_patient', (SELECT count(*) FROM dim_patient)),
  ('dim_specialty', (SELECT count(*) FROM dim_specialty)),
  ('dim_department', (SELECT count(*) FROM dim_department)),
  ('dim_provider', (SELECT count(*) FROM dim_provider)),
  ('dim_encounter_type', (SELECT count(*) FROM dim_encounter_type)),
  ('dim_diagnosis', (SELECT count(*) FROM dim_diagnosis)),
  ('dim_procedure', (SELECT count(*) FROM dim_procedure)),
  ('fact_encounters', (SELECT count(*) FROM fact)),
  ('bridge_encounter_diagnoses', (SELECT count(*) FROM bridge_d)),
  ('bridge_encounter_procedures', (SELECT count(*) FROM bridge_p))
) AS t(table_name, row_count)
"""
)

CASCADE_DELETE_ENCOUNTERS = (
    "WITH "
    + FACT_CTE
    + BRIDGES_CTE
    + """,
gone AS (SELECT encounter_key FROM fact WHERE encounter_id IN (SELECT encounter_id FROM encounters WHERE encounter_type = 'Observation'))
SELECT * FROM (VALUES
  ('fact_encounters', (SELECT count(*) FROM fact WHERE encounter_key IN (SELECT encounter_key FROM gone)),
                      (SELECT count(*) FROM fact WHERE encounter_key NOT IN (SELECT encounter_key FROM gone))),
  ('bridge_encounter_diagnoses', (SELECT count(*) FROM bridge_d WHERE encounter_key IN (SELECT encounter_key FROM gone)),
                                 (SELECT count(*) FROM bridge_d WHERE encounter_key NOT IN (SELECT encounter_key FROM gone))),
  ('bridge_encounter_procedures', (SELECT count(*) FROM bridge_p WHERE encounter_key IN (SELECT encounter_key FROM gone)),
                                  (SELECT count(*) FROM bridge_p WHERE encounter_key NOT IN (SELECT encounter_key FROM gone)))
) AS t(table_name, rows_removed, rows_left)
"""
)

# The incremental load equals a full reload over encounters starting on or
# before the day of the latest visit and claims dated on or before it.
_INCREMENTAL_SOURCE = """
day AS (SELECT max(CAST(encounter_date AS DATE)) AS d FROM encounters),
enc_d AS (SELECT * FROM encounters WHERE CAST(encounter_date AS DATE) <= (SELECT d FROM day)),
bill_d AS (SELECT * FROM billing WHERE claim_date IS NULL OR claim_date <= (SELECT d FROM day)),"""

INCREMENTAL_LOAD = (
    "WITH "
    + _INCREMENTAL_SOURCE
    + FACT_CTE.replace("FROM encounters e\n  JOIN dim_patient", "FROM enc_d e\n  JOIN dim_patient").replace(
        "FROM billing WHERE encounter_id IS NOT NULL GROUP BY encounter_id", "FROM bill_d WHERE encounter_id IS NOT NULL GROUP BY encounter_id"
    )
    + """
SELECT f.encounter_id, f.patient_id, e.provider_id, pv.specialty_id, e.department_id, e.encounter_type,
       f.encounter_date, f.discharge_date, f.diagnosis_count, f.procedure_count, f.claim_count,
       f.total_claim_amount, f.total_allowed_amount, f.length_of_stay_days, f.is_inpatient_flag
FROM fact f JOIN encounters e ON f.encounter_id = e.encounter_id JOIN providers pv ON e.provider_id = pv.provider_id
"""
)

LOAD_PREFLIGHT = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT 'null_key' AS rule, '{t}' AS table_name, '{cols[0]}' AS column_names, count(*) FILTER (WHERE {cols[0]} IS NULL) AS violations FROM {t}" for t, cols in _KEYS[:10]]
    + [
        f"SELECT 'duplicate_key', '{t}', '{cols[0]}', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) > 1)"
        for t, cols in _KEYS[:10]
    ]
    + [
        f"SELECT '{rule}', '{t}', '{','.join(cols)}', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE "
        + " AND ".join(f"{c} IS NOT NULL" for c in cols)
        + f" GROUP BY {', '.join(cols)} HAVING count(*) > 1)"
        for rule, (t, cols) in zip(("duplicate_mrn", "duplicate_link", "duplicate_link"), _KEYS[10:])
    ]
    + [
        f"SELECT 'orphan', '{c}', '{col}', count(*) FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
        for c, pk, col, p, pcol in _FK
    ]
    + [f"SELECT 'too_long', '{t}', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}" for t, c, n in _LIMITS]
    + [
        f"SELECT 'null_required', '{t}', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"
        for t, c in (
            ("encounters", "encounter_type"), ("specialties", "specialty_name"), ("departments", "department_name"),
            ("diagnoses", "icd10_code"), ("procedure_codes", "cpt_code"),
        )
    ]
    + [
        "SELECT 'total_overflow', 'billing', 'claim_amount,allowed_amount', count(*) FILTER (WHERE abs(c) >= 10000000000 OR abs(a) >= 10000000000) "
        "FROM (SELECT sum(claim_amount) AS c, sum(allowed_amount) AS a FROM billing WHERE encounter_id IS NOT NULL GROUP BY encounter_id)"
    ]
) + "\n) WHERE violations > 0\n"

PROVIDER_WORKLOAD = f"""
WITH {FACT_CTE}
SELECT {_month("f.encounter_date")} AS month_start, pv.provider_id, s.specialty_name,
       count(*) AS total_encounters, count(DISTINCT f.patient_key) AS unique_patients,
       CAST(coalesce(sum(CASE WHEN f.is_inpatient_flag THEN f.length_of_stay_days END), 0) AS BIGINT) AS bed_days
FROM fact f JOIN dim_provider pv USING (provider_key) JOIN dim_specialty s USING (specialty_key)
GROUP BY 1, 2, 3
"""

READMISSION_RATE_BY_AGE_GROUP = (
    "WITH "
    + FACT_CTE
    + _FLAGS_STAR_CTE
    + f""",
labelled AS (
  SELECT {_age_group("p.date_of_birth")} AS specialty_name, fl.is_readmitted_30d
  FROM flags fl JOIN fact f ON fl.encounter_key = f.encounter_key JOIN dim_patient p ON f.patient_key = p.patient_key
)
SELECT specialty_name AS age_group, inpatient_discharges, readmissions_30d, readmission_rate_pct FROM ("""
    + _RATE
    + ")\n"
)

CLAIM_DENIAL_RATE = (
    "WITH "
    + _CURRENT_CLAIMS_CTE
    + f"""
SELECT {_month("c.claim_date")} AS month_start, s.specialty_name, count(*) AS claims,
       count(*) FILTER (WHERE upper(trim(c.claim_status)) = 'DENIED') AS denied_claims,
       CAST(CAST((20000 * count(*) FILTER (WHERE upper(trim(c.claim_status)) = 'DENIED') + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS denial_rate_pct
FROM current_claims c JOIN encounters e ON c.encounter_id = e.encounter_id
JOIN {SPECIALTY_OF_PROVIDER} ON e.provider_id = pv.provider_id
GROUP BY 1, 2
"""
)

# Midnight census by expanding every discharged inpatient stay into its nights
# (start day up to the day before discharge), filled with empty nights over each
# department's span.
DEPARTMENT_OCCUPANCY = f"""
WITH {FACT_CTE},
stays AS (
  SELECT department_key, CAST(encounter_date AS DATE) AS s, CAST(discharge_date AS DATE) AS e
  FROM fact WHERE is_inpatient_flag AND discharge_date IS NOT NULL AND length_of_stay_days > 0
),
nights AS (
  SELECT department_key, CAST(unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS census_date
  FROM stays
),
counts AS (SELECT department_key, census_date, count(*) AS n FROM nights GROUP BY 1, 2),
span AS (SELECT department_key, min(s) AS lo, max(e) AS hi FROM stays GROUP BY 1),
days AS (
  SELECT department_key, CAST(unnest(generate_series(lo, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS census_date
  FROM span
)
SELECT d.department_id, d.department_name, x.census_date, CAST(coalesce(c.n, 0) AS BIGINT) AS occupied_beds,
       d.capacity, coalesce(c.n, 0) > d.capacity AS over_capacity
FROM days x
LEFT JOIN counts c ON x.department_key = c.department_key AND x.census_date = c.census_date
JOIN dim_department d ON x.department_key = d.department_key
"""

PROCEDURE_LAG = """
SELECT ep.procedure_id, pc.cpt_code, count(*) AS procedures,
       count(*) FILTER (WHERE ep.procedure_date IS NULL OR e.encounter_date IS NULL) AS undated,
       count(*) FILTER (WHERE ep.procedure_date < CAST(e.encounter_date AS DATE)) AS before_visit,
       count(*) FILTER (WHERE ep.procedure_date > CAST(e.discharge_date AS DATE)) AS after_discharge,
       CAST(min(ep.procedure_date - CAST(e.encounter_date AS DATE)) AS INTEGER) AS min_lag_days,
       CAST(max(ep.procedure_date - CAST(e.encounter_date AS DATE)) AS INTEGER) AS max_lag_days,
       avg(ep.procedure_date - CAST(e.encounter_date AS DATE)) AS mean_lag_days
FROM encounter_procedures ep
JOIN encounters e ON ep.encounter_id = e.encounter_id
LEFT JOIN (SELECT DISTINCT procedure_id, cpt_code FROM procedure_codes) pc ON ep.procedure_id = pc.procedure_id
GROUP BY ep.procedure_id, pc.cpt_code
"""


CLAIM_LAG = (
    "WITH "
    + _CURRENT_CLAIMS_CTE
    + f""",
lagged AS (
  SELECT c.claim_date, s.specialty_name, c.claim_date - CAST(e.encounter_date AS DATE) AS lag
  FROM current_claims c JOIN encounters e ON c.encounter_id = e.encounter_id
  JOIN {SPECIALTY_OF_PROVIDER} ON e.provider_id = pv.provider_id
)
SELECT {_month("claim_date")} AS month_start, specialty_name, count(*) AS claims, count(lag) AS dated_claims,
       count(*) FILTER (WHERE lag > 30) AS late_claims,
       CASE WHEN count(lag) > 0 THEN CAST(CAST((20000 * count(*) FILTER (WHERE lag > 30) + count(lag)) // (2 * count(lag)) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) END AS late_share_pct,
       avg(lag) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged
GROUP BY 1, 2
"""
)

READMISSION_RATE_BY_PRINCIPAL_DIAGNOSIS = (
    "WITH flags AS ("
    + READMISSION_FLAGS_OLTP
    + """),
coded AS (
  SELECT ed.encounter_id, ed.diagnosis_sequence AS seq, d.icd10_code
  FROM encounter_diagnoses ed JOIN diagnoses d ON ed.diagnosis_id = d.diagnosis_id
  WHERE ed.encounter_id IS NOT NULL AND ed.diagnosis_sequence IS NOT NULL AND d.icd10_code IS NOT NULL
),
principal AS (
  SELECT c.encounter_id, min(c.icd10_code) AS icd10_code
  FROM coded c JOIN (SELECT encounter_id, min(seq) AS seq FROM coded GROUP BY encounter_id) m
    ON c.encounter_id = m.encounter_id AND c.seq = m.seq
  GROUP BY c.encounter_id
),
labelled AS (
  SELECT p.icd10_code AS specialty_name, f.is_readmitted_30d
  FROM flags f LEFT JOIN principal p ON f.encounter_id = p.encounter_id
)
SELECT specialty_name AS icd10_code, inpatient_discharges, readmissions_30d, readmission_rate_pct FROM ("""
    + _RATE
    + ")\n"
)

ESTIMATE_FINAL_REVENUE = """
WITH versions AS (
  SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status, CAST(NULL AS TIMESTAMP) AS received_at FROM billing
  UNION ALL
  SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status, received_at FROM claim_feed WHERE received_at < DATE '2025-01-01'
), known AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY received_at DESC NULLS LAST, claim_date DESC NULLS LAST,
    claim_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST, claim_status DESC NULLS LAST, encounter_id DESC NULLS LAST) = 1
), claims AS (
  SELECT CAST(date_trunc('month', encounter_date) AS DATE) AS month_start, specialty_name, coalesce(allowed_amount, 0) AS amount,
    greatest(0, datediff('month', encounter_date, claim_date)) AS lag, datediff('month', encounter_date, DATE '2024-12-31') AS age
  FROM known JOIN encounters USING (encounter_id) JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
  WHERE claim_date <= DATE '2024-12-31' AND encounter_date < DATE '2025-01-01'
), growth AS (
  SELECT k, CASE WHEN sum(amount) FILTER (lag < k) > 0
    THEN CAST(sum(amount) AS DOUBLE) / CAST(sum(amount) FILTER (lag < k) AS DOUBLE) ELSE 1 END AS g
  FROM (SELECT k, lag, amount FROM claims, range(1, 1200) months(k) WHERE k <= age AND lag <= k) GROUP BY k
), totals AS (
  SELECT month_start, specialty_name, age, CAST(sum(amount) AS DECIMAL(22, 2)) AS known_amount FROM claims GROUP BY ALL
)
SELECT month_start, specialty_name, known_amount,
  CAST(known_amount AS DOUBLE) * coalesce((SELECT product(g) FROM growth WHERE k > age), 1) AS estimated_amount
FROM totals
"""

REFERENCE_SQL: dict[str, str] = {
    "source_scan": SOURCE_SCAN,
    "check_unique": CHECK_UNIQUE,
    "check_not_null": CHECK_NOT_NULL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_domains": CHECK_DOMAINS,
    "load_preflight": LOAD_PREFLIGHT,
    "encounters_per_month": ENCOUNTERS_PER_MONTH,
    "load_row_counts": LOAD_ROW_COUNTS,
    "readmission_model_differences": READMISSION_MODEL_DIFFERENCES,
    "orphan_claims": ORPHAN_CLAIMS,
    "provider_update_rejects": PROVIDER_UPDATE_REJECTS,
    "date_bounds": DATE_BOUNDS,
    "dim_date": DIM_DATE,
    "dim_encounter_type": DIM_ENCOUNTER_TYPE,
    "dim_specialty": DIM_SPECIALTY,
    "dim_department": DIM_DEPARTMENT,
    "dim_provider": DIM_PROVIDER,
    "dim_diagnosis": DIM_DIAGNOSIS,
    "dim_procedure": DIM_PROCEDURE,
    "dim_patient": DIM_PATIENT,
    "dim_claim_status": DIM_CLAIM_STATUS,
    "patient_age": PATIENT_AGE,
    "diagnosis_counts": DIAGNOSIS_COUNTS,
    "procedure_counts": PROCEDURE_COUNTS,
    "billing_rollup": BILLING_ROLLUP,
    "stay_measures": STAY_MEASURES,
    "fact_encounters": FACT_ENCOUNTERS,
    "bridge_diagnoses": BRIDGE_DIAGNOSES,
    "bridge_procedures": BRIDGE_PROCEDURES,
    "fact_dropped_encounters": FACT_DROPPED_ENCOUNTERS,
    "unknown_member_fact": UNKNOWN_MEMBER_FACT,
    "table_layout_fact": TABLE_LAYOUT_FACT,
    "full_reload": FULL_RELOAD,
    "cascade_delete_encounters": CASCADE_DELETE_ENCOUNTERS,
    "incremental_load": INCREMENTAL_LOAD,
    "current_claims": CURRENT_CLAIMS,
    "estimate_final_revenue": ESTIMATE_FINAL_REVENUE,
    "late_billing_upsert": LATE_BILLING_UPSERT,
    "claim_feed_stream_upsert": LATE_BILLING_UPSERT,
    "scd1_provider_merge": SCD1_PROVIDER_MERGE,
    "scd2_provider_history": SCD2_PROVIDER_HISTORY,
    "provider_dimension_stream": SCD2_PROVIDER_HISTORY,
    "unique_patients_by_period": UNIQUE_PATIENTS_BY_PERIOD,
    "monthly_encounters_oltp": MONTHLY_ENCOUNTERS_OLTP,
    "monthly_encounters_streaming": MONTHLY_ENCOUNTERS_OLTP,
    "monthly_encounters_star": MONTHLY_ENCOUNTERS_STAR,
    "top_pairs_oltp": TOP_PAIRS_OLTP,
    "top_pairs_star": TOP_PAIRS_STAR,
    "readmission_flags_oltp": READMISSION_FLAGS_OLTP,
    "readmission_flags_streaming": READMISSION_FLAGS_OLTP,
    "readmission_flags_star": READMISSION_FLAGS_STAR,
    "readmission_rate_oltp": READMISSION_RATE_OLTP,
    "readmission_rate_star": READMISSION_RATE_STAR,
    "revenue_oltp": REVENUE_OLTP,
    "revenue_star": REVENUE_STAR,
    "revenue_by_claim_status": REVENUE_BY_CLAIM_STATUS,
    "monthly_encounters_by_department": MONTHLY_ENCOUNTERS_BY_DEPARTMENT,
    "length_of_stay_by_specialty": LENGTH_OF_STAY_BY_SPECIALTY,
    "encounters_by_age_group": ENCOUNTERS_BY_AGE_GROUP,
    "provider_workload": PROVIDER_WORKLOAD,
    "readmission_rate_by_age_group": READMISSION_RATE_BY_AGE_GROUP,
    "claim_denial_rate": CLAIM_DENIAL_RATE,
    "department_occupancy": DEPARTMENT_OCCUPANCY,
    "procedure_lag": PROCEDURE_LAG,
    "claim_lag": CLAIM_LAG,
    "readmission_rate_by_principal_diagnosis": READMISSION_RATE_BY_PRINCIPAL_DIAGNOSIS,
}


def _multiset_compare(report: str, oltp: str, star: str, cols: list[str]) -> str:
    """Row counts and one-sided differences of two queries compared as multisets of whole rows."""
    on = " AND ".join(f"o.{c} IS NOT DISTINCT FROM s.{c}" for c in cols)
    col_list = ", ".join(cols)
    return f"""
SELECT '{report}' AS report,
  (SELECT count(*) FROM ({oltp})) AS oltp_rows,
  (SELECT count(*) FROM ({star})) AS star_rows,
  (SELECT coalesce(sum(greatest(o._n - coalesce(s._n, 0), 0)), 0)
     FROM (SELECT {col_list}, count(*) AS _n FROM ({oltp}) GROUP BY ALL) o
     LEFT JOIN (SELECT {col_list}, count(*) AS _n FROM ({star}) GROUP BY ALL) s ON {on}) AS only_oltp,
  (SELECT coalesce(sum(greatest(s._n - coalesce(o._n, 0), 0)), 0)
     FROM (SELECT {col_list}, count(*) AS _n FROM ({star}) GROUP BY ALL) s
     LEFT JOIN (SELECT {col_list}, count(*) AS _n FROM ({oltp}) GROUP BY ALL) o ON {on}) AS only_star
"""


_MONTHLY_COLS = ["month_start", "specialty_name", "encounter_type", "total_encounters", "unique_patients"]

MODEL_COMPARISON = "\nUNION ALL\n".join(
    [
        _multiset_compare(
            "monthly_encounters",
            MONTHLY_ENCOUNTERS_OLTP,
            f"SELECT {', '.join(_MONTHLY_COLS)} FROM ({MONTHLY_ENCOUNTERS_STAR})",
            _MONTHLY_COLS,
        ),
        _multiset_compare("top_pairs", TOP_PAIRS_OLTP, TOP_PAIRS_STAR, ["icd10_code", "cpt_code", "pair_rows", "encounter_count"]),
        _multiset_compare(
            "readmission_rate",
            READMISSION_RATE_OLTP,
            READMISSION_RATE_STAR,
            ["specialty_name", "inpatient_discharges", "readmissions_30d", "readmission_rate_pct"],
        ),
        _multiset_compare(
            "revenue", REVENUE_OLTP, REVENUE_STAR, ["month_start", "specialty_name", "total_allowed_amount", "total_claims"]
        ),
    ]
)

REFERENCE_SQL["model_comparison"] = MODEL_COMPARISON
