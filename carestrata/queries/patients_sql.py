"""DuckDB SQL for the patient and insurance queries, plus exact versions of the approximate ones."""

from carestrata.queries.shared_sql import DECIMAL_NUMBER, MATRIX_CTES, SUMMARY_COLUMNS

_BY_CUSTOMER = "FROM health_data LEFT JOIN health_features USING (health_data_id) GROUP BY customer_id"

_LATEST_PER_CUSTOMER = """QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY collection_date DESC NULLS LAST, health_data_id DESC) = 1"""

_PRICED_CONTRACTS_CTE = """priced AS (
    SELECT DISTINCT * FROM policy_contract WHERE isfinite(premium_amount) AND premium_amount >= 0)"""

PATIENT_SYMPTOM_SUMMARY = f"""
SELECT customer_id, symptom_count, avg_risk_score, avg_declared_risk, last_update
FROM (
    SELECT customer_id, {SUMMARY_COLUMNS},
        avg({DECIMAL_NUMBER}) FILTER (feature_type = 'risk_score') AS avg_declared_risk
    {_BY_CUSTOMER})"""

PATIENT_SUMMARY_MERGE = f"""
SELECT customer_id, {SUMMARY_COLUMNS},
    count(feature_id) FILTER ((created_timestamp < TIMESTAMP '2024-05-01') IS NOT TRUE) AS new_features
{_BY_CUSTOMER}"""

DIAGNOSIS_COHORTS = f"""WITH {MATRIX_CTES}
SELECT cohort AS diagnosis, count(*) AS records, count(DISTINCT customer_id) AS customers,
    avg(age) AS avg_age, avg(risk_score) AS avg_risk
FROM (SELECT *, coalesce(diagnosis, extracted_diagnosis) AS cohort FROM matrix)
WHERE cohort IS NOT NULL GROUP BY cohort"""

HIGH_RISK_PATIENTS = f"""WITH {MATRIX_CTES},
latest AS (
    FROM matrix SEMI JOIN insured_customer USING (customer_id)
    WHERE risk_score IS NOT NULL AND department IS NOT NULL {_LATEST_PER_CUSTOMER})
SELECT department,
    row_number() OVER (PARTITION BY department ORDER BY risk_score DESC, customer_id)::INT AS risk_rank,
    customer_id, health_data_id, collection_date, risk_score
FROM latest QUALIFY risk_rank <= 100"""

DEPARTMENT_PATIENT_FLOW = f"""WITH {MATRIX_CTES},
moves AS (
    SELECT customer_id, lag(department) OVER w AS from_department, department AS to_department,
        collection_date - lag(collection_date) OVER w AS gap
    FROM matrix WHERE customer_id IS NOT NULL AND collection_date IS NOT NULL AND department IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY collection_date, health_data_id))
SELECT from_department, to_department, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    avg(gap) AS avg_gap_days
FROM moves WHERE from_department IS NOT NULL GROUP BY 1, 2"""

DISEASE_COOCCURRENCE = """
WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY disease_category) AS size
    FROM (SELECT DISTINCT customer_id, disease_category FROM health_data)
    WHERE customer_id IS NOT NULL AND disease_category IS NOT NULL)
SELECT a.disease_category AS category_a, b.disease_category AS category_b, count(*) AS customers,
    count(*) * (SELECT count(DISTINCT customer_id) FROM has) / (a.size * b.size) AS lift
FROM has a JOIN has b ON a.customer_id = b.customer_id AND a.disease_category < b.disease_category
GROUP BY 1, 2, a.size, b.size"""

DEPARTMENT_RISKS = f"""WITH {MATRIX_CTES}
SELECT department, list(risk_score ORDER BY risk_score) AS risks FROM matrix
WHERE department IS NOT NULL AND risk_score IS NOT NULL GROUP BY department"""

EXACT_PATIENTS_PER_SYMPTOM = """
SELECT feature_name AS symptom, count(*) AS mentions, count(DISTINCT customer_id) AS patients
FROM health_features JOIN health_data USING (health_data_id)
WHERE feature_type = 'symptom' AND feature_name IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""

EXACT_DIAGNOSIS_MENTIONS = """
SELECT lower(feature_value) AS diagnosis, count(*) AS mentions FROM health_features
WHERE feature_name = 'primary_diagnosis' AND feature_value IS NOT NULL GROUP BY 1"""

PREMIUM_BY_CLUSTER = f"""WITH {MATRIX_CTES}, {_PRICED_CONTRACTS_CTE},
latest AS (SELECT customer_id, cluster AS own FROM matrix WHERE cluster IS NOT NULL {_LATEST_PER_CUSTOMER})
SELECT coalesce(own, -1) AS cluster, contract_type, count(*) AS contracts,
    count(DISTINCT customer_id) AS customers, sum(premium_amount) AS total_premium,
    avg(premium_amount) AS avg_premium
FROM priced LEFT JOIN latest USING (customer_id) WHERE status = 'ACTIVE' GROUP BY 1, 2"""

# Regresses premium on risk residualized against age, which is equivalent to solving the normal equations.
PREMIUM_RISK_MODEL = f"""WITH {MATRIX_CTES}, {_PRICED_CONTRACTS_CTE},
people AS (SELECT customer_id, avg(age) AS age, avg(risk_score) AS risk FROM cases GROUP BY 1),
training AS (
    SELECT contract_type, premium_amount AS premium, age, risk,
        risk - regr_slope(risk, age) OVER (PARTITION BY contract_type) * age AS residual
    FROM priced JOIN people USING (customer_id) WHERE contract_type IS NOT NULL),
usable AS (SELECT *, if(isfinite(residual), residual, NULL) AS own_risk FROM training),
sloped AS (
    SELECT *, CASE WHEN var_pop(age) OVER w > 1e-18 AND var_pop(own_risk) OVER w > 1e-18
        THEN regr_slope(premium, own_risk) OVER w END AS risk_coef
    FROM usable WINDOW w AS (PARTITION BY contract_type)),
fitted AS (
    SELECT *, regr_slope(premium - risk_coef * risk, age) OVER w AS age_coef,
        regr_intercept(premium - risk_coef * risk, age) OVER w AS intercept
    FROM sloped WINDOW w AS (PARTITION BY contract_type))
SELECT contract_type, count(*) AS contracts, intercept, age_coef, risk_coef,
    sqrt(avg((premium - intercept - age_coef * age - risk_coef * risk) ** 2)) AS rmse
FROM fitted GROUP BY contract_type, intercept, age_coef, risk_coef HAVING count(*) >= 10"""

ACCOUNT_RISK_PROFILE = f"""
WITH members AS (
    SELECT DISTINCT account_id, customer_id FROM account_member
    WHERE customer_id IS NOT NULL AND (start_date > DATE '2024-06-01') IS NOT TRUE
        AND (end_date < DATE '2024-06-01') IS NOT TRUE),
patients AS (SELECT customer_id, {SUMMARY_COLUMNS} {_BY_CUSTOMER})
SELECT account_id, count(customer_id) AS members, count(avg_risk_score) AS scored_members,
    avg(avg_risk_score) AS avg_risk, max(avg_risk_score) AS max_risk,
    coalesce(sum(symptom_count), 0)::BIGINT AS symptom_count
FROM group_account LEFT JOIN members USING (account_id) LEFT JOIN patients USING (customer_id)
GROUP BY account_id"""

PATIENT_RISK_TREND = f"""WITH {MATRIX_CTES}
SELECT customer_id, count(*) AS records, min(collection_date) AS first_date, max(collection_date) AS last_date,
    first(risk_score ORDER BY collection_date, health_data_id) AS first_risk,
    last(risk_score ORDER BY collection_date, health_data_id) AS last_risk, max(risk_score) AS peak_risk,
    regr_slope(risk_score, collection_date - DATE '1970-01-01') * 365.25 AS risk_per_year
FROM matrix WHERE customer_id IS NOT NULL AND collection_date IS NOT NULL AND risk_score IS NOT NULL
GROUP BY customer_id HAVING first_date < last_date"""
