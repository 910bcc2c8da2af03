"""DuckDB SQL for the feature pivot and standardization queries."""

from carestrata.queries.shared_sql import MATRIX_CTES, standardization_ctes

FEATURE_MATRIX = f"""WITH {MATRIX_CTES}
SELECT health_data_id, age, risk_score, gender AS gender_encoded, category AS disease_category
FROM matrix WHERE feature_names IS NOT NULL"""

DEPARTMENT_MATRIX = f"""WITH {MATRIX_CTES}
SELECT health_data_id, age, risk_score, gender AS gender_encoded, department AS medical_department,
    category AS disease_category
FROM matrix WHERE list_contains(feature_names, 'medical_department')"""

MATRIX_EXCLUSIONS = f"""WITH {MATRIX_CTES},
reasons AS (
    SELECT department,
        CASE WHEN feature_names IS NULL THEN 1
            WHEN NOT list_contains(feature_names, 'age') THEN 2
            WHEN age IS NULL THEN 3
            WHEN NOT list_contains(feature_names, 'risk_score') THEN 4
            WHEN risk_score IS NULL THEN 5 ELSE 6 END AS reason
    FROM matrix)
SELECT department, count(*) AS records,
    count(*) FILTER (reason = 1) AS no_features, count(*) FILTER (reason = 2) AS missing_age,
    count(*) FILTER (reason = 3) AS unusable_age, count(*) FILTER (reason = 4) AS missing_risk,
    count(*) FILTER (reason = 5) AS unusable_risk, count(*) FILTER (reason = 6) AS complete,
    department IS NOT NULL AND complete >= 4 AS eligible
FROM reasons GROUP BY department"""

COMPLETE_CASES = f"""WITH {MATRIX_CTES}
SELECT health_data_id, age, risk_score, gender_encoded, disease_category FROM cases"""

ELIGIBLE_DEPARTMENTS = f"""WITH {MATRIX_CTES}
SELECT department, count(*) AS records FROM cases WHERE department IS NOT NULL
GROUP BY department HAVING count(*) >= 4"""

CATEGORY_CODES = f"WITH {standardization_ctes()} SELECT DISTINCT disease_category, category_code FROM coded"

DEPARTMENT_CATEGORY_CODES = f"""WITH {standardization_ctes(by_department=True)}
SELECT DISTINCT department, disease_category, category_code FROM coded"""

STANDARDIZE_FEATURES = f"""WITH {standardization_ctes()}
SELECT health_data_id, category_code, z_age, z_risk, z_gender, z_category FROM vectors"""

DEPARTMENT_STANDARDIZE = f"""WITH {standardization_ctes(by_department=True)}
SELECT health_data_id, department, category_code, z_age, z_risk, z_gender, z_category FROM vectors"""
