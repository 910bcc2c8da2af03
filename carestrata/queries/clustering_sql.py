"""DuckDB reference SQL for the clustering queries with deterministic results."""

from carestrata.queries.shared_sql import MATRIX_CTES, standardization_ctes

_MEAN_VECTOR = "[avg(vector[1]), avg(vector[2]), avg(vector[3]), avg(vector[4])]"


def _squared_distance(left: str, right: str) -> str:
    return " + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in (1, 2, 3, 4))


PATIENT_PROFILES = f"""WITH {MATRIX_CTES},
symptoms AS (
    SELECT health_data_id, count(*) AS symptoms FROM health_features
    WHERE feature_type = 'symptom' GROUP BY health_data_id)
SELECT customer_id, max(age) AS age, avg(risk_score) AS avg_risk,
    avg(coalesce(symptoms, 0)) AS symptoms_per_record
FROM cases LEFT JOIN symptoms USING (health_data_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ASSIGN_NEAREST_CLUSTER = f"""WITH {standardization_ctes()},
centres AS (
    SELECT cluster, {_MEAN_VECTOR} AS centre FROM vectors WHERE cluster IS NOT NULL GROUP BY cluster)
SELECT health_data_id, v.cluster AS stored_cluster, c.cluster,
    sqrt({_squared_distance("vector", "centre")}) AS distance
FROM vectors v, centres c
QUALIFY row_number() OVER (PARTITION BY health_data_id ORDER BY distance, c.cluster) = 1"""

PLACE_UNLABELLED_RECORDS = f"""WITH {MATRIX_CTES},
codes AS (
    SELECT disease_category, row_number() OVER (ORDER BY disease_category) - 1 AS code
    FROM (SELECT DISTINCT disease_category FROM cases WHERE cluster IS NOT NULL)),
coordinates AS (
    SELECT health_data_id, cluster, code IS NULL AS new_category, unnest([1, 2, 3, 4]) AS axis,
        unnest([risk_score, age, gender_encoded, code]) AS value
    FROM cases LEFT JOIN codes USING (disease_category)),
scales AS (
    SELECT axis, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), NULL) AS spread
    FROM coordinates WHERE cluster IS NOT NULL GROUP BY axis),
scores AS (SELECT *, coalesce((value - mean) / spread, 0) AS z FROM coordinates JOIN scales USING (axis)),
centres AS (SELECT cluster, axis, avg(z) AS centre FROM scores WHERE cluster IS NOT NULL GROUP BY 1, 2),
gaps AS (
    SELECT health_data_id, new_category, c.cluster, sqrt(sum(pow(z - centre, 2))) AS distance
    FROM scores s JOIN centres c USING (axis) WHERE s.cluster IS NULL GROUP BY 1, 2, 3),
nearest AS (FROM gaps QUALIFY row_number() OVER (PARTITION BY health_data_id ORDER BY distance, cluster) = 1)
SELECT health_data_id, n.cluster, distance, new_category
FROM cases c LEFT JOIN nearest n USING (health_data_id) WHERE c.cluster IS NULL"""

# Computes all pairwise distances, following the definition of the silhouette coefficient.
CLUSTER_SEPARATION = f"""WITH {standardization_ctes()},
points AS (FROM vectors WHERE cluster IS NOT NULL),
centres AS (SELECT cluster, {_MEAN_VECTOR} AS centre FROM points GROUP BY cluster),
gaps AS (
    SELECT p.health_data_id, p.cluster = q.cluster AS is_own,
        avg({_squared_distance("p.vector", "q.vector")}) AS gap
    FROM points p JOIN points q ON p.health_data_id <> q.health_data_id
    GROUP BY p.health_data_id, p.cluster, q.cluster),
sides AS (
    SELECT health_data_id, min(gap) FILTER (is_own) AS a, min(gap) FILTER (NOT is_own) AS b
    FROM gaps GROUP BY health_data_id)
SELECT cluster, count(*) AS records,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS avg_silhouette,
    sum({_squared_distance("vector", "centre")}) AS inertia
FROM points LEFT JOIN sides USING (health_data_id) JOIN centres USING (cluster) GROUP BY cluster"""


def _assignment_cte(step: int) -> str:
    return f"""assigned_{step} AS (
    SELECT department, age, risk_score, vector, c.cluster,
        round({_squared_distance("vector", "centre")}, 9) AS gap
    FROM vectors JOIN centres_{step} c USING (department)
    QUALIFY row_number() OVER (PARTITION BY health_data_id ORDER BY gap, c.cluster) = 1)"""


def _iteration_ctes(step: int) -> str:
    return f"""{_assignment_cte(step)},
centres_{step + 1} AS MATERIALIZED (
    SELECT department, cluster, coalesce(mean, centre) AS centre
    FROM centres_{step}
        LEFT JOIN (SELECT department, cluster, {_MEAN_VECTOR} AS mean FROM assigned_{step} GROUP BY 1, 2)
        USING (department, cluster))"""


DEPARTMENT_KMEANS_AUDIT = f"""WITH {standardization_ctes(by_department=True)},
centres_0 AS MATERIALIZED (
    SELECT department, vector AS centre,
        (row_number() OVER (PARTITION BY department ORDER BY first_id) - 1)::INT AS cluster
    FROM (SELECT department, vector, min(health_data_id) AS first_id FROM vectors GROUP BY 1, 2)
    QUALIFY cluster < 4),
{", ".join(_iteration_ctes(step) for step in range(10))},
{_assignment_cte(10)}
SELECT department, cluster, count(*) AS records, avg(age) AS avg_age, avg(risk_score) AS avg_risk,
    sum(gap) AS inertia
FROM assigned_10 GROUP BY 1, 2"""
