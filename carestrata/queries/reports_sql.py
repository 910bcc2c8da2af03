"""DuckDB SQL for the segment and department reports."""

from carestrata.queries.shared_sql import MATRIX_CTES, PLAIN_NUMBER

_POINTS = f"{MATRIX_CTES}, points AS (FROM cases WHERE cluster IS NOT NULL)"

_DEPARTMENTS = f"""{_POINTS},
members AS (
    FROM points WHERE department IS NOT NULL QUALIFY count(*) OVER (PARTITION BY department) >= 4),
stats AS (
    SELECT department, cluster, count(*) AS records, avg(age) AS avg_age, avg(risk_score) AS avg_risk,
        stddev_samp(age) AS std_age, stddev_samp(risk_score) AS std_risk
    FROM members GROUP BY 1, 2)"""

_FENCED = f"""{_DEPARTMENTS},
boxes AS (
    SELECT department, cluster, quantile_cont(risk_score, 0.25) AS q1,
        quantile_cont(risk_score, 0.5) AS median, quantile_cont(risk_score, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM members GROUP BY 1, 2),
fenced AS (
    SELECT *, CASE WHEN low - risk_score > 1e-9 THEN 'low' WHEN risk_score - high > 1e-9 THEN 'high' END
        AS side
    FROM members JOIN boxes USING (department, cluster))"""


def _round_half_even(expr: str, decimals: int = 2) -> str:
    return f"round_even(round({expr} * {10**decimals}, 9), 0) / {10**decimals}"


def _histogram_query(column: str) -> str:
    return f"""WITH {_POINTS},
ranges AS (
    SELECT cluster, if(min({column}) = max({column}), 0.5, 0) AS padding,
        min({column}) - padding AS low, max({column}) + padding AS high
    FROM points GROUP BY cluster),
bins AS (
    SELECT cluster, bin::INT AS bin, low + bin * ((high - low) / 20) AS bin_start,
        if(bin = 19, high, low + (bin + 1) * ((high - low) / 20)) AS bin_end
    FROM ranges, range(20) r (bin))
SELECT b.*, count(p.cluster) AS records
FROM bins b LEFT JOIN points p
    ON p.cluster = b.cluster AND {column} >= bin_start AND ({column} < bin_end OR bin = 19)
GROUP BY ALL"""


def _pivot_query(column: str, extra_columns: str = "") -> str:
    pivot_columns = ", ".join(
        f"max({column}) FILTER (cluster = {i}) AS cluster_{i}" for i in range(4)
    )
    return f"WITH {_DEPARTMENTS} SELECT department, {pivot_columns} {extra_columns} FROM stats GROUP BY department"


CLUSTER_SIZES = f"""WITH {_POINTS}
SELECT cluster, row_number() OVER (ORDER BY cluster)::INT AS report_position, count(*) AS records,
    count(*) / sum(count(*)) OVER () AS share,
    max(count(*)) OVER () / min(count(*)) OVER () AS balance_ratio
FROM points GROUP BY cluster"""

AGE_RISK_POINTS = (
    f"WITH {_POINTS} SELECT health_data_id, age, risk_score, cluster FROM points"
)

RISK_HISTOGRAM = _histogram_query("risk_score")

AGE_HISTOGRAM = _histogram_query("age")

CLUSTER_STATS = f"""WITH {_POINTS}
SELECT cluster, {_round_half_even("avg(age)")} AS mean_age, {_round_half_even("stddev_samp(age)")} AS std_age,
    {_round_half_even("avg(risk_score)")} AS mean_risk, {_round_half_even("stddev_samp(risk_score)")} AS std_risk,
    {_round_half_even("avg(gender_encoded)")} AS mean_gender
FROM points GROUP BY cluster"""

CLUSTER_DISEASE_CROSSTAB = f"""WITH {_POINTS},
grid AS (FROM (SELECT DISTINCT cluster FROM points), (SELECT DISTINCT disease_category FROM points))
SELECT cluster, disease_category, count(health_data_id) AS records
FROM grid LEFT JOIN points USING (cluster, disease_category) GROUP BY 1, 2"""

CLUSTER_SHAPE = f"""WITH {_POINTS}
SELECT cluster, min(age) AS min_age, max(age) AS max_age, min(risk_score) AS min_risk,
    max(risk_score) AS max_risk,
    if(min_risk < max_risk, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS risk_skewness,
    if(min_risk < max_risk, avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS risk_kurtosis,
    if(min_risk < max_risk AND min_age < max_age, corr(age, risk_score), NULL) AS age_risk_corr
FROM (SELECT *, risk_score - avg(risk_score) OVER (PARTITION BY cluster) AS d FROM points)
GROUP BY cluster"""

DOMINANT_DISEASE = f"""WITH {_POINTS}
SELECT cluster, disease_category, count(*) AS records, count(*) / sum(count(*)) OVER w AS share,
    count(*) OVER w AS categories
FROM points GROUP BY 1, 2 WINDOW w AS (PARTITION BY cluster)
QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, disease_category) = 1"""

AGE_RISK_QUADRANTS = f"""WITH {_POINTS}
SELECT cluster, age_group, risk_group,
    count(*) FILTER ((age >= 55) = (age_group = 'older') AND (risk_score >= 0.5) = (risk_group = 'high'))
        AS records,
    records / count(*) AS share
FROM points, unnest(['younger', 'older']) a (age_group), unnest(['low', 'high']) r (risk_group)
GROUP BY 1, 2, 3"""

MONTHLY_CLUSTER_TREND = f"""WITH {_POINTS},
months AS (
    SELECT date_trunc('month', collection_date)::DATE AS month_start, cluster, count(*) AS records,
        avg(risk_score) AS avg_risk
    FROM points WHERE collection_date IS NOT NULL GROUP BY 1, 2)
SELECT m.month_start, m.cluster, m.records,
    m.records / sum(m.records) OVER (PARTITION BY m.month_start) AS share, m.avg_risk,
    p.avg_risk AS previous_avg_risk
FROM months m LEFT JOIN months p
    ON p.cluster = m.cluster AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

CLUSTER_TOP_SYMPTOMS = f"""WITH {MATRIX_CTES},
labels AS (
    SELECT health_data_id, cluster, count(*) OVER (PARTITION BY cluster) AS size
    FROM matrix WHERE cluster IS NOT NULL),
symptoms AS (
    SELECT cluster, feature_name AS symptom, count(DISTINCT health_data_id) AS records,
        records / max(size) AS prevalence, avg({PLAIN_NUMBER}) AS avg_severity
    FROM labels JOIN health_features USING (health_data_id)
    WHERE feature_type = 'symptom' AND feature_name IS NOT NULL GROUP BY 1, 2)
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY records DESC, symptom)::INT AS symptom_rank,
    symptom, records, prevalence, avg_severity
FROM symptoms QUALIFY symptom_rank <= 10"""

DEPARTMENT_CLUSTER_STATS = f"WITH {_DEPARTMENTS} FROM stats"

DEPARTMENT_CLUSTER_COUNTS = _pivot_query(
    "records",
    ", count(*)::INT AS clusters, max(records) / min(records) AS balance_ratio",
)

DEPARTMENT_RISK_PIVOT = _pivot_query("avg_risk")

DEPARTMENT_AGE_PIVOT = _pivot_query("avg_age")

DEPARTMENT_SUMMARY = f"""WITH {_DEPARTMENTS},
of_means AS (
    SELECT department, {_round_half_even("avg(avg_risk)")} AS avg_risk, {_round_half_even("avg(avg_age)")} AS avg_age
    FROM stats GROUP BY department)
SELECT department, count(*) AS records, avg_risk, avg_age, avg(risk_score) AS weighted_risk,
    avg(age) AS weighted_age
FROM members JOIN of_means USING (department) GROUP BY department, avg_risk, avg_age"""

DEPARTMENT_DIGEST = f"""WITH {_DEPARTMENTS}
SELECT department, row_number() OVER (PARTITION BY department ORDER BY cluster)::INT AS line, cluster,
    records, {_round_half_even("avg_age", 1)} AS avg_age, {_round_half_even("avg_risk", 3)} AS avg_risk
FROM stats
UNION ALL
SELECT department, 0, NULL, count(*), NULL, NULL FROM members GROUP BY department"""

DEPARTMENT_RISK_LONG = f"""WITH {_DEPARTMENTS}
SELECT health_data_id, department, 'Cluster ' || cluster AS cluster_label, risk_score FROM members"""

DEPARTMENT_RISK_BOX = f"""WITH {_FENCED}
SELECT department, 'Cluster ' || cluster AS cluster_label, count(*) AS records, q1, median, q3,
    least(q1, min(risk_score) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(risk_score) FILTER (side IS NULL)) AS whisker_high, count(side) AS outliers
FROM fenced GROUP BY department, cluster, q1, median, q3"""

DEPARTMENT_RISK_OUTLIERS = f"""WITH {_FENCED}
SELECT health_data_id, customer_id, department, cluster, risk_score, side,
    if(side = 'low', low, high) AS fence
FROM fenced WHERE side IS NOT NULL"""

_PUBLISHED = {
    "cluster_sizes": CLUSTER_SIZES,
    "age_risk_points": AGE_RISK_POINTS,
    "risk_histogram": RISK_HISTOGRAM,
    "age_histogram": AGE_HISTOGRAM,
    "cluster_stats": CLUSTER_STATS,
    "cluster_disease_crosstab": CLUSTER_DISEASE_CROSSTAB,
    "department_cluster_counts": DEPARTMENT_CLUSTER_COUNTS,
    "department_risk_pivot": DEPARTMENT_RISK_PIVOT,
    "department_age_pivot": DEPARTMENT_AGE_PIVOT,
    "department_risk_box": DEPARTMENT_RISK_BOX,
    "department_summary": DEPARTMENT_SUMMARY,
}

PUBLISH_REPORTS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, '2024-06-01' AS run_date, '090500' AS run_time,
    'published' AS status, count(*) AS row_count FROM ({statement})"""
    for name, statement in _PUBLISHED.items()
)
