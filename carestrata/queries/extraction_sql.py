"""DuckDB SQL for the extraction queries."""

from carestrata.operators.replies import DEPARTMENTS, OUTCOMES
from carestrata.queries.shared_sql import (
    PARSED_REPLY_CTES,
    RUN_TIME,
    SUMMARY_COLUMNS,
    TRIAGE_CTES,
    REPLY_FEATURE_CTES,
    extraction_ctes,
    loaded_notes_ctes,
)

PENDING_NOTES = """
SELECT health_data_id, file_path FROM health_data ANTI JOIN health_features USING (health_data_id)
WHERE data_type = 'clinical_note'"""

PENDING_BATCH = f"""WITH {loaded_notes_ctes()}
SELECT row_number() OVER (ORDER BY status <> 'ok', attempts, health_data_id)::INT AS batch_position,
    health_data_id, file_path, attempts
FROM pending JOIN (
    SELECT health_data_id, file_path, count(DISTINCT reply_id) AS attempts
    FROM health_data LEFT JOIN model_replies USING (health_data_id) GROUP BY 1, 2) USING (health_data_id)
QUALIFY batch_position <= 200"""

PENDING_BY_FLAG = """
SELECT health_data_id, file_path, processed_flag,
    EXISTS (FROM health_features f WHERE f.health_data_id = r.health_data_id) AS has_features
FROM health_data r WHERE data_type = 'clinical_note' AND processed_flag IS DISTINCT FROM 'TRUE'"""

NOTE_TEXT_LOAD = f"WITH {loaded_notes_ctes()} FROM loaded"

MODEL_REQUESTS = f"""WITH {loaded_notes_ctes()}
SELECT health_data_id, md5(request) AS request_md5, length(request)::INT AS request_chars
FROM (SELECT *, e'Return JSON.\\n\\nClinical Note:\\n' || text AS request FROM pending)
WHERE status = 'ok'"""

PARSE_REPLIES = f"""WITH {PARSED_REPLY_CTES},
scalars AS (
    SELECT reply_id,
        max(text) FILTER (member = 'Age') AS age,
        max(text) FILTER (member = 'Gender') AS gender,
        max(text) FILTER (member = 'Height') AS height,
        max(text) FILTER (member = 'Weight') AS weight,
        max(text) FILTER (member = 'diagnosis') AS diagnosis,
        max(text) FILTER (member = 'risk_score') AS risk_score,
        max(text) FILTER (member = 'medical_department') AS medical_department
    FROM fields WHERE type NOT IN ('ARRAY', 'OBJECT') GROUP BY reply_id),
lists AS (
    SELECT reply_id,
        list({{'name': member, 'severity': if(type IN ('ARRAY', 'OBJECT'), NULL, text)}}
            ORDER BY member) AS symptoms
    FROM entries GROUP BY reply_id)
SELECT reply_id, health_data_id,
    CASE WHEN reply IS NULL THEN 'no_reply' WHEN document IS NULL THEN 'bad_json' ELSE 'ok' END
        AS status,
    age, gender, height, weight, diagnosis, risk_score, medical_department,
    coalesce(symptoms, []) AS symptoms
FROM calls LEFT JOIN scalars USING (reply_id) LEFT JOIN lists USING (reply_id)"""

SCALAR_FEATURES = f"""WITH {REPLY_FEATURE_CTES}
SELECT reply_id, health_data_id, feature_id, feature_type, feature_name, feature_value, unit
FROM yielded WHERE feature_type <> 'symptom'"""

SYMPTOM_FEATURES = f"""WITH {REPLY_FEATURE_CTES}
SELECT reply_id, health_data_id, feature_id, feature_name, feature_value
FROM yielded WHERE feature_type = 'symptom'"""

REPLY_RULE_VIOLATIONS = f"""WITH {PARSED_REPLY_CTES},
broken AS (
    SELECT reply_id, member AS rule_name FROM fields
    WHERE type <> 'NULL' AND CASE member
        WHEN 'risk_score' THEN (number BETWEEN 0 AND 1) IS NOT TRUE
        WHEN 'symptoms' THEN type <> 'OBJECT'
        WHEN 'medical_department' THEN text NOT IN {DEPARTMENTS} END
    UNION ALL
    SELECT reply_id, 'severity' FROM entries
    WHERE type <> 'NULL' AND (number BETWEEN 0 AND 1) IS NOT TRUE)
SELECT reply_id, rule_name, model_version, count(*)::INT AS violations
FROM broken JOIN calls USING (reply_id) GROUP BY 1, 2, 3"""

NOTE_OUTCOMES = f"WITH {extraction_ctes()} FROM outcomes"

PROCESS_NOTES = f"""WITH {extraction_ctes()}
SELECT feature_id, health_data_id, feature_type, feature_name, feature_value, unit, model_version
FROM added"""

DRAIN_BACKLOG = f"""WITH {loaded_notes_ctes()}, {REPLY_FEATURE_CTES},
tries AS (
    SELECT health_data_id, number, reply_id,
        CASE WHEN reply IS NULL THEN 'model_error' WHEN document IS NULL THEN 'bad_json'
            WHEN reply_id NOT IN (SELECT reply_id FROM yielded) THEN 'no_features'
            WHEN reply_id IN (SELECT reply_id FROM yielded WHERE voided) THEN 'rejected' ELSE 'ok' END AS outcome
    FROM (SELECT health_data_id, unnest([1, 2, 3]) AS number FROM pending WHERE status = 'ok') LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY health_data_id ORDER BY replied_at, reply_id)::INT AS number
        FROM calls) USING (health_data_id, number)),
last_tries AS (
    FROM tries
    QUALIFY number = coalesce(min(if(outcome = 'ok', number, NULL)) OVER (PARTITION BY health_data_id), 3))
SELECT health_data_id, coalesce(number, 0) AS calls,
    coalesce(outcome, if(status = 'blank', 'blank', 'read_error')) AS outcome, reply_id,
    (SELECT count(*) FROM yielded y ANTI JOIN health_features USING (feature_id)
        WHERE y.reply_id = t.reply_id AND NOT voided) AS features_added
FROM pending LEFT JOIN last_tries t USING (health_data_id)"""

REPLAY_FEATURE_APPEND = f"""WITH {REPLY_FEATURE_CTES}
SELECT feature_id, health_data_id, feature_type, feature_name, feature_value, unit, model_version,
    replied_at AS created_timestamp
FROM yielded SEMI JOIN health_data USING (health_data_id) ANTI JOIN health_features USING (feature_id)
WHERE NOT voided
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY replied_at, reply_id) = 1"""

_NIGHTLY_CTES = f"""{TRIAGE_CTES},
enlarged AS (
    SELECT health_data_id, customer_id, data_type, file_path FROM health_data
    UNION ALL
    SELECT health_data_id, customer_id, data_type, file_path FROM inserted),
{extraction_ctes("enlarged")}"""

NIGHTLY_RUN = f"""WITH {_NIGHTLY_CTES},
store AS (
    SELECT feature_id, health_data_id, feature_type, feature_value, created_timestamp
    FROM health_features
    UNION ALL
    SELECT feature_id, health_data_id, feature_type, feature_value, {RUN_TIME} FROM added)
SELECT customer_id, count(DISTINCT health_data_id) AS record_count,
    count(*) FILTER (data_type = 'clinical_note' AND feature_id IS NULL) AS pending_count,
    {SUMMARY_COLUMNS}
FROM enlarged LEFT JOIN store USING (health_data_id) GROUP BY customer_id"""

RUN_COUNTS = f"""WITH {_NIGHTLY_CTES}
SELECT 'catalog' AS stage, outcome, count(object_name) AS row_count
FROM unnest(['inserted', 'skipped', 'rejected', 'ignored']) o (outcome)
    LEFT JOIN triaged USING (outcome) GROUP BY outcome
UNION ALL
SELECT 'extract', outcome, count(health_data_id)
FROM unnest({list(OUTCOMES)}) o (outcome) LEFT JOIN outcomes USING (outcome) GROUP BY outcome
UNION ALL
SELECT 'extract', 'features_added', count(*) FROM added
UNION ALL
SELECT 'summary', 'customers', count(DISTINCT [customer_id]) FROM enlarged"""
