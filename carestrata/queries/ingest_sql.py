"""DuckDB SQL for the landing and catalog queries."""

from carestrata.queries.shared_sql import (
    NOTE_BODY_CTES,
    PARSED_NAME_CTES,
    RUN_TIME,
    TRIAGE_CTES,
)

DEDUP_KEEP_FIRST = """
SELECT row_number() OVER (ORDER BY pos) - 1 AS note_number, pos, idx, note
FROM (FROM note_corpus QUALIFY row_number() OVER (PARTITION BY idx ORDER BY pos) = 1)"""

CORPUS_HEAD = f"{DEDUP_KEEP_FIRST} ORDER BY pos LIMIT 200"

CORPUS_DUPLICATES = """
SELECT idx, count(*) AS copies, min(pos) AS kept_pos, count(DISTINCT [note]) AS distinct_notes,
    count(*) FILTER (note IS DISTINCT FROM kept) AS differing_rows
FROM (SELECT *, first_value(note) OVER (PARTITION BY idx ORDER BY pos) AS kept FROM note_corpus)
GROUP BY idx HAVING count(*) > 1"""

NOTE_LISTING = f"""WITH {PARSED_NAME_CTES}
SELECT if(standard, 'standard', 'old') AS name_style,
    CASE WHEN named_date IS NULL THEN 'fallback' WHEN contains(date_text, '-') THEN 'dashed'
        ELSE 'compact' END AS date_style,
    count(*) AS objects, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (file_size_kb IS NULL) AS unsized, sum(file_size_kb) AS total_kb
FROM named WHERE is_note GROUP BY 1, 2"""

LISTING_METADATA = f"""WITH {TRIAGE_CTES}
SELECT object_name, health_data_id, customer_id, collection_date,
    named_date IS NULL AS date_defaulted, file_name, file_size_kb
FROM triaged WHERE is_note"""

ENSURE_CUSTOMERS = f"""WITH {PARSED_NAME_CTES}
SELECT customer_id, first_name, last_name, status, false AS added FROM insured_customer
UNION ALL
SELECT DISTINCT customer_id, 'jane', 'doe', NULL, true
FROM named ANTI JOIN insured_customer USING (customer_id)
WHERE is_note AND length(customer_id) <= 20"""

ENSURE_DATA_SOURCES = """
WITH sources AS (
    SELECT source_id, source_name, false AS added FROM data_source
    UNION ALL
    SELECT source_id, 'Clinical Notes Source', true
    FROM (SELECT source_id FROM health_data WHERE source_id IS NOT NULL UNION SELECT 'SRC_002')
        ANTI JOIN data_source USING (source_id))
SELECT source_id, source_name, added, count(health_data_id) AS records, sum(file_size_kb) AS total_kb
FROM sources LEFT JOIN health_data USING (source_id) GROUP BY 1, 2, 3"""

CATALOG_RUN_COUNTS = f"""WITH {TRIAGE_CTES}
SELECT outcome, count(object_name) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (VALUES ('inserted'), ('skipped'), ('rejected'), ('ignored')) o (outcome)
    LEFT JOIN triaged USING (outcome)
GROUP BY outcome"""

CATALOG_NOTES = f"""WITH {TRIAGE_CTES}
SELECT health_data_id, customer_id, 'SRC_002' AS source_id, data_type, file_name, file_path,
    'json' AS file_format, file_size_kb, collection_date, {RUN_TIME} AS ingestion_timestamp,
    'FALSE' AS processed_flag
FROM inserted"""

CATALOG_RECONCILIATION = f"""WITH {PARSED_NAME_CTES}
SELECT coalesce(o.file_path, r.file_path) AS file_path, r.health_data_id,
    CASE WHEN r.health_data_id IS NULL THEN 'uncatalogued'
        WHEN o.file_path IS NULL THEN 'missing_object'
        WHEN abs(r.file_size_kb - o.file_size_kb) > 0.0001 THEN 'size_changed' END AS finding,
    r.file_size_kb AS catalog_kb, o.file_size_kb AS object_kb
FROM (FROM named WHERE is_note) o
    FULL JOIN (FROM health_data WHERE data_type = 'clinical_note') r ON r.file_path = o.file_path
WHERE finding IS NOT NULL"""

NAME_BODY_MISMATCHES = f"""WITH {NOTE_BODY_CTES},
stated AS (
    SELECT file_path,
        max(value ->> '$') FILTER (member = 'customer_id' AND type = 'VARCHAR') AS body_customer_id,
        max(value ->> '$') FILTER (member = 'note_date' AND type = 'VARCHAR') AS body_note_date
    FROM bodies LEFT JOIN body_members USING (file_path)
    WHERE document IS NOT NULL GROUP BY file_path)
SELECT health_data_id, customer_id, body_customer_id, collection_date, body_note_date,
    customer_id IS DISTINCT FROM body_customer_id AS customer_differs,
    collection_date::VARCHAR IS DISTINCT FROM body_note_date AS date_differs
FROM health_data JOIN stated USING (file_path)
WHERE data_type = 'clinical_note' AND (customer_differs OR date_differs)"""

REFILE_NOTES = f"""WITH {NOTE_BODY_CTES},
stated AS (
    SELECT file_path, value ->> '$' AS owner FROM body_members
    WHERE member = 'customer_id' AND type = 'VARCHAR' AND length(owner) BETWEEN 1 AND 20),
filed AS (
    SELECT health_data_id, data_type = 'clinical_note' AND customer_id = 'CUST' AS lumped,
        if(lumped, coalesce(owner, 'CUST'), customer_id) AS owner
    FROM health_data LEFT JOIN stated USING (file_path))
SELECT health_data_id, owner <> 'CUST' AS refiled, owner AS customer_id,
    refiled AND owner NOT IN (SELECT c.customer_id FROM insured_customer c) AS customer_added,
    (SELECT count(*) FROM filed o JOIN health_features USING (health_data_id)
        WHERE o.owner = f.owner AND feature_type = 'symptom') AS symptom_count
FROM filed f WHERE lumped"""

SYNC_CHANGED_NOTES = """WITH
changed AS (
    SELECT r.*, updated_at, object_kb,
        CASE WHEN object_name IS NULL THEN 'deleted'
            WHEN updated_at > ingestion_timestamp OR abs(object_kb - file_size_kb) > 0.0001 THEN 'reset' END AS action
    FROM health_data r LEFT JOIN (
        SELECT DISTINCT object_name, updated_at, nullif(size_bytes, 0) / 1024 AS object_kb FROM note_objects)
        ON file_path = 'store://notes/' || object_name
    WHERE data_type = 'clinical_note' AND starts_with(file_path, 'store://notes/') AND action IS NOT NULL),
symptoms AS (
    SELECT customer_id AS owner, count(*) AS left_over
    FROM health_data JOIN health_features USING (health_data_id) ANTI JOIN changed USING (health_data_id)
    WHERE feature_type = 'symptom' GROUP BY 1)
SELECT health_data_id, customer_id, action,
    (SELECT count(*) FROM health_features f WHERE f.health_data_id = c.health_data_id) AS features_removed,
    object_kb AS file_size_kb, updated_at AS ingestion_timestamp,
    if(action = 'reset', nullif(annotation_status, 'CLUSTERED'), NULL) AS annotation_status,
    coalesce(left_over, 0) AS symptom_count
FROM changed c LEFT JOIN symptoms ON owner IS NOT DISTINCT FROM customer_id"""
