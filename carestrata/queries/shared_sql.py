"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""

RUN_TIME = "TIMESTAMP '2024-06-01 09:05:00'"

PLAIN_NUMBER = """CASE WHEN regexp_full_match(feature_value, '[0-9]+[.]?[0-9]*')
    THEN TRY_CAST(feature_value AS DOUBLE) END"""

DECIMAL_NUMBER = """CASE
    WHEN regexp_full_match(feature_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    THEN TRY_CAST(trim(feature_value) AS DOUBLE) END"""

SUMMARY_COLUMNS = f"""
    count(*) FILTER (feature_type = 'symptom') AS symptom_count,
    avg({DECIMAL_NUMBER}) FILTER (feature_type IN ('risk', 'risk_score')) AS avg_risk_score,
    max(created_timestamp) AS last_update"""


def parse_strict_json_object(column: str) -> str:
    """Build SQL that parses `column` as a strict JSON object, or yields NULL if it is not one.

    The extra checks are needed because DuckDB's parser accepts NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\s*[{{]')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN TRY_CAST({column} AS JSON) END"""


def deduplicated_json_members(table: str, key_column: str, json_column: str) -> str:
    """Build SQL that explodes `json_column` into one row per member, keeping the last of any duplicate keys."""
    return f"""SELECT t.{key_column}, m.key AS member, m.value, m.type
    FROM {table} t, json_each(t.{json_column}) m WHERE t.{json_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.{key_column}, m.key ORDER BY m.id DESC) = 1"""


PARSED_NAME_CTES = """
stems AS (
    SELECT DISTINCT object_name, size_bytes, 'store://notes/' || object_name AS file_path,
        string_split(object_name, '/')[-1] AS file_name, replace(file_name, '.json', '') AS stem,
        starts_with(object_name, 'clinical_notes/') AND ends_with(object_name, '.json') AS is_note
    FROM note_objects),
pieces AS (
    SELECT *, contains(stem, '_note_') AS standard,
        string_split(stem, if(standard, '_note_', '_')) AS parts,
        CASE WHEN standard THEN parts[2] WHEN len(parts) > 1 THEN parts[-1] END AS date_text
    FROM stems),
named AS (
    SELECT *, parts[1] AS customer_id, substr(md5(file_path), 1, 20) AS health_data_id,
        nullif(size_bytes, 0) / 1024 AS file_size_kb,
        CASE WHEN starts_with(date_text, '0000') THEN NULL
            WHEN regexp_full_match(date_text, '[0-9]{8}') THEN try_strptime(date_text, '%Y%m%d')
            WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(date_text, '%Y-%m-%d') END::DATE AS named_date
    FROM pieces)"""

TRIAGE_CTES = f"""{PARSED_NAME_CTES},
triaged AS (
    SELECT *, coalesce(named_date, DATE '2024-06-01') AS collection_date,
        CASE WHEN NOT is_note THEN 'ignored'
            WHEN health_data_id IN (SELECT health_data_id FROM health_data) THEN 'skipped'
            WHEN length(file_path) > 255 OR length(customer_id) > 20 THEN 'rejected'
            ELSE 'inserted' END AS outcome
    FROM named),
inserted AS (SELECT *, 'clinical_note' AS data_type FROM triaged WHERE outcome = 'inserted')"""

NOTE_BODY_CTES = f"""
bodies AS (
    SELECT 'store://notes/' || object_name AS file_path, {parse_strict_json_object("body")} AS document
    FROM (SELECT DISTINCT object_name, body FROM note_objects)),
body_members AS ({deduplicated_json_members("bodies", "file_path", "document")})"""


def loaded_notes_ctes(records_table: str = "health_data") -> str:
    """Build the `loaded` (clinical notes with their text) and `pending` (notes awaiting extraction) CTEs."""
    return rf"""{NOTE_BODY_CTES},
loaded AS (
    SELECT r.health_data_id,
        CASE WHEN b.file_path IS NULL THEN 'missing'
            WHEN b.document IS NULL OR m.type NOT IN ('VARCHAR', 'NULL') THEN 'unreadable'
            WHEN regexp_matches(m.value ->> '$', '[^\pZ\x09-\x0d\x1c-\x1f\x85]') THEN 'ok'
            ELSE 'blank' END AS status,
        CASE WHEN status = 'ok' THEN m.value ->> '$' END AS text
    FROM {records_table} r LEFT JOIN bodies b ON b.file_path = r.file_path
        LEFT JOIN (FROM body_members WHERE member = 'text') m ON m.file_path = r.file_path
    WHERE r.data_type = 'clinical_note'),
pending AS (FROM loaded ANTI JOIN health_features USING (health_data_id))"""


_VALUE_TEXT = """CASE type WHEN 'BOOLEAN' THEN if(value::VARCHAR = 'true', 'True', 'False')
    WHEN 'DOUBLE' THEN TRY_CAST(value AS DOUBLE)::VARCHAR ELSE value ->> '$' END AS text,
    CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(value AS DOUBLE) END AS number"""

PARSED_REPLY_CTES = f"""
calls AS (
    SELECT *, {parse_strict_json_object("reply")} AS document FROM (SELECT DISTINCT * FROM model_replies)),
fields AS (SELECT *, {_VALUE_TEXT} FROM ({deduplicated_json_members("calls", "reply_id", "document")})),
symptom_maps AS (
    SELECT reply_id, value AS document FROM fields WHERE member = 'symptoms' AND type = 'OBJECT'),
entries AS (SELECT *, {_VALUE_TEXT} FROM ({deduplicated_json_members("symptom_maps", "reply_id", "document")}))"""

REPLY_FEATURE_CTES = f"""{PARSED_REPLY_CTES},
vocabulary (member, feature_type, feature_name, unit) AS (VALUES
    ('Age', 'demographic', 'age', 'years'),
    ('Gender', 'demographic', 'gender', NULL),
    ('Height', 'demographic', 'height', NULL),
    ('Weight', 'demographic', 'weight', NULL),
    ('diagnosis', 'diagnosis', 'primary_diagnosis', NULL),
    ('risk_score', 'risk', 'risk_score', 'probability'),
    ('medical_department', 'category', 'medical_department', NULL)),
usable AS (
    SELECT reply_id, feature_type, feature_name, text AS feature_value, unit
    FROM fields JOIN vocabulary USING (member)
    WHERE type <> 'NULL' AND (member = 'risk_score'
        OR value::VARCHAR NOT IN ('""', 'false', '[]', '{{}}') AND number IS DISTINCT FROM 0)
    UNION
    SELECT reply_id, 'symptom', replace(lower(member), ' ', '_'), coalesce(text, 'None'),
        'severity_score'
    FROM entries),
yielded AS (
    SELECT usable.*, health_data_id, model_version, replied_at,
        substr(md5(concat_ws('_', health_data_id, feature_type, feature_name, feature_value)), 1, 20)
            AS feature_id,
        bool_or(length(feature_name) > 100 OR length(feature_value) > 100)
            OVER (PARTITION BY reply_id) AS voided
    FROM usable JOIN calls USING (reply_id))"""


def extraction_ctes(records_table: str = "health_data") -> str:
    """Build the `outcomes` (extraction log) and `added` (features to append) CTEs for the pending notes."""
    return f"""{loaded_notes_ctes(records_table)}, {REPLY_FEATURE_CTES},
latest AS (
    FROM calls
    QUALIFY row_number() OVER (PARTITION BY health_data_id ORDER BY replied_at DESC, reply_id DESC) = 1),
outcomes AS (
    SELECT health_data_id,
        CASE WHEN status IN ('missing', 'unreadable') THEN 'read_error'
            WHEN status = 'blank' THEN 'blank'
            WHEN reply IS NULL THEN 'model_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN latest.reply_id NOT IN (SELECT reply_id FROM yielded) THEN 'no_features'
            WHEN latest.reply_id IN (SELECT reply_id FROM yielded WHERE voided) THEN 'rejected'
            ELSE 'ok' END AS outcome,
        CASE WHEN status = 'ok' THEN latest.reply_id END AS reply_id
    FROM pending LEFT JOIN latest USING (health_data_id)),
added AS (
    FROM yielded ANTI JOIN health_features USING (feature_id)
    WHERE reply_id IN (SELECT reply_id FROM outcomes WHERE outcome = 'ok'))"""


MATRIX_CTES = f"""
measures AS (
    SELECT health_data_id,
        max({PLAIN_NUMBER}) FILTER (feature_name = 'age') AS age,
        max({PLAIN_NUMBER}) FILTER (feature_name = 'risk_score') AS risk_score,
        max(CASE lower(feature_value) WHEN 'male' THEN 1 WHEN 'female' THEN 0 ELSE -1 END)
            FILTER (feature_name = 'gender') AS gender,
        max(feature_value) FILTER (feature_name = 'medical_department') AS department,
        max(feature_value) FILTER (feature_name = 'primary_diagnosis') AS extracted_diagnosis,
        list(DISTINCT coalesce(feature_name, '')) AS feature_names
    FROM health_features GROUP BY health_data_id),
matrix AS (
    SELECT r.health_data_id, m.* EXCLUDE (health_data_id), r.customer_id, r.collection_date,
        r.disease_category AS category, r.diagnosis,
        CASE WHEN annotation_status = 'CLUSTERED' AND data_quality_score IN (0, 1, 2, 3)
            THEN data_quality_score::INT END AS cluster
    FROM health_data r LEFT JOIN measures m ON m.health_data_id = r.health_data_id),
cases AS (
    SELECT *, coalesce(gender, -1) AS gender_encoded, coalesce(category, 'Unknown') AS disease_category
    FROM matrix WHERE age IS NOT NULL AND risk_score IS NOT NULL)"""


def standardization_ctes(by_department: bool = False) -> str:
    """Build the `vectors` CTE of complete cases with z-scores, computed overall or per eligible department."""
    partition_clause = "PARTITION BY department" if by_department else ""
    eligibility_filter = (
        f"WHERE department IS NOT NULL QUALIFY count(*) OVER ({partition_clause}) >= 4"
    )
    feature_columns = {
        "age": "age",
        "risk": "risk_score",
        "gender": "gender_encoded",
        "category": "category_code",
    }
    z_score_exprs = ", ".join(
        f"""if(min({column}) OVER w = max({column}) OVER w, 0,
            ({column} - avg({column}) OVER w) / stddev_pop({column}) OVER w) AS z_{name}"""
        for name, column in feature_columns.items()
    )
    return f"""{MATRIX_CTES},
coded AS (
    SELECT *, (dense_rank() OVER ({partition_clause} ORDER BY disease_category) - 1)::INT AS category_code
    FROM cases {eligibility_filter if by_department else ""}),
vectors AS MATERIALIZED (
    SELECT *, [z_age, z_risk, z_gender, z_category] AS vector
    FROM (SELECT *, {z_score_exprs} FROM coded WINDOW w AS ({partition_clause})))"""
