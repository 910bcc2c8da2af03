"""DuckDB SQL for the expected output of each streaming query after all input is processed."""

from carestrata.queries.shared_sql import (
    PARSED_REPLY_CTES,
    SUMMARY_COLUMNS,
    TRIAGE_CTES,
    extraction_ctes,
)

STREAM_CATALOG_NOTES = f"""WITH {TRIAGE_CTES}
SELECT health_data_id, customer_id, file_path, collection_date, named_date IS NULL AS date_defaulted
FROM inserted"""

INCREMENTAL_NOTES = f"""WITH {TRIAGE_CTES}, {extraction_ctes("inserted")}
SELECT health_data_id, customer_id, count(feature_id) AS features_added,
    count(*) FILTER (feature_type = 'symptom') AS symptoms_added
FROM inserted LEFT JOIN added USING (health_data_id) GROUP BY 1, 2"""

STREAM_PATIENT_SUMMARY = f"""
SELECT customer_id, count(*) AS feature_count, {SUMMARY_COLUMNS}
FROM health_data JOIN health_features USING (health_data_id) GROUP BY customer_id"""

STREAM_DAILY_REPLY_COUNTS = f"""WITH {PARSED_REPLY_CTES}
SELECT replied_at::DATE AS reply_date, model_version, count(*) AS calls,
    count(*) FILTER (reply IS NULL) AS failed,
    count(*) FILTER (reply IS NOT NULL AND document IS NULL) AS bad_json, count(document) AS parsed
FROM calls GROUP BY 1, 2"""
