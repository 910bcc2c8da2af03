"""DuckDB reference SQL for the audit queries."""

from carestrata.queries.shared_sql import PARSED_REPLY_CTES, PLAIN_NUMBER

RECORD_IDS = """
SELECT health_data_id, data_type, file_path, substr(md5(file_path), 1, 20) AS expected_id
FROM health_data WHERE health_data_id <> expected_id"""

FEATURE_IDS = """
SELECT extraction_method, count(*) AS features,
    count(*) FILTER (feature_id = substr(md5(hashed), 1, 20)) AS hashed_ids
FROM (
    SELECT *, concat_ws('_', health_data_id, feature_type, feature_name, feature_value) AS hashed
    FROM health_features)
GROUP BY extraction_method"""

GUARDED_NUMBERS = f"""
SELECT feature_name, feature_value, count(*) AS features FROM health_features
WHERE feature_name IN ('age', 'risk_score') AND {PLAIN_NUMBER} IS NULL GROUP BY 1, 2"""

GENDER_CODES = """
SELECT feature_value,
    CASE lower(feature_value) WHEN 'male' THEN 1 WHEN 'female' THEN 0 ELSE -1 END AS gender_encoded,
    count(*) AS features
FROM health_features WHERE feature_name = 'gender' GROUP BY feature_value"""

EXTRACTION_AGREEMENT = r"""
WITH readings AS (
    SELECT replace(feature_name, 'primary_', '') AS attribute,
        lower(regexp_replace(feature_value, '^\s+|\s+$', '', 'g')) AS text,
        CASE attribute WHEN 'age' THEN if(age >= 0, age::VARCHAR, NULL)
            WHEN 'gender' THEN if(lower(sex) IN ('m', 'f', 'male', 'female'), lower(sex)[1], NULL)
            ELSE nullif(lower(trim(diagnosis)), '') END AS coded,
        nullif(CASE attribute
            WHEN 'age' THEN regexp_extract(text, '^0*([0-9]+)([.][0-9]*)?([ -]?(years?|yrs?)([ -]old)?)?$', 1)
            WHEN 'gender' THEN CASE WHEN text IN ('m', 'male', 'man') THEN 'm'
                WHEN text IN ('f', 'female', 'woman') THEN 'f' END
            ELSE text END, '') AS extracted
    FROM health_features JOIN health_data USING (health_data_id)
    WHERE extraction_method = 'hosted-llm' AND feature_name IN ('age', 'gender', 'primary_diagnosis')
        AND coded IS NOT NULL)
SELECT attribute, count(extracted) AS compared, count(*) FILTER (extracted = coded) AS agreeing,
    count(coded) - compared AS unreadable, avg((extracted = coded)::INT) AS agreement
FROM unnest(['age', 'gender', 'diagnosis']) a (attribute) LEFT JOIN readings USING (attribute)
GROUP BY attribute"""

SYMPTOM_NAMES = f"""WITH {PARSED_REPLY_CTES}
SELECT member AS spelling, replace(lower(member), ' ', '_') AS feature_name, count(*) AS replies
FROM entries GROUP BY member"""

MODEL_VERSION_DRIFT = f"""WITH
stored AS (
    SELECT *, [feature_type, feature_name] AS feature, {PLAIN_NUMBER} AS number,
        model_version = 'extractor-1.0' AS is_old, NOT is_old AS is_new
    FROM health_features WHERE health_data_id IS NOT NULL AND model_version IN ('extractor-1.0', 'extractor-1.1')),
number_gaps AS (
    SELECT feature, abs(
        count(*) FILTER (is_old) OVER up_to / nullif(count(*) FILTER (is_old) OVER whole, 0)
        - count(*) FILTER (is_new) OVER up_to / nullif(count(*) FILTER (is_new) OVER whole, 0)) AS gap
    FROM stored WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY number)),
text_gaps AS (
    SELECT feature, abs(
        count(*) FILTER (is_old) / nullif(sum(count(*) FILTER (is_old)) OVER whole, 0)
        - count(*) FILTER (is_new) / nullif(sum(count(*) FILTER (is_new)) OVER whole, 0)) AS gap
    FROM stored GROUP BY feature, feature_value WINDOW whole AS (PARTITION BY feature)),
counted AS (
    SELECT feature_type, feature_name, count(DISTINCT health_data_id) FILTER (is_old) AS old_records,
        count(DISTINCT health_data_id) FILTER (is_new) AS new_records,
        avg(number) FILTER (is_old) AS old_mean, avg(number) FILTER (is_new) AS new_mean
    FROM stored GROUP BY 1, 2)
SELECT feature_type, feature_name, old_records, new_records,
    old_records / (SELECT nullif(count(DISTINCT health_data_id), 0) FROM stored WHERE is_old) AS old_share,
    new_records / (SELECT nullif(count(DISTINCT health_data_id), 0) FROM stored WHERE is_new) AS new_share,
    old_mean, new_mean,
    (SELECT max(gap) FROM number_gaps WHERE feature = [feature_type, feature_name]) AS number_shift,
    (SELECT sum(gap) / 2 FROM text_gaps WHERE feature = [feature_type, feature_name]) AS text_shift
FROM counted"""
