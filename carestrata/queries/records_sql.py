"""DuckDB SQL for the record lookups."""

CUSTOMER_RECORDS = """
SELECT health_data_id, customer_id, source_id, data_type, file_path, diagnosis, collection_date
FROM health_data SEMI JOIN insured_customer USING (customer_id)
WHERE customer_id IN ('CUST', 'CUST_000000', 'CUST_UNKNOWN')"""

RECORDS_BY_DATE_RANGE = """
SELECT health_data_id, customer_id, source_id, data_type, file_path, file_size_kb, collection_date
FROM health_data WHERE collection_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"""

RECORD_COUNT_BY_CUSTOMER = """
SELECT customer_id, count(*) AS record_count FROM health_data GROUP BY customer_id"""

RECORDS_WITH_PARENTS = """
SELECT health_data_id, customer_id, first_name, last_name, status AS customer_status, source_id,
    source_name
FROM health_data LEFT JOIN insured_customer USING (customer_id)
    LEFT JOIN data_source USING (source_id)"""

CUSTOMER_RELATED_ROWS = """
SELECT customer_id,
    (SELECT count(*) FROM health_data r WHERE r.customer_id = c.customer_id) AS record_count,
    (SELECT max(collection_date) FROM health_data r WHERE r.customer_id = c.customer_id)
        AS last_collection_date,
    (SELECT coalesce(list_sort(list(DISTINCT contract_id)), []) FROM policy_contract p
        WHERE p.customer_id = c.customer_id AND contract_id IS NOT NULL) AS contract_ids,
    (SELECT coalesce(list_sort(list(DISTINCT account_id)), []) FROM account_member m
        WHERE m.customer_id = c.customer_id AND account_id IS NOT NULL) AS account_ids
FROM insured_customer c"""

RECORDS_LEFT_JOIN_FEATURES = """
SELECT health_data_id, feature_id, feature_type, feature_name, feature_value, customer_id, data_type,
    collection_date
FROM health_data LEFT JOIN health_features USING (health_data_id)"""

RECORDS_JOIN_FEATURES = f"{RECORDS_LEFT_JOIN_FEATURES} WHERE feature_id IS NOT NULL"

NOTE_FEATURE_LISTS = """
SELECT health_data_id, customer_id, count(feature_id) AS feature_count,
    coalesce(list(struct_pack(feature_id, feature_type, feature_name, feature_value)
        ORDER BY feature_id) FILTER (feature_id IS NOT NULL), []) AS features
FROM health_data LEFT JOIN health_features USING (health_data_id)
WHERE data_type = 'clinical_note' GROUP BY 1, 2"""

FEATURE_COUNT_BY_RECORD = f"SELECT * EXCLUDE (features) FROM ({NOTE_FEATURE_LISTS})"

NOTE_FEATURE_PAGES = """
WITH lists AS (
    SELECT health_data_id, customer_id, data_type, count(feature_id) AS feature_count,
        greatest(ceil(feature_count / 20), 1)::INT AS page_count,
        coalesce(list(struct_pack(feature_id, feature_type, feature_name, feature_value)
            ORDER BY feature_id) FILTER (feature_id IS NOT NULL), []) AS whole
    FROM health_data LEFT JOIN health_features USING (health_data_id) GROUP BY 1, 2, 3)
SELECT health_data_id, page::INT + 1 AS page_number, customer_id, data_type, feature_count, page_count,
    whole[20 * page + 1 : 20 * page + 20] AS features
FROM (SELECT *, unnest(range(page_count)) AS page FROM lists)"""

CUSTOMER_RELATED_PAGES = f"""
WITH related AS (
    SELECT *, (SELECT coalesce(list_sort(list(health_data_id)), []) FROM health_data r
        WHERE r.customer_id = c.customer_id) AS record_ids
    FROM ({CUSTOMER_RELATED_ROWS}) c),
lists AS (
    SELECT customer_id, unnest(['records', 'contracts', 'accounts']) AS link,
        unnest([record_ids, contract_ids, account_ids]) AS whole
    FROM related)
SELECT customer_id, link, page::INT + 1 AS page_number, len(whole) AS id_count,
    whole[20 * page + 1 : 20 * page + 20] AS ids
FROM (SELECT *, unnest(range(greatest((len(whole) + 19) // 20, 1))) AS page FROM lists)"""
