"""DuckDB SQL for the integrity checks and maintenance jobs.

The constraints are hardcoded rather than imported from `schema`, so these queries also
independently verify the schema definitions.
"""

from carestrata.queries.shared_sql import RUN_TIME

_UNION_ALL = "\nUNION ALL\n"

_PRIMARY_KEYS = {
    "insured_customer": "customer_id",
    "data_source": "source_id",
    "health_data": "health_data_id",
    "health_features": "feature_id",
    "group_account": "account_id",
    "licensed_associate": "associate_id",
    "account_member": "account_member_id",
    "policy_contract": "contract_id",
    "commission_beneficiary": "id",
}

_FOREIGN_KEYS = (
    ("health_data", "customer_id", "insured_customer"),
    ("health_data", "source_id", "data_source"),
    ("health_features", "health_data_id", "health_data"),
    ("account_member", "customer_id", "insured_customer"),
    ("account_member", "account_id", "group_account"),
    ("policy_contract", "customer_id", "insured_customer"),
    ("policy_contract", "account_id", "group_account"),
    ("policy_contract", "associate_id", "licensed_associate"),
    ("commission_beneficiary", "associate_id", "licensed_associate"),
    ("commission_beneficiary", "beneficiary_customer_id", "insured_customer"),
)


def _orphan_predicate(column: str, parent: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT p.{_PRIMARY_KEYS[parent]} FROM {parent} p))"


def _validation_query(
    table: str, has_missing_value: str, is_too_long: str, range_check_clause: str = ""
) -> str:
    is_orphan = " OR ".join(
        _orphan_predicate(column, parent)
        for child, column, parent in _FOREIGN_KEYS
        if child == table
    )
    return f"""
SELECT *, CASE WHEN {has_missing_value} THEN 'missing_value'
    WHEN count(*) OVER (PARTITION BY {_PRIMARY_KEYS[table]}) > 1 THEN 'duplicate_key'
    WHEN {is_too_long} THEN 'too_long' {range_check_clause}
    WHEN {is_orphan} THEN 'missing_parent' ELSE 'loaded' END AS outcome
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""


def _exceeds_length_predicate(max_length: int, *columns: str) -> str:
    return " OR ".join(f"length({column}) > {max_length}" for column in columns)


PRIMARY_KEY_VIOLATIONS = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
    count(DISTINCT t) AS distinct_rows
FROM {table} t GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key in _PRIMARY_KEYS.items()
)

FOREIGN_KEY_VIOLATIONS = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_value,
    count(*) AS row_count
FROM {table} WHERE {_orphan_predicate(column, parent)} GROUP BY {column}"""
    for table, column, parent in _FOREIGN_KEYS
)

_UNPIVOTED_VALUES = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, key_value, column_name, content
FROM (SELECT {key} AS key_value, COLUMNS(*)::VARCHAR FROM {table})
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (key_value))))"""
    for table, key in _PRIMARY_KEYS.items()
)

COLUMN_VIOLATIONS = f"""WITH cells AS ({_UNPIVOTED_VALUES})
SELECT table_name, key_value, column_name, if(content IS NULL, 'required', 'length') AS rule_name,
    count(*) AS row_count
FROM cells
WHERE content IS NULL AND (
        table_name || '.' || column_name IN {(*map(".".join, _PRIMARY_KEYS.items()), "account_member.account_id")}
        OR column_name IN ('customer_id', 'health_data_id', 'first_name', 'last_name', 'source_name',
            'feature_type', 'ingestion_timestamp', 'created_timestamp'))
    OR length(content) > CASE
        WHEN column_name IN ('description', 'notes_summary', 'embedding_vector') THEN NULL
        WHEN column_name IN ('gender', 'sex') THEN 1
        WHEN column_name = 'processed_flag' THEN 10
        WHEN ends_with(column_name, '_id') OR column_name IN ('id', 'phone', 'status', 'data_type',
            'file_format', 'format', 'risk_level', 'unit') THEN 20
        WHEN column_name IN ('email', 'name', 'account_name', 'source_name', 'license_info',
            'diagnosis', 'disease_category', 'feature_name', 'feature_value', 'extraction_method')
            THEN 100
        WHEN column_name IN ('file_name', 'file_path', 'embedding_path', 'storage_location') THEN 255
        ELSE 50 END
GROUP BY 1, 2, 3, 4"""

CHECK_VIOLATIONS = """
SELECT 'policy_contract' AS table_name, contract_id AS key_value, 'premium_amount' AS column_name,
    premium_amount AS bad_value
FROM policy_contract WHERE premium_amount < 0
UNION ALL
SELECT 'commission_beneficiary', id, 'percentage_share', percentage_share
FROM commission_beneficiary WHERE isnan(percentage_share) OR percentage_share NOT BETWEEN 0 AND 100"""

APPLY_DEFAULTS = f"""
SELECT 'health_data' AS table_name, health_data_id AS row_id,
    coalesce(ingestion_timestamp, {RUN_TIME}) AS row_timestamp,
    coalesce(r.processed_flag, 'FALSE') AS processed_flag,
    (ingestion_timestamp IS NULL)::INT + (r.processed_flag IS NULL)::INT AS filled_values
FROM health_data r WHERE filled_values > 0
UNION ALL
SELECT 'health_features', feature_id, {RUN_TIME}, NULL, 1
FROM health_features WHERE created_timestamp IS NULL"""

CASCADE_DELETE_CUSTOMERS = """
WITH requests AS (
    SELECT customer_id,
        (SELECT count(*) FROM policy_contract p WHERE p.customer_id = c.customer_id)
            + (SELECT count(*) FROM commission_beneficiary WHERE beneficiary_customer_id = c.customer_id)
            AS blocking_rows,
        (SELECT count(*) FROM health_data r WHERE r.customer_id = c.customer_id) AS records,
        (SELECT count(*) FROM health_data r JOIN health_features USING (health_data_id)
            WHERE r.customer_id = c.customer_id) AS features,
        (SELECT count(*) FROM account_member m WHERE m.customer_id = c.customer_id) AS memberships
    FROM insured_customer c WHERE status = 'CLOSED')
SELECT customer_id, if(blocking_rows > 0, 'refused', 'deleted') AS outcome, blocking_rows,
    if(blocking_rows > 0, 0, records) AS records_deleted,
    if(blocking_rows > 0, 0, features) AS features_deleted,
    if(blocking_rows > 0, 0, memberships) AS memberships_deleted
FROM requests"""

CASCADE_DELETE_ACCOUNTS = """
WITH requests AS (
    SELECT account_id,
        (SELECT count(*) FROM policy_contract p WHERE p.account_id = a.account_id) AS blocking_rows,
        (SELECT count(*) FROM account_member m WHERE m.account_id = a.account_id) AS memberships
    FROM group_account a WHERE status = 'CLOSED')
SELECT account_id, if(blocking_rows > 0, 'refused', 'deleted') AS outcome, blocking_rows,
    if(blocking_rows > 0, 0, memberships) AS memberships_deleted
FROM requests"""

REMOVE_ORPHANS = """
WITH kept AS (FROM health_data SEMI JOIN insured_customer USING (customer_id))
SELECT 'health_data' AS table_name, health_data_id AS row_id, customer_id AS parent_id,
    if(customer_id IS NULL, 'null_parent', 'missing_parent') AS reason
FROM health_data ANTI JOIN kept USING (health_data_id)
UNION ALL
SELECT 'health_features', feature_id, health_data_id,
    CASE WHEN health_data_id IS NULL THEN 'null_parent'
        WHEN health_data_id IN (SELECT health_data_id FROM health_data) THEN 'parent_removed'
        ELSE 'missing_parent' END
FROM health_features ANTI JOIN kept USING (health_data_id)"""

_VALIDATED_CONTRACTS = _validation_query(
    "policy_contract",
    "contract_id IS NULL OR customer_id IS NULL",
    "length(contract_type) > 50 OR "
    + _exceeds_length_predicate(
        20, "contract_id", "customer_id", "account_id", "associate_id", "status"
    ),
    "WHEN premium_amount < 0 THEN 'negative_premium'",
)

LOAD_CONTRACTS = f"""
SELECT contract_id, customer_id, premium_amount, status, copies, outcome FROM ({_VALIDATED_CONTRACTS})"""

LOAD_MEMBERSHIPS = _validation_query(
    "account_member",
    "account_member_id IS NULL OR customer_id IS NULL OR account_id IS NULL",
    "length(role) > 50 OR "
    + _exceeds_length_predicate(20, "account_member_id", "customer_id", "account_id"),
)

LOAD_BENEFICIARIES = _validation_query(
    "commission_beneficiary",
    "id IS NULL",
    _exceeds_length_predicate(
        20, "id", "associate_id", "beneficiary_customer_id", "status"
    ),
    "WHEN percentage_share NOT BETWEEN 0 AND 100 THEN 'share_out_of_range'",
)

_EXISTING_TABLES = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, false AS created,
    (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count, count(*) AS row_count FROM {table}"""
    for table in _PRIMARY_KEYS
)

INIT_SCHEMA = f"""{_EXISTING_TABLES}
UNION ALL
SELECT name, true, width, 0 FROM (VALUES
    ('account_alias', 4), ('billing_account', 5), ('manager_contract', 6), ('account_admin', 5),
    ('contract_benefit', 4), ('contract_premium', 5), ('associate_relationship', 7)) t (name, width)"""

APPLY_PHYSICAL_DESIGN = """
WITH keyed (table_name, section, lookup_key) AS (
    SELECT 'health_features',
        if(feature_type IN ('symptom', 'risk_score', 'embedding'), feature_type, 'other'), health_data_id
    FROM health_features
    UNION ALL SELECT 'health_data', 'all', customer_id FROM health_data
    UNION ALL SELECT 'policy_contract', 'all', account_id FROM policy_contract
    UNION ALL SELECT DISTINCT 'patient_summary', 'all', customer_id FROM health_data)
SELECT table_name, section, count(*) AS row_count, count(DISTINCT lookup_key) AS distinct_keys,
    min(lookup_key) AS min_key, max(lookup_key) AS max_key
FROM keyed GROUP BY 1, 2"""

CASCADE_DELETE_CONTRACTS = """
SELECT contract_id, contracts_deleted,
    (SELECT count(*) FROM policy_contract p
        WHERE p.contract_id = c.contract_id AND status IS DISTINCT FROM 'CANCELLED') AS contracts_kept,
    (SELECT count(*) FROM contract_benefit b WHERE b.contract_id = c.gone) AS benefits_deleted,
    (SELECT count(*) FROM contract_premium b WHERE b.contract_id = c.gone) AS premiums_deleted
FROM (
    SELECT contract_id, count(*) FILTER (status = 'CANCELLED') AS contracts_deleted,
        if(contracts_deleted = count(*), contract_id, NULL) AS gone
    FROM policy_contract GROUP BY contract_id HAVING contracts_deleted > 0) c"""

# NOT NULL columns of each table, excluding the primary key.
_REQUIRED_COLUMNS = {
    "insured_customer": ("first_name", "last_name"),
    "data_source": ("source_name",),
    "health_data": ("customer_id", "ingestion_timestamp"),
    "health_features": ("health_data_id", "feature_type", "created_timestamp"),
    "account_member": ("customer_id", "account_id"),
    "policy_contract": ("customer_id",),
}

# Maximum length of each string column in the contract child tables.
_CONTRACT_CHILD_MAX_LENGTHS = {
    "contract_benefit": {"contract_id": 20, "benefit_type": 100},
    "contract_premium": {"contract_id": 20, "billing_cycle": 50, "status": 20},
}


def _validation_cte(table: str) -> str:
    """Build a CTE that labels each distinct row of `table` with its validation outcome.

    Rows that pass the `duplicate_key` check have unique keys, so later checks can match by key.
    """
    key = _PRIMARY_KEYS.get(table, f"{table}_id")
    foreign_keys = [
        (column, parent) for child, column, parent in _FOREIGN_KEYS if child == table
    ]
    is_too_long = (
        f"{key} IN (SELECT key_value FROM broken WHERE table_name = '{table}')"
    )
    if table in _CONTRACT_CHILD_MAX_LENGTHS:
        foreign_keys = [("contract_id", "policy_contract")]
        is_too_long = " OR ".join(
            _exceeds_length_predicate(max_length, column)
            for column, max_length in _CONTRACT_CHILD_MAX_LENGTHS[table].items()
        )
    has_missing_value = " OR ".join(
        f"{column} IS NULL" for column in (key, *_REQUIRED_COLUMNS.get(table, ()))
    )
    foreign_key_clauses = (
        f"WHEN t.{column} IS NOT NULL AND NOT EXISTS (FROM judged_{parent} p"
        f" WHERE p.{_PRIMARY_KEYS[parent]} = t.{column} AND {parent_filter}) THEN '{outcome}'"
        for parent_filter, outcome in (
            ("true", "missing_parent"),
            ("p.outcome = 'loaded'", "parent_rejected"),
        )
        for column, parent in foreign_keys
    )
    return f"""judged_{table} AS (
    SELECT *, CASE WHEN {has_missing_value} THEN 'missing_value'
        WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'duplicate_key'
        WHEN {is_too_long} THEN 'too_long'
        WHEN {key}::VARCHAR IN (SELECT key_value FROM out_of_range WHERE table_name = '{table}') THEN 'bad_number'
        {" ".join(foreign_key_clauses)} ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) t)"""


_LOAD_COUNTS = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, outcome, count(*) AS distinct_rows, sum(copies)::BIGINT AS input_rows
FROM judged_{table} GROUP BY outcome"""
    for table in (*_PRIMARY_KEYS, *_CONTRACT_CHILD_MAX_LENGTHS)
)

LOAD_VALIDATED_STORE = f"""WITH broken AS ({COLUMN_VIOLATIONS}), out_of_range AS ({CHECK_VIOLATIONS}),
{", ".join(map(_validation_cte, (*_PRIMARY_KEYS, *_CONTRACT_CHILD_MAX_LENGTHS)))}
{_LOAD_COUNTS}"""

BUCKETED_CUSTOMER_ACTIVITY = """
SELECT c.customer_id, status, count(r.customer_id) AS record_count,
    count(*) FILTER (data_type = 'clinical_note') AS note_count, sum(file_size_kb) AS total_kb,
    min(collection_date) AS first_date, max(collection_date) AS last_date
FROM insured_customer c LEFT JOIN health_data r ON r.customer_id = c.customer_id GROUP BY 1, 2"""

BUCKETED_ACCOUNT_CONTRACTS = """
SELECT a.account_id, a.status, count(c.account_id) AS contract_rows,
    count(*) FILTER (c.status = 'ACTIVE') AS active_rows,
    sum(premium_amount) FILTER (c.status = 'ACTIVE') AS active_premium
FROM group_account a LEFT JOIN policy_contract c ON c.account_id = a.account_id GROUP BY 1, 2"""
