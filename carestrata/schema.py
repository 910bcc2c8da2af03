"""Columns, types and constraints of every declared table.

Parquet enforces no constraints, so they are declared here once. The validation, load and delete
jobs all work from these declarations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

ID_LENGTH = 20

# Sentinel default, replaced with the timestamp of the run that applies it.
RUN_TIME = "<run time>"


@dataclass(frozen=True)
class Bounds:
    """An inclusive range constraint. `fault` is the violation reported for out-of-range values."""

    fault: str
    low: float
    high: float | None = None


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` makes it a foreign key, which restricts deletes unless `cascade` is set.

    `exported_as` is its type in raw loads, where that differs from its stored `type`.
    """

    name: str
    type: str = "STRING"
    max_length: int | None = None
    required: bool = False
    default: str | None = None
    bounds: Bounds | None = None
    parent: str | None = None
    cascade: bool = False
    exported_as: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. The first field is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def exported(self) -> Table:
        """The table schema with the column types used in raw loads."""
        fields = (
            replace(field, type=field.exported_as or field.type)
            for field in self.fields
        )
        return Table(self.name, tuple(fields))

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


def _key(name: str, exported_as: str | None = None) -> Field:
    return Field(name, max_length=ID_LENGTH, required=True, exported_as=exported_as)


def _foreign_key(
    name: str, parent: Table, required: bool = False, cascade: bool = False
) -> Field:
    return Field(
        name,
        max_length=ID_LENGTH,
        required=required,
        parent=parent.name,
        cascade=cascade,
    )


def _text_field(
    name: str, max_length: int, required: bool = False, default: str | None = None
) -> Field:
    return Field(name, max_length=max_length, required=required, default=default)


CUSTOMERS = _table(
    "insured_customer",
    _key("customer_id"),
    _text_field("first_name", 50, required=True),
    _text_field("last_name", 50, required=True),
    Field("dob", "DATE"),
    _text_field("gender", 1),
    _text_field("email", 100),
    _text_field("phone", 20),
    _text_field("status", 20),
)

SOURCES = _table(
    "data_source",
    _key("source_id"),
    _text_field("source_name", 100, required=True),
    _text_field("source_type", 50),
    _text_field("data_domain", 50),
    _text_field("storage_location", 255),
    _text_field("format", 20),
    Field("size_gb", "DOUBLE"),
    Field("record_count", "INT"),
    Field("collection_date", "DATE"),
    _text_field("license_info", 100),
    Field("description"),
)

RECORDS = _table(
    "health_data",
    _key("health_data_id"),
    _foreign_key("customer_id", CUSTOMERS, required=True, cascade=True),
    _foreign_key("source_id", SOURCES),
    _text_field("data_type", 20),
    _text_field("file_name", 255),
    _text_field("file_path", 255),
    _text_field("file_format", 20),
    Field("file_size_kb", "DOUBLE"),
    _text_field("diagnosis", 100),
    _text_field("disease_category", 100),
    Field("age", "INT"),
    _text_field("sex", 1),
    Field("collection_date", "DATE"),
    Field("ingestion_timestamp", "TIMESTAMP_NTZ", required=True, default=RUN_TIME),
    _text_field("annotation_status", 50),
    _text_field("risk_level", 20),
    Field("notes_summary"),
    Field("data_quality_score", "DOUBLE"),
    _text_field("embedding_path", 255),
    _text_field("processed_flag", 10, default="FALSE"),
)

FEATURES = _table(
    "health_features",
    _key("feature_id"),
    _foreign_key("health_data_id", RECORDS, required=True, cascade=True),
    _text_field("feature_type", 50, required=True),
    _text_field("feature_name", 100),
    _text_field("feature_value", 100),
    _text_field("unit", 20),
    _text_field("extraction_method", 100),
    Field("embedding_vector", "ARRAY<FLOAT>"),
    _text_field("model_version", 50),
    Field("created_timestamp", "TIMESTAMP_NTZ", required=True, default=RUN_TIME),
)

ACCOUNTS = _table(
    "group_account",
    _key("account_id"),
    _text_field("account_name", 100),
    _text_field("account_type", 50),
    _text_field("status", 20),
    _text_field("region", 50),
)

ASSOCIATES = _table(
    "licensed_associate",
    _key("associate_id"),
    _text_field("name", 100),
    _text_field("license_no", 50),
    _text_field("region", 50),
    _text_field("status", 20),
)

MEMBERSHIPS = _table(
    "account_member",
    _key("account_member_id"),
    _foreign_key("customer_id", CUSTOMERS, required=True, cascade=True),
    _foreign_key("account_id", ACCOUNTS, required=True, cascade=True),
    _text_field("role", 50),
    Field("start_date", "DATE"),
    Field("end_date", "DATE"),
)

CONTRACTS = _table(
    "policy_contract",
    _key("contract_id"),
    _foreign_key("customer_id", CUSTOMERS, required=True),
    _foreign_key("account_id", ACCOUNTS),
    _foreign_key("associate_id", ASSOCIATES),
    _text_field("contract_type", 50),
    Field("issue_date", "DATE"),
    Field("expiry_date", "DATE"),
    Field("premium_amount", "DOUBLE", bounds=Bounds("negative_premium", 0)),
    _text_field("status", 20),
)

BENEFICIARIES = _table(
    "commission_beneficiary",
    _key("id"),
    _foreign_key("associate_id", ASSOCIATES),
    _foreign_key("beneficiary_customer_id", CUSTOMERS),
    Field("percentage_share", "DOUBLE", bounds=Bounds("share_out_of_range", 0, 100)),
    Field("effective_date", "DATE"),
    Field("end_date", "DATE"),
    _text_field("status", 20),
)

ACCOUNT_ALIASES = _table(
    "account_alias",
    _key("alias_id"),
    _foreign_key("account_id", ACCOUNTS),
    _text_field("alias_name", 100),
    _text_field("alias_type", 50),
)

BILLING_ACCOUNTS = _table(
    "billing_account",
    _key("billing_account_id"),
    _foreign_key("account_id", ACCOUNTS),
    _text_field("billing_address", 255),
    _text_field("invoice_cycle", 50),
    _text_field("status", 20),
)

MANAGER_CONTRACTS = _table(
    "manager_contract",
    _key("manager_contract_id"),
    _foreign_key("associate_id", ASSOCIATES),
    _foreign_key("account_id", ACCOUNTS),
    _text_field("sit_code", 20),
    _text_field("region", 50),
    _text_field("status", 20),
)

ACCOUNT_ADMINS = _table(
    "account_admin",
    _key("account_admin_id"),
    _text_field("name", 100),
    _text_field("email", 100),
    _text_field("phone", 20),
    _text_field("department", 50),
)

CONTRACT_BENEFITS = _table(
    "contract_benefit",
    _key("contract_benefit_id", exported_as="BIGINT"),
    _foreign_key("contract_id", CONTRACTS, cascade=True),
    _text_field("benefit_type", 100),
    Field("benefit_amount", "DOUBLE"),
)

CONTRACT_PREMIUMS = _table(
    "contract_premium",
    _key("contract_premium_id", exported_as="BIGINT"),
    _foreign_key("contract_id", CONTRACTS, cascade=True),
    _text_field("billing_cycle", 50),
    Field("premium_amount", "DOUBLE"),
    _text_field("status", 20),
)

ASSOCIATE_RELATIONSHIPS = _table(
    "associate_relationship",
    _key("relationship_id"),
    _foreign_key("parent_associate_id", ASSOCIATES),
    _foreign_key("child_associate_id", ASSOCIATES),
    _text_field("relation_type", 50),
    Field("start_date", "DATE"),
    Field("end_date", "DATE"),
    _text_field("status", 20),
)

CORPUS = _table("note_corpus", Field("pos", "BIGINT"), Field("idx"), Field("note"))

OBJECTS = _table(
    "note_objects",
    Field("object_name"),
    Field("size_bytes", "BIGINT"),
    Field("updated_at", "TIMESTAMP_NTZ"),
    Field("body"),
)

INVENTORY = _table(
    "note_inventory",
    Field("object_name"),
    Field("size_bytes", "BIGINT"),
    Field("updated_at", "TIMESTAMP_NTZ"),
    Field("body_md5"),
)

REPLIES = _table(
    "model_replies",
    Field("reply_id", "BIGINT"),
    Field("health_data_id"),
    Field("replied_at", "TIMESTAMP_NTZ"),
    Field("model_version"),
    Field("reply"),
    Field("error"),
    Field("request_md5"),
    Field("request_chars", "INT"),
    Field("call_number", "INT"),
)

CORPUS_REPLIES = _table(
    "corpus_replies",
    Field("reply_id", "BIGINT"),
    Field("note_md5"),
    Field("replied_at", "TIMESTAMP_NTZ"),
    Field("model_version"),
    Field("reply"),
    Field("error"),
)

NOTE_OUTCOMES = _table(
    "note_outcomes",
    Field("health_data_id"),
    Field("run_time", "TIMESTAMP_NTZ"),
    Field("outcome"),
    Field("reply_id", "BIGINT"),
)

ABANDONED_NOTES = _table(
    "given_up_notes",
    Field("health_data_id"),
    Field("calls", "INT"),
    Field("outcome"),
    Field("reply_id", "BIGINT"),
)

CALL_OUTCOMES = _table(
    "call_outcomes", *ABANDONED_NOTES.fields, Field("replied_at", "TIMESTAMP_NTZ")
)

BATCHES = _table(
    "extraction_batches",
    Field("health_data_id"),
    Field("run_time", "TIMESTAMP_NTZ"),
    Field("batch_position", "INT"),
    Field("file_path"),
    Field("attempts", "BIGINT"),
)

# `record_version` distinguishes the archived versions of a record and links each version to its features.
_ARCHIVE_FIELDS = (
    Field("record_version"),
    Field("action"),
    Field("archived_at", "TIMESTAMP_NTZ"),
)
ARCHIVED_RECORDS = _table("archived_records", *RECORDS.fields, *_ARCHIVE_FIELDS)
ARCHIVED_FEATURES = _table("archived_features", *FEATURES.fields, *_ARCHIVE_FIELDS)

REJECTED_OBJECTS = _table("rejected_objects", Field("object_name"), Field("reason"))

REJECTED_REPLIES = _table(
    "rejected_replies",
    Field("reply_id", "BIGINT"),
    Field("health_data_id"),
    Field("reason"),
    Field("reply"),
)

COUNTED_CALLS = _table(
    "counted_calls",
    Field("reply_id", "BIGINT"),
    Field("health_data_id"),
    Field("reply_date", "DATE"),
    Field("model_version"),
    Field("result"),
)

RUN_COUNTS = _table(
    "run_counts",
    Field("run_time", "TIMESTAMP_NTZ"),
    Field("stage"),
    Field("outcome"),
    Field("row_count", "BIGINT"),
)

RELATIONAL_TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        SOURCES,
        RECORDS,
        FEATURES,
        ACCOUNTS,
        ASSOCIATES,
        MEMBERSHIPS,
        CONTRACTS,
        BENEFICIARIES,
        ACCOUNT_ALIASES,
        BILLING_ACCOUNTS,
        MANAGER_CONTRACTS,
        ACCOUNT_ADMINS,
        CONTRACT_BENEFITS,
        CONTRACT_PREMIUMS,
        ASSOCIATE_RELATIONSHIPS,
    )
}

# The health tables, and the insurance tables that link them to accounts and associates.
CORE_TABLES = (
    CUSTOMERS,
    SOURCES,
    RECORDS,
    FEATURES,
    ACCOUNTS,
    ASSOCIATES,
    MEMBERSHIPS,
    CONTRACTS,
    BENEFICIARIES,
)

_INPUT_TABLES = (CORPUS, OBJECTS, INVENTORY, REPLIES, CORPUS_REPLIES)
_LOG_TABLES = (NOTE_OUTCOMES, CALL_OUTCOMES, BATCHES, COUNTED_CALLS, RUN_COUNTS)
_QUARANTINE_AND_ARCHIVE_TABLES = (
    ABANDONED_NOTES,
    REJECTED_OBJECTS,
    REJECTED_REPLIES,
    ARCHIVED_RECORDS,
    ARCHIVED_FEATURES,
)

DECLARED_TABLES = RELATIONAL_TABLES | {
    table.name: table
    for table in (*_INPUT_TABLES, *_LOG_TABLES, *_QUARANTINE_AND_ARCHIVE_TABLES)
}


def get_child_tables(parent: str) -> Iterator[tuple[Table, Field]]:
    """Yield a (table, foreign key) pair for every foreign key that references `parent`."""
    for table in RELATIONAL_TABLES.values():
        for foreign_key in table.foreign_keys:
            if foreign_key.parent == parent:
                yield table, foreign_key
