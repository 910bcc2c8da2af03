"""Reassign notes that were attributed to a single invalid customer ID because of legacy object names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from carestrata.functions.names import LEGACY_CUSTOMER_ID, STORE_URI
from carestrata.operators import notes as note_ops
from carestrata.operators.catalog import build_placeholder_customers
from carestrata.operators.joins import lookup_join, matching, anti_join
from carestrata.operators.records import clinical_notes
from carestrata.plans.catalog import ObjectSource
from carestrata.plans.extract import read_note_objects
from carestrata.plans.storage import rewrite_table
from carestrata.plans.summaries import rebuild_summaries
from carestrata.schema import CUSTOMERS, RECORDS
from carestrata.sources.scratch import materialize
from carestrata.sources.warehouse import Warehouse

_RECORD_KEY = [RECORDS.key]


def refile(
    warehouse: Warehouse,
    objects: ObjectSource,
    false_id: str = LEGACY_CUSTOMER_ID,
    store_uri: str = STORE_URI,
) -> DataFrame:
    """Reassign each note under `false_id` to the customer named in its body, and rebuild the summary.

    Placeholders for unknown customers are inserted first, then the catalog is updated in a single write, so
    the job is safe to interrupt and retry. Returns one row per note that was under `false_id`: whether it was
    `refiled`, its current `customer_id`, whether that customer was added, and the customer's `symptom_count`.
    """
    records = warehouse.read(RECORDS.name)
    legacy_notes = clinical_notes(records).filter(col("customer_id") == false_id)
    legacy_notes = materialize(legacy_notes.select(*_RECORD_KEY, "file_path"))
    extracted_ids = note_ops.extract_customer_ids(
        legacy_notes, read_note_objects(legacy_notes, objects, store_uri), store_uri
    )
    reassignments = materialize(extracted_ids.filter(col("customer_id") != false_id))

    new_customers = build_placeholder_customers(
        reassignments, warehouse.read(CUSTOMERS.name)
    )
    if not reassignments.isEmpty():
        new_customers = warehouse.append(CUSTOMERS.name, new_customers)
        updated = matching(records.drop("customer_id"), reassignments, _RECORD_KEY)
        unchanged = anti_join(records, reassignments.select(_RECORD_KEY), _RECORD_KEY)
        records = rewrite_table(warehouse, RECORDS.name, unchanged.unionByName(updated))
    symptom_counts = rebuild_summaries(warehouse).select("customer_id", "symptom_count")

    current_assignments = matching(
        records.select(*_RECORD_KEY, "customer_id"),
        legacy_notes.select(_RECORD_KEY),
        _RECORD_KEY,
    )
    customers = symptom_counts.join(
        new_customers.selectExpr("customer_id", "true AS added"), "customer_id", "left"
    )
    return lookup_join(current_assignments, customers, ["customer_id"]).select(
        *_RECORD_KEY,
        (col("customer_id") != false_id).alias("refiled"),
        "customer_id",
        isnotnull("added").alias("customer_added"),
        "symptom_count",
    )
