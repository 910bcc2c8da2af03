"""Check physical plans for predicate pushdown, column pruning, shuffles and repeated JSON parsing."""

import re

import pytest

from carestrata.queries import extraction, ingest, preparation, records, reports
from tests.helpers import settings


@pytest.fixture
def plan(spark, data_dir):
    def explain(query):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df = query(spark, f"{data_dir}/sf0.001")
            return df._jdf.queryExecution().executedPlan().toString()

    return explain


@pytest.mark.parametrize(
    "query, pushed",
    [
        (
            records.records_by_date_range,
            "GreaterThanOrEqual(collection_date,2020-01-01)",
        ),
        (reports.cluster_sizes, "In(feature_name, [age,risk_score])"),
        (reports.cluster_sizes, "EqualTo(annotation_status,CLUSTERED)"),
        (extraction.pending_notes, "EqualTo(data_type,clinical_note)"),
    ],
)
def test_filters_are_pushed_down(plan, query, pushed):
    assert pushed in plan(query)


def test_customer_filter_is_pushed_down_to_both_tables(plan):
    assert plan(records.customer_records).count("In(customer_id, [") == 2


@pytest.mark.parametrize(
    "query",
    [ingest.note_listing, ingest.catalog_run_counts, ingest.catalog_reconciliation],
)
def test_listing_queries_prune_body_column(plan, query):
    assert "body" not in plan(query)


@pytest.mark.parametrize(
    "query, parses",
    [
        (extraction.note_text_load, 1),
        (ingest.name_body_mismatches, 1),
        (extraction.scalar_features, 1),
        (extraction.symptom_features, 2),
        (extraction.parse_replies, 2),
        (extraction.reply_rule_violations, 2),
    ],
)
def test_document_and_symptoms_are_each_parsed_once(plan, query, parses):
    assert plan(query).count("from_json(") == parses


def test_note_text_is_never_broadcast(plan):
    plan_text = plan(extraction.note_text_load)
    assert "SortMergeJoin [file_path" in plan_text
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan_text)) <= {
        "_word"
    }, "only a Bloom filter may be"


def test_pivot_shuffles_each_table_once(plan, large_data):
    plan_text = plan(preparation.feature_matrix)
    assert len(re.findall(r"\bExchange ", plan_text)) == 2
    assert "partial_max" in plan_text and "embedding_vector" not in plan_text


def test_salted_join_prunes_unused_columns(plan, large_data):
    plan_text = plan(records.records_with_parents)
    assert (
        "_salt" in plan_text
        and "notes_summary" not in plan_text
        and "email" not in plan_text
    )


def test_top_n_limit_is_applied_before_shuffle(plan, large_data):
    assert re.search(
        r"WindowGroupLimit .*_list.*Partial", plan(reports.age_risk_sample)
    )
