from bisect import bisect
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from carestrata.llm import exact_copies, filter_audit, queries, queries_sql
from carestrata.llm.radix_trie import RadixTrie
from carestrata.sources.tables import create_local_df
from tests.helpers import assert_matches_sql, settings, sort_key, tuples
from tests.llm.corpus import (
    documents,
    write_parquet_table,
    huge_text,
    edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "x" * 90]),
            st.text("ab\0é", max_size=5),
            st.none() | st.integers(),
        )
    )
)
def test_radix_trie_has_one_terminal_per_text_and_no_redundant_nodes(entries):
    trie, rows_by_text = RadixTrie(), {}
    for row, (prefix, suffix, doc_id) in enumerate(entries):
        trie.insert((prefix + suffix).encode(), doc_id, row)
        rows_by_text.setdefault(prefix + suffix, []).append(row)
    expected = [
        (rows, min({entries[i][2] for i in rows} - {None}, default=None))
        for rows in rows_by_text.values()
    ]
    assert sorted((node.rows, node.first_id) for node in trie.terminals()) == expected

    queue = list(trie.root.children.values())
    for node in queue:
        queue += node.children.values()
        assert len(node.label) and (node.rows or len(node.children) > 1)


@pytest.mark.parametrize(
    "trie_bytes", [2**25, 300_000], ids=["few_tries", "many_tries"]
)
def test_exact_duplicate_flags_match_reference(spark, trie_bytes):
    heading = generate_text("heading", 60)
    rows = [
        (n, generate_text("hot") if n % 3 else f"{heading} {n % 50}")
        for n in range(900, 0, -1)
    ] + edge_case_rows()
    rows += [
        (5_000, huge_text()),
        (5_001, huge_text() + "."),
        (5_002, huge_text()),
        (5_003, "\0"),
        (5_004, "One\0"),
    ]
    first_ids = {}
    for doc_id, text in sorted(
        row for row in ((n, t or "") for n, t in rows) if row[0] is not None
    ):
        first_ids.setdefault(text, doc_id)
    expected = [
        (doc_id, first_ids.get(text or ""), first_ids.get(text or "") != doc_id, "mine")
        for doc_id, text in rows
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        flagged_df = exact_copies.flag_exact_duplicates(
            documents(spark, rows, clashing=True), trie_bytes
        )
    assert tuples(flagged_df, "doc_id", "first_id", "is_copy", "row") == sorted(
        expected, key=sort_key
    )


def test_range_boundaries_are_short_for_distinct_texts_and_split_hot_keys(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 30) if n % 2 else generate_text("heap", 30))
            for n in range(4_000)
        ],
    )
    binary_df = docs.selectExpr("doc_id", "binary(text) AS text")
    boundaries = exact_copies.compute_range_boundaries(binary_df)
    assert (
        min(map(len, boundaries)) < 8
        and max(map(len, boundaries)) > exact_copies.PREFIX_BYTES
    )
    partition_sizes = Counter(
        bisect(boundaries, bytes(key))
        for (key,) in binary_df.select(exact_copies._salted_key()).collect()
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 800


def test_audit_matches_sql_on_sample_data(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    assert_matches_sql(
        queries.filter_interactions(spark, input_dir),
        input_dir,
        queries_sql.FILTER_INTERACTIONS,
    )


def test_audit_matches_sql_on_edge_case_documents_and_labels(
    spark, tmp_path, large_data
):
    vocab = [f"w{n}" for n in range(100)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:65] + ["w0"] * 35,
        vocab[:64] + ["w0"] * 36,
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "A" + "é" * 19,
        "A" + "é" * 18,
        "a|b",
        huge_text(),
    ]
    rows = [
        (*row, [None, "", "web"][i % 3])
        for i, row in enumerate([*enumerate(texts), *edge_case_rows()])
    ]
    labels = [
        (0, 1, 1),
        (0, 1, 0),
        (3, 0, None),
        (3, 1, None),
        (2**62, None, 1),
        (None, 1, 1),
        (77, 1, 1),
        (2000, 1, 0),
    ]
    write_parquet_table(
        tmp_path,
        "documents",
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
    )
    write_parquet_table(
        tmp_path,
        "labels",
        labels,
        doc_id=pa.int64(),
        quality=pa.int32(),
        toxic=pa.int32(),
    )
    docs = documents(
        spark,
        [(doc_id, text, None, source) for doc_id, text, source in rows],
        clashing=True,
    )
    report = filter_audit.audit_filters(
        docs, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert_matches_sql(report, tmp_path, queries_sql.FILTER_INTERACTIONS)


def test_custom_rules_match_sequential_filtering_in_every_order(spark):
    rows = [(n, str(n % 17), "en" if n % 4 else None) for n in range(60)]
    fails_rule = {
        "L": lambda row: row[2] == "en",
        "S": lambda row: len(row[1]) < 2,
        "E": lambda row: row[0] >= 17,
    }
    expected = []
    for order in permutations(fails_rule):
        remaining = rows
        for step, name in enumerate(order, 1):
            before, remaining = remaining, [
                row for row in remaining if not fails_rule[name](row)
            ]
            expected.append(
                ("".join(order), step, len(remaining), len(before) - len(remaining))
            )
    rules = {"L": col("lang") == "en", "S": length("text") < 2}
    report = filter_audit.audit_filters(
        documents(spark, rows), create_local_df(spark, [], LABEL_SCHEMA), rules
    )
    assert tuples(report, "filter_order", "step", "kept", "removed") == sorted(expected)


def test_reports_all_failed_filters_and_first_failure_per_document(spark):
    clean_text = " ".join(f"w{n}" for n in range(60))
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, "SALE $"),
        (4, "SALE $"),
        (4, "SALE $"),
        (5, None),
        (None, ""),
    ]
    failures_df = filter_audit.compute_failure_masks(
        documents(spark, rows, clashing=True), filter_audit.standard_rules()
    )
    assert tuples(
        failures_df,
        "doc_id",
        "first_id",
        "failed",
        *map(filter_audit.removed_by, ["ABCDE", "EDC", ""]),
    ) == [
        (None, 5, "AE", "A", "E", None),
        (1, 1, "", None, None, None),
        (2, 1, "E", "E", "E", None),
        (3, 3, "ACD", "A", "D", None),
        *[(4, 3, "ACDE", "A", "E", None)] * 2,
        (5, 5, "A", "A", None, None),
    ]


def test_rejects_duplicate_filter_letters(spark):
    with pytest.raises(ValueError, match="letter"):
        filter_audit.audit_filter_orders(spark.range(0), ["E", "E"])
