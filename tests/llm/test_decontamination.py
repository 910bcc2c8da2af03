import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import decontamination
from carestrata.llm.words import lengths_to_offsets
from carestrata.llm.wu_manber import WuManberMatcher
from carestrata.sources.tables import create_local_df
from tests import helpers
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, huge_text, edge_case_rows, generate_text

# Synthetic benchmark items.
QUESTION = generate_text("question", 40)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"Also: {QUESTION}"),
    (9, f"Also: {QUESTION}"),
    (3, "two_words"),
    (4, "la la la"),
    (5, "中文"),
    (6, "?!"),
    (7, None),
    (None, "one"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


@settings(deadline=None)
@given(
    st.text("ab", max_size=60),
    st.integers(1, 30),
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 90))),
)
def test_wu_manber_finds_every_occurrence(unit, repeats, slices):
    text = (unit * repeats).encode()
    patterns = [text[start : start + size] or b"ba" for start, size in slices[:6]]
    offsets = lengths_to_offsets(np.array(list(map(len, patterns))))
    matcher = WuManberMatcher(b"".join(patterns), offsets[:-1], offsets[1:])
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(zip(*matcher.find(text))) == expected


@pytest.mark.parametrize(
    "pattern_bytes", [2**20, 150], ids=["one_pass", "several_passes"]
)
def test_contamination_matches_brute_force(spark, pattern_bytes):
    words = QUESTION.split()
    texts = [
        f"{generate_text(1)} {QUESTION.upper()} {generate_text(2)}",
        "-\n".join(words[5:18]),
        " ".join(words[5:17]),
        " ".join(words[:10]),
        " ".join(words[10:20]),
        "x" + " ".join(words[:13]),
        f"{huge_text()} {QUESTION}",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = documents(spark, rows, clashing=True).coalesce(1)
    actual = decontamination.find_contamination(
        docs, benchmark(spark), pattern_bytes=pattern_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row, (n_words, hits, item_ids) in zip(
        actual, brute_force.contamination([row.text for row in actual], BENCHMARK_ITEMS)
    ):
        assert (row.n_words, row.n_hit, row.item_ids, row.found) == (
            n_words,
            len(hits),
            item_ids,
            "mine",
        )
        assert {pos for span in row.hit_spans for pos in range(*span)} == hits
        assert row.contaminated == (bool(hits) and 20 * len(hits) >= n_words)


def test_large_benchmark_does_not_checkpoint_document_text(spark, tmp_path, large_data):
    items = [(n, generate_text(f"item {n}", 30)) for n in range(2_000)]
    texts = [
        f"confidential {generate_text(n, 40)} {items[7 * n][1] * (n % 2)} {items[-n][1] * (n % 3)}"
        for n in range(200)
    ]
    with helpers.settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with helpers.settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            docs = documents(spark, enumerate(texts))
            flagged_df = decontamination.find_contamination(
                docs, benchmark(spark, items), pattern_bytes=100_000
            )
            actual = tuples(flagged_df, "doc_id", "n_words", "n_hit", "item_ids")
    expected = brute_force.contamination(texts, items)
    assert actual == [
        (doc_id, n_words, len(hits), item_ids)
        for doc_id, (n_words, hits, item_ids) in enumerate(expected)
    ]
    checkpoints = [
        pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert "spans" in str(checkpoints) and "confidential" not in str(checkpoints)


def test_drops_documents_at_five_percent_contamination(spark):
    docs = documents(
        spark,
        [(1, "one" + " x" * 19), (2, "one" + " x" * 20), (3, None)],
        clashing=True,
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns and tuples(clean_df, "doc_id", "n_hit") == [
        (2, "mine"),
        (3, "mine"),
    ]
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == 3
