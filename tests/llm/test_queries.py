"""Tests for the built-in queries on the sample datasets and on empty tables."""

import hashlib
import struct
import zlib
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carestrata.llm import queries
from tests.helpers import assert_same_rows, tuples
from tests.llm import brute_force
from tests.llm.corpus import write_parquet_table, table, words_of
from tests.llm.test_byte_bpe import make_tiktoken_encoding

ALL_QUERIES = [
    queries.warc_round_trip,
    queries.chat_transcripts,
    queries.class_model_scores,
    queries.quality_outliers,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.repeated_passages,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.filter_interactions,
    queries.document_licenses,
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted((row["doc_id"], row["text"] or "") for row in table(folder, "documents"))
    )


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


def test_warc_round_trip_with_duplicate_pages(spark, folder, tmp_path):
    source_pages = [
        (row["page_id"], row["url"], row["html"]) for row in table(folder, "pages")
    ]
    pages = source_pages + [
        (n + offset, url, html)
        for n, url, html in source_pages[::3]
        for offset in (-10_000, 10_000)
    ]
    write_parquet_table(
        tmp_path, "pages", pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    payloads = sorted((n, (html or "").encode()) for n, _, html in pages)
    max_ids = {payload: n for n, payload in payloads}
    expected = []
    for n, payload in payloads:
        record = (
            ("revisit", max_ids[payload])
            if len(payload) >= 1_000 and n != max_ids[payload]
            else ("response", None)
        )
        expected.append((n, len(payload), hashlib.sha1(payload).hexdigest(), *record))
    assert (
        tuples(queries.warc_round_trip(spark, str(tmp_path)).drop("record_id"))
        == expected
    )


def test_chat_transcripts(spark, folder):
    expected = {}
    for row in sorted(
        table(folder, "conversations"), key=lambda row: (row["conv_id"], row["turn"])
    ):
        line = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + line
    assert tuples(queries.chat_transcripts(spark, folder), "conv_id", "text") == list(
        expected.items()
    )


def test_quality_outliers(spark, folder, texts):
    rows = tuples(queries.quality_outliers(spark, folder))
    assert [row[:6] for row in rows] == [
        (n, *brute_force.statistics(text)) for n, text in texts.items()
    ]
    for _, n_words, *_, n_repeat_words, base_failed, kept, distance in rows:
        assert base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert kept == (not base_failed and distance**2 < 30.856)


def test_class_model_beats_unigram_baseline_on_held_out_texts(spark, folder, texts):
    rows = queries.class_model_scores(spark, folder).collect()
    train_texts = [text for n, text in texts.items() if not is_held_out(n, 10)]
    expected = zip(texts, brute_force.unigram_scores(texts.values(), train_texts))
    assert_same_rows(
        [row[:6] for row in rows],
        [(n, is_held_out(n, 10), *values) for n, values in expected],
    )
    assert mean(row.score > row.base_score for row in rows if row.held_out) > 0.9


def test_simhash_groups(spark, folder, texts):
    fingerprints = {n: brute_force.fingerprint(text) for n, text in texts.items()}
    components = brute_force.components(
        fingerprints.values(), lambda a, b: (a ^ b).bit_count() <= 4
    )
    expected = [
        (
            n,
            f"{fp:016x}",
            min(m for m in fingerprints if fingerprints[m] in components[fp]),
        )
        for n, fp in fingerprints.items()
    ]
    assert (
        tuples(
            queries.simhash_groups(spark, folder),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_benchmark_contamination(spark, folder, texts):
    items = [(row["item_id"], row["text"]) for row in table(folder, "benchmark")]
    assert tuples(queries.benchmark_contamination(spark, folder)) == [
        (
            n,
            n_words,
            len(matches),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(matches) and 20 * len(matches) >= n_words,
        )
        for n, (n_words, matches, item_ids) in zip(
            texts, brute_force.contamination(texts.values(), items)
        )
    ]


def test_repeated_passages(spark, folder, texts):
    assert tuples(queries.repeated_passages(spark, folder)) == [
        (
            n,
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (n, text), kept_words in zip(
            texts.items(), brute_force.remove_repeated_ngrams(texts.values())
        )
    ]


def test_bpe_round_trip(spark, folder, texts):
    encoded = map(
        make_tiktoken_encoding(queries.load_multilingual_ranks()).encode_ordinary,
        texts.values(),
    )
    assert tuples(queries.bpe_round_trip(spark, folder)) == [
        (
            n,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text),
        )
        for (n, text), token_ids in zip(texts.items(), encoded)
    ]


def test_held_out_language_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in table(f"{data_dir}/sf0.01", "documents")
    }
    rows = queries.document_languages(spark, f"{data_dir}/sf0.01").collect()
    assert all(row.held_out == is_held_out(row.doc_id, 5) for row in rows)
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.95
    )


def test_held_out_quality_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table(f"{data_dir}/sf0.01", "labels")
    }
    rows = queries.quality_scores(spark, f"{data_dir}/sf0.01").collect()
    assert (
        mean(
            row.predicted == true_labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in true_labels
        )
        > 0.9
    )


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, folder, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
