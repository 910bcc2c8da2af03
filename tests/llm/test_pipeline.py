import operator
import shutil
import zlib

import pyarrow as pa
import pytest

import corpus_pipeline
from carestrata.llm import quality_ranking, queries
from carestrata.sources.scratch import materialize
from tests.helpers import sort_key, tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    write_parquet_table,
    huge_text,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.llm.test_byte_bpe import make_tiktoken_encoding
from tests.stops import stopped_at

# Synthetic corpus with one injected case for each pipeline stage.
PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 30)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(40)}
LOW_QUALITY_DOCS = {n: generate_text(n).replace(" ", "### ") for n in range(40, 60)}
INJECTED_DOCS = {
    60: CLEAN_DOCS[1],
    61: CLEAN_DOCS[2].capitalize() + "\n",
    62: f"{generate_text(62)} {PASSAGE}",
    63: f"{PASSAGE}\n{generate_text(63)}",
    64: f"{generate_text(64)} {QUESTION}",
}
EDGE_CASE_ROWS = [
    *(CLEAN_DOCS | LOW_QUALITY_DOCS).items(),
    *(row for row in edge_case_rows() if row[1] != generate_text("same id")),
]
EDGE_CASE_ROWS += [(3_000, huge_text()), (3_001, QUESTION), (3_001, QUESTION)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    write_parquet_table(
        path, "documents", texts.items(), doc_id=pa.int64(), text=pa.string()
    )
    # The labels match the corpus class balance: 8 of 26 labels and 20 of 65 documents are low quality.
    good_ids, bad_ids = (
        [n for n in ids if zlib.crc32(str(n).encode()) % queries.CLASSIFIER_FOLDS]
        for ids in (CLEAN_DOCS, LOW_QUALITY_DOCS)
    )
    write_parquet_table(
        path,
        "labels",
        [(n, int(n in CLEAN_DOCS)) for n in good_ids[:18] + bad_ids[:8]],
        doc_id=pa.int64(),
        quality=pa.int32(),
    )
    write_parquet_table(
        path, "benchmark", [(1, QUESTION)], item_id=pa.int64(), text=pa.string()
    )
    return str(path)


def test_resumed_run_applies_every_stage_and_preserves_clean_documents(
    spark, folder, warehouse
):
    with stopped_at("benchmark_decontamination"):
        corpus_pipeline.run(spark, folder, warehouse.root)
    tokens_df = corpus_pipeline.run(spark, folder, warehouse.root)
    assert all(len(warehouse.history(name)) == 1 for name, _ in corpus_pipeline.STAGES)

    decode = make_tiktoken_encoding(queries.load_multilingual_ranks()).decode
    actual = {row.doc_id: decode(row.token_ids) for row in tokens_df.collect()}
    assert actual == CLEAN_DOCS | {62: INJECTED_DOCS[62], 63: generate_text(63)}


def test_changed_input_invalidates_previous_results(
    spark, folder, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    input_dir = shutil.copytree(folder, tmp_path / "other")
    for ids in ([7], [8, 9]):
        write_parquet_table(
            input_dir,
            "documents",
            [(n, "text") for n in ids],
            doc_id=pa.int64(),
            text=pa.string(),
        )
        assert tuples(
            corpus_pipeline.run(spark, str(input_dir), warehouse.root), "doc_id"
        ) == [*zip(ids)]
    write_parquet_table(
        input_dir, "benchmark", [(1, "text")], item_id=pa.int64(), text=pa.string()
    )
    assert corpus_pipeline.run(spark, str(input_dir), warehouse.root).isEmpty()


def good_rows(spark, folder):
    labels = queries.read_training_labels(spark, folder)
    scored_df = quality_ranking.classify(
        documents(spark, enumerate(text for _, text in EDGE_CASE_ROWS)), labels
    )
    strengths = [strength for _, strength in tuples(scored_df, "doc_id", "strength")]
    threshold = sorted(strengths)[
        len(EDGE_CASE_ROWS) * labels.filter("quality = 0").count() // labels.count()
    ]
    return [
        row for row, strength in zip(EDGE_CASE_ROWS, strengths) if strength >= threshold
    ]


def first_rows(spark, folder):
    fingerprints = {text: brute_force.fingerprint(text) for _, text in EDGE_CASE_ROWS}
    components = brute_force.components(
        fingerprints.values(), lambda a, b: (a ^ b).bit_count() <= 4
    )
    rows_with_id = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    ]
    canonical_rows = {
        min(
            row
            for row in rows_with_id
            if fingerprints[row[1]] in components[fingerprints[text]]
        )
        for _, text in rows_with_id
    }
    return [*canonical_rows, *(row for row in EDGE_CASE_ROWS if row[0] is None)]


def cut_rows(spark, folder):
    rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0]))
    deduped_words = brute_force.remove_repeated_ngrams(text for _, text in rows)
    return [
        (doc_id, text if words == words_of(text) else " ".join(words))
        for (doc_id, text), words in zip(rows, deduped_words)
    ]


def clean_rows(spark, folder):
    return [row for row in EDGE_CASE_ROWS if row[1] != QUESTION]


def token_rows(spark, folder):
    encode = make_tiktoken_encoding(queries.load_multilingual_ranks()).encode_ordinary
    return [(doc_id, encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "place", range(5), ids=[name for name, _ in corpus_pipeline.STAGES]
)
def test_stages_match_reference_on_edge_case_and_empty_input(spark, folder, place):
    name, stage = corpus_pipeline.STAGES[place]
    reference_fn = [good_rows, first_rows, cut_rows, clean_rows, token_rows][place]
    docs = materialize(documents(spark, EDGE_CASE_ROWS, clashing=True))
    result_df = materialize(stage(spark, docs, folder))
    actual = tuples(result_df, "doc_id", "token_ids" if name == "byte_bpe" else "text")
    expected = sorted(reference_fn(spark, folder), key=sort_key)
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id, _ in expected
    ] and all(map(operator.eq, actual, expected))
    if name != "byte_bpe":
        assert result_df.dtypes == docs.dtypes and set(
            tuples(result_df, *COLLIDING_COLUMNS)
        ) == {("mine",) * len(COLLIDING_COLUMNS)}
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_n_chars_is_updated_when_repeated_passages_are_removed(spark, folder):
    docs = documents(spark, [(1, PASSAGE), (2, f"né {PASSAGE}")]).selectExpr(
        "*", "7L AS n_chars"
    )
    assert tuples(
        corpus_pipeline.cut_repeated_passages(spark, docs, folder), "doc_id", "n_chars"
    ) == [(1, 7), (2, 2)]
