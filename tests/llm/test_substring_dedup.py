import random

import pyarrow.compute as pc
import pytest

from carestrata.llm import substring_dedup
from carestrata.llm.blocks import DocumentBlocks
from carestrata.llm.routing import receive
from tests.helpers import sort_key, tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_rows,
    generate_text,
    words_of,
)


def generate_docs_with_shared_passages():
    rng = random.Random(3)
    passages = [generate_text(f"passage {size}", size) for size in (19, 20, 21, 60)]
    for doc_id in rng.sample(range(60), 60):
        yield doc_id, "\n".join(
            [
                generate_text(doc_id, rng.randint(0, 30)),
                *rng.choices(passages, k=2),
                generate_text(-doc_id, 3),
            ]
        )


@pytest.mark.parametrize(
    "options",
    [{}, {"counters_per_byte": 0.0001}, {"fan_out": 3}],
    ids=["wide_sketch", "saturated_sketch", "relayed"],
)
def test_result_matches_brute_force(spark, options):
    huge_row = (70, f"{huge_text()} {huge_text()[:9_000]}")
    rows = sorted(
        [*generate_docs_with_shared_passages(), *edge_case_rows(), huge_row],
        key=lambda row: (row[0] is None, row[0]),
    )
    docs_df = documents(spark, rows, clashing=True)
    deduped_rows = substring_dedup.remove_repeated_passages(
        docs_df, **options
    ).collect()
    expected = [
        (doc_id, len(words_of(text)), len(words_of(text)) - len(kept_words), kept_words)
        for (doc_id, text), kept_words in zip(
            rows, brute_force.remove_repeated_ngrams(text for _, text in rows)
        )
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduped_rows
    ]
    assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)
    assert {(row.block, row["with.dot"]) for row in deduped_rows} == {("mine", "mine")}


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b\tc \n"),
        (2, "x\n\na b c  y\tz"),
        (3, "w \n a b c"),
        (4, "a b c"),
        (5, None),
    ]
    deduped_df = substring_dedup.remove_repeated_passages(
        documents(spark, rows), window_words=3
    )
    assert tuples(deduped_df, "doc_id", "text", "removed_spans") == [
        (1, " a b\tc \n", []),
        (2, "x\n\ny\tz", [(1, 4)]),
        (3, "w", [(1, 4)]),
        (4, "", [(0, 3)]),
        (5, None, []),
    ]


def test_sketch_filters_out_most_unique_windows(spark):
    blocks = DocumentBlocks(
        documents(
            spark, [(doc_id, generate_text(doc_id, 119)) for doc_id in range(100)]
        )
    )
    shape = substring_dedup.SketchShape(depth=2, stripes=4, stripe_width=25_000)
    digests, *_ = receive(
        substring_dedup.find_candidate_windows(blocks, shape, 20).toArrow(), 4
    )
    assert len(digests.values) // 16 < 0.03 * 100 * 100


def test_passage_shared_by_all_documents_is_sent_once_per_block(spark):
    blocks = DocumentBlocks(
        documents(
            spark,
            [(doc_id, generate_text("everywhere", 20)) for doc_id in range(3_000)],
        )
    )
    packets = substring_dedup.find_candidate_windows(
        blocks, substring_dedup.SketchShape(2, 4, 1_000), 20
    ).toArrow()
    shards = [
        receive(packets.filter(pc.field("task") == shard), 4)
        for shard in range(blocks.count)
    ]
    assert sum(len(digests.values) // 16 for digests, *_ in shards) == blocks.count
    assert all(len(local_duplicates.addresses) == 1 for *_, local_duplicates in shards)


@pytest.mark.parametrize(
    "row",
    [(7, generate_text("heap", 30)), (None, None)],
    ids=["repeated_row", "null_rows"],
)
def test_identical_rows_are_distributed_across_blocks(spark, row):
    blocks = DocumentBlocks(
        documents(spark, [row] * 3_000, clashing=True), block_bytes=2_000
    )
    block_sizes = dict(blocks.grouped().count().collect())
    assert (
        sum(block_sizes.values()) == 3_000
        and max(block_sizes.values()) < 400
        and max(block_sizes) < blocks.count
    )


def test_identical_rows_across_blocks_keep_one_copy_of_text(spark, either_route):
    duplicate_text = generate_text("heap", 30)
    null_id_text = generate_text("nameless", 25)
    rows = [
        (1, generate_text(1)),
        *[(7, duplicate_text)] * 300,
        (8, f"{duplicate_text} {generate_text(8)}"),
        *[(None, null_id_text)] * 300,
    ]
    deduped_df = substring_dedup.remove_repeated_passages(
        documents(spark, rows), block_bytes=10_000
    )
    actual = [(row.doc_id, words_of(row.text)) for row in deduped_df.collect()]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        brute_force.remove_repeated_ngrams(text for _, text in rows),
    )
    assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)


def test_documents_are_shuffled_once(spark, data_dir):
    deduped_df = substring_dedup.remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
