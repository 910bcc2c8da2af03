import random
from itertools import combinations

import pytest

from carestrata.llm import simhash
from carestrata.llm.components import EDGE_SCHEMA, connected_components
from carestrata.sources.tables import create_local_df
from tests.helpers import sort_key, tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, huge_text, edge_case_rows, generate_text


def expected_groups(rows):
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    components = brute_force.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        ]
        yield doc_id, fp - (fp >> 63 << 64), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


def generate_near_duplicate_chain(count):
    words = generate_text("drift", 400).split()
    for doc_id in range(count):
        words[doc_id * 7] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


def test_groups_match_brute_force(spark):
    rows = [*generate_near_duplicate_chain(40), *edge_case_rows(), (50, huge_text())]
    expected = sorted(expected_groups(rows), key=sort_key)
    assert (
        tuples(
            simhash.find_near_duplicate_groups(documents(spark, rows, clashing=True))
        )
        == expected
    )
    assert len({fp for _, fp, component_id, _ in expected if component_id == 0}) > 3


def test_splitting_oversized_buckets_preserves_components(spark, large_data):
    rng = random.Random(1)
    fingerprints = {rng.getrandbits(26) << 3 for _ in range(600)}
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    actual = dict(
        connected_components(
            simhash.find_near_duplicate_edges(df, bucket_limit=16)
        ).collect()
    )
    expected = brute_force.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert actual and actual == {
        node: min(group) for node, group in expected.items() if node != min(group)
    }


def test_dense_group_produces_few_edges(spark):
    hypercube_df = spark.range(2**10).toDF("fingerprint")
    assert simhash.find_near_duplicate_edges(hypercube_df).count() < 5 * 2**10


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_any_four_bits_are_excluded_by_at_least_one_mask(fingerprints):
    masks = simhash.build_block_masks(fingerprints, 4)
    for bits in combinations([*range(12), 63], 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_connected_components_on_chain_and_star_graphs(spark, large_data):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 5000) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, large_data):
    text = generate_text(1)
    rows = [
        (3, text),
        (2, text.upper()),
        (2, text.upper()),
        (4, generate_text(2)),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert tuples(deduped_df, "doc_id") == [(None,), (2,), (4,), (5,)]
