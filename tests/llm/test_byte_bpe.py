import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import byte_bpe, queries
from carestrata.llm.bpe_merges import MergeTable, RankQueue, merge_pre_tokens
from carestrata.sources.tables import create_local_df
from tests.helpers import sort_key, tuples
from tests.llm.corpus import documents, edge_case_rows

BYTE_RANKS = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


def make_tiktoken_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, ranks):
    rng = random.Random(4)
    alphabet = [*"ab 1.'\n\t\u00a0\u3000é中😀\x1c", "'s", "'ll", "  ", "<|endoftext|>"]
    mixed_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(500)
    ]
    long_word = "".join(rng.choices("etaoinshr", k=50_000))
    docs = documents(
        spark, [*enumerate([*mixed_texts, long_word]), *edge_case_rows()], clashing=True
    ).coalesce(2)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


def test_pre_tokenization_matches_tiktoken_for_every_code_point(spark):
    # With these merges, the token IDs reveal whether a character shares a pre-token with a preceding
    # letter, digit, punctuation mark or whitespace.
    merges = [
        bytes([prev_byte, next_byte])
        for prev_byte in b"a1!\t"
        for next_byte in range(256)
    ]
    ranks = BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(merges)}
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    split = byte_bpe.compile_split_pattern(spark).findall
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    for start in range(0, len(characters), 4_096):
        text = "".join(
            f"a{char} 1{char} !{char} \t{char}\t"
            for char in characters[start : start + 4_096]
        )
        separator = "z" if start else "\uffff"
        ids_match = make_tiktoken_encoding(ranks, f"[^{separator}]+").encode_ordinary(
            separator.join(split(text))
        ) == encode(text)
        assert ids_match, f"They differ from {characters[start]!a} on"


def test_round_trip_preserves_edge_case_rows(spark, ranks):
    rows = [*edge_case_rows(), (1, "a\ua7ce's")]
    result_df = byte_bpe.round_trip(documents(spark, rows, clashing=True), ranks)
    encoded = (
        (
            doc_id,
            make_tiktoken_encoding(ranks).encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )
    expected = [
        (doc_id, ids, data, np.array(ids, "<u4").tobytes())
        for doc_id, ids, data in encoded
    ]
    assert tuples(result_df) == sorted(expected, key=sort_key)


def test_unset_tokenizer_dir_raises_helpful_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="Set TOKENIZER_DIR"):
        queries.load_multilingual_ranks()


def test_large_batch_of_distinct_words_matches_tiktoken(spark, ranks):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("etaoinshré ", k=size))
        for size in (700_000, 0, 9, 700_000, 0, 900_000, 3)
    ]
    rows = byte_bpe.round_trip(
        documents(spark, enumerate(texts)).coalesce(1), ranks
    ).collect()
    expected = make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    assert {row.doc_id: row.token_ids for row in rows} == dict(enumerate(expected))
    assert all(row.decoded == texts[row.doc_id].encode() for row in rows)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), min_size=6, unique=True),
    st.lists(st.text("ab", min_size=1, max_size=60), max_size=8),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, pre_tokens):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 300 * i for i, token in enumerate(tokens)
    }
    pre_tokens = pre_tokens + [pre_token * 3 for pre_token in pre_tokens]
    merged = merge_pre_tokens(MergeTable.of(ranks), pa.array(pre_tokens, pa.string()))
    assert merged.to_pylist() == list(
        map(make_tiktoken_encoding(ranks, ".+").encode_ordinary, pre_tokens)
    )


def test_rank_queue_pops_buckets_in_rank_order():
    ranks = np.array([4096, 63, 64, 299_999, 0, 4095, 64, 300_000])
    queue = RankQueue(300_000)
    popped = []
    queue.push(ranks, np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [
        (0, [4]),
        (63, [1]),
        (64, [2, 6]),
        (4095, [5]),
        (4096, [0]),
        (299_999, [3]),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("a' \n\u00a0é1", max_size=8), max_size=4))
def test_runs_end_on_pre_token_boundaries(texts):
    runs, offsets = byte_bpe.independent_runs(pa.array(texts, pa.string()))
    split = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            pre_token
            for run in runs[start:end].to_pylist()
            for pre_token in split(run.decode())
        ] == split(text)


def test_batch_of_null_and_empty_texts_yields_no_tokens(spark):
    encoded_df = byte_bpe.encode(documents(spark, [(1, None), (2, "")]), BYTE_RANKS)
    assert [
        (row.token_ids, row.decoded)
        for row in byte_bpe.decode(encoded_df, BYTE_RANKS).collect()
    ] == [([], b"")] * 2


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [0xC3]]
    tokens_df = create_local_df(
        spark, [(ids,) for ids in id_lists], "token_ids ARRAY<INT>"
    ).coalesce(1)
    decoded = [row.decoded for row in byte_bpe.decode(tokens_df, BYTE_RANKS).collect()]
    assert decoded == [b"hi", b"", None, None, None, None, b"\xc3"]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})
