import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm.routing import pack, unpack
from carestrata.llm.words import TokenizedTexts, iter_text_batches
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("aB é\n\t\x00\x1c\u00a0", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_split_matches_regex_tokenizer(texts, lower):
    tokenized = TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], lower=lower
    )
    tokens = [word.decode().removesuffix(" ") for word in tokenized.array().to_pylist()]
    assert [tokens[a:b] for a, b in zip(tokenized.bounds, tokenized.bounds[1:])] == [
        words_of(t, lower) for t in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_window_hashes_are_position_independent(texts):
    tokenized = TokenizedTexts.split(pa.array(texts + texts[::-1], pa.string()))
    starts = tokenized.window_starts(2)
    phrases = list(tokenized.phrases(starts, starts + 2))
    assert len(set(zip(phrases, tokenized.window_hashes(2).tolist()))) == len(
        set(phrases)
    )


@settings(deadline=None)
@given(TEXTS)
def test_batches_preserve_texts_and_order(texts):
    assert [
        text
        for batch in iter_text_batches(pa.array(texts, pa.string()), 8)
        for text in batch.to_pylist()
    ] == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_pack_round_trip_preserves_integers(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values
