"""License name and notice detection using a positional index of rare words.

Each template word is weighted by its inverse document frequency (IDF) over the whole corpus.

1. Each template is indexed by its anchor, the highest-IDF word that it requires. Texts are searched only
   for anchor words, and each occurrence gives a candidate start position for a template.
2. The template's other words are looked up in the text's postings, rarest first, at their offsets from
   that start. A candidate is pruned as soon as the weight of its missing words is too high.
3. The remaining candidates are verified by matching their key phrases exactly.

No step introduces false negatives. The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from carestrata.llm.license_templates import TEMPLATES, LicenseTemplate
from carestrata.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    make_batched_text_udf,
    iter_text_batches,
)

MIN_SCORE = 0.8

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    f"n_words BIGINT, matches ARRAY<{from_arrow_type(_MATCH_TYPE).simpleString()}>"
)
_WORDS_PER_PROBE = 8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Annotate `docs` with the `templates` found in each full `text`, regardless of its length.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so line
    breaks, comment markers and punctuation are ignored. The added columns are:

    - `n_words`;
    - `matches`, sorted by position: the half-open word range, the `template`, its `label`, and a `score` of
      at least `min_score`, the fraction of the template's weight that matched. Overlapping matches are kept;
    - `licenses`, the sorted distinct labels, and `license_score`, the highest score or 0 if nothing matched.

    Null and blank texts have no words and no matches. Ids are ignored: repeated rows are each counted and
    get the same result. If words tie on weight, the first becomes the template's anchor. Empty input returns
    no rows, and existing columns with the same names are replaced.
    """
    vocabulary = build_template_vocabulary(templates)
    index = LicenseIndex.of(
        templates, vocabulary, compute_idf(docs, templates, vocabulary)
    )
    scan_result = make_batched_text_udf(
        partial(index.search, min_score=min_score), _SCAN_RESULT_SCHEMA
    )("text")
    return docs.withColumns(
        {
            "n_words": scan_result["n_words"],
            "matches": scan_result["matches"],
            "licenses": distinct_labels(scan_result["matches"]),
            "license_score": coalesce(
                array_max(scan_result["matches"]["score"]), lit(0.0)
            ),
        }
    )


def drop_licensed(
    docs: DataFrame,
    blocked_labels: Iterable[str],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
) -> DataFrame:
    """Drop the rows of `docs` in which `scan_licenses` finds any of `blocked_labels`, leaving the rest unchanged."""
    scanned_df = scan_licenses(docs.select("text", struct("*").alias("doc")), templates)
    return scanned_df.where(
        ~arrays_overlap("licenses", lit(list(blocked_labels)).cast("array<string>"))
    ).select("doc.*")


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


def build_template_vocabulary(templates: Sequence[LicenseTemplate]) -> pa.Array:
    """Return the distinct words in `templates`, each with a trailing space."""
    return _split_words([template.text for template in templates]).array().unique()


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate], vocabulary: pa.Array
) -> np.ndarray:
    """Compute `ln(1 + text count / document frequency)` over `docs` and the templates, so every weight is positive."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_text_batches(batch["text"])
        )
        counts = sum(
            map(partial(_count_document_frequencies, vocabulary), chunks),
            np.zeros(len(vocabulary) + 1, np.int64),
        )
        nonzero_ids = np.flatnonzero(counts)
        yield pa.record_batch({"word": nonzero_ids, "texts": counts[nonzero_ids]})

    frequencies_df = (
        docs.select("text")
        .mapInArrow(count_partition, "word BIGINT, texts BIGINT")
        .groupBy("word")
        .sum("texts")
    )
    word_ids, doc_frequencies = (
        column.to_numpy() for column in frequencies_df.toArrow().columns
    )
    counts = _count_document_frequencies(
        vocabulary, [template.text for template in templates]
    )
    counts[word_ids] += doc_frequencies
    return np.log1p(counts[-1] / counts[:-1])


class _Postings:
    """A positional index of the vocabulary words in a batch of texts."""

    def __init__(self, word_ids: np.ndarray):
        positions = np.flatnonzero(word_ids >= 0)
        self._stride = len(word_ids)
        self._keys = np.append(
            np.sort(word_ids[positions] * self._stride + positions),
            np.iinfo(np.int64).max,
        )

    def occur(
        self, word_ids: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return whether each of `word_ids` occurs between its `first` and `last` positions, inclusive."""
        return (
            self._keys[np.searchsorted(self._keys, word_ids * self._stride + first)]
            <= word_ids * self._stride + last
        )


class _KeyPhrase(NamedTuple):
    """A space-padded key phrase with its word offset in the template, word count and position tolerance."""

    spaced: bytes
    offset: int
    length: int
    slack: int


@dataclass(frozen=True)
class _TemplateEntry:
    """A template's postings, rarest word first. `shares` holds each word's fraction of the total weight."""

    template: LicenseTemplate
    words: np.ndarray
    offsets: np.ndarray
    shares: np.ndarray
    anchor_word: int
    anchor_offset: int
    phrases: tuple[_KeyPhrase, ...]

    @classmethod
    def of(
        cls, template: LicenseTemplate, vocabulary: pa.Array, weights: np.ndarray
    ) -> _TemplateEntry:
        tokens = _split_words([template.text])
        word_ids, phrases = _lookup_word_ids(tokens, vocabulary), []
        for phrase in (
            _split_words([text]) for text in template.key_phrases or [template.text]
        ):
            if not len(phrase) or phrase.line not in tokens.line:
                raise ValueError(
                    f"Each key phrase must be some words of its template: {template.name!r}"
                )
            offset = tokens.line.count(b" ", 0, tokens.line.index(phrase.line))
            phrases.append(_KeyPhrase(phrase.line, offset, len(phrase), template.slack))
        required_offsets = sorted(
            {
                i
                for phrase in phrases
                for i in range(phrase.offset, phrase.offset + phrase.length)
            }
        )
        anchor = required_offsets[weights[word_ids[required_offsets]].argmax()]
        # The phrase containing the anchor gets no slack, so each occurrence yields only one match.
        phrases = [
            p._replace(slack=0) if p.offset <= anchor < p.offset + p.length else p
            for p in phrases
        ]
        order = np.argsort(-weights[word_ids], kind="stable")
        normalized_weights = weights[word_ids[order]] / weights[word_ids].sum()
        return cls(
            template,
            word_ids[order],
            order,
            normalized_weights,
            int(word_ids[anchor]),
            anchor,
            tuple(phrases),
        )

    def matches(
        self,
        tokens: TokenizedTexts,
        postings: _Postings,
        anchors: np.ndarray,
        min_score: float,
    ) -> Iterator[tuple]:
        """Yield the text index and a `_MATCH_TYPE` tuple for each position in `anchors` where the template matches."""
        text_indices = tokens.owners_of(anchors)
        origins = anchors - self.anchor_offset
        missing_weight = np.zeros(len(anchors))
        for probe_start in range(0, len(self.words), _WORDS_PER_PROBE):
            probe = slice(probe_start, probe_start + _WORDS_PER_PROBE)
            expected_positions = origins[:, None] + self.offsets[probe]
            first = np.maximum(
                expected_positions - self.template.slack,
                tokens.bounds[text_indices, None],
            )
            last = np.minimum(
                expected_positions + self.template.slack,
                tokens.bounds[text_indices + 1, None] - 1,
            )
            missing_weight += (
                ~postings.occur(self.words[probe], first, last) * self.shares[probe]
            ).sum(axis=1)
            is_candidate = (1 - missing_weight).round(9) >= min_score
            text_indices = text_indices[is_candidate]
            origins = origins[is_candidate]
            missing_weight = missing_weight[is_candidate]
            if not len(text_indices):
                return
        for text_index, origin, score in zip(
            text_indices.tolist(),
            origins.tolist(),
            (1 - missing_weight).round(9).tolist(),
        ):
            text_start, text_end = tokens.bounds[text_index : text_index + 2].tolist()
            if all(
                _contains_phrase(tokens, phrase, origin, text_start, text_end)
                for phrase in self.phrases
            ):
                start = max(origin, text_start) - text_start
                stop = min(origin + len(self.words), text_end) - text_start
                yield text_index, (
                    start,
                    stop,
                    self.template.name,
                    self.template.label,
                    score,
                )


@dataclass(frozen=True)
class LicenseIndex:
    """An index of templates keyed by the `vocabulary` id of their anchor word."""

    vocabulary: pa.Array
    entries: dict[int, list[_TemplateEntry]]

    @classmethod
    def of(
        cls,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        weights: np.ndarray,
    ) -> LicenseIndex:
        entries = {}
        for entry in (
            _TemplateEntry.of(template, vocabulary, weights) for template in templates
        ):
            entries.setdefault(entry.anchor_word, []).append(entry)
        return cls(vocabulary, entries)

    def search(self, texts: pa.Array, min_score: float) -> pa.Array:
        tokens = _split_words(texts)
        word_ids = _lookup_word_ids(tokens, self.vocabulary)
        anchors = np.flatnonzero(np.isin(word_ids, list(self.entries)))
        matches_by_text = [[] for _ in range(len(texts))]
        postings = _Postings(word_ids) if len(anchors) else None
        for word_id in np.unique(word_ids[anchors]).tolist():
            for entry in self.entries[word_id]:
                for text_index, match in entry.matches(
                    tokens, postings, anchors[word_ids[anchors] == word_id], min_score
                ):
                    matches_by_text[text_index].append(match)
        columns = [
            pa.array(tokens.counts),
            pa.array(map(sorted, matches_by_text), pa.list_(_MATCH_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def _split_words(texts: pa.Array | list[str]) -> TokenizedTexts:
    texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
    return TokenizedTexts.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _lookup_word_ids(tokens: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is out of vocabulary."""
    return (
        pc.index_in(tokens.array(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _count_document_frequencies(
    vocabulary: pa.Array, texts: pa.Array | list[str]
) -> np.ndarray:
    """Return the number of `texts` containing each vocabulary word, followed by the total number of texts."""
    tokens = _split_words(texts)
    word_ids = _lookup_word_ids(tokens, vocabulary)
    positions = np.flatnonzero(word_ids >= 0)
    word_text_pairs = np.unique(
        word_ids[positions] * len(texts) + tokens.owners_of(positions)
    )
    return np.append(
        np.bincount(word_text_pairs // max(len(texts), 1), minlength=len(vocabulary)),
        len(texts),
    )


def _contains_phrase(
    tokens: TokenizedTexts,
    phrase: _KeyPhrase,
    origin: int,
    text_start: int,
    text_end: int,
) -> bool:
    start = max(origin + phrase.offset - phrase.slack, text_start)
    stop = min(origin + phrase.offset + phrase.length + phrase.slack, text_end)
    return (
        start < stop
        and tokens.line.find(
            phrase.spaced, tokens.starts[start] - 1, tokens.starts[stop]
        )
        >= 0
    )
