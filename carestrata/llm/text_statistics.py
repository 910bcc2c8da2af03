"""Per-document word, symbol and repetition counts, computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from carestrata.llm.words import WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


def text_statistics(text: str | Column) -> Column:
    """Return a struct of counts, all 0 for a null or blank text. Words are split on ASCII whitespace.

    - `n_words`: words;
    - `word_chars`: code points in those words;
    - `n_symbols`: characters matching `SYMBOL_PATTERN`;
    - `n_lines`: lines containing at least one word;
    - `n_dup_lines`: those lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a window of `REPEAT_WINDOW_WORDS` words that occurs more than once.
    """
    text = coalesce(text, lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _may_have_repeats(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each pair of elements that are `offset` positions apart."""

    def zip_shifted(array: Column) -> Column:
        length = greatest(size(array) - offset, lit(0))
        return zip_with(
            F.slice(array, 1, length), F.slice(array, offset + 1, length), combine
        )

    return _evaluate_once(values, zip_shifted)


def _may_have_repeats(words: Column) -> Column:
    """Check whether any two windows have the same hash. Most texts have no repeats, so this avoids a sort."""
    hashes, width = words, 1
    while width < REPEAT_WINDOW_WORDS:
        offset = min(width, REPEAT_WINDOW_WORDS - width)
        hashes = _zip_with_offset(
            hashes, offset, lambda left, right: xxhash64(left, right)
        )
        width = width + offset
    return _evaluate_once(
        hashes, lambda windows: size(array_distinct(windows)) < size(windows)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting windows by their text so that duplicates are adjacent."""
    windows = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW_WORDS),
        lambda start: struct(
            concat_ws(
                " ", *(words[start + i] for i in range(REPEAT_WINDOW_WORDS))
            ).alias("words"),
            start.alias("start"),
        ),
    )
    duplicate_pairs = _zip_with_offset(
        sort_array(windows),
        1,
        lambda a, b: when(a["words"] == b["words"], F.array(a["start"], b["start"])),
    )
    starts = array_append(
        sort_array(flatten(array_compact(duplicate_pairs))), size(words)
    )
    covered = _zip_with_offset(
        starts,
        1,
        lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW_WORDS)),
    )
    return aggregate(covered, lit(0), lambda total, count: total + count)
