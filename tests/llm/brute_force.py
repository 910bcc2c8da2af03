"""Brute-force reference implementations that compute exact expected results."""

import math
from collections import Counter

import xxhash

from tests.llm.corpus import words_of


def fingerprint(text, ngram_size=4):
    words = words_of(text, lower=True)
    shingles = (
        [words[i : i + ngram_size] for i in range(max(len(words) - ngram_size + 1, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, is_adjacent):
    """Map each node to its connected component."""
    unvisited, component_by_node = set(nodes), {}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if is_adjacent(node, other)}
            component += neighbours
            unvisited -= neighbours
        component_by_node |= dict.fromkeys(component, frozenset(component))
    return component_by_node


def remove_repeated_ngrams(texts, ngram_size=20):
    """Yield each text's words in order, excluding those covered by a repeat of an earlier n-gram."""
    seen = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for i in range(len(words) - ngram_size + 1):
            ngram = " ".join(words[i : i + ngram_size])
            if ngram in seen:
                removed_positions.update(range(i, i + ngram_size))
            seen.add(ngram)
        yield [word for i, word in enumerate(words) if i not in removed_positions]


def contamination(texts, benchmark_items, ngram_size=13):
    """Yield each text's word count, matched word positions and sorted matching benchmark item ids."""

    def tokenize(text):
        return tuple(
            words_of(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        )

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[i : i + ngram_size], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if ids := ngram_index.get(words[i : i + length]):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= ids
        yield len(words), matched_positions, sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def statistics(text):
    """Return n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def unigram_scores(texts, training_texts):
    """Yield each text's n_tokens, n_known, train_tokens and log10 probability with add-0.1 smoothing."""

    def tokenize(text):
        return [*words_of(text, lower=True), " end"]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        log_probs = (
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, math.fsum(
            log_probs
        )
