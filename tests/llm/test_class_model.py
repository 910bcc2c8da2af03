import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from carestrata.llm import class_model, word_classes
from carestrata.llm.token_blocks import TokenBlocks
from carestrata.llm.word_classes import END, RARE
from tests.helpers import assert_same_rows, tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, huge_text, edge_case_rows, words_of


def generate_sentences(seed):
    """Generate synthetic text made of repeating determiner-noun-verb sequences."""
    rng = random.Random(seed)
    return " ".join(
        f"{pos_tag}{int(900 * rng.random() ** 4)}"
        for _ in range(100)
        for pos_tag in "dnv"
    )


TRAINING_ROWS = [(n, generate_sentences(n)) for n in range(600)] + [
    (600, None),
    (601, "Once"),
    (602, "tied equal tied equal"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return word_classes.cluster_words(
        TokenBlocks.of(documents(spark, TRAINING_ROWS)), classes=8, tolerance=1e-4
    )


def build_reference_model(training_texts, class_by_word):
    """Fit a pure-Python class trigram model and return a function that computes a text's log10 probability."""
    word_counts = Counter(
        word for text in training_texts for word in words_of(text, True)
    )
    unseen_count = 1 + sum(count == 1 for count in word_counts.values())
    class_counts = Counter({RARE: unseen_count})
    successor_counts = defaultdict(Counter)

    def class_trigrams(text):
        tags = [
            END,
            END,
            *(class_by_word.get(word, RARE) for word in words_of(text, True)),
            END,
        ]
        return zip(tags, tags[1:], tags[2:])

    for *history, tag in (
        trigram for text in training_texts for trigram in class_trigrams(text)
    ):
        class_counts[tag] += 1
        for start in range(3):
            successor_counts[tuple(history[start:])][tag] += 1

    def transition_prob(history, tag):
        counts = successor_counts[history]
        if not history:
            return (counts[tag] + (tag in (END, RARE))) / (counts.total() + 2)
        n_distinct = max(len(counts), 1)
        return (counts[tag] + n_distinct * transition_prob(history[1:], tag)) / (
            counts.total() + n_distinct
        )

    def emission_prob(word):
        return (
            word_counts[word] or unseen_count / (len(word_counts) + 2)
        ) / class_counts[class_by_word.get(word, RARE)]

    def score(text):
        transitions = (
            transition_prob(trigram[:2], trigram[2]) for trigram in class_trigrams(text)
        )
        return sum(
            map(math.log10, [*transitions, *map(emission_prob, words_of(text, True))])
        )

    return score


def test_exchange_clustering_recovers_parts_of_speech(lexicon):
    words = lexicon.words.collect()
    assert {row.word: row["count"] for row in words} == Counter(
        w for _, t in TRAINING_ROWS for w in words_of(t, True)
    )
    frequent_words = [row for row in words if row["count"] > 4]
    class_pos_pairs = {(row.word_class, row.word[0]) for row in frequent_words}
    assert len(frequent_words) > 2_600 and len(class_pos_pairs) == len(
        dict(class_pos_pairs)
    )
    assert lexicon.likelihoods[0] < math.log(3) < lexicon.likelihoods[-1]


def test_classes_are_independent_of_block_size_shards_and_fan_out(spark):
    docs = documents(spark, TRAINING_ROWS[:30] + TRAINING_ROWS[-3:])
    corpora = (
        TokenBlocks.of(docs.coalesce(1), shards=1),
        TokenBlocks.of(docs, block_bytes=4_000, fan_out=5),
    )
    unsharded, sharded = (
        word_classes.cluster_words(corpus, classes=6, max_sweeps=1)
        for corpus in corpora
    )
    assert (
        corpora[1].to_blocks.hops > 1 and unsharded.likelihoods == sharded.likelihoods
    )
    assert tuples(unsharded.words.drop("shard")) == tuples(sharded.words.drop("shard"))


def test_exchange_gains_match_recomputed_likelihoods():
    rng = np.random.default_rng(7)
    tokens = rng.integers(0, 14, 400)
    assignments = rng.integers(0, 4, 14)
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)

    def log_likelihood(classes):
        pair_counts = Counter(zip(classes[tokens], classes[np.roll(tokens, -1)]))
        class_counts = Counter(classes[tokens])
        return sum(n * math.log(n) for n in pair_counts.values()) - 2 * sum(
            n * math.log(n) for n in class_counts.values()
        )

    membership = np.eye(5)[assignments]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    neighbour_counts = (
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        bigrams.diagonal()[:, None],
    )
    gains = word_classes.compute_exchange_gains(
        membership.T @ bigrams @ membership, assignments, *neighbour_counts
    )
    after_move = [
        [
            log_likelihood(np.where(np.arange(14) == word, target, assignments))
            for target in range(5)
        ]
        for word in range(14)
    ]
    assert gains == pytest.approx(
        np.array(after_move) - log_likelihood(assignments), abs=1e-9
    )


def test_scores_match_reference_model_and_favour_grammatical_text(spark, lexicon):
    transitions = class_model.fit_transitions(
        class_model.tag(documents(spark, TRAINING_ROWS), lexicon), 8
    )
    assert (10**transitions).sum(axis=-1) == pytest.approx(np.ones((8, 8)))
    reference_score = build_reference_model(
        [text for _, text in TRAINING_ROWS],
        dict(tuples(lexicon.words, "word", "word_class")),
    )

    fluent_text = generate_sentences("new")
    texts = [
        fluent_text,
        " ".join(reversed(fluent_text.split())),
        "gibberish " * 300,
        "D0 unheard v1",
        "",
        "n3",
        "tied equal",
    ]
    tagged = class_model.tag(documents(spark, enumerate(texts), clashing=True), lexicon)
    scores = [
        score
        for _, score in tuples(
            class_model.score(tagged, transitions), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)))
    assert scores[0] > scores[1] + 50 and scores[0] > scores[2] + 50


@pytest.mark.parametrize("below", [1005, -100], ids=["some_training", "no_training"])
def test_counts_match_brute_force(spark, below):
    rows = [*TRAINING_ROWS[:5], *edge_case_rows(), (9, huge_text())]
    docs = documents(spark, rows, clashing=True)
    scored_rows = class_model.score_corpus(
        docs, col("doc_id") < below, max_sweeps=1
    ).collect()
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id < below
    ]
    expected = brute_force.unigram_scores([text for _, text in rows], training_texts)
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.unigram_score)
        for row in scored_rows
    ]
    assert_same_rows(actual, [(row[0], *values) for row, values in zip(rows, expected)])
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored_rows)
