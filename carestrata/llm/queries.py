"""Queries that run each corpus operator on a full table, given a Spark session and a data directory.

Texts, spans and token ids are reported as counts and digests, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
)

from carestrata.llm import (
    byte_bpe,
    chat_snapshots,
    class_model,
    decontamination,
    filter_audit,
    language_id,
    license_scan,
    prefix_trie,
    quality_ranking,
    quality_rules,
    simhash,
    substring_dedup,
    warc_bundles,
)
from carestrata.llm.license_templates import FAMILY_MENTIONS
from carestrata.sources import filesystem
from carestrata.sources.scratch import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, f"{table}.parquet"))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of `n_folds` excluded from training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> byte_bpe.Ranks:
    """Load the `RANK_FILE` vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.")
    return byte_bpe.read_ranks(os.path.join(vocab_dir, RANK_FILE))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's payload size and digest."""
    archive_dir = scratch_path(spark, "archive")
    index = warc_bundles.write_archive(read(spark, sf_dir, "pages"), archive_dir)
    records = warc_bundles.read_records(index, archive_dir).drop(
        "url", "payload_digest"
    )
    pages = warc_bundles.resolve_revisits(
        records,
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha1("payload"),
    )
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding those that are snapshots of a longer conversation."""
    return chat_snapshots.format_conversations(read(spark, sf_dir, "conversations"))


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class trigram model and a unigram baseline."""
    scored = class_model.score_corpus(
        read(spark, sf_dir, "documents"), ~held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scored.select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical of its language and source."""
    evaluated = quality_rules.evaluate_quality(read(spark, sf_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matched items."""
    contamination = decontamination.find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the held-out documents."""
    docs = read(spark, sf_dir, "documents").withColumn(
        "held_out", held_out(CLASSIFIER_FOLDS)
    )
    network = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, network).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages and return each document's removed word count and text digest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    scored = quality_ranking.classify(
        read(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return scored.select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_documents(
        read(spark, sf_dir, "documents"), load_multilingual_ranks()
    ).drop("token_ids")


def tokenize_documents(docs: DataFrame, ranks: byte_bpe.Ranks) -> DataFrame:
    """Return each document's `token_ids`, with digests for downstream verification."""
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def summarize_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return counts and token savings per distinct conversation prefix, keyed by smallest `conv_id` and depth."""
    nodes = prefix_trie.with_ending_digests(
        prefix_trie.build_trie(turns, conversations)
    )
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each of the five filters removes from each source, for every ordering of the filters."""
    return filter_audit.audit_filters(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences each document mentions or quotes, and where it mentions the four main licence families."""
    scanned = license_scan.scan_licenses(read(spark, sf_dir, "documents"))
    family_names = [template.name for template in FAMILY_MENTIONS]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_names)
    )
    return scanned.withColumn("matches", family_matches).select(
        "doc_id",
        "n_words",
        size("matches").cast("long").alias("n_base"),
        array_min("matches.start").alias("first_word"),
        array_max("matches.start").alias("last_word"),
        array_join(license_scan.distinct_labels(col("matches")), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )
