"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but
the last preserve their input columns, regardless of name. Every stage handles empty input and processes
texts of any length without truncation.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, when

from carestrata import __version__
from carestrata.llm import (
    decontamination,
    quality_ranking,
    queries,
    simhash,
    substring_dedup,
)
from carestrata.sources.scratch import scratch_path, temporary_tables
from carestrata.sources.warehouse import Warehouse


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on `labels`.

    Only the text is scored, and null text is treated as empty. Duplicate rows are kept or dropped together,
    and rows tied at the cutoff are kept.
    """
    return quality_ranking.keep_good(docs, queries.read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id in each group.

    Duplicate rows form one group, as do all null and blank texts. Rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word passages and update `n_chars`.

    All rows are kept, even if their text becomes empty, and null text stays null. Among duplicate rows,
    one keeps its text.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped_df = substring_dedup.remove_repeated_passages(packed_df, window_words=20)
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(value.alias(name) for name, value in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap `benchmark` passages.

    Rows are evaluated independently, so duplicates are kept or dropped together. Null and blank texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null text yields no tokens, and duplicate rows are preserved. Of the other columns, only `doc_id` is kept.
    """
    return queries.tokenize_documents(docs, queries.load_multilingual_ranks())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each stage's output as Parquet.

    Outputs go to the shared directory `work_dir` if given, or to scratch space otherwise. A rerun with
    the same `work_dir` resumes after the last completed stage, provided that the input files, the
    vocabulary and the stages are unchanged. Otherwise all stages are recomputed.
    """
    warehouse = Warehouse(spark, work_dir or scratch_path(spark, "stages"))
    cache_key = _compute_cache_key(spark, sf_dir) if work_dir else "once"
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        history = warehouse.history(name)
        if not (history and (history[-1].tag or "").startswith(f"{cache_key}.")):
            with temporary_tables(spark):
                warehouse.replace(
                    name, stage(spark, docs, sf_dir), f"{cache_key}.{len(history)}"
                )
        docs = warehouse.read(name)
    return docs


def _compute_cache_key(spark: SparkSession, sf_dir: str) -> str:
    """Hash everything the results depend on. Input files are identified by path, size and modification time."""
    parts = [
        __version__,
        queries.load_multilingual_ranks(),
        *((name, inspect.getsource(stage)) for name, stage in STAGES),
    ]
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    for table in ("documents", "labels", "benchmark"):
        parts += (
            queries.read(spark, sf_dir, table)
            .selectExpr(file_hash_expr)
            .distinct()
            .agg(bit_xor("stamp"))
            .first()
        )
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]
