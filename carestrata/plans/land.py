"""Landing: convert a raw corpus of notes into one JSON document per note."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.functions.values import as_utc
from carestrata.operators import corpus as corpus_ops
from carestrata.operators.joins import find_rows_to_insert, lookup_join
from carestrata.operators.ordering import with_rank
from carestrata.operators.records import filter_by_primary_key
from carestrata.operators.sizing import materialize_if_large
from carestrata.schema import CORPUS, OBJECTS
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.tables import read_path
from carestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED = 42

_ROW_BITS = 36


def read_corpus(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a corpus whose `pos` column defines the source order."""
    return read_path(spark, path, CORPUS, format)


def read_corpus_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet corpus that has no `pos` column, deriving it from file name order, then row index."""
    corpus = read_corpus(spark, path).selectExpr(
        "idx", "note", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )
    ranked_files = with_rank(
        materialize_if_large(corpus.select("file").distinct()),
        [],
        ["file"],
        "file_number",
    )
    return lookup_join(corpus, ranked_files, ["file"]).selectExpr(
        f"shiftleft(file_number, {_ROW_BITS}) + row AS pos", "idx", "note"
    )


def land(
    corpus: DataFrame,
    warehouse: Warehouse,
    seed: int = SEED,
    limit: int | None = None,
    run_time: datetime | None = None,
) -> int:
    """Append the deduplicated corpus to `note_objects` and return the number of new notes.

    Object names depend only on the corpus and `seed`, so landing is idempotent. Documents are stored
    in Parquet files, sorted and Bloom-filtered by name to support point lookups by `fetch_objects`.
    """
    documents = _build_documents(corpus, seed, limit, run_time)
    if warehouse.has(OBJECTS.name):
        documents = find_rows_to_insert(
            documents, warehouse.read(OBJECTS.name), [OBJECTS.key]
        )
    landed_count = warehouse.append(
        OBJECTS.name,
        documents.sortWithinPartitions(OBJECTS.key),
        searched_by=[OBJECTS.key],
    ).count()
    log.info("Landed %d notes", landed_count)
    return landed_count


def land_files(
    corpus: DataFrame,
    folder: NoteFolder,
    seed: int = SEED,
    limit: int | None = None,
    run_time: datetime | None = None,
) -> int:
    """Like `land`, but write one file per note and return the number of files written."""
    written_count = folder.write(_build_documents(corpus, seed, limit, run_time))
    log.info("Wrote %d note files", written_count)
    return written_count


def fetch_objects(warehouse: Warehouse, *object_names: str) -> DataFrame:
    """Return the landed objects with the given names, skipping row groups that do not contain them."""
    return filter_by_primary_key(warehouse.read(OBJECTS.name), OBJECTS, object_names)


def _build_documents(
    corpus: DataFrame, seed: int, limit: int | None, run_time: datetime | None
) -> DataFrame:
    notes = corpus_ops.assign_note_metadata(
        corpus_ops.deduplicate_and_number_notes(corpus, limit), seed
    )
    return corpus_ops.build_note_documents(notes, as_utc(run_time))
