"""Command-line interface with one subcommand per job. Run `python -m carestrata --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, expr

from carestrata.functions.names import NOTE_FOLDER, LEGACY_CUSTOMER_ID, STORE_URI
from carestrata.functions.values import as_utc
from carestrata.operators import catalog as catalog_ops
from carestrata.operators import segments
from carestrata.operators.inference import (
    MAX_CALLS_PER_BATCH,
    HostedModel,
    Model,
    TextHashReplayModel,
    RecordedInTurn,
    RecordedModel,
)
from carestrata.operators.matrix import NUM_SEGMENTS
from carestrata.operators.replies import EXTRACTION_METHOD
from carestrata.plans import (
    adopt,
    backlog,
    catalog,
    extract,
    land,
    maintain,
    placement,
    refile,
    runs,
    segment,
    storage,
    summaries,
    sync,
)
from carestrata.plans.publish import Publication
from carestrata.queries import (
    audits,
    clustering,
    extraction,
    ingest,
    integrity,
    patients,
    preparation,
    records,
    reports,
    streams,
)
from carestrata.schema import (
    CORPUS_REPLIES,
    DECLARED_TABLES,
    FEATURES,
    OBJECTS,
    RELATIONAL_TABLES,
    REPLIES,
)
from carestrata.session import build_session
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.note_inventory import INTEGRITY_FAILURES, InventoriedFolder
from carestrata.sources.session_catalog import DATABASE, CatalogWarehouse
from carestrata.sources.tables import (
    FORMATS,
    list_exported_tables,
    read_path,
    write_path,
)
from carestrata.sources.warehouse import MissingTable, Warehouse
from carestrata.streaming import monitors, notes
from carestrata.streaming.runner import stream_path

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], int | None]

_OPTION_SPECS = {
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--reports": {"required": True, "help": "root folder of the published reports"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC; repeat it to resume a run",
    },
    "--seed": {"type": int, "default": segments.SEED},
    "-k": {"type": int, "default": NUM_SEGMENTS, "help": "number of segments"},
    "--corpus": {"required": True, "help": "notes with the columns pos, idx and note"},
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--file-order": {
        "action": "store_true",
        "help": "order a Parquet corpus that has no pos",
    },
    "--limit": {"type": int, "help": "land only this many notes"},
    "--note-files": {
        "help": "folder with one file per note, instead of the warehouse's objects"
    },
    "--inventory": {
        "action": "store_true",
        "help": "take the note files from their inventory, without listing",
    },
    "--prefix": {
        "default": NOTE_FOLDER,
        "help": "list only the note files whose names start so",
    },
    "--restore": {
        "action": "store_true",
        "help": "write damaged files again from the warehouse's objects",
    },
    "--listing": {"help": "Parquet table of note objects, instead of the warehouse's"},
    "--store-uri": {
        "default": STORE_URI,
        "help": "precedes object names in catalog paths and ids",
    },
    "--dry-run": {"action": "store_true", "help": "count outcomes and change nothing"},
    "--client": {"help": "package.module:factory, which returns a model client"},
    "--recorded": {"help": "Parquet table of recorded replies to use as the model"},
    "--recorded-by-text": {
        "help": "the same, with each note named by the MD5 of its text"
    },
    "--method": {
        "default": EXTRACTION_METHOD,
        "help": "stored as each feature's extraction method",
    },
    "--calls-per-wave": {
        "type": int,
        "default": MAX_CALLS_PER_BATCH,
        "help": "the most calls that a stop can lose",
    },
    "--model-version": {
        "help": "stored with each reply; by default the name of the client"
    },
    "--tasks": {"type": int, "help": "tasks that call the model"},
    "--threads": {"type": int, "default": 1, "help": "calls in flight per task"},
    "--retries": {"type": int, "default": 0, "help": "further tries of a failing call"},
    "--calls-per-second": {
        "type": float,
        "help": "rate limit for all tasks together, retries included",
    },
    "--max-calls": {
        "type": int,
        "default": backlog.MAX_CALLS,
        "help": "calls after which a note is given up",
    },
    "--batch-size": {
        "type": int,
        "help": "notes to a batch, readable and least tried first",
    },
    "--buckets": {
        "type": int,
        "help": "bucket records and contracts, and their customers and accounts",
    },
    "--max-files": {"type": int, "help": "files per batch"},
    "--from-export": {
        "help": "folder of <table>.parquet files to start from, read in place"
    },
    "--incremental": {
        "action": "store_true",
        "help": "read only newly appended features",
    },
    "--write-back": {
        "action": "store_true",
        "help": "put the new labels into the catalog",
    },
    "--by-department": {
        "action": "store_true",
        "help": "use each department's own segments",
    },
    "--where": {"required": True, "help": "SQL condition that selects the rows"},
    "--rows-only": {
        "action": "store_true",
        "help": "keep other rows that share a selected row's key",
    },
    "--false-id": {
        "default": LEGACY_CUSTOMER_ID,
        "help": "the customer whose notes are misfiled",
    },
    "--output": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
    "table": {"choices": RELATIONAL_TABLES, "metavar": "TABLE"},
    "path": {},
    "name": {},
    "statement": {},
}

_CORPUS_OPTIONS = ("--corpus", "--format", "--file-order", "--seed")
_OBJECT_OPTIONS = ("--note-files", "--listing", "--store-uri")
_LISTING_OPTIONS = (*_OBJECT_OPTIONS, "--inventory", "--prefix")
_MODEL_OPTIONS = ("--client", "--recorded", "--recorded-by-text", "--model-version")
_THROUGHPUT_OPTIONS = ("--tasks", "--threads", "--calls-per-second", "--calls-per-wave")
_MODEL_CALL_OPTIONS = (*_THROUGHPUT_OPTIONS, "--retries")
_RUN_OPTIONS = ("--warehouse", "--run-time")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if it found violations or failed to publish a report."""
    parser = argparse.ArgumentParser(
        "carestrata", description="Clinical notes to risk segments."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--database",
        help="keep the warehouse's tables declared in this catalog database",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTION_SPECS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    if "run_time" in args:
        args.run_time = as_utc(args.run_time)
        log.info(
            "To resume this run after a stop, pass --run-time %s",
            args.run_time.isoformat(),
        )
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(spark, args) or 0
    except (MissingTable, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    query_modules = (
        ingest,
        extraction,
        records,
        preparation,
        clustering,
        reports,
        patients,
        integrity,
    )
    return {
        name: function
        for module in (*query_modules, audits, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("init", "--warehouse", "--from-export")
def _init(spark: SparkSession, args: Arguments) -> None:
    """Create any missing warehouse tables."""
    if args.from_export:
        tables = list_exported_tables(spark, args.from_export, DECLARED_TABLES.values())
        Warehouse.working_copy(spark, args.from_export, *tables, root=args.warehouse)
    storage.create_missing_tables(_open_warehouse(spark, args))


@_register_command("load", *_RUN_OPTIONS, "table", "path", "--format")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Load raw rows into a table, quarantining those that violate a constraint."""
    table = RELATIONAL_TABLES[args.table]
    raw_df = read_path(spark, args.path, table, args.format)
    maintain.load(_open_warehouse(spark, args), table, raw_df, args.run_time)


@_register_command("adopt", "--warehouse", "path")
def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Import a full export into a new warehouse, enforcing all constraints."""
    adopt.adopt(_open_warehouse(spark, args), args.path).orderBy(
        "table_name", "outcome"
    ).show(200)


@_register_command("land", *_RUN_OPTIONS, *_CORPUS_OPTIONS, "--limit")
def _land(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate a corpus and land one JSON document per note."""
    warehouse = _open_warehouse(spark, args)
    land.land(
        _read_corpus(spark, args), warehouse, args.seed, args.limit, args.run_time
    )


@_register_command("export-notes", "--warehouse", "path")
def _export_notes(spark: SparkSession, args: Arguments) -> None:
    """Export the landed documents as one file per note and record the files in the inventory."""
    warehouse = _open_warehouse(spark, args)
    folder = InventoriedFolder(spark, args.path, inventory=warehouse)
    print(f"Wrote {folder.write(warehouse.read(OBJECTS.name))} files")


@_register_command(
    "file-notes", *_RUN_OPTIONS, *_CORPUS_OPTIONS, "--limit", "--store-uri", "path"
)
def _file_notes(spark: SparkSession, args: Arguments) -> None:
    """Land a corpus as one file per note, and catalog the files from their inventory."""
    corpus_df = _read_corpus(spark, args)
    warehouse = _open_warehouse(spark, args)
    runs.land_and_catalog(
        corpus_df,
        args.path,
        warehouse,
        args.seed,
        args.limit,
        args.run_time,
        args.store_uri,
    )


@_register_command("take-inventory", "--warehouse", "--prefix", "path")
def _take_inventory(spark: SparkSession, args: Arguments) -> None:
    """Scan a folder of externally written notes and update its inventory."""
    folder = InventoriedFolder(
        spark, args.path, args.prefix, inventory=_open_warehouse(spark, args)
    )
    print(f"Changed {folder.take_inventory()} entries")


@_register_command("verify-notes", "--warehouse", "--prefix", "--restore", "path")
def _verify_notes(spark: SparkSession, args: Arguments) -> int:
    """Verify each note file's size and checksum against the inventory."""
    warehouse = _open_warehouse(spark, args)
    folder = InventoriedFolder(spark, args.path, args.prefix, inventory=warehouse)
    report_df = folder.verify()
    is_damaged = col("state").isin(*INTEGRITY_FAILURES)
    if args.restore:
        report_df = folder.restore(report_df, warehouse.read(OBJECTS.name))
        is_damaged = is_damaged & ~col("restored")
    report_df.groupBy("state").agg(
        count("*").alias("files"), count_if(is_damaged).alias("still_damaged")
    ).show()
    return int(not report_df.filter(is_damaged).isEmpty())


@_register_command("catalog", *_RUN_OPTIONS, *_LISTING_OPTIONS, "--dry-run")
def _catalog(spark: SparkSession, args: Arguments) -> None:
    """Insert a health record for every new note object."""
    warehouse = _open_warehouse(spark, args)
    objects = _load_objects(warehouse, args)
    if args.dry_run:
        catalog_ops.summarize_outcomes(
            catalog.preview_catalog(warehouse, objects, args.store_uri)
        ).show()
    else:
        catalog.catalog(warehouse, objects, args.run_time, args.store_uri)


@_register_command("sync", *_RUN_OPTIONS, *_LISTING_OPTIONS, "--dry-run")
def _sync(spark: SparkSession, args: Arguments) -> None:
    """Delete notes whose object no longer exists, reset modified notes and archive the stale rows."""
    warehouse = _open_warehouse(spark, args)
    objects = _load_objects(warehouse, args)
    if args.dry_run:
        sync.outdated(warehouse, objects, args.store_uri).groupBy(
            "action"
        ).count().show()
    else:
        sync.sync(warehouse, objects, args.run_time, args.store_uri).groupBy(
            "action"
        ).count().show()


@_register_command("refile", "--warehouse", *_OBJECT_OPTIONS, "--false-id")
def _refile(spark: SparkSession, args: Arguments) -> None:
    """Reassign notes from an invalid customer ID to the customer named in each note body."""
    warehouse = _open_warehouse(spark, args)
    report_df = refile.refile(
        warehouse, _load_objects(warehouse, args), args.false_id, args.store_uri
    )
    report_df.groupBy("refiled", "customer_added").count().show()


@_register_command(
    "ask",
    *_RUN_OPTIONS,
    *_OBJECT_OPTIONS,
    *_MODEL_OPTIONS,
    *_MODEL_CALL_OPTIONS,
    "--batch-size",
)
def _ask(spark: SparkSession, args: Arguments) -> None:
    """Fetch and store model replies for pending notes without extracting features."""
    warehouse = _open_warehouse(spark, args)
    model = _build_model(spark, args)
    extract.request_pending_replies(
        warehouse,
        _load_objects(warehouse, args),
        model,
        args.run_time,
        args.batch_size,
        args.store_uri,
    )


@_register_command(
    "extract",
    *_RUN_OPTIONS,
    *_OBJECT_OPTIONS,
    *_MODEL_OPTIONS,
    *_MODEL_CALL_OPTIONS,
    "--batch-size",
    "--method",
)
def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract features from pending notes."""
    warehouse = _open_warehouse(spark, args)
    model = _build_model(spark, args)
    extract.process_pending(
        warehouse,
        _load_objects(warehouse, args),
        model,
        args.run_time,
        args.batch_size,
        args.store_uri,
        args.method,
    )


@_register_command(
    "drain",
    *_RUN_OPTIONS,
    *_OBJECT_OPTIONS,
    *_MODEL_OPTIONS,
    *_THROUGHPUT_OPTIONS,
    "--max-calls",
    "--batch-size",
    "--method",
)
def _drain(spark: SparkSession, args: Arguments) -> None:
    """Process the entire backlog, retrying each note until it succeeds or reaches the call limit."""
    warehouse = _open_warehouse(spark, args)
    report_df = backlog.drain(
        warehouse,
        _load_objects(warehouse, args),
        _build_model(spark, args, RecordedInTurn),
        args.max_calls,
        batch_size=args.batch_size,
        run_time=args.run_time,
        store_uri=args.store_uri,
        extraction_method=args.method,
    )
    report_df.groupBy("outcome", "calls").count().orderBy("outcome", "calls").show(100)


@_register_command("replay", "--warehouse", "--method")
def _replay(spark: SparkSession, args: Arguments) -> None:
    """Backfill missing features in the feature store from stored replies."""
    extract.replay(_open_warehouse(spark, args), args.method)


@_register_command("summarize", "--warehouse", "--incremental")
def _summarize(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the per-patient summary, or merge new features into the running summary."""
    refresh = summaries.catch_up if args.incremental else summaries.rebuild_summary
    refresh(_open_warehouse(spark, args))


@_register_command(
    "nightly",
    *_RUN_OPTIONS,
    *_LISTING_OPTIONS,
    *_MODEL_OPTIONS,
    *_MODEL_CALL_OPTIONS,
    "--batch-size",
    "--method",
)
def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Run the catalog, extract and summarize steps."""
    warehouse = _open_warehouse(spark, args)
    model = _build_model(spark, args)
    runs.nightly(
        warehouse,
        _load_objects(warehouse, args),
        model,
        args.run_time,
        args.store_uri,
        args.method,
        args.batch_size,
    )


@_register_command("segment", *_RUN_OPTIONS, "--reports", "-k", "--seed")
def _segment(spark: SparkSession, args: Arguments) -> int:
    """Fit risk segments, write back the labels, analyse departments and publish reports."""
    warehouse = _open_warehouse(spark, args)
    result = segment.segment(warehouse, args.reports, args.k, args.seed, args.run_time)
    return _get_exit_code(result.publications)


@_register_command("departments", *_RUN_OPTIONS, "--reports", "-k", "--seed")
def _departments(spark: SparkSession, args: Arguments) -> int:
    """Fit segments per department and publish the department reports."""
    warehouse = _open_warehouse(spark, args)
    result = segment.analyse_departments(
        warehouse, args.reports, args.k, args.seed, args.run_time
    )
    return _get_exit_code(result.publications)


@_register_command("refresh", "--warehouse", "-k", "--write-back")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refit the stored segments on the current records and show segment transition counts."""
    warehouse = _open_warehouse(spark, args)
    labels_df = segment.refresh(warehouse, args.k)
    segments.count_segment_transitions(labels_df).orderBy(
        "stored_cluster", "cluster"
    ).show(args.k * (args.k + 1))
    if args.write_back:
        segment.write_back(warehouse, labels_df)


@_register_command("place", "--warehouse", "--by-department", "--write-back")
def _place(spark: SparkSession, args: Arguments) -> None:
    """Assign records added since the last fit to existing segments and show whether drift requires a refit."""
    if args.by_department and args.write_back:
        raise SystemExit(
            "The catalog holds only the overall segments, so --write-back excludes --by-department."
        )
    warehouse = _open_warehouse(spark, args)
    result = placement.assign_new_records(
        warehouse, placement.BY_DEPARTMENT if args.by_department else placement.OVERALL
    )
    result.drift.orderBy(desc("placed")).show()
    if args.write_back:
        segment.write_back(warehouse, result.placements)


@_register_command("publish", *_RUN_OPTIONS, "--reports", "-k")
def _publish(spark: SparkSession, args: Arguments) -> int:
    """Publish reports for the stored segments without refitting."""
    warehouse = _open_warehouse(spark, args)
    return _get_exit_code(
        segment.publish_stored_segments(warehouse, args.reports, args.k, args.run_time)
    )


@_register_command(
    "run-all",
    *_RUN_OPTIONS,
    *_CORPUS_OPTIONS,
    *_MODEL_OPTIONS,
    *_MODEL_CALL_OPTIONS,
    "--method",
    "--reports",
    "-k",
)
def _run_all(spark: SparkSession, args: Arguments) -> int:
    """Run the full pipeline, from corpus to published reports."""
    warehouse = _open_warehouse(spark, args)
    model = _build_model(spark, args)
    result = runs.run_full_pipeline(
        _read_corpus(spark, args),
        warehouse,
        model,
        args.reports,
        args.k,
        args.seed,
        args.run_time,
        args.method,
    )
    return _get_exit_code(result.publications)


@_register_command("validate", "--warehouse")
def _validate(spark: SparkSession, args: Arguments) -> int:
    """Validate all constraints and write the violations to four tables."""
    violations = maintain.validate(_open_warehouse(spark, args))
    return int(any(violations.values()))


@_register_command("fill-defaults", *_RUN_OPTIONS)
def _fill_defaults(spark: SparkSession, args: Arguments) -> None:
    """Fill missing timestamps and flags with their defaults."""
    maintain.fill_defaults(_open_warehouse(spark, args), run_time=args.run_time)


@_register_command("delete", "--warehouse", "table", "--where", "--rows-only")
def _delete(spark: SparkSession, args: Arguments) -> None:
    """Cascade-delete rows, rejecting deletes that are restricted by a foreign key."""
    warehouse = _open_warehouse(spark, args)
    table = RELATIONAL_TABLES[args.table]
    if args.rows_only:
        maintain.delete_where(warehouse, table, expr(args.where)).groupBy().sum().show()
    else:
        to_delete_df = warehouse.read(table.name).filter(args.where)
        maintain.delete(warehouse, table, to_delete_df).groupBy(
            "outcome"
        ).count().show()


@_register_command("remove-orphans", "--warehouse")
def _remove_orphans(spark: SparkSession, args: Arguments) -> None:
    """Remove records without a customer and features without a record."""
    removed_df = maintain.delete_orphans(_open_warehouse(spark, args))
    removed_df.groupBy("table_name", "reason").count().show()


@_register_command("layout", "--warehouse", "--buckets")
def _layout(spark: SparkSession, args: Arguments) -> None:
    """Partition, sort and compact the large tables, and rebuild the summary."""
    storage.apply_layout(_open_warehouse(spark, args), args.buckets)


@_register_command("superseded", "--warehouse")
def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders of superseded table versions for cleanup by a retention policy."""
    warehouse = _open_warehouse(spark, args)
    for name in warehouse.table_names():
        for path in warehouse.superseded(name):
            print(path)


@_register_command("stream-catalog", *_RUN_OPTIONS, *_LISTING_OPTIONS, "--max-files")
def _stream_catalog(spark: SparkSession, args: Arguments) -> None:
    """Catalog the objects added since the last run."""
    warehouse = _open_warehouse(spark, args)
    stream_df, folder = _read_object_stream(warehouse, args)
    notes.catalog_arrivals(warehouse, stream_df, args.run_time, args.store_uri, folder)


@_register_command(
    "stream-notes",
    *_RUN_OPTIONS,
    *_LISTING_OPTIONS,
    *_MODEL_OPTIONS,
    *_MODEL_CALL_OPTIONS,
    "--method",
    "--max-files",
)
def _stream_notes(spark: SparkSession, args: Arguments) -> None:
    """Catalog the objects added since the last run and extract their features."""
    warehouse = _open_warehouse(spark, args)
    model = _build_model(spark, args)
    stream_df, folder = _read_object_stream(warehouse, args)
    notes.process_arrivals(
        warehouse, stream_df, model, args.run_time, args.store_uri, args.method, folder
    )


@_register_command("stream-summary", "--warehouse", "path", "--max-files")
def _stream_summary(spark: SparkSession, args: Arguments) -> None:
    """Merge new feature files from a path into the running summary."""
    features_df = stream_path(spark, args.path, FEATURES, args.max_files)
    monitors.summarize_arrivals(_open_warehouse(spark, args), features_df)


@_register_command("stream-replies", "--warehouse", "path", "--max-files")
def _stream_replies(spark: SparkSession, args: Arguments) -> None:
    """Update the daily counts with new reply files from a path."""
    replies_df = stream_path(spark, args.path, REPLIES, args.max_files)
    monitors.count_replies(_open_warehouse(spark, args), replies_df)


@_register_command("sql", "--warehouse", "statement", "--output", "--format")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL against the tables in a warehouse or in a run's report folder."""
    warehouse = CatalogWarehouse(spark, args.warehouse, args.database or DATABASE)
    spark.catalog.setCurrentDatabase(warehouse.database)
    if warehouse.has(summaries.SUMMARY_DELTAS):
        summaries.running_summary(warehouse).createOrReplaceTempView(
            summaries.RUNNING_SUMMARY
        )
    _write_or_show(spark.sql(args.statement), args)


@_register_command("query", "name", "path", "--output", "--format")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a folder of exported tables."""
    queries = available_queries()
    if args.name not in queries:
        raise SystemExit(
            f"Unknown query {args.name}. Choose from: {', '.join(queries)}"
        )
    _write_or_show(queries[args.name](spark, args.path), args)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return (
        CatalogWarehouse(spark, args.warehouse, args.database)
        if args.database
        else Warehouse(spark, args.warehouse)
    )


def _read_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.file_order:
        return land.read_corpus_in_file_order(spark, args.corpus)
    return land.read_corpus(spark, args.corpus, args.format)


def _load_objects(warehouse: Warehouse, args: Arguments) -> catalog.ObjectSource:
    if args.note_files and getattr(args, "inventory", False):
        return InventoriedFolder(
            warehouse.spark, args.note_files, args.prefix, inventory=warehouse
        )
    if args.note_files:
        return NoteFolder(
            warehouse.spark, args.note_files, getattr(args, "prefix", NOTE_FOLDER)
        )
    if args.listing:
        return read_path(warehouse.spark, args.listing, OBJECTS)
    return warehouse.read(OBJECTS.name)


def _read_object_stream(
    warehouse: Warehouse, args: Arguments
) -> tuple[DataFrame, InventoriedFolder | None]:
    if args.note_files:
        folder = InventoriedFolder(
            warehouse.spark, args.note_files, args.prefix, inventory=warehouse
        )
        if not args.inventory:
            folder.take_inventory()
        return folder.arrivals(args.max_files), folder
    if args.listing:
        return stream_path(warehouse.spark, args.listing, OBJECTS, args.max_files), None
    raise SystemExit("Say where objects arrive, with --note-files or --listing.")


def _build_model(
    spark: SparkSession,
    args: Arguments,
    replay_model_cls: type[RecordedModel] = RecordedModel,
) -> Model:
    if sum(map(bool, (args.client, args.recorded, args.recorded_by_text))) != 1:
        raise SystemExit(
            "Choose a model with exactly one of --client, --recorded and --recorded-by-text."
        )
    if args.recorded:
        return replay_model_cls(read_path(spark, args.recorded, REPLIES))
    if args.recorded_by_text:
        return TextHashReplayModel(
            read_path(spark, args.recorded_by_text, CORPUS_REPLIES)
        )
    return HostedModel(
        pkgutil.resolve_name(args.client),
        args.model_version or args.client,
        tasks=args.tasks,
        threads=args.threads,
        retries=args.retries,
        calls_per_wave=args.calls_per_wave,
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        write_path(df, args.output, args.format)
    else:
        df.show(truncate=60)


def _get_exit_code(publish_results: Sequence[Publication]) -> int:
    return int(any(result.status == "failed" for result in publish_results))
