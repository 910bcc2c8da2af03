"""Note objects stored as one file each, for exchange with systems that expect that layout.

Executors list, read and write the files, so the file count never overloads the driver. Rows use the
columns of the `note_objects` table. Prefer that table for large datasets, since opening billions of
small files costs more than reading them. Use `note_inventory` to avoid the directory listing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from carestrata.functions.names import NOTE_FOLDER
from carestrata.sources import filesystem
from carestrata.sources.file_writer import FileWriter
from carestrata.sources.scratch import materialize, materialize_counting
from carestrata.sources.tables import create_local_df

_ENTRY_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "size_bytes": pa.int64(),
        "updated_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
_BODIES_PER_BATCH = 256
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TRAVERSAL = 64


@dataclass(frozen=True)
class NoteFolder:
    """The files under `root`, named by relative path. Notes are the files whose names start with `prefix`."""

    spark: SparkSession
    root: str
    prefix: str = NOTE_FOLDER

    def listing(self) -> DataFrame:
        """Return `object_name`, `size_bytes` and `updated_at` for every file under the prefix, without opening any.

        Each task traverses a bounded number of subfolders, and the rest are repartitioned for the next pass.
        On a mounted file system, one task streams a folder's file names in bounded memory, and the stat calls
        are distributed across all tasks. An object store only returns a folder's entries all at once.
        """
        start_folder = self.prefix[: self.prefix.rfind("/") + 1]
        folders_df = create_local_df(
            self.spark, [(start_folder,)], "object_name STRING"
        )
        files_df = None
        schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
        while True:
            entries_df = folders_df.mapInArrow(
                partial(_list, self._uri, self.prefix), schema
            )
            entries_df, counts = materialize_counting(entries_df, "is_folder", [True])
            new_files_df = entries_df.where("NOT is_folder")
            files_df = (
                new_files_df if files_df is None else files_df.unionByName(new_files_df)
            )
            if not counts[True]:
                break
            folders_df = self._dealt(entries_df.where("is_folder"))
        stat_df = self._dealt(files_df.where("size_bytes IS NULL")).mapInArrow(
            partial(_stat_files, self._uri), schema
        )
        return (
            files_df.where("size_bytes IS NOT NULL")
            .unionByName(materialize(stat_df))
            .drop("is_folder")
        )

    def open(self, names_df: DataFrame) -> DataFrame:
        """Return `object_name` and `body` for each distinct `object_name` in `names_df`.

        Missing files and paths that escape the root are omitted. `body` is null if the file is
        unreadable or is not valid UTF-8.
        """
        return self._contents(names_df).selectExpr(
            "object_name", "try_validate_utf8(CAST(content AS STRING)) AS body"
        )

    def write(self, objects_df: DataFrame) -> int:
        """Write each non-null body to its `object_name` and return the number of files written.

        Writes are idempotent: a retried task writes the same bytes to the same paths.
        """
        return self._written(
            objects_df.selectExpr("object_name", "body", "false AS replaces").dropna()
        ).count()

    def _contents(self, names_df: DataFrame) -> DataFrame:
        """Read the named files with the partitioning and sort order used to write them, for disk locality."""
        sorted_df = self._dealt(names_df).sortWithinPartitions("object_name")
        return sorted_df.mapInArrow(
            partial(_read_files, self._uri), "object_name STRING, content BINARY"
        )

    def _written(self, objects_df: DataFrame, damaged: bool = False) -> DataFrame:
        """Lazily write each `body` to a file, emitting the row without `body` once the file is complete.

        Rows with `replaces` set replace the file atomically, so a crash leaves either the old or the new version.
        That blocks on disk I/O. `damaged` files have no intact version to preserve, so where possible they are
        overwritten in place instead, and a crash leaves them either repaired or still corrupt.
        """
        partitioned_df = objects_df.withColumn(
            "_share", xxhash64("object_name")
        ).repartition(self._tasks, "_share")
        files_df = (
            partitioned_df.dropDuplicates(["object_name", "_share"])
            .drop("_share")
            .sortWithinPartitions("object_name")
        )
        return files_df.mapInArrow(
            partial(_write, self._uri, damaged=damaged), files_df.drop("body").schema
        )

    @property
    def _uri(self) -> str:
        return filesystem.to_arrow_uri(self.spark, self.root)

    @property
    def _tasks(self) -> int:
        """The partition count. File names are small but files are slow to open, so it must not depend on input size."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _dealt(self, names_df: DataFrame) -> DataFrame:
        return (
            names_df.select("object_name")
            .dropna()
            .distinct()
            .repartition(self._tasks, xxhash64("object_name"))
        )


def _is_within_root(name: str) -> bool:
    return ".." not in name.split("/")


def _list(
    uri: str, prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def walk(start_folder: str) -> Iterator[tuple]:
        folders = [start_folder]
        for folder in islice(folders, _FOLDERS_PER_TRAVERSAL):
            for info in _list_directory(fs, f"{root}/{folder}"):
                if not (name := folder + info.base_name).startswith(prefix):
                    continue
                if info.type == FileType.Directory:
                    folders.append(f"{name}/")
                else:
                    yield name, info.size, info.mtime, False
        yield from (
            (folder, None, None, True) for folder in folders[_FOLDERS_PER_TRAVERSAL:]
        )

    start_folders = (
        folder for batch in batches for folder in batch["object_name"].to_pylist()
    )
    return _to_entry_batches(chain.from_iterable(map(walk, start_folders)))


def _list_directory(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield the entries of `folder`. On a mounted file system they are streamed, without size or mtime."""
    if not isinstance(fs, LocalFileSystem):
        yield from fs.get_file_info(FileSelector(folder, allow_not_found=True))
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        yield from (
            FileInfo(
                entry.path, FileType.Directory if entry.is_dir() else FileType.File
            )
            for entry in entries
        )


def _stat_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up the size and mtime of the named files, skipping broken symlinks and files deleted since listing."""
    fs, root = FileSystem.from_uri(uri)
    names = (name for batch in batches for name in batch["object_name"].to_pylist())
    file_infos = ((name, fs.get_file_info(f"{root}/{name}")) for name in names)
    return _to_entry_batches(
        (name, info.size, info.mtime, False)
        for name, info in file_infos
        if info.is_file
    )


def _to_entry_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for rows in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), _ENTRY_SCHEMA)


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def read_contents() -> Iterator[tuple[str, bytes | None]]:
        for batch in batches:
            for name in filter(_is_within_root, batch["object_name"].to_pylist()):
                try:
                    with fs.open_input_stream(
                        f"{root}/{name}", compression=None
                    ) as stream:
                        yield name, stream.read()
                except FileNotFoundError:
                    continue
                except (OSError, ValueError):
                    yield name, None

    for files in batched(read_contents(), _BODIES_PER_BATCH):
        names, bodies = zip(*files)
        yield pa.record_batch(
            {"object_name": names, "content": pa.array(bodies, pa.binary())}
        )


def _write(
    uri: str, batches: Iterator[pa.RecordBatch], damaged: bool = False
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    writer, created_folders = FileWriter(fs), set()
    for batch in batches:
        for name, body, replaces in zip(
            *batch.select(["object_name", "body", "replaces"]).to_pydict().values()
        ):
            if not _is_within_root(name):
                raise ValueError(f"An object name may not leave its root: {name!r}")
            path, content = f"{root}/{name}", body.encode()
            if damaged and writer.repair(path, content):
                continue
            folder = path.rpartition("/")[0]
            if folder not in created_folders:
                fs.create_dir(folder)
                created_folders.add(folder)
            output_path = f"{folder}/.{uuid.uuid4().hex}.draft" if replaces else path
            writer.write(output_path, content)
            if replaces:
                fs.move(output_path, path)
        yield batch.drop_columns("body")
