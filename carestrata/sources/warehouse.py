"""A directory of Parquet tables with atomic writes.

Each write goes to a new versioned directory under its table and is committed once Spark writes the
`_SUCCESS` marker there. A table consists of its latest full write plus all subsequent appends::

    health_data/00000001-full-1f0c9a7e/
    health_data/00000002-append-77b2d410-objects.0/

As a result, a job can rewrite a table it is reading, an interrupted job leaves the previous version
intact, and no files are overwritten or deleted. Concurrent writers to one table are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carestrata.schema import DECLARED_TABLES, Table
from carestrata.sources import filesystem
from carestrata.sources.scratch import scratch_path
from carestrata.sources.tables import (
    conform_to_schema,
    empty_table,
    read_path,
    table_path,
)

SaveFunction = Callable[[DataFrameWriter, str], None]

# Glob for a table's append directories, so that they can be read as a stream.
APPENDS_PATTERN = "????????-append-*"

_LINKS_FILE = "_links.json"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
_TAG_PATTERN = r"[\w.-]+"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"(\d+)-(full|append)-[0-9a-f]+(?:-({_TAG_PATTERN}))?"
)


class MissingTable(LookupError):
    """Raised when a table has no committed write in the warehouse."""


@dataclass(frozen=True)
class CommittedWrite:
    """A committed write to a table. `kind` is `full` or `append`."""

    number: int
    kind: str
    tag: str | None
    path: str


class Warehouse:
    """Reads and writes the tables under `root`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._schemas: dict[str, StructType | str] = {
            n: t.ddl for n, t in DECLARED_TABLES.items()
        }
        self._known_links: dict[str, str] | None = None
        self._finished: set[str] = set()

    @classmethod
    def working_copy(
        cls,
        spark: SparkSession,
        source_dir: str,
        *tables: Table,
        root: str | None = None,
    ) -> Warehouse:
        """Create a warehouse as a shallow clone of the `tables` exported to `source_dir`.

        No data is copied: the exported files are read in place and never modified. All writes go
        to `root`, which defaults to a new scratch directory.
        """
        root = root or scratch_path(spark, "warehouse")
        links = {
            t.name: filesystem.qualify_path(spark, table_path(source_dir, t))
            for t in tables
        }
        warehouse = cls(spark, root)
        if warehouse._links != links:
            if warehouse.table_names():
                raise FileExistsError(f"{root} already holds other tables")
            filesystem.create_text(
                spark, filesystem.join(root, _LINKS_FILE), json.dumps(links)
            )
        return warehouse

    def table_names(self) -> list[str]:
        markers = filesystem.glob(self.spark, self.root, "*/*/_SUCCESS")
        return sorted({marker.split("/")[-3] for marker in markers} | set(self._links))

    def history(self, name: str) -> list[CommittedWrite]:
        """Return the table's committed writes, oldest first."""
        writes = (
            [CommittedWrite(0, "full", None, self._links[name])]
            if name in self._links
            else []
        )
        for path in filesystem.glob(self.spark, filesystem.join(self.root, name), "*"):
            match = _WRITE_FOLDER_PATTERN.fullmatch(path.rpartition("/")[2])
            if match and self._is_finished(path):
                writes.append(CommittedWrite(int(match[1]), match[2], match[3], path))
        return writes

    def current(self, name: str) -> list[CommittedWrite]:
        """Return the writes in the current snapshot: the latest full write and subsequent appends."""
        writes = self.history(name)
        if not writes:
            raise MissingTable(f"There is no table {name} under {self.root}")
        start = max(
            (i for i, write in enumerate(writes) if write.kind == "full"), default=0
        )
        return writes[start:]

    def superseded(self, name: str) -> list[str]:
        """Return the directories superseded by a later full write. They still contain deleted rows."""
        base_version = self.current(name)[0].number
        return [
            write.path
            for write in self.history(name)
            if 0 < write.number < base_version
        ]

    def has(self, name: str, tag: str | None = None) -> bool:
        """Return whether the table exists or, if `tag` is given, has a committed write with that tag."""
        return any(tag in (None, write.tag) for write in self.history(name))

    def read(self, name: str, partition: Mapping[str, str] | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        `partition` enables partition pruning on a partitioned write. It is an optimization, not a
        filter: rows that were written without that partitioning are all returned.
        """
        base_write, *appends = self.current(name)
        df = self._scan(name, [base_write])
        for column, value in (partition or {}).items():
            if column in df.columns:
                df = df.filter(col(column) == value)
        if name in DECLARED_TABLES:
            df = df.selectExpr(
                *(f"`{column}`" for column in DECLARED_TABLES[name].columns)
            )
        return df.unionByName(self._scan(name, appends)) if appends else df

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns in the table's Parquet files, regardless of its declared schema."""
        path = filesystem.glob_escape(self.current(name)[0].path)
        return self.spark.read.parquet(path, recursiveFileLookup=True).columns

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table.name)
            if self.has(table.name)
            else empty_table(self.spark, table)
        )

    def read_appended(self, table: Table, after: int = 0) -> DataFrame:
        """Read the rows appended since both the latest full write and write number `after`."""
        writes = self.current(table.name)
        appends = [
            write for write in writes if write.kind == "append" and write.number > after
        ]
        return (
            self._scan(table.name, appends)
            if appends
            else empty_table(self.spark, table)
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        tag: str | None = None,
        searched_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append `rows` atomically and return them as stored.

        `tag` is an idempotency key. If a write with that tag is already committed, nothing is
        appended and that write's rows are returned, so a batch can be replayed safely. Columns in
        `searched_by` get Bloom filters, so that lookups on them skip most of each file.
        """
        return self._write(
            name, rows, "append", tag, searched_by, (), DataFrameWriter.parquet
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        tag: str | None = None,
        searched_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        save: SaveFunction = DataFrameWriter.parquet,
    ) -> DataFrame:
        """Replace the table with `rows` and return them as stored. See `append` for `tag` and `searched_by`."""
        return self._write(name, rows, "full", tag, searched_by, partition_by, save)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        kind: str,
        tag: str | None,
        searched_by: Sequence[str],
        partition_by: Sequence[str],
        save: SaveFunction,
    ) -> DataFrame:
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        history = self.history(name)
        tagged_writes = [write for write in history if tag and write.tag == tag]
        if tagged_writes:
            return self._scan(name, tagged_writes)
        if name in DECLARED_TABLES and not partition_by:
            rows = conform_to_schema(rows, DECLARED_TABLES[name])
        elif name not in DECLARED_TABLES:
            self._schemas[name] = rows.schema
        version = history[-1].number + 1 if history else 1
        dir_name = "-".join(
            filter(None, [f"{version:08d}", kind, uuid.uuid4().hex[:8], tag])
        )
        write = CommittedWrite(
            version, kind, tag, filesystem.join(self.root, name, dir_name)
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in searched_by
        }
        writer = rows.write.options(**_WRITE_OPTIONS, **bloom_options)
        save(writer.partitionBy(*partition_by) if partition_by else writer, write.path)
        return self._scan(name, [write])

    @property
    def _links(self) -> dict[str, str]:
        """Paths of a shallow clone's source tables, by table name. Immutable once written."""
        path = filesystem.join(self.root, _LINKS_FILE)
        if self._known_links is None and filesystem.exists(self.spark, path):
            self._known_links = json.loads(filesystem.read_text(self.spark, path))
        return self._known_links or {}

    def _is_finished(self, path: str) -> bool:
        """Check for a commit marker. Commits are final, so hits are cached and later listings cost one request."""
        if path not in self._finished and filesystem.exists(
            self.spark, filesystem.join(path, "_SUCCESS")
        ):
            self._finished.add(path)
        return path in self._finished

    def _scan(self, name: str, writes: Sequence[CommittedWrite]) -> DataFrame:
        paths = [filesystem.glob_escape(write.path) for write in writes]
        if writes[0].number == 0:
            return read_path(self.spark, paths[0], DECLARED_TABLES[name])
        return self.spark.read.load(paths, "parquet", self._schemas.get(name))
