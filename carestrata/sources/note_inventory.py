"""A folder of note files tracked by an inventory table.

A flat folder can only be listed sequentially, by a single task. An inventory is an ordinary table:
it can be scanned in parallel, a prefix filter prunes most of its files, and its appends can be streamed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, md5, octet_length, struct

from carestrata.operators.joins import matching
from carestrata.schema import INVENTORY, OBJECTS
from carestrata.sources import filesystem
from carestrata.sources.note_files import NoteFolder
from carestrata.sources.scratch import materialize, materialize_counting
from carestrata.sources.tables import conform_to_schema, stream_options
from carestrata.sources.warehouse import APPENDS_PATTERN, Warehouse

INTEGRITY_FAILURES = ("missing", "unreadable", "resized", "altered")

_FILE_STATE_EXPR = """CASE WHEN found IS NULL THEN 'missing'
    WHEN found.size_bytes IS NULL THEN 'unreadable'
    WHEN found.size_bytes <> size_bytes THEN 'resized'
    WHEN found.body_md5 <> body_md5 THEN 'altered'
    WHEN body_md5 IS NULL THEN 'unverified'
    ELSE 'intact' END"""


@dataclass(frozen=True)
class InventoriedFolder(NoteFolder):
    """A `NoteFolder` whose files are tracked in the `note_inventory` table of the `inventory` warehouse.

    The table has one row per file, added only after the file is fully written. `write` keeps it current, and
    `take_inventory` picks up changes made by other systems. Each warehouse holds the inventory of one root.
    """

    inventory: Warehouse = field(kw_only=True)

    def listing(self) -> DataFrame:
        """Return the inventory entries under the prefix, without accessing the folder."""
        return (
            self.inventory.read(INVENTORY.name)
            .filter(self._under_prefix)
            .drop("body_md5")
        )

    def write(self, objects_df: DataFrame) -> int:
        """Write each new or changed non-null body, upsert its inventory entry, and return the number written.

        A partial file left by an interrupted run is not in the inventory, so the next run rewrites it.
        """
        bodies_df = conform_to_schema(objects_df, OBJECTS).dropna(
            subset=["object_name", "body"]
        )
        files_df = bodies_df.withColumns(
            {"size_bytes": octet_length("body"), "body_md5": md5("body")}
        )
        if self.inventory.has(INVENTORY.name):
            changed_df = files_df.join(self._entries(), "object_name", "left").filter(
                "NOT entry.body_md5 <=> body_md5"
            )
            files_df = changed_df.withColumn("replaces", isnotnull("entry")).drop(
                "entry"
            )
        else:
            files_df = files_df.withColumn("replaces", lit(False))
        return self._enter(self._written(files_df))

    def take_inventory(self) -> int:
        """Reconcile the inventory with the actual files under the prefix and return the number of changed entries.

        Files created by `write` are compared by size, and all others by size and modification time.
        """
        joined_df = (
            super()
            .listing()
            .join(self._entries().filter(self._under_prefix), "object_name", "full")
        )
        is_unchanged = "entry.size_bytes <=> size_bytes AND (entry.body_md5 IS NOT NULL OR entry.updated_at <=> updated_at)"
        return self._enter(
            joined_df.filter(f"NOT ({is_unchanged})")
            .withColumn("replaces", isnotnull("entry"))
            .drop("entry")
        )

    def verify(self) -> DataFrame:
        """Return the inventory under the prefix with each file's `state`: `intact` or one of `INTEGRITY_FAILURES`.

        Tasks read the files in parallel and emit only sizes and checksums. This detects `altered` files of the same
        size, which a listing cannot. Files written by other systems have no checksum and are at best `unverified`.
        """
        entries_df = self.inventory.read(INVENTORY.name).filter(self._under_prefix)
        stats_expr = "struct(octet_length(content) AS size_bytes, md5(content) AS body_md5) AS found"
        actual_df = self._contents(entries_df).selectExpr("object_name", stats_expr)
        return materialize(
            entries_df.join(actual_df, "object_name", "left")
            .withColumn("state", expr(_FILE_STATE_EXPR))
            .drop("found")
        )

    def restore(self, verified_df: DataFrame, objects_df: DataFrame) -> DataFrame:
        """Rewrite the files that failed `verify`, and return `verified_df` with a `restored` flag.

        Only bodies in `objects_df` that match the inventory checksum are used. The inventory is therefore
        unchanged, and no job or stream treats a restored note as new or updated.
        """
        damaged_df = materialize(
            verified_df.filter(col("state").isin(*INTEGRITY_FAILURES)).select(
                "object_name", "body_md5"
            )
        )
        # Filter the large table by name first to avoid hashing its intact notes.
        backups_df = matching(
            objects_df.select("object_name", "body"), damaged_df, ["object_name"]
        ).filter("md5(body) = body_md5")
        written_df = materialize(
            self._written(
                backups_df.selectExpr("object_name", "body", "true AS replaces"),
                damaged=True,
            )
        )
        restored_df = written_df.selectExpr("object_name", "true AS restored")
        return verified_df.join(restored_df, "object_name", "left").fillna(
            {"restored": False}
        )

    def arrivals(self, max_files: int | None = None) -> DataFrame:
        """Return `listing` as a stream, reading at most `max_files` inventory files per micro-batch.

        Rows hold metadata only; use `open` to read bodies on the executors. Each file is emitted once, as it
        was when added to the inventory. Use `still_listed` to get its current state.
        """
        appends_glob = filesystem.join(
            filesystem.glob_escape(self.inventory.root), INVENTORY.name, APPENDS_PATTERN
        )
        entries_df = (
            self.spark.readStream.schema(INVENTORY.ddl)
            .options(**stream_options(max_files))
            .parquet(appends_glob)
        )
        return entries_df.filter(self._under_prefix).drop("body_md5")

    def still_listed(self, batch_df: DataFrame) -> DataFrame:
        """Return the current inventory entries for an `arrivals` batch, with the latest sizes and no deleted files."""
        if all(
            write.kind == "append" for write in self.inventory.history(INVENTORY.name)
        ):
            return batch_df
        return materialize(
            self.listing().join(
                batch_df.select("object_name"), "object_name", "left_semi"
            )
        )

    @property
    def _under_prefix(self) -> Column:
        return col("object_name").startswith(self.prefix)

    def _entries(self) -> DataFrame:
        return self.inventory.read_or_empty(INVENTORY).select(
            "object_name", struct("*").alias("entry")
        )

    def _enter(self, changes_df: DataFrame) -> int:
        """Merge `changes_df` into the inventory. A row with `replaces` set and a null size deletes its entry.

        Inserts go in a separate append, because `arrivals` only reads appends. If the job fails between the
        two writes, the next run detects the missing entries and inserts them.
        """
        changes_df, counts = materialize_counting(changes_df, "replaces", [True, False])
        upserts_df = changes_df.filter("size_bytes IS NOT NULL")
        updates_df, inserts_df = (
            conform_to_schema(upserts_df.filter(condition), INVENTORY)
            for condition in ("replaces", "NOT replaces")
        )
        if counts[True]:
            unchanged_df = self.inventory.read(INVENTORY.name).join(
                changes_df, "object_name", "left_anti"
            )
            self.inventory.replace(
                INVENTORY.name,
                updates_df.unionByName(unchanged_df).sortWithinPartitions(
                    "object_name"
                ),
            )
        if counts[False] or not self.inventory.has(INVENTORY.name):
            self.inventory.append(
                INVENTORY.name, inserts_df.sortWithinPartitions("object_name")
            )
        return sum(counts.values())
