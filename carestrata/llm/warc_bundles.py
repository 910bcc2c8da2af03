"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a directory. Executors write and read `bundles/*.warc.zst`. `index` is a Parquet table
that maps each record id to its bundle, frame and offset within the frame. The index also acts as the
commit record: each task attempt writes bundles under new names and readers open only indexed bundles,
so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carestrata.llm.seekable_zstd import FrameReader, FrameWriter
from carestrata.operators.joins import lookup_join, anti_join
from carestrata.sources import filesystem
from carestrata.sources.scratch import materialize

# Standard WARC profile for a revisit whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_PLACEHOLDER_URL = "about:blank"
_ROWS_PER_BATCH = 256
_FRAMES_PER_READ = 8


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a new archive at `archive_dir` and return its index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest `page_id` becomes the `response` and
    the others become `revisit` records. Null ids sort lowest, and a null URL is written as `about:blank`.
    Duplicate rows produce duplicate records with the same record id. A page is never split across records
    or frames, regardless of size. Other columns are ignored, and empty input produces an empty index.
    """
    planned_records = plan_records(pages, min_revisit_bytes)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition,
        _bundle_folder_uri(pages.sparkSession, archive_dir),
        date,
        frame_bytes,
        bundle_bytes,
    )
    planned_records.mapInArrow(write_fn, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        filesystem.join(archive_dir, "index")
    )
    return read_index(pages.sparkSession, archive_dir)


def plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record for `write_archive` to write.

    A revisit has an empty `payload` and references its response in `original`. Revisits are identified
    from digests alone, and all remaining pages are responses. Pages that are definitely not revisits
    go from the scan to their bundle without a shuffle.
    """
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    records = records.withColumns(
        {"digest": sha1("payload"), "size": length("payload")}
    )
    records = records.withColumn("record_id", _record_id())
    headers = materialize(
        records.where(col("size") >= min_revisit_bytes).drop("payload")
    )
    originals = materialize(
        headers.groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    revisits = materialize(
        lookup_join(headers, originals, ["digest"]).where(
            "original.record_id <> record_id"
        )
    )
    responses = anti_join(
        records, revisits.select("record_id").distinct(), ["record_id"]
    )
    return responses.unionByName(
        revisits.withColumn("payload", lit(b"")), allowMissingColumns=True
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    path = filesystem.glob_escape(filesystem.join(archive_dir, "index"))
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path)


def read_records(index_entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for `index_entries`, any subset of the index, as `RECORD_SCHEMA` rows.

    Only the referenced frames are read. A revisit has a null `payload`; its content is stored in the
    record identified by `refers_to_record`.
    """
    spark = index_entries.sparkSession
    # Index entries are far smaller than their records, so Spark must not size these partitions by input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_entries = (
        index_entries.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", F.expr(f"frame DIV {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    return sorted_entries.mapInArrow(
        partial(_read_partition, _bundle_folder_uri(spark, archive_dir)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Replace the payload with the columns computed by `payload_exprs`, and add `refers_to`.

    A revisit inherits these columns from its response, and its `refers_to` is the response's `page_id`.
    Pass `payload=F.col("payload")` to restore full pages, or compute a digest to avoid shuffling them.
    """
    derived_struct = struct(*(expr.alias(name) for name, expr in payload_exprs.items()))
    derived_records = materialize(
        records.withColumn("own", derived_struct).drop("payload")
    )
    referenced_ids = (
        derived_records.select(col("refers_to_record").alias("record_id"))
        .dropna()
        .distinct()
    )
    responses = materialize(
        derived_records.join(referenced_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", "own AS inherited"
        )
    )
    revisits = lookup_join(
        derived_records.where("record_type = 'revisit'"),
        responses,
        ["refers_to_record"],
        "left",
    )
    resolved = derived_records.where("record_type <> 'revisit'").unionByName(
        revisits, allowMissingColumns=True
    )
    return (
        resolved.withColumn("own", coalesce("inherited", "own"))
        .select("*", "own.*")
        .drop("own", "inherited")
    )


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so a page keeps its id across task retries and reruns."""
    md5_hex = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _bundle_folder_uri(spark: SparkSession, archive_dir: str) -> str:
    return filesystem.to_arrow_uri(spark, filesystem.join(archive_dir, "bundles"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _write_partition(
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)

    def write_bundles(pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in pages:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            fs.create_dir(bundle_dir)
            with fs.open_output_stream(
                f"{bundle_dir}/{bundle_name}", compression=None
            ) as stream:
                writer = FrameWriter(stream, frame_bytes)
                writer.add(_build_warcinfo_record(bundle_name, date))
                for page in chain([first_page], pages):
                    record = _build_page_record(page, date)
                    entry = (
                        page["record_id"],
                        page["page_id"],
                        bundle_name,
                        *writer.add(record),
                        len(record),
                    )
                    yield dict(zip(INDEX_SCHEMA.names, entry))
                    if writer.size >= bundle_bytes:
                        break
                writer.finish()

    for entries in batched(write_bundles(_rows(batches)), 16 * _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    for bundle_name, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
            reader = FrameReader(file)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                records = [
                    _parse_record(
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _build_warcinfo_record(bundle_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": bundle_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: carestrata\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return _serialize_record(fields, http_header.encode() + page["payload"])


def _encode_header_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so that `url` fits on one header line."""
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("An index entry does not point at a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": (
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": (
            None
            if is_revisit
            else body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        ),
    }
