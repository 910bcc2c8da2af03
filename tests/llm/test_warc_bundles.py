import io
import re
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col

from carestrata.llm import warc_bundles
from carestrata.llm.seekable_zstd import FrameReader, FrameWriter
from carestrata.sources.tables import create_local_df
from tests.helpers import sort_key, tuples
from tests.llm.corpus import (
    huge_text,
    edge_case_texts,
    generate_text,
    with_colliding_columns,
)

# Synthetic pages; the last one attempts WARC header and record injection.
PAGES = [
    *((n, f"https://example.org/{n}", "é" * 500) for n in (1, 7, 3, 3, None)),
    *((n, None, "x" * 999) for n in (10, 11)),
    *[(12, "https://example.org/twice", "y" * 1_000)] * 2,
    *(
        (100 + n, "https://example.org/ü b", text)
        for n, text in enumerate([*edge_case_texts(), huge_text()])
    ),
    (20, "https://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
]


def pages(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def test_archive_round_trip_preserves_pages(spark, tmp_path, either_route):
    archive_dir = str(tmp_path / "an archive")
    index_df = warc_bundles.write_archive(
        pages(spark, PAGES), archive_dir, frame_bytes=2_000
    )
    records_df = warc_bundles.resolve_revisits(
        warc_bundles.read_records(index_df, archive_dir), payload=col("payload")
    )
    expected = [
        (
            n,
            (html or "").encode(),
            *(("revisit", 7) if n in (1, 3, None) else ("response", None)),
        )
        for n, _, html in PAGES
    ]
    assert tuples(
        records_df, "page_id", "payload", "record_type", "refers_to"
    ) == sorted(expected, key=sort_key)


def test_non_revisit_pages_stay_in_their_input_partition(spark, tmp_path, large_data):
    rows = [
        (n, None, f"{n if n >= 20 else 0} {generate_text(n if n >= 20 else 0)}")
        for n in range(400)
    ]
    pages(spark, rows).coalesce(1).write.parquet(str(tmp_path / "pages"))
    planned_df = warc_bundles.plan_records(
        spark.read.parquet(str(tmp_path / "pages")), min_revisit_bytes=1
    )
    select_exprs = [
        "original.page_id AS refers_to",
        "length(payload) > 0",
        "spark_partition_id()",
    ]
    actual = planned_df.selectExpr(*select_exprs).collect()
    assert [tuple(row) for row in actual if row.refers_to is None] == [
        (None, True, 0)
    ] * 381
    assert [row[:2] for row in actual if row.refers_to is not None] == [
        (19, False)
    ] * 19


def test_standard_zstd_decoder_reads_bundle_as_plain_warc(spark, tmp_path):
    pages_df = pages(spark, PAGES).coalesce(1)
    warc_bundles.write_archive(
        pages_df, str(tmp_path), frame_bytes=2_000, bundle_bytes=1_500
    )
    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    record_types = []
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            record_types.append(re.match(rb"WARC/1\.1\r\nWARC-Type: (\w+)", header)[1])
            content_length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            remaining = remaining[content_length + 4 :]
    assert record_types.count(b"warcinfo") == len(bundles) > 1
    assert (record_types.count(b"revisit"), record_types.count(b"response")) == (
        4,
        len(PAGES) - 4,
    )


def test_lookup_reads_only_requested_frames(spark, tmp_path):
    rows = [(n, None, generate_text(n)) for n in range(40)]
    index_df = warc_bundles.write_archive(
        pages(spark, rows).coalesce(1), str(tmp_path), frame_bytes=4_000
    )
    (bundle,) = tmp_path.glob("bundles/*")
    # Simulate a corrupt first frame and a partial bundle left by a failed task.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    bundle.with_name("abandoned.warc.zst").write_bytes(b"half")
    lookup_df = index_df.filter("frame > 0")
    actual = tuples(
        warc_bundles.read_records(lookup_df, str(tmp_path)), "page_id", "payload"
    )
    assert len(actual) > 30 and actual == [
        (n, generate_text(n).encode()) for (n,) in tuples(lookup_df, "page_id")
    ]


def test_seek_table_matches_spec_and_detects_corruption():
    stream = io.BytesIO()
    writer = FrameWriter(stream, frame_bytes=6)
    assert [writer.add(record) for record in (b"abc", b"defg", b"h")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    writer.finish()
    data = bytearray(stream.getvalue())
    assert struct.unpack("<II", data[-41:-33]) == (0x184D2A5E, 33)
    assert struct.unpack("<IBI", data[-9:]) == (2, 0x80, 0x8F92EAB1)

    data[-10] ^= 1
    reader = FrameReader(pa.BufferReader(data))
    assert (len(reader), reader.frame(0)) == (2, b"abcdefg")
    with pytest.raises(ValueError, match="does not match"):
        reader.frame(1)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))
