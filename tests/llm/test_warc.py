"""Test WARC bundles of synthetic pages by reading them with Spark and a standard Zstandard decoder."""

from __future__ import annotations

import io
import shutil

import pytest
import zstandard

from tallywick.llm.seekable import FrameReader, FrameWriter
from tallywick.llm.warc import WarcArchive
from tests.llm.texts import (
    make_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    hundred_byte_text = "é" * 50
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_text = make_text(0, 400_000)
    rows = [
        (5, "http://a/", hundred_byte_text),
        (-2, "http://b/é", hundred_byte_text),
        (9, None, hundred_byte_text),
        (9, None, hundred_byte_text),
    ]
    rows += [
        (None, "", hundred_byte_text),
        (3, "http://c/ x\r\nPage-ID: 8", warc_like_text),
        (4, "u", warc_like_text),
    ]
    rows += [(6, "u", None), (7, "u", large_text)]
    archive = WarcArchive(spark, str(tmp_path / "with space"))
    archive.write(
        with_conflicting_columns(
            table(spark, rows, PAGES_SCHEMA), "digest", "payload", "refers_to"
        )
    )
    assert collect_sorted_tuples(
        archive.read(), "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, None, "response", None, hundred_byte_text.encode()),
        (-2, "http://b/é", "response", None, hundred_byte_text.encode()),
        (
            3,
            "http://c/%20x%0D%0APage-ID:%208",
            "response",
            None,
            warc_like_text.encode(),
        ),
        (4, "u", "response", None, warc_like_text.encode()),
        (5, "http://a/", "revisit", -2, None),
        (6, "u", "response", None, b""),
        (7, "u", "response", None, large_text.encode()),
        *[(9, None, "revisit", -2, None)] * 2,
    ]
    with pytest.raises(FileExistsError):
        archive.write(table(spark, [], PAGES_SCHEMA))


def test_bundles_are_valid_zstandard_and_support_single_frame_reads(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", make_text(page_id))
        for page_id in range(200)
    ]
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        table(spark, rows, PAGES_SCHEMA), frame_bytes=4000, bundle_bytes=10_000
    )
    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    decoder = zstandard.ZstdDecompressor()
    decompressed = b"".join(
        decoder.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in bundles
    )
    assert (
        len(bundles) > 4
        and decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 200
    )

    # Orphan files left by a failed task are ignored on read.
    shutil.copy(bundles[0], tmp_path / "bundles" / "orphan.warc.zst")
    assert archive.read().count() == 200

    # Corrupting the first frame must not affect a record in a later frame.
    entry = archive.index().where("frame = 2 AND offset > 0").first()
    path = tmp_path / "bundles" / entry.bundle
    path.write_bytes(bytes(100) + path.read_bytes()[100:])
    index_df = archive.index()
    (record,) = archive.read(
        index_df.where(index_df.record_id == entry.record_id)
    ).collect()
    assert record.payload.decode() == make_text(entry.page_id)
    with path.open("rb") as source, pytest.raises(ValueError, match="damaged"):
        FrameReader(source).frame(0)


def test_rejects_truncated_file():
    writer = FrameWriter(sink := io.BytesIO())
    writer.add(b"content")
    writer.finish()
    assert FrameReader(sink).frame(0) == b"content" and sink.getvalue().endswith(
        bytes.fromhex("0100000080b1ea928f")
    )
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(sink.getvalue()[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, [], PAGES_SCHEMA))
    assert archive.read().collect() == []
