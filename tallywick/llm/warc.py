"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles, indexed by frame and offset."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
)

from tallywick.functions.columns import as_column
from tallywick.llm.frames import with_shuffle_hash_hint, iter_batches, map_rows
from tallywick.llm.seekable import FrameReader, FrameWriter
from tallywick.operators.joins import salted_join
from tallywick.session import get_shuffle_partitions, stored
from tallywick.sources.files import exists, qualify_path

INDEX_SCHEMA = "record_id string, page_id long, record_type string, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = (
    "record_id string, page_id long, record_type string, url string, payload_digest string, refers_to long, "
    "payload binary"
)

# Standard WARC profile for a record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:blank"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcArchive:
    """A folder with ``bundles/*.warc.zst`` and a Parquet ``index``, on any store that both Spark and Arrow reach.

    Every task attempt writes bundles under new names, and Spark commits the index rows of one attempt per task.
    Only bundles that the index names belong to the archive, so lost and repeated tasks do no harm.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 256 << 20,
        fetched_at: datetime | None = None,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> None:
        """Write one record per row. The directory must not already contain an archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest id becomes a
        response record and the others become revisit records that refer to it. A frame is closed once it reaches
        ``frame_bytes``, and records never span frames.

        Null HTML is written as an empty payload. Whitespace and control characters in URLs are percent-encoded.
        Rows with a null id are always responses, and rows with the same id and payload share a record id.
        Payloads are never truncated, other columns are ignored, and empty input produces an empty archive.
        """
        if exists(self.spark, f"{self.folder}/index"):
            raise FileExistsError(f"{self.folder} holds an archive already")
        payload = coalesce(as_column(html_column).cast("binary"), lit(b""))
        rows = pages.select(
            as_column(id_column).cast("long").alias("page_id"),
            make_valid_utf8(as_column(url_column)).alias("url"),
            sha2(payload, 256).alias("digest"),
            payload.alias("payload"),
        )
        eligible = rows.where(
            col("page_id").isNotNull() & (octet_length("payload") >= min_revisit_bytes)
        )
        digests = stored(eligible.select("page_id", "digest"), "digests")
        min_id = F.min("page_id").alias("refers_to")
        max_id = F.max("page_id").alias("last")
        originals = (
            digests.groupBy("digest")
            .agg(min_id, max_id)
            .where("refers_to < last")
            .drop("last")
        )
        revisits = (
            salted_join(digests, originals, ["digest"])
            .where("page_id != refers_to")
            .distinct()
        )
        records = rows.join(
            with_shuffle_hash_hint(stored(revisits, "revisits")),
            ["page_id", "digest"],
            "left",
        ).selectExpr(
            "page_id",
            "url",
            "digest",
            "refers_to",
            "octet_length(payload)",
            "if(refers_to IS NULL, payload, X'')",
        )
        date = (
            (fetched_at or datetime.now(timezone.utc))
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_bundles, self._bundles(), date, frame_bytes, bundle_bytes
        )
        map_rows(records, write_partition, INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        """Return each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` in the decompressed frame."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries (all by default), loading only the frames that contain them.

        Revisit records have a null ``payload``; ``refers_to`` is the id of the page that stores it.
        """
        locations = (self.index() if entries is None else entries).select(
            "bundle", "frame", "offset", "length"
        )
        # Keep consecutive frames in the same partition so each task does long sequential reads from few files.
        partitioned = locations.repartition(
            get_shuffle_partitions(self.spark), "bundle", expr("frame DIV 8")
        )
        sorted_locations = partitioned.sortWithinPartitions("bundle", "frame", "offset")
        return map_rows(
            sorted_locations, partial(_read_records, self._bundles()), RECORD_SCHEMA
        )

    def _bundles(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/bundles")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _write_bundles(
    location: str, date: str, frame_bytes: int, bundle_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    filesystem, directory = _resolve_filesystem(location)
    frames = iter_batches(
        (_format_record(date, *row) for row in rows),
        lambda record: len(record[1]),
        frame_bytes,
    )
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(
            f"{directory}/{bundle_name}", compression=None
        ) as sink:
            writer = FrameWriter(sink)
            for records in chain([first_frame], frames):
                frame_index, offset = (
                    writer.add(b"".join(content for _, content in records)),
                    0,
                )
                for index_fields, content in records:
                    yield *index_fields, bundle_name, frame_index, offset, len(content)
                    offset += len(content)
                if writer.size >= bundle_bytes:
                    break
            writer.finish()


def _read_records(location: str, places: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, directory = _resolve_filesystem(location)
    for bundle_name, bundle_entries in groupby(places, itemgetter(0)):
        with filesystem.open_input_file(f"{directory}/{bundle_name}") as source:
            reader = FrameReader(source)
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                content = reader.frame(frame_index)
                yield from (
                    _parse_record(content[offset : offset + length])
                    for *_, offset, length in frame_entries
                )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    refers_to: int | None,
    size: int,
    payload: bytes,
) -> tuple[tuple, bytes]:
    """Serialise a WARC record, returning ``(record_id, page_id, record_type)`` and the record bytes."""
    record_id = _record_id(page_id, digest)
    record_type = "response" if refers_to is None else "revisit"
    http_header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode()
        + _BLANK_LINE
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or _NO_URL
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return (record_id, page_id, record_type), b"".join(
        [header.encode(), _BLANK_LINE, http_header, payload, _BLANK_LINE]
    )


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("the index does not point at a whole WARC record")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    record_type = fields["WARC-Type"]
    url = fields["WARC-Target-URI"]
    payload = (
        body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
        if record_type == "response"
        else None
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return (
        fields["WARC-Record-ID"],
        page_id,
        record_type,
        None if url == _NO_URL else url,
        digest,
        refers_to,
        payload,
    )
