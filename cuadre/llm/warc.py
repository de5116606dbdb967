"""WARC archives: writing pages, normalising whole-file gzip into one member per record, and reading by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of
offsets. This allows random access to records and lets many tasks read one archive in parallel.

Tasks stream the files through PyArrow, so archives must be on a filesystem it supports: a shared disk, HDFS, S3 or GCS.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring_index,
    when,
)

from cuadre.llm.arrays import chunk_by_size
from cuadre.llm.corpus import (
    BATCH_BYTES,
    arrow_schema,
    freeing_shuffles,
    store,
    sanitized_text,
)
from cuadre.operators.keyed import join_lookup
from cuadre.storage import Folder

MIN_REVISIT_BYTES = 1000
INDEX_SUFFIX = ".idx"

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20

_MANIFEST_SCHEMA = "source string, archive string, records bigint"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, size bigint, record_type string, record_id string, url string"
_RECORD_SCHEMA = """
    archive string, offset bigint, headers map<string, string>, http_headers map<string, string>, payload binary"""


def write_pages(
    pages: DataFrame,
    target: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to the new folder ``target``, one gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    a response and the others become revisits without a body. Rows tied for the largest id are all responses, and null
    ids sort lowest. A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Extra columns
    are ignored.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", sanitized_text("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload")).withColumn(
        "key", struct("page_id", "digest")
    )
    candidates = store(
        payloads.filter(octet_length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    ).rows
    responses = candidates.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = join_lookup(candidates, responses, ["digest"]).filter(
        ~col("page_id").eqNullSafe(col("refers_to"))
    )
    revisits = store(
        revisits.select(
            struct("page_id", "digest").alias("key"), "refers_to"
        ).distinct()
    ).rows

    records = payloads.join(revisits, "key", "left").select(_build_record(captured_at))
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    with freeing_shuffles(target.spark):
        writer.text(target.path, compression="gzip", lineSep=_RECORD_END.decode())


def normalise_archives(source: Folder, target: Folder, level: int = 3) -> DataFrame:
    """Rewrite each ``*.gz`` archive under ``source`` into ``target``, with one gzip member per record.

    Each new archive gets a sidecar index with one JSON line per record. Records keep their bytes and order, and are
    streamed through a fixed-size buffer regardless of size. A malformed or truncated archive raises an error. Output
    names depend only on the source path and files are committed by rename, so task retries are idempotent. Returns
    ``(source, archive, records)``.
    """
    target_uri = target.create().uri
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            manifest_rows = [
                _normalise_archive(quote(path, safe="/:@"), target_uri, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(manifest_rows, schema)

    files = source.spark.read.format("binaryFile").load(
        source.path, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    return store(
        files.select("path").mapInArrow(normalise_partition, _MANIFEST_SCHEMA)
    ).rows


def read_index(folder: Folder) -> DataFrame:
    """Read the sidecar indexes: each record's ``archive``, gzip member ``offset`` and ``length``, and metadata."""
    return folder.spark.read.json(
        folder.path, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(folder: Folder, index: DataFrame | None = None) -> DataFrame:
    """Read the records in ``index`` (all by default) as ``(archive, offset, headers, http_headers, payload)``.

    Header names are lower-cased. For a record without an HTTP message, the payload is the entire content block.
    """
    uri = folder.uri
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for batch in batches:
            for chunk in chunk_by_size(batch["size"].to_numpy(), BATCH_BYTES):
                for name, entries in groupby(
                    batch[chunk].to_pylist(), itemgetter("archive")
                ):
                    with fs.open_input_file(f"{path}/{name}") as archive:
                        yield pa.RecordBatch.from_pylist(
                            [_fetch_record(archive, entry) for entry in entries], schema
                        )

    entries = read_index(folder) if index is None else index
    return entries.select("archive", "offset", "length", "size").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def read_pages(folder: Folder) -> DataFrame:
    """Read ``write_pages`` output. Size and digest are computed for responses and taken from headers for revisits."""
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_records(folder).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "payload",
    )


def _build_record(captured_at: datetime) -> Column:
    is_revisit = isnotnull("refers_to")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("payload"),
    }
    block = concat(
        _head("HTTP/1.1 200 OK", http_headers),
        when(is_revisit, "").otherwise(col("payload")),
    )
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("refers_to")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(block),
    }
    return concat(_head("WARC/1.1", warc_headers), block)


def _head(start_line: str, headers: dict[str, Column | str]) -> Column:
    """Build a header section: the start line, one line per non-null header, and a blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws(_LINE_END, lit(start_line), *lines, lit(_LINE_END))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    hex_digest = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _normalise_archive(source_uri: str, target_uri: str, level: int) -> dict:
    (source_fs, source_path), (target_fs, target_dir) = _resolve_filesystem(
        source_uri
    ), _resolve_filesystem(target_uri)
    stem = source_path.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{xxhash.xxh3_64_hexdigest(source_uri.encode())}.warc.gz"
    record_count = 0
    with (
        source_fs.open_input_stream(source_path, compression=None) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), _BUFFER_BYTES
        ) as stream,
        _atomic_write(target_fs, target_dir, name + INDEX_SUFFIX) as index,
        _atomic_write(target_fs, target_dir, name) as archive,
    ):
        while raw_header := _read_next_header(stream, source_uri):
            headers, offset = _fields(raw_header), archive.tell()
            block_size = int(headers["content-length"])
            _write_gzip_member(raw_header, stream, block_size, archive, level)
            entry = {
                "archive": name,
                "offset": offset,
                "length": archive.tell() - offset,
                "size": len(raw_header) + block_size,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            record_count += 1
    return {"source": source_uri, "archive": name, "records": record_count}


@contextmanager
def _atomic_write(files: FileSystem, folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``name`` on success."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    files.move(temp_path, f"{folder}/{name}")


def _read_next_header(stream: BinaryIO, source: str) -> bytes:
    """Read the next record's header, including the trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"{source}: expected a WARC record, found {line[:40]!r}")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    if line and not (
        lines[-1]
        and any(field.lower().startswith(b"content-length:") for field in lines)
    ):
        raise ValueError(f"{source}: a record's header is incomplete")
    return b"".join(lines)


def _write_gzip_member(
    raw_header: bytes, stream: BinaryIO, block_size: int, archive: BinaryIO, level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(raw_header))
    while block_size > 0:
        if not (data := stream.read(min(block_size, _BUFFER_BYTES))):
            raise ValueError(f"the archive ends inside the record {raw_header[:200]!r}")
        archive.write(compressor.compress(data))
        block_size -= len(data)
    archive.write(compressor.compress(_RECORD_END) + compressor.flush())


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    unfolded = (
        raw_header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}


def _fetch_record(archive: pa.NativeFile, entry: dict) -> dict:
    record = io.BytesIO(
        zlib.decompress(archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS)
    )
    headers = _fields(_read_next_header(record, entry["archive"]))
    raw_http_header = b""
    payload = record.read(int(headers["content-length"]))
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = payload.partition(_RECORD_END)
    return entry | {
        "headers": headers,
        "http_headers": _fields(raw_http_header),
        "payload": payload,
    }
