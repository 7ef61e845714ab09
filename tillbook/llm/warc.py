"""Write pages to WARC files in parallel, and read WARC files into DataFrames.

Tasks stream the files through Arrow file systems, so a folder can be a path mounted on every
node, or an `hdfs:`, `s3a:` or `gs:` URI.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.corpus import text_or_empty
from tillbook.llm.joins import skew_aware_join
from tillbook.llm.tasks import SLICE_BYTES, sanitize_text
from tillbook.llm.warc_format import (
    WarcRecord,
    build_gzip_member,
    read_records,
    sha1_base32,
    parse_int64,
)
from tillbook.sources import files
from tillbook.sources.scratch import materialize

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, "
    "page_id long, refers_to long, payload binary, payload_bytes long, payload_digest string, "
    "fault string"
)
# Estimated size of a record in a batch, excluding its payload.
_ROW_BYTES = 512
_INVALID_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is
    written as a response and the rest as revisits. Page ids are stored in the extension fields
    `Page-ID` and `Refers-To-Page-ID`. Returns `archive`, `records` and `bytes` for each file.

    A null `html` becomes an empty payload and a null `url` becomes about:blank. Whitespace in URLs
    is percent-encoded. Pages without an id are never referenced. Duplicate rows are all written,
    with the same record type. Empty input produces no archives.

    Each task writes to a hidden temporary file and renames it on completion, so failed or retried
    attempts leave no partial or duplicate records.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = _resolve_path(folder_uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
        num_records = num_bytes = 0
        with file_system.open_output_stream(
            temp_path, None, buffer_size=SLICE_BYTES
        ) as stream:
            for row in chain([first_row], rows):
                num_bytes += stream.write(_serialize_page(warc_date, **row))
                num_records += 1
        file_system.move(temp_path, f"{path}/{name}")
        file_stats = {
            "archive": f"{folder_uri}/{name}",
            "records": num_records,
            "bytes": num_bytes,
        }
        yield pa.RecordBatch.from_pylist([file_stats])

    records = _with_original_page_ids(pages, min_revisit_bytes)
    manifest = materialize(
        records.mapInArrow(write_partition, "archive string, records long, bytes long")
    )
    files.touch(spark, f"{folder}/_SUCCESS")
    return manifest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` files at `path` into one row per record, with schema RECORD_SCHEMA.

    Spark distributes files by size, and each is read sequentially by one task. `offset` is the
    start of the record's gzip member. `payload_bytes` and `payload_digest` (base32 SHA-1) describe
    the full payload; for revisits they come from the headers. `fault` is null for valid records.
    Otherwise it describes the digest mismatch or the corruption at `offset`; subsequent records
    are still read. A folder without archives returns no rows.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            file_system, file_path = _resolve_path(uri)
            rows, batch_bytes = [], 0
            with file_system.open_input_file(file_path) as stream:
                for record in read_records(stream):
                    rows.append(_record_to_row(uri, record))
                    batch_bytes += len(record.payload or b"") + _ROW_BYTES
                    if batch_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archive_files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    return archive_files.select("path").mapInArrow(read_files, schema)


def _with_original_page_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their `payload` and, for revisits, the id of the `original` page."""
    hashed = pages.select(
        col("page_id").cast("long"),
        sanitize_text(col("url")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates = materialize(
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("count"))
        .where("count > 1")
    )
    joined = skew_aware_join(
        hashed,
        duplicates.drop("count"),
        "content",
        "page_id",
        "left",
        counts=duplicates,
    )
    original_id = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
    return joined.select("page_id", "url", "payload", original_id.alias("original"))


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _serialize_page(
    warc_date: str, page_id: int | None, url: str, payload: bytes, original: int | None
) -> bytes:
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(lambda m: quote(m[0]), url)
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest),
        "Refers-To-Page-ID": original,
    }
    return build_gzip_member(fields | revisit_fields, http_header)


def _record_to_row(archive: str, record: WarcRecord) -> dict:
    fields = record.fields
    row = {
        "archive": archive,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "fault": record.fault,
    }
    if row["record_type"] == "revisit":
        row["payload_bytes"] = parse_int64(record.http_fields.get("content-length"))
        row["payload_digest"] = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    elif record.payload is not None:
        row["payload"], row["payload_bytes"] = record.payload, len(record.payload)
        row["payload_digest"] = sha1_base32(record.payload)
    return row
