"""Write pages to WARC archives and read them back.

Executors stream the files through Arrow's file systems, so an archive is never fully in memory.
The folder must be accessible to all executors: a shared mount, HDFS or an object store.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltlake.filesystem import Location
from voltlake.llm import warc_format
from voltlake.llm.lanes import Lanes
from voltlake.llm.runtime import ship_library_to_executors, materialize_as_table

ARCHIVE_BYTES = 1024**3
BATCH_BYTES = 4 * 1024**2
# Approximate size of a record's columns, excluding the payload.
ROW_BYTES = 1024
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each ``page_id``, ``url`` and ``html`` in a new folder, and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records referring to it. The ids are
    stored in the ``Page-Id`` and ``Refers-To-Page-Id`` headers. Files roll over once they reach
    ``archive_bytes``; ``captured_at`` defaults to now.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. A null id is omitted
    from its record and sorts last. Duplicate rows each produce a record of the same type. Other
    columns are ignored, and an empty DataFrame produces an empty folder.
    """
    spark = pages_df.sparkSession
    ship_library_to_executors(spark)
    target = Location(spark, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty.")
    target.make_folder()

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since SHA-1 has known collisions.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("is_unnamed"), "page_id", "url")
    )
    originals_df = materialize_as_table(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_page.alias("original"), F.count("*").alias("count"))
        .where("count > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition, folder=target.uri(), date=date, limit=archive_bytes
    )
    join_plan = Lanes.plan(originals_df, "content", "page_id")
    records_df = join_plan.join(payloads_df, originals_df.drop("count"), "left")
    manifest_df = materialize_as_table(
        records_df.mapInArrow(write, from_arrow_schema(FILE_SCHEMA))
    )
    return materialize_as_table(
        manifest_df.mapInArrow(_commit_files, manifest_df.schema)
    )


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the folder's ``.warc.gz`` files as one row per record, verifying digests.

    The columns are ``path``, ``offset``, ``headers`` and ``http_headers`` (maps with lowercase
    keys), ``payload`` and ``error``. Corruption fails the read. If ``strict`` is false, it is
    reported in ``error`` instead: on the record with a digest mismatch, or in a final row for a
    corrupt file.
    """
    ship_library_to_executors(spark)
    # Only the file listing is used. Spark assigns files to tasks by size.
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    paths_df = files_df.select(F.col("_metadata.file_path").alias("path"))
    return paths_df.mapInArrow(
        partial(_read_files, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write hidden temp files. Spark keeps the manifest of only one successful attempt per task."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    members = (_build_gzip_member(row.as_py(), date) for row in rows)
    for first_member in members:
        path = (
            f"{folder}/part-{TaskContext.get().partitionId():05}-{uuid.uuid4()}.warc.gz"
        )
        (file_system, fs_path), record_count, size = _resolve_file_system(path), 0, 0
        with file_system.open_output_stream(
            _temp_path(fs_path), None, BATCH_BYTES
        ) as file:
            for member in itertools.chain([first_member], members):
                file.write(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= limit:
                    break
        manifest_row = {"path": path, "records": record_count, "bytes": size}
        yield pa.RecordBatch.from_pylist([manifest_row], FILE_SCHEMA)


def _commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move listed temp files to their final paths. Those of failed or duplicate attempts stay hidden."""
    for batch in batches:
        for file_system, fs_path in map(
            _resolve_file_system, batch["path"].to_pylist()
        ):
            if file_system.get_file_info(fs_path).type == fs.FileType.NotFound:
                file_system.move(_temp_path(fs_path), fs_path)
        yield batch


def _temp_path(path: str) -> str:
    folder, _, filename = path.rpartition("/")
    return f"{folder}/.{filename}.draft"


def _build_gzip_member(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page["page_id"],
    }
    if not is_revisit:
        return warc_format.compress_record(headers, HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(original, page["content"], date),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-Id": original["page_id"],
    }
    return warc_format.compress_record(
        headers | revisit_headers, HTTP_HEAD % len(payload)
    )


def _record_id(page: dict, content_hash: bytes, date: str) -> str:
    digest = hashlib.sha1(
        f"{page['page_id']} {page['url']} {date}".encode() + content_hash
    ).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode spaces and control characters, which would otherwise break the header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_files(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_archive_rows(path):
            if strict and row["error"]:
                raise warc_format.CorruptArchive(f"{path}: {row['error']}")
            rows.append(row)
            size += ROW_BYTES + len(row.get("payload", b""))
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_archive_rows(path: str) -> Iterator[dict]:
    file_system, fs_path = _resolve_file_system(path)
    with file_system.open_input_stream(
        fs_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        try:
            for record in warc_format.read_records(file):
                error = (
                    None
                    if record.is_intact
                    else f"Wrong digest at offset {record.offset}."
                )
                yield {**record._asdict(), "path": path, "error": error}
        except warc_format.CorruptArchive as error:
            yield {"path": path, "error": str(error)}


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(re.sub("^file:/+", "/", uri))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
