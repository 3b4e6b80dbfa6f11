"""Tests for WARC round trips, format compliance and corruption detection."""

import base64
import gzip
import hashlib
import io
import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    PAGES_SCHEMA,
    read_sample_table,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.failures import fail_first_task_attempt
from tests.support.results import assert_same_rows, collect_rows
from voltlake.llm import warc_format
from voltlake.llm.queries import archived_pages
from voltlake.llm.warc import read_warc, write_warc

# Synthetic pages: one payload mimics a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (5, "https://a.example/1", "<p>süß</p>"),
    (3, "https://a.example/2 x\r\nWARC-Type: revisit", "<p>süß</p>"),
    (3, "https://a.example/2 x\r\nWARC-Type: revisit", "<p>süß</p>"),
    (None, "https://a.example/3", "<p>süß</p>"),
    (-1, None, None),
    (7, "https://a.example/4", ""),
    (8, "https://a.example/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "https://a.example/6", os.urandom(1_000_000).hex()),
]


def expected_records(pages: list[tuple]) -> list[dict]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = first_id_by_payload.setdefault(payload, page_id) != page_id
        record = {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": first_id_by_payload[payload] if is_revisit else None,
        }
        records.append(record)
    return records


def test_archived_sample_pages_match_reference(spark, sample_dir):
    pages = read_sample_table(sample_dir, "pages")
    actual = collect_rows(archived_pages(spark, sample_dir))
    assert_same_rows(
        actual, expected_records([tuple(row.values()) for row in pages.to_pylist()])
    )
    assert_same_rows(actual, run_reference_sql("archived_pages", pages=pages))


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archiving_handles_edge_cases_and_empty_input(
    spark, either_path, tmp_path: Path, pages
):
    with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        collect_rows(archived_pages(spark, str(tmp_path))), expected_records(pages)
    )


def test_payloads_round_trip_and_revisits_resolve(spark, tmp_path: Path):
    output_dir = tmp_path / "web archive"
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).coalesce(1)
    files = write_warc(
        pages_df, str(output_dir), min_revisit_bytes=1, archive_bytes=900
    ).collect()
    assert len(files) > 1 and sum(file.records for file in files) == len(
        EDGE_CASE_PAGES
    )

    records = read_warc(spark, str(output_dir)).collect()
    payloads = {record.headers["warc-record-id"]: record.payload for record in records}
    html_by_page_id = {str(page_id): text or "" for page_id, _, text in EDGE_CASE_PAGES}
    for record in records:
        payload_record_id = record.headers.get(
            "warc-refers-to", record.headers["warc-record-id"]
        )
        assert (
            payloads[payload_record_id].decode()
            == html_by_page_id[str(record.headers.get("page-id"))]
        )
        compressed = (output_dir / Path(record.path).name).read_bytes()[record.offset :]
        assert (
            record.headers["warc-record-id"].encode()
            in gzip.decompress(compressed)[:200]
        )
    assert sum(record.headers["warc-type"] == "revisit" for record in records) == 2
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_failed_task_attempt_output_is_not_committed(spark, tmp_path: Path):
    pages_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id page_id", "'u' url", "id html"
    )
    write_warc(
        fail_first_task_attempt(pages_df), str(tmp_path), archive_bytes=1_000_000
    )
    ids = (
        read_warc(spark, str(tmp_path))
        .selectExpr("bigint(headers['page-id'])")
        .collect()
    )
    assert sorted(page_id for (page_id,) in ids) == list(range(30_000))


def test_reads_records_across_buffer_boundaries(monkeypatch):
    blocks = [b"", b"one", os.urandom(500)]
    archive = b"".join(
        warc_format.compress_record({"WARC-Type": "resource"}, b) for b in blocks
    )
    monkeypatch.setattr(warc_format, "READ_BYTES", 1)
    records = list(warc_format.read_records(io.BytesIO(archive)))
    assert [(record.payload, record.is_intact) for record in records] == [
        (b, True) for b in blocks
    ]


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path: Path
):
    valid_record = warc_format.compress_record({"WARC-Type": "resource"}, b"payload")
    # Each of these is corrupted on purpose.
    corrupt_cases = {
        "altered": gzip.compress(
            gzip.decompress(valid_record).replace(b"payload", b"PAYLOAD")
        )
        + valid_record,
        "misframed": gzip.compress(
            gzip.decompress(valid_record).replace(b"Length: 7", b"Length: 5")
        ),
        "truncated": valid_record[:-3],
        "scrambled": valid_record[:20] + bytes(10) + valid_record[30:],
    }
    for name, content in corrupt_cases.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(valid_record + content)
    records = read_warc(spark, str(tmp_path), strict=False).collect()
    assert len({record.path for record in records if record.error}) == len(
        corrupt_cases
    )
    assert sum(record.error is None for record in records) == len(corrupt_cases) + 1
    with pytest.raises(PythonException, match="CorruptArchive"):
        read_warc(spark, str(tmp_path)).collect()
