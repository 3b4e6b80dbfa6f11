"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = zlib.MAX_WBITS | 16
READ_BYTES = 16 * 1024
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptArchive(ValueError):
    """Raised when invalid compression or record framing prevents reading the rest of an archive."""


class Record(NamedTuple):
    """A WARC record and the byte offset of its gzip member. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    # Whether the record's content matches all of its declared digests.
    is_intact: bool


def labelled_digest(content: bytes) -> str:
    """Return the content's SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is None."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    record = b"".join([LINE_END.join([VERSION, *lines]), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, wbits=GZIP_WINDOW)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records in order, holding one in memory at a time."""
    for offset, member in _gzip_members(file):
        raw_headers, _, body = member.partition(BLANK_LINE)
        headers = _parse_headers(raw_headers)
        length = headers.get("content-length", "")
        if not raw_headers.startswith(b"WARC/") or not length.isdecimal():
            raise CorruptArchive(f"No record begins at offset {offset}.")
        block = body[: int(length)]
        trailer = body[int(length) :]
        if trailer != BLANK_LINE:
            raise CorruptArchive(
                f"The record at offset {offset} doesn't have its stated length."
            )
        yield _build_verified_record(offset, headers, block)


def _gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    position, buffer = 0, b""
    while buffer := buffer or file.read(READ_BYTES):
        offset = position
        chunks = []
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        while not decompressor.eof:
            compressed = buffer or file.read(READ_BYTES)
            if not compressed:
                raise CorruptArchive(
                    f"The file ends within the member at offset {offset}."
                )
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error as error:
                raise CorruptArchive(
                    f"The member at offset {offset} is damaged."
                ) from error
            buffer = decompressor.unused_data
            position += len(compressed) - len(buffer)
        yield offset, b"".join(chunks)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
    is_intact = _digest_matches(headers.get("warc-block-digest"), block)
    # A revisit record's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit":
        is_intact = is_intact and _digest_matches(
            headers.get("warc-payload-digest"), payload
        )
    return Record(offset, headers, _parse_headers(raw_http_headers), payload, is_intact)


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
