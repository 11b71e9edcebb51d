"""Read and write response and revisit records in web archives (WARC 1.1).

Each record is a row with RECORD_SCHEMA. `payload` is the HTTP response body, `http_head` is the status
line and headers, and `payload_digest` is the payload's SHA-1 in hex. A revisit record has no payload:
it stores the digest of the original payload and a reference to the original response.

All I/O goes through Spark's readers and writers, so archives can be on any file system Spark supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from worklens.llm.frames import write_binary_files

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps each string column to its WARC header. The page id uses an extension header, which the standard allows.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
PAGE_ID_HEADER = "Page-ID"
RECORD_SCHEMA = pa.schema(
    [
        *[(name, pa.string()) for name in HEADERS],
        ("page_id", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
BATCH_BYTES = 8 * 2**20


def write_archives(
    records: DataFrame, path: str, records_per_file: int = 10_000, gzip_level: int = 3
) -> None:
    """Write `.warc.gz` files to a new folder without a shuffle, compressing each record separately.

    Lengths and digests of the stored content are recomputed. Headers for null columns are omitted,
    and spaces and control characters in header values are percent-encoded.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _build_partial_gzip_member(format_record(record.as_py()), gzip_level)
                for record in batch.to_struct_array()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = records.select(*RECORD_SCHEMA.names).mapInArrow(compress, "member binary")
    write_binary_files(members, path, ".warc.gz", records_per_file)


def _build_partial_gzip_member(record: bytes, gzip_level: int) -> bytes:
    """Return a gzip member without its trailing zero byte, which the sink appends after each value.

    A member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, gzip_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def format_record(record: dict) -> bytes:
    is_revisit = record["record_type"] == REVISIT
    payload = record["payload"] or b""
    block = (record["http_head"] or b"") + payload
    digest = (
        bytes.fromhex(record["payload_digest"] or "")
        if is_revisit
        else hashlib.sha1(payload).digest()
    )
    headers = {header: record[name] for name, header in HEADERS.items()} | {
        PAGE_ID_HEADER: record["page_id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": _format_digest(digest) if digest else None,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{header}: {UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for header, value in headers.items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a folder's `.warc` and `.warc.gz` files, skipping other types.

    A response's digest and length are computed from its payload, even if `payloads=False` omits it from
    the output. Each task holds one raw file in memory and decompresses it one record at a time.
    A truncated or malformed file fails the job with an error that names the file.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        partial(_parse_archive_batches, payloads=payloads),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, content in (
        file for batch in batches for file in zip(batch["path"], batch["content"])
    ):
        try:
            for headers, block in parse_records(content.as_py()):
                if headers.get("warc-type") in (RESPONSE, REVISIT):
                    records.append(
                        _build_record(headers, block)
                        | ({} if payloads else {"payload": None})
                    )
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is not a whole web archive: {error}") from error
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, content block) for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = (
        gzip.open(BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                value = f"{headers.get(name, '')} {line.lstrip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
            headers[name] = value.strip(" \t")
        length = int(headers.get("content-length", ""))
        if len(block := stream.read(length)) != length:
            raise ValueError("a record is shorter than its Content-Length")
        yield headers, block


def _build_record(headers: dict[str, str], block: bytes) -> dict:
    record = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
    page_id = headers.get(PAGE_ID_HEADER.lower())
    payload_offset = (
        HTTP_HEADER_END_PATTERN.search(block).end() if block.startswith(b"HTTP/") else 0
    )
    record |= {
        "page_id": int(page_id) if page_id else None,
        "http_head": block[:payload_offset],
    }
    if record["record_type"] == REVISIT:
        return record | {
            "payload_digest": _to_hex_digest(headers.get("warc-payload-digest", ""))
        }
    payload = block[payload_offset:]
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _to_hex_digest(digest_header: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest to hex. Return None for other algorithms."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
