from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.support import table, with_conflicting_columns, write_corpus
from tests.support import collect_by_key, collect_sorted_rows
from worklens.llm.revisits import (
    archived_pages,
    deduplicate_records,
    resolve_revisits,
    build_response_records,
    restore_payloads,
)
from worklens.llm.warc import parse_records, read_archives, write_archives

CAPTURED_AT = datetime(2030, 1, 2, 3, 4, 5, tzinfo=UTC)
# Synthetic pages. One URL and one payload contain embedded WARC syntax.
PAGES = [
    *[(n, f"http://a.test/{n}", "é" * 500) for n in (1, 9, 5, None)],
    *[(n, "http://b.test/", "x" * 999) for n in (2, 3)],
    *[(4, "http://c.test/", "y" * 2000)] * 3,
    (6, None, None),
    (7, "http://d.test/\r\nWARC-Type: revisit", ""),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
]


def read_gzip_members(archive_dir) -> list[bytes]:
    """Decompress each gzip member separately."""
    members = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        archived_pages(spark, write_corpus(spark, tmp_path, pages=[])).collect() == []
    )


def test_round_trip_preserves_payloads_including_over_16_mb(spark, tmp_path):
    rows = [*PAGES, (10, "http://e.test/", "long " * 3_500_000)]
    records = build_response_records(
        with_conflicting_columns(table(spark, "pages", rows), "payload", "date"),
        CAPTURED_AT,
    )
    write_archives(records, str(tmp_path / "archives"), records_per_file=2)
    stored_df = read_archives(spark, str(tmp_path / "archives"))
    assert collect_sorted_rows(stored_df.drop("url")) == collect_sorted_rows(
        records.drop("url")
    )


def test_deduplication_repoints_earlier_revisits_to_later_crawl(spark, tmp_path):
    def make_crawl(*page_ids: int):
        return build_response_records(
            table(spark, "pages", [(n, f"x://{n}", "z" * 1000) for n in page_ids]),
            CAPTURED_AT,
        )

    write_archives(deduplicate_records(make_crawl(1, 2)), str(tmp_path / "earlier"))
    earlier_df = read_archives(spark, str(tmp_path / "earlier"))
    merged = collect_by_key(
        deduplicate_records(earlier_df.unionByName(make_crawl(3))), "page_id"
    )
    assert [merged[n]["original_id"] for n in (1, 2, 3)] == [
        merged[3]["record_id"]
    ] * 2 + [None]
    unresolved_df = resolve_revisits(earlier_df.where("page_id = 1"))
    assert collect_sorted_rows(
        unresolved_df, "record_type", "resolved", "refers_to", "payload_bytes"
    ) == [("revisit", False, None, None)]


def test_reads_third_party_archive(spark, tmp_path):
    digest = hashlib.sha1(b"hi").hexdigest()
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
        b"WARC/1.0\r\nwarc-type:\r\n response\r\ncontent-length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
        + f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: SHA1:{digest}\r\nContent-Length: 0\r\n\r\n".encode()
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = [(record_type, digest, 2) for record_type in ("response", "revisit")]
    assert (
        collect_sorted_rows(
            resolved_df, "record_type", "payload_digest", "payload_bytes"
        )
        == expected
    )


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        gzip.compress(b"WARC/1.1\r\n")[:-9],
    ],
)
def test_corrupt_archive_raises_error(content):
    with pytest.raises((ValueError, EOFError)):
        list(parse_records(content))


def test_restores_all_payloads_from_deduplicated_archives(shuffling_spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(
        deduplicate_records(
            build_response_records(table(shuffling_spark, "pages", PAGES), CAPTURED_AT)
        ),
        path,
    )
    stored_df = with_conflicting_columns(read_archives(shuffling_spark, path))
    expected_df = table(shuffling_spark, "pages", PAGES).selectExpr(
        "page_id", "binary(coalesce(html, ''))"
    )
    assert collect_sorted_rows(
        restore_payloads(stored_df), "page_id", "payload"
    ) == collect_sorted_rows(expected_df)
    assert (
        collect_sorted_rows(
            restore_payloads(stored_df.where("record_type = 'revisit'")), "payload"
        )
        == [(None,)] * 5
    )
    assert restore_payloads(stored_df.limit(0)).collect() == []
