"""Tests for source readers. All malformed pages and files are synthetic test data."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import instant, make_page, collect_sorted_rows
from worklens.ingest.people import parse_people
from worklens.ingest.projects import parse_companies
from worklens.sources.pages import filter_live_records, get_rejected_records
from worklens.sources.tables import open_tables, read_table

HEADER = "activity_group,ag_sort,activity,activity_sort,color"
SHEET_HEADER = "user_id,first_name,last_name,email,as_of,pto_day,min_bill,min_value"


def test_page_body_must_be_exactly_one_json_object(spark, folder_with):
    valid_body = '{"people": [{"id": 1}]}'
    malformed_bodies = [
        None,
        "",
        "null",
        f"[{valid_body}]",
        valid_body[:-1],
        f"{valid_body} x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        "<html>",
    ]
    data_dir = folder_with(
        entity_pages=[
            make_page(n, "people", body)
            for n, body in enumerate([*malformed_bodies, f" {valid_body}\n"])
        ]
    )
    parsed_df = parse_people(open_tables(spark, data_dir))
    assert collect_sorted_rows(
        filter_live_records(parsed_df), "page_seq", "user_id"
    ) == [(len(malformed_bodies), 1)]
    assert collect_sorted_rows(
        get_rejected_records(parsed_df), "page_seq", "reason", "raw"
    ) == [(n, "unreadable_page", body) for n, body in enumerate(malformed_bodies)]


def test_type_mismatch_nulls_only_affected_field(spark, folder_with):
    records = [
        {"id": 1, "isAdmin": "yes", "email": "a@x.test"},
        {"id": 2, "isAdmin": True},
    ]
    parsed_df = parse_people(
        open_tables(spark, folder_with(entity_pages=[make_page(1, "people", records)]))
    )
    assert collect_sorted_rows(
        filter_live_records(parsed_df), "user_id", "is_admin", "email"
    ) == [(1, None, "a@x.test"), (2, True, None)]


def test_only_known_list_key_variants_are_parsed(spark, folder_with):
    keys = ["companies", "Companies", "COMPANIES", "people"]
    data_dir = folder_with(
        entity_pages=[
            make_page(n, "companies", [{"id": n}], key=key)
            for n, key in enumerate(keys)
        ]
    )
    assert collect_sorted_rows(
        parse_companies(open_tables(spark, data_dir)), "page_seq", "fate"
    ) == [(0, "live"), (1, "live"), (2, "empty_page"), (3, "empty_page")]


def test_csv_is_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "user_minimums.csv").write_text(
        f'{SHEET_HEADER}\n7,007,"Lee, Jr",,2026-01-05,8, 32 ,\n'
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "user_minimums")) == [
        (7, "007", "Lee, Jr", None, date(2026, 1, 5), 8.0, 32.0, None)
    ]


@pytest.mark.parametrize(
    "content",
    [
        f"{SHEET_HEADER}\n7,,,,,8,lots,\n",
        SHEET_HEADER.replace("pto_day,min_bill", "min_bill,pto_day") + "\n7,,,,,8,32,",
    ],
    ids=["text for a number", "columns swapped"],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "user_minimums.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "user_minimums").collect()


def test_json_lines_timestamps_are_parsed_as_utc(spark, tmp_path):
    (tmp_path / "people.json").write_text(
        '{"user_id": 1, "synced_at": "2026-10-01T10:00:00", "extra": 1}\n'
    )
    people_df = read_table(spark, str(tmp_path), "people")
    assert collect_sorted_rows(people_df, "user_id", "email", "synced_at") == [
        (1, None, instant("2026-10-01T10:00"))
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tasks"):
        read_table(spark, str(tmp_path), "tasks")
