from __future__ import annotations

import json

import pytest

from tests.support import (
    collect_by_key,
    make_page,
    collect_sorted_rows,
    make_timelog_page,
    time_record,
)
from worklens import Settings
from worklens.ingest import activities, people, projects, tasks
from worklens.ingest.page_index import page_record_scan
from worklens.ingest.timelogs import normalize_timelog_records
from worklens.settings import DEFAULTS
from worklens.sources.tables import open_tables

ACTIVITY_FIELD = make_page(
    1,
    "customfields",
    [{"id": 8, "name": " ACTIVITY ", "options": [{"id": "k", "label": "Known"}]}],
)


def test_time_records_are_typed_in_all_their_shapes(spark, folder_with):
    cases = [
        ({"taskId": 0, "task": {"id": 5}}, {"task_id": 5}),
        ({"minutes": 49}, {"hours": 0.8167}),
        ({"minutes": None}, {"hours": None}),
        ({"isBillable": False, "billable": True}, {"is_billable": False}),
        (
            {"billable": True, "billableRate": 150},
            {"is_billable": True, "billable_rate": 150.0},
        ),
        (
            {"tagIds": ["9037", 5, None, 5]},
            {"tag_ids": [5, 9037], "is_out_of_scope": True},
        ),
        (
            {"tagIds": [], "tags": [{"id": 9037}]},
            {"tag_ids": [], "is_out_of_scope": False},
        ),
        ({"tags": [{"id": 9037}]}, {"is_out_of_scope": True}),
        ({"updatedBy": 4}, {"edited_by_user_id": 4}),
        ({"updatedBy": {"id": 4}}, {"edited_by_user_id": 4}),
        ({"editedByUserId": 0, "updatedBy": 4}, {"edited_by_user_id": None}),
    ]
    folder = folder_with(
        timelog_pages=[
            make_timelog_page(
                1, [time_record(n, **sent) for n, (sent, _) in enumerate(cases)]
            )
        ]
    )
    rows = collect_by_key(normalize_timelog_records(spark, folder), "timelog_id")
    for number, (sent, expected) in enumerate(cases):
        assert {name: rows[number][name] for name in expected} == expected, sent


def test_unusable_time_records_are_quarantined_and_deleted_ones_dropped(
    spark, folder_with, tmp_path
):
    records = [
        time_record(None),
        time_record(2, "2026-02-30"),
        time_record(3, deleted=True),
        time_record(4),
    ]
    # The second page is cut off on purpose.
    folder = folder_with(
        timelog_pages=[
            make_timelog_page(1, records),
            make_timelog_page(2, '{"timelogs": ['),
        ]
    )
    quarantine = str(tmp_path / "quarantine")
    assert collect_sorted_rows(
        normalize_timelog_records(spark, folder, quarantine=quarantine), "timelog_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine), "page_seq", "position", "reason"
    ) == [(1, 1, "no_id"), (1, 2, "no_date"), (2, None, "unreadable_page")]


def test_records_are_numbered_by_arrival_whatever_the_order_of_the_pages(
    spark, folder_with
):
    pages = [
        make_page(2**40, "people", [{"id": 3}]),
        make_page(7, "budgets", [{}]),
        make_page(5, "people", [{"id": 9}, {"id": 9}]),
    ]
    scan = page_record_scan(spark, folder_with(entity_pages=pages))
    assert collect_sorted_rows(scan, "endpoint", "arrival_no", "record_id") == [
        ("budgets", 1, None),
        ("people", 1, 9),
        ("people", 2, 9),
        ("people", 3, 3),
    ]


def test_current_budget_is_active_then_latest_then_first(spark, folder_with):
    budgets = [
        {
            "id": 1,
            "projectId": 10,
            "status": "UPCOMING",
            "startDate": "2027-01-01",
            "capacity": 100,
        },
        {"id": 2, "projectId": 10, "status": "ACTIVE", "capacity": 100},
        {
            "id": 3,
            "projectId": 10,
            "status": "ACTIVE",
            "startDate": "2026-01-01",
            "capacity": "900",
            "capacityUsed": 0,
        },
        {
            "id": 4,
            "projectId": 10,
            "status": "ACTIVE",
            "startDate": "2026-01-01",
            "capacity": 100,
        },
        {
            "id": 5,
            "projectId": 0,
            "project": {"id": 11},
            "type": "TIME",
            "capacity": 600,
            "capacityUsed": 60,
        },
        {"id": 6, "capacity": 100},
    ]
    current = projects.current_project_budget(
        spark, folder_with(entity_pages=[make_page(1, "budgets", budgets)])
    )
    assert collect_sorted_rows(
        current,
        "project_id",
        "budget_records",
        "budget_id",
        "budget_capacity",
        "budget_left",
    ) == [(10, 4, 3, 9.0, 9.0), (11, 1, 5, None, None)]


def test_scope_is_the_active_and_the_recently_archived(spark, folder_with):
    records = [
        {"id": 1, "status": " Active "},
        {"id": 2, "status": "active", "archivedAt": "0001-01-01T00:00:00Z"},
        {"id": 3, "status": "inactive", "archivedAt": "2026-01-01T00:00:00Z"},
        {"id": 4, "status": "active", "archivedAt": "2025-12-31T23:59:59Z"},
        {"id": 5},
        {"id": 6, "status": "active", "deletedAt": "2026-05-01"},
    ]
    pulled = projects.project_records(
        open_tables(
            spark, folder_with(entity_pages=[make_page(1, "projects", records)])
        )
    )
    assert collect_sorted_rows(projects.get_in_scope_project_ids(pulled, DEFAULTS)) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    "base_url, link",
    [("https://firm.example/", "https://firm.example/app/tasks/0"), ("", None)],
)
def test_links_need_a_base_address(spark, base_url, link):
    links = spark.range(1).select(
        projects.web_link(Settings(base_url=base_url), "/app/tasks/", "id")
    )
    assert collect_sorted_rows(links) == [(link,)]


def test_people_keep_their_last_version_even_if_deleted(spark, folder_with):
    pages = [
        make_page(
            2,
            "people",
            [
                {"id": 1, "lastName": "Lee ", "deleted": True, "userRate": 15000},
                {"id": 2},
            ],
        ),
        make_page(1, "people", [{"id": 1, "firstName": "Old"}]),
    ]
    rows = people.build_people_table(
        people.parse_people(open_tables(spark, folder_with(entity_pages=pages))),
        DEFAULTS,
    )
    assert collect_sorted_rows(
        rows, "user_id", "full_name", "is_deleted", "user_rate"
    ) == [(1, "Lee", True, 150.0), (2, None, None, None)]


def test_the_last_sideload_entry_wins_in_either_shape(spark, folder_with):
    def entry(task_id, value, field_id=8):
        return {"customfieldId": field_id, "taskId": task_id, "value": value}

    listed = [
        entry(1, "k"),
        entry(2, "k"),
        entry(3, {"label": "", "name": "Named"}),
        entry(1, "other", field_id=9),
    ]
    keyed = {"9": entry(4, "first"), "1": entry(4, "as sent"), "5": entry(2, None)}
    pages = [
        make_page(1, "tasks", [], {"customfieldTasks": listed}),
        make_page(2, "tasks", [], {"customfieldTasks": keyed}),
    ]
    merged = activities.task_activity_sideload(
        spark, folder_with(task_pages=pages, lookup_pages=[ACTIVITY_FIELD])
    )
    assert collect_sorted_rows(merged) == [
        (1, "Known", 1),
        (2, None, 2),
        (3, "Named", 1),
        (4, "as sent", 2),
    ]


@pytest.mark.parametrize(
    "sideload, is_present", [([], True), ({}, True), (None, False)]
)
def test_an_empty_sideload_is_not_a_missing_one(
    spark, folder_with, sideload, is_present
):
    folder = folder_with(
        task_pages=[make_page(1, "tasks", [], {"customfieldTasks": sideload})]
    )
    for read in (activities.page_sideloads, tasks.task_records):
        assert activities.has_sideload(read(open_tables(spark, folder))) is is_present


def test_a_reply_gives_its_first_entry_and_a_failed_fetch_none(spark, folder_with):
    body = json.dumps(
        {
            "customfieldTasks": [
                {"customfield": {"id": 8}, "value": value} for value in ("k", "later")
            ]
        }
    )
    replies = [
        {"task_id": 1, "body": body},
        {"task_id": 2, "body": body[:-1]},
        {"task_id": 3, "body": "{}"},
    ]
    folder = folder_with(task_field_replies=replies, lookup_pages=[ACTIVITY_FIELD])
    assert collect_sorted_rows(activities.task_activity_fallback(spark, folder)) == [
        (1, "Known", False),
        (2, None, True),
        (3, None, False),
    ]
