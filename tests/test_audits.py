from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    instant,
    make_page,
    collect_sorted_rows,
    make_timelog_page,
    time_record,
)
from worklens.audits import (
    history,
    integrity,
    landing,
    preview,
    pulls,
    restatement,
    scope,
    setup,
)
from worklens.operators.frames import create_local_df
from worklens.settings import DEFAULTS


@pytest.mark.parametrize(
    "lacking, warning",
    [({1, 2}, "none"), ({1, 2, 3}, "over_threshold"), ({0}, "archived")],
)
def test_new_entries_do_not_offset_removed_count(spark, folder_with, lacking, warning):
    folder = folder_with(
        projects=[{"project_id": 0, "archived_at": instant("2026-10-02")}],
        timelogs=[{"timelog_id": i, "project_id": i} for i in range(100)],
        timelog_pages=[
            make_timelog_page(
                1, [time_record(i) for i in range(150) if i not in lacking]
            )
        ],
    )
    report_df = pulls.removed_entries_report(spark, folder)
    assert collect_sorted_rows(
        report_df, "previously_stored", "removed", "warning"
    ) == [(100, len(lacking), warning)]


def test_restatement_includes_only_changed_client_months(spark, folder_with):
    stored_fields = {
        "project_id": 5,
        "minutes": 60,
        "is_billable": True,
        "billable_rate": 100,
    }
    api_fields = {"projectId": 5, "isBillable": True, "billableRate": 100}
    pulled_records = [
        time_record(1, "2026-09-01", **api_fields | {"billableRate": 80}),
        time_record(3, "2026-10-09", **api_fields),
    ]
    folder = folder_with(
        projects=[{"project_id": 5, "client_name": "Acme"}],
        timelogs=[
            {"timelog_id": 1, "log_date": date(2026, 9, 1), **stored_fields},
            {"timelog_id": 2, **stored_fields},
        ],
        timelog_pages=[
            make_timelog_page(1, pulled_records),
            make_timelog_page(2, [], pull_id=2),
        ],
    )
    assert collect_sorted_rows(restatement.revenue_restatement(spark, folder)) == [
        (1, "Acme", date(2026, 9, 1), 1.0, 1.0, 100.0, 80.0, -20.0, True)
    ]


def test_completeness_audit_accepts_retries_and_flags_gaps_and_unfinished_pagination(
    spark, folder_with
):
    def make_task_page(page_seq, request_id, page_no, ids, **metadata):
        records = ids and [{"id": task_id} for task_id in ids]
        return make_page(
            page_seq,
            "tasks",
            records,
            request_id=request_id,
            page_no=page_no,
            **metadata,
        )

    pages = [
        make_task_page(1, 1, 1, [1, 2], has_more=True),
        make_task_page(2, 1, 2, None),
        make_task_page(3, 1, 2, [2, 3], count=4),
        make_task_page(4, 2, 2, [1]),
        make_task_page(5, 3, 1, [1], has_more=True),
    ]
    audit_df = landing.page_completeness_audit(spark, folder_with(task_pages=pages))
    assert collect_sorted_rows(
        audit_df,
        "request_id",
        "is_complete",
        "missing_pages",
        "overlapping_ids",
        "shortfall",
    ) == [(1, True, 0, 1, 1), (2, False, 1, 0, 0), (3, False, 0, 0, 0)]


def test_fill_rates_treat_blank_strings_as_missing_and_skip_empty_tables(
    spark, folder_with, caplog
):
    people = [
        {"user_id": user_id, "full_name": name}
        for user_id, name in enumerate(["Ann", " \t", None])
    ]
    assert collect_sorted_rows(
        integrity.fill_rates(spark, folder_with(people=people))
    ) == [
        ("people", "full_name", 3, 1, 0.3333, True),
        ("people", "user_id", 3, 3, 1.0, False),
    ]
    assert "people.full_name is only 33.33% filled" in caplog.text


def test_fill_rate_is_rounded_half_up_before_threshold_check():
    results = integrity.compute_fill_rates(
        "people", 20_000, {"user_id": 19_999, "full_name": 19_998}, DEFAULTS
    )
    assert [(result.fill_rate, result.underfilled) for result in results] == [
        (1.0, False),
        (0.9999, True),
    ]


def test_duplicates_conflict_when_only_null_position_differs(spark, folder_with):
    minimums = [
        {"user_id": 1, "min_bill": 5},
        {"user_id": 1, "min_value": 5},
        {"user_id": 2},
        {"user_id": 2},
        {},
        {},
    ]
    audit_df = integrity.duplicate_key_probe(spark, folder_with(user_minimums=minimums))
    assert collect_sorted_rows(audit_df.where("row_count > 0")) == [
        ("user_minimums", 6, 2, 2, 2, 2, 1)
    ]


def test_every_task_record_has_one_outcome(spark, folder_with, caplog):
    valid_task = {"id": 1, "projectId": 5}
    records = [
        {"projectId": 5},
        {"id": 3},
        valid_task,
        valid_task,
        valid_task | {"projectId": 6},
        valid_task | {"id": 2, "deletedAt": "x"},
    ]
    folder = folder_with(
        entity_pages=[make_page(1, "projects", [{"id": 5, "status": "active"}])],
        task_pages=[make_page(1, "tasks", records)],
    )
    assert (
        collect_sorted_rows(scope.task_drop_accounting(spark, folder), "record_count")
        == [(1,)] * 6
    )
    assert "weren't asked for" in caplog.text and "superseded" in caplog.text


@pytest.mark.parametrize("project_ids, warns", [([5], True), ([5, 6], False)])
def test_warns_when_task_scope_covers_entire_site(
    spark, folder_with, caplog, project_ids, warns
):
    folder = folder_with(
        entity_pages=[make_page(1, "projects", [{"id": 5, "status": "active"}])],
        task_pages=[
            make_page(
                1,
                "tasks",
                [
                    {"id": project_id, "projectId": project_id}
                    for project_id in project_ids
                ],
            )
        ],
    )
    scope.explain_task_scope(spark, folder)
    assert ("no smaller than the whole site" in caplog.text) == warns


@pytest.mark.parametrize("project_ids, warns", [([1, 1], False), ([1, 2], True)])
def test_warns_only_when_client_has_multiple_budget_projects(
    spark, folder_with, caplog, project_ids, warns
):
    budget_fields = {
        "client_name": "Acme",
        "category_name": "Monthly Close",
        "budget_type": "FINANCIAL",
        "budget_capacity": 1,
    }
    projects = [
        {"project_id": project_id, **budget_fields} for project_id in project_ids
    ] + [{"project_id": 9, "budget_type": "TIME"}]
    findings = collect_sorted_rows(
        setup.budget_setup_report(spark, folder_with(projects=projects)), "finding"
    )
    assert (
        (("several_per_client",) in findings)
        == ("several budget projects" in caplog.text)
        == warns
    )


def test_preview_detects_renamed_field_and_unit_change(spark, folder_with):
    folder = folder_with(
        people=[
            {"user_id": user_id, "email": "a@x.test", "user_rate": 150}
            for user_id in (1, 2, 3)
        ],
        entity_pages=[
            make_page(
                1,
                "people",
                [{"id": n, "mail": "a@x.test", "userRate": 150} for n in (2, 3, 4, 5)],
            )
        ],
    )
    assert collect_sorted_rows(
        preview.sync_change_preview(spark, folder).where(
            "changed + filled + emptied > 0"
        )
    ) == [
        ("people", "email", 0, 0, 0, 2),
        ("people", "user_id", 2, 0, 2, 1),
        ("people", "user_rate", 0, 2, 0, 0),
    ]


def test_preview_treats_blank_strings_and_empty_arrays_as_missing(spark):
    schema = "id bigint, assignees array<bigint>, name string"
    old_df = create_local_df(
        spark, [(1, [4], "Payroll"), (2, [], ""), (3, [4], None)], schema
    )
    new_df = create_local_df(
        spark, [(1, [], " "), (2, [4], "Filing"), (3, [5], "")], schema
    )
    changes_df = preview.count_column_changes(old_df, new_df, "id")
    assert collect_sorted_rows(changes_df) == [
        ("assignees", 0, 1, 1, 1),
        ("id", 3, 0, 0, 0),
        ("name", 1, 0, 1, 1),
    ]


def test_detects_each_backfill_reason(spark, folder_with):
    def make_timelog(month: int, **overrides) -> dict:
        return {
            "timelog_id": month,
            "log_date": date(2026, month, 1),
            "is_out_of_scope": False,
            **overrides,
        }

    timelogs = [
        make_timelog(2, synced_at=instant("2026-03-01T04:59")),
        make_timelog(3, is_out_of_scope=None),
        make_timelog(4),
        make_timelog(4),
        make_timelog(5, synced_at=instant("2026-06-01T04:00")),
        make_timelog(6),
        make_timelog(7),
        make_timelog(8),
        make_timelog(9, is_out_of_scope=None),
    ]
    candidates_df = history.backfill_candidates(
        spark, folder_with(timelogs=timelogs)
    ).where("needs_backfill")
    assert {
        month_start.month: reasons
        for month_start, reasons in collect_sorted_rows(
            candidates_df, "month_start", "reasons"
        )
    } == {
        1: ["never_loaded"],
        2: ["loaded_early"],
        3: ["unknown_flags"],
        4: ["repeated_ids"],
    }
