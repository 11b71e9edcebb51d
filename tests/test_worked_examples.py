"""Small boundary cases with expected results calculated by hand from each query's rules."""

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
from worklens.catalog import QUERIES

PEOPLE = [
    {"user_id": 1, "first_name": "Zoe", "full_name": "Zoe Ash", "user_rate": 100},
    {"user_id": 2, "first_name": "abe", "full_name": "abe Birch", "user_rate": 0},
]
PAYROLL = {
    "project_id": 1,
    "name": "Pay",
    "category_name": "Payroll",
    "client_name": "Acme",
    "company_id": 7,
}
PROJECTS = [
    *[PAYROLL | {"owner_id": 1}] * 2,
    {"project_id": 2, "category_name": "payroll"},
    {
        "project_id": 3,
        "category_name": "Functional",
        "client_name": "Us",
        "company_id": 501,
        "owner_id": 2,
    },
    {
        "project_id": 4,
        "category_name": "Books Maintenance",
        "owner_id": 1,
        "archived_at": instant("2026-09-30T23:00"),
    },
]
ACTIVITY_GROUPS = [
    {
        "activity": name,
        "activity_group": "Tax",
        "ag_sort": 1,
        "activity_sort": n,
        "color": "blue",
    }
    for n, name in enumerate(["Filing", "Audit", "Advice"])
]


@pytest.fixture
def result(spark, folder_with):
    """Return a helper that runs a query and collects the selected columns, using PEOPLE and PROJECTS by default."""

    def run_query(query_name: str, columns: str = "*", **tables) -> list[tuple]:
        folder = folder_with(**{"people": PEOPLE, "projects": PROJECTS, **tables})
        return collect_sorted_rows(QUERIES[query_name](spark, folder), *columns.split())

    return run_query


def make_tasks(*rows: dict) -> list[dict]:
    """Build task rows, defaulting to sequential IDs from 1 and project 1."""
    return [
        {"task_id": task_id, "project_id": 1, **row}
        for task_id, row in enumerate(rows, 1)
    ]


def entries(*rows: dict) -> list[dict]:
    """Build timelog rows, defaulting to sequential IDs from 1 and 60 minutes on project 1."""
    return [
        {"timelog_id": timelog_id, "project_id": 1, "minutes": 60, **row}
        for timelog_id, row in enumerate(rows, 1)
    ]


def make_entry(month: int, day: int = 1, **fields) -> dict:
    return {"log_date": date(2026, month, day), **fields}


def make_billable_entry(rate: float | None, **fields) -> dict:
    return {"is_billable": True, "billable_rate": rate, **fields}


def make_activity_field_pages(*choices) -> list[dict]:
    return [
        make_page(
            1,
            "customfields",
            [{"id": 8, "name": " ACTIVITY", "options": {"choices": list(choices)}}],
        )
    ]


def test_missing_activity_with_time(result):
    tasks = make_tasks(
        {"assignee_user_ids": [2, 9, 1, 2]},
        {"activity": ""},
        {"is_deleted": True},
        {"project_id": 2},
        {},
    )
    timelogs = entries(
        *[{"task_id": n} for n in (1, 1, 2, 3, 4)], {"task_id": 5, "minutes": 0}
    )
    columns = "task_id proj_owner assignee_names"
    assert result(
        "exception_missing_activity_with_time", columns, tasks=tasks, timelogs=timelogs
    ) == [(1, "Zoe Ash", "Zoe Ash, abe Birch, abe Birch")]


def test_missing_activity_no_time_requires_three_tasks_per_tasklist(result):
    other_tasklist = [
        {"tasklist_id": 2, "status": status}
        for status in ("new", "new", "completed", "new")
    ]
    tasks = make_tasks(
        {"status": None}, {"status": "Completed"}, {"status": "new"}, *other_tasklist
    )
    timelogs = entries({"task_id": 3, "minutes": 0}, {"task_id": 7})
    columns = "tasklist_id missing_activity_no_time_task_count"
    assert result(
        "exception_missing_activity_no_time", columns, tasks=tasks, timelogs=timelogs
    ) == [(None, 3)]


def test_billable_internal_time_includes_pto_and_duplicate_rows(result):
    internal = make_billable_entry(
        0, project_id=3, task_id=7001, user_id=2, timelog_id=1
    )
    timelogs = entries(
        internal,
        internal,
        internal | {"minutes": 0},
        internal | {"is_billable": None},
        make_billable_entry(0),
    )
    assert (
        result(
            "exception_billable_internal_time",
            "timelog_id task_id task_name user_name",
            timelogs=timelogs,
        )
        == [(1, 7001, None, "abe Birch")] * 2
    )


def test_top_level_maintenance_tasks_must_recur(result):
    variants = [
        {"status": "completed"},
        {},
        {"parent_task_id": 99},
        {"sequence_id": 5},
        {"is_deleted": True},
    ]
    tasks = make_tasks(*[variant | {"project_id": 4} for variant in variants], {})
    tables = {"tasks": tasks, "timelogs": entries({"task_id": 1})}
    assert result(
        "exception_recurring_compliance", "task_id has_time_logged", **tables
    ) == [(1, True), (2, False)]


def test_time_without_task_at_quarter_boundaries(result):
    timelogs = entries(
        make_entry(6, 30),
        make_entry(7, user_id=1),
        make_entry(9, 30, project_id=9),
        make_entry(10, project_id=4),
        make_entry(10, task_id=1),
    )
    columns = "timelog_id quarter_label quarter_bucket user_name project_id project_is_archived"
    assert result("exception_time_without_task", columns, timelogs=timelogs) == [
        (2, "2026-Q3", "Prior quarter", "Zoe", 1, False),
        (3, "2026-Q3", "Prior quarter", None, None, False),
        (4, "2026-Q4", "Current QTD", None, 4, True),
    ]


def test_scorecard_attributes_exceptions_to_project_owners(result):
    tasks = make_tasks(
        {}, *[{"estimate_minutes": 5}] * 3, {"project_id": 4, "activity": "Filing"}
    )
    timelogs = entries(
        {"task_id": 1, "hours": 2.0},
        make_billable_entry(1, project_id=3, task_id=9),
        {"project_id": 9, "hours": 2.01},
    )
    assert result("exception_scorecard", tasks=tasks, timelogs=timelogs) == [
        (None, None, 0, 0, 0, 0, 1, 0, 1, 2),
        (1, "Zoe Ash", 1, 1, 2, 0, 0, 1, 0, 5),
        (2, "abe Birch", 0, 0, 0, 1, 0, 0, 0, 1),
    ]


def test_project_detail(result):
    overdue_fields = {
        "end_date": date(2026, 10, 13),
        "updated_at": instant("2026-10-14T03:59"),
    }
    projects = [
        {
            "project_id": 1,
            "budget_capacity": 1600,
            "budget_used": 100,
            **overdue_fields,
        },
        {
            "project_id": 2,
            "budget_capacity": 0,
            "budget_used": 5,
            "end_date": date(2026, 10, 14),
        },
        PROJECTS[-1],
    ]
    tasks = make_tasks({"status": None}, {"status": "completed"}, {"is_deleted": True})
    timelogs = entries(
        make_billable_entry(1, minutes=90),
        make_entry(10, 16),
        make_entry(11, minutes=0),
    )
    columns = """project_id is_past_end_date days_since_updated pct_of_budget_used is_over_budget open_task_count
        completed_task_count logged_hours billable_logged_hours days_since_last_time"""
    assert result(
        "project_detail", columns, projects=projects, tasks=tasks, timelogs=timelogs
    ) == [
        (1, True, 1, 6.3, False, 1, 1, 2.5, 1.5, -2),
        (2, False, None, None, False, 0, 0, 0, 0, None),
    ]


def test_field_profile_distinguishes_null_from_missing(result):
    pages = [
        make_page(
            1, "tasks", [{"id": 1, "ID": None}, {"id": "2"}, {"id": None, "x": []}, {}]
        ),
        make_page(2, "tasks", "{"),
    ]
    assert result("payload_field_profile", task_pages=pages) == [
        ("tasks", "ID", 4, 1, 1, []),
        ("tasks", "id", 4, 3, 1, ["number", "string"]),
        ("tasks", "x", 4, 1, 0, ["array"]),
    ]


def test_scope_buckets_at_archive_cutoff(result):
    records = [
        *[{"id": 1, "status": " Active", "archivedAt": "0001-01-01T00:00:00Z"}] * 2,
        {"id": 2, "status": "active", "archivedAt": "2025-12-31T23:59:59Z"},
        {"id": 3, "status": "inactive", "archivedAt": "2026-01-01"},
        {"id": 4, "status": " ", "archivedAt": ""},
        {"id": 5, "status": "deleted"},
    ]
    assert result(
        "task_scope_breakdown", entity_pages=[make_page(1, "projects", records)]
    ) == [
        ("excluded_archived_before_cutoff", "active", "real", 1, 1),
        ("excluded_not_active", "(null)", "unset", 1, 1),
        ("in_scope_active", "active", "sentinel_or_invalid", 2, 1),
        ("in_scope_archived_on_or_after_cutoff", "inactive", "real", 1, 1),
    ]


def test_name_resolution_uses_latest_record(result):
    projects = [
        {"id": 1, "companyId": 0, "company": {"id": 7}},
        *[{"id": 2, "companyId": 8}] * 2,
        {"id": 3},
    ]
    companies = [
        {"id": 7, "name": ""},
        {"id": 8, "name": "Gone"},
        {"id": 8},
        {"name": "No id"},
    ]
    pages = [make_page(1, "projects", projects), make_page(2, "companies", companies)]
    assert result("name_resolution_counts", entity_pages=pages) == [
        ("category", 0, 4, 0, 0, 0),
        ("client", 2, 4, 3, 1, 1),
    ]


def test_removed_entries_ranking_breaks_ties_by_string_project_id(result):
    timelogs = entries(
        *[{"project_id": project_id} for project_id in (1, None, *range(2, 13), 9)]
    )
    pages = [make_timelog_page(1, [time_record(1)])]
    actual = result(
        "removed_entries_top_projects",
        "place project_id",
        timelogs=timelogs,
        timelog_pages=pages,
    )
    assert actual == list(enumerate([9, 10, 11, 12, 2, 3, 4, 5, 6, 7], 1))


def test_missing_task_ranking_breaks_ties_by_numeric_project_id(result):
    timelogs = entries(
        *[
            {"project_id": project_id, "task_id": 9}
            for project_id in (*range(1, 13), None, None)
        ],
        {"task_id": 1},
    )
    actual = result(
        "missing_task_top_projects",
        timelogs=timelogs,
        tasks=make_tasks({"is_deleted": True}),
    )
    assert actual == [
        (1, None, None, 2),
        (2, 1, "Pay", 1),
        *[(n + 1, n, None, 1) for n in range(2, 10)],
    ]


def test_empty_tag_ids_override_tags_for_flag_but_not_cross_check(result):
    tag_variants = [
        {"tagIds": ["9037", 9037]},
        {"tagIds": [], "tags": [{"id": 9037}]},
        {"tags": [{"id": 9037}]},
    ]
    records = [
        time_record(1, **tags)
        for tags in [*tag_variants, tag_variants[0] | {"deleted": True}]
    ]
    pages = [make_timelog_page(1, records), make_timelog_page(2, [], pull_id=2)]
    assert result("tag_flag_cross_check", timelog_pages=pages) == [
        (1, 2, 3, True),
        (2, 0, 0, False),
    ]


def test_change_feed_compares_against_all_stored_versions(result):
    timelogs = entries(
        {},
        {},
        {},
        make_entry(8, 31),
        {"timelog_id": 1, "minutes": 5},
        {"timelog_id": 3},
    )
    incoming = [
        time_record(n, projectId=1, minutes=minutes)
        for n, minutes in [(1, 5), (2, 60), (2, 45), (4, 60)]
    ]
    columns = "timelog_id change_type old_rows old_minutes new_minutes"
    assert result(
        "timelog_change_feed",
        columns,
        timelogs=timelogs,
        timelog_pages=[make_timelog_page(1, incoming)],
    ) == [
        (2, "update", 1, 60, 45),
        (3, "delete", 2, 120, None),
        (4, "insert", 0, None, 60),
    ]


def test_join_coverage_counts_entry_in_multiple_categories(result):
    timelogs = entries(
        {"project_id": None, "minutes": 15},
        {"task_id": 1},
        {"project_id": 9, "minutes": None},
    )
    assert result(
        "timelog_join_coverage",
        timelogs=timelogs,
        tasks=make_tasks({"is_deleted": True}),
    ) == [
        ("missing_project", 2, 0.3, True),
        ("missing_task", 0, 0, False),
        ("no_task", 2, 0.3, False),
    ]


def test_activity_mapping_requires_exact_label_match(result):
    tasks = make_tasks(
        *[{"activity": label} for label in ("Filing", "filing", "", None, "New", "New")]
    )
    pages = make_activity_field_pages(
        {"id": "1", "label": "New"},
        {"id": "2", "label": "Unused"},
        {"id": "3", "label": "Audit"},
    )
    assert result(
        "unmapped_activities",
        tasks=tasks,
        lookup_pages=pages,
        activity_groups=ACTIVITY_GROUPS,
    ) == [("", False, 1), ("New", True, 2), ("Unused", True, 0), ("filing", False, 1)]


def test_color_drift_uses_last_non_empty_color(result):
    colors = [
        ("Filing", "#4461d7"),
        ("Filing", "#4ECD97"),
        ("Filing", ""),
        ("Audit", "#4461D7"),
        ("Advice", "#ABC"),
    ]
    pages = make_activity_field_pages(
        *[{"name": label, "color": color} for label, color in colors], "stray"
    )
    assert result(
        "activity_color_drift", lookup_pages=pages, activity_groups=ACTIVITY_GROUPS
    ) == [("Advice", "#ABC", "blue"), ("Filing", "green", "blue")]


def test_dangling_reference_audit_counts_occurrences_and_distinct_ids(result):
    tasks = make_tasks(
        {"assignee_user_ids": [1, 8, 8, 9], "parent_task_id": 2},
        {"project_id": 9, "is_deleted": True},
    )
    actual = result("dangling_reference_audit", tasks=tasks)
    assert len(actual) == 12 and [row for row in actual if row[1]] == [
        ("projects.owner_id", 4, 0, 0),
        ("tasks.assignee_user_ids", 4, 3, 2),
        ("tasks.parent_task_id", 1, 0, 0),
        ("tasks.project_id", 2, 1, 1),
    ]


def test_time_is_misplaced_from_the_day_after_archiving(result):
    timelogs = entries(
        make_entry(9, 30, project_id=4),
        make_billable_entry(80, project_id=4, task_id=1),
        {"task_id": 1, "minutes": 0},
    )
    tables = {"timelogs": timelogs, "tasks": make_tasks({"is_deleted": True})}
    assert result(
        "misplaced_time_audit", "project_id reason entries billable_revenue", **tables
    ) == [
        (4, reason, 1, 80)
        for reason in ("after_archive", "deleted_task", "task_on_other_project")
    ]


def test_budget_attainment_is_ratio_of_sums_over_months_with_logged_time(result):
    budget = {
        "category_name": "Monthly Close",
        "budget_type": "FINANCIAL",
        "budget_capacity": 100,
    }
    tables = {
        "projects": [PAYROLL | budget | {"start_date": date(2026, 7, 31)}],
        "timelogs": entries(
            *[
                make_entry(month) | make_billable_entry(rate)
                for month, rate in [(6, 40), (7, 50), (9, 250), (11, 999)]
            ]
        ),
    }
    expected = {
        "last_month": (1, 0, 250, 100, 2.5),
        "last_quarter": (2, 0, 300, 200, 1.5),
    }
    expected["year_to_date"] = (3, 1, 340, 200, 1.7)
    assert result("client_budget_attainment", **tables) == [
        (period, client, *metrics)
        for period, metrics in expected.items()
        for client in (None, "Acme")
    ]


def test_hours_roll_up_one_level(result):
    tasks = make_tasks(
        {"name": "Top"},
        {"name": "Mid", "parent_task_id": 1},
        {"parent_task_id": 2},
        {"parent_task_id": 9},
    )
    timelogs = entries(
        make_billable_entry(10, task_id=1),
        *[{"task_id": task_id} for task_id in (2, 2, 3, 4, 9, None)],
    )
    columns = "rollup_task_id rollup_task_name task_count logged_hours billable_revenue"
    assert result(
        "rollup_task_month_hours", columns, tasks=tasks, timelogs=timelogs
    ) == [
        (None, None, 0, 2, 0),
        (1, "Top", 2, 3, 10),
        (2, "Mid", 1, 1, 0),
        (4, None, 1, 1, 0),
    ]


def test_close_effort_is_split_at_month_boundaries(result):
    names = [
        "Close 2026-08",
        "Close 2026-08",
        "Close 2026-13",
        "close 2026-08",
        "Close 2026-08\n",
    ]
    tables = {
        "projects": [PAYROLL | {"category_name": "Monthly Close"}],
        "tasks": make_tasks(
            *[{"tasklist_name": name, "estimate_minutes": 60} for name in names]
        ),
        "timelogs": entries(
            *[
                make_entry(*month_day, task_id=1)
                for month_day in [(8, 31), (9, 1), (9, 30), (10, 1)]
            ]
        ),
    }
    assert result("close_effort_spread", **tables) == [
        (1, "Close 2026-08", date(2026, 8, 1), 2, 2, 4, 1, 2, 1, 2, True)
    ]


def test_months_late_uses_local_timezone(result):
    timelogs = entries(
        make_entry(8, created_at=instant("2026-09-01T03:59")),
        make_entry(9, created_at=instant("2026-08-15")),
        make_entry(8, created_at=instant("2026-09-01T04:00")),
        make_entry(
            6,
            created_at=instant("2026-09-15"),
            updated_at=instant("2026-06-15"),
            minutes=None,
        ),
        make_entry(1),
    )
    assert result("late_change_window_sizing", timelogs=timelogs) == [
        (0, 2, 2, 0.5, 2),
        (1, 1, 1, 0.75, 1),
        (3, 1, 0, 1, 0),
    ]


def test_entry_can_be_both_logged_and_edited_by_others(result):
    user_ids = [(1, 2, 9), (1, 2, 1), (1, 1, None), (None, 2, 2)]
    timelogs = entries(
        *[
            dict(zip(("user_id", "logged_by_user_id", "edited_by_user_id"), ids))
            for ids in user_ids
        ]
    )
    assert result(
        "entries_changed_by_others",
        "action actor_id actor_name entries hours",
        timelogs=timelogs,
    ) == [("edited", 9, None, 1, 1), ("logged", 2, "abe Birch", 2, 2)]


def test_rate_check_breaks_ties_by_lowest_rate_and_flags_cents_at_50x(result):
    user_entries = [
        make_billable_entry(5000, user_id=1),
        make_billable_entry(4999, user_id=1, minutes=180),
        make_billable_entry(None, user_id=1),
    ]
    timelogs = entries(
        *user_entries,
        make_billable_entry(10, user_id=2),
        make_billable_entry(None),
        make_billable_entry(7, minutes=0),
    )
    assert result("billable_rate_check", timelogs=timelogs) == [
        (None, None, 1, 1, None, None, None, 0),
        (1, 100, 3, 1, 4999, 4999.25, 49.9925, 1),
        (2, 0, 1, 0, 10, 10, None, 0),
    ]


def test_margins_include_the_cost_of_unbilled_time(result):
    timelogs = entries(
        make_entry(9, 30, cost_rate=30) | make_billable_entry(200),
        make_entry(7, cost_rate=20, billable_rate=99),
        make_entry(10),
        make_billable_entry(5, project_id=3),
    )
    assert result("client_margin_by_quarter", timelogs=timelogs) == [
        ("Acme", "2026-Q3", 200, 50, 0, 150, 0.75),
        ("Acme", "2026-Q4", 0, 0, 1, 0, None),
    ]


def test_rolling_billable_share_spans_four_calendar_weeks(result):
    timelogs = entries(
        make_entry(9, 12, is_billable=True),
        *[make_entry(9, 27, project_id=project_id) for project_id in (1, 2, 3)],
        make_entry(10, 4, task_id=7001, is_billable=True),
    )
    assert result("user_weekly_time_mix", timelogs=timelogs) == [
        (None, date(2026, 9, 6), 0, 0, 1, 0, 0, 1, 1, 1),
        (None, date(2026, 9, 27), 0, 1, 0, 1, 1, 3, 0, 0.25),
        (None, date(2026, 10, 4), 1, 0, 0, 0, 0, 1, None, 0),
    ]


def test_null_scope_flag_is_not_treated_as_false(result):
    out_of_scope = {"is_out_of_scope": True, "minutes": 30}
    timelogs = entries(
        out_of_scope | make_billable_entry(100),
        out_of_scope | {"billable_rate": 100},
        {"is_out_of_scope": False},
        {},
        {},
    )
    assert result("out_of_scope_work", timelogs=timelogs) == [
        ("Acme", date(2026, 10, 1), 2, 1, 1, 2, 50, 0.5)
    ]


def test_estimate_variance_excludes_unestimated_tasks(result):
    subtasks = [
        {"parent_task_id": 1, "estimate_minutes": minutes} for minutes in (120, 0)
    ]
    tasks = make_tasks(
        {"name": "Top", "is_deleted": True},
        *subtasks,
        {"project_id": 9},
        {"project_id": 4},
    )
    timelogs = entries(*[{"task_id": task_id} for task_id in (1, 2, 3, 3)])
    assert result("rollup_estimate_vs_actual", tasks=tasks, timelogs=timelogs) == [
        (1, "Top", 2, 1, 2, 3, -1, 0.5),
        (4, None, 1, 0, 0, 0, None, None),
    ]


def test_remaining_work_is_split_among_distinct_assignees(result):
    tasks = make_tasks(
        {
            "assignee_user_ids": [1, 9, 9],
            "estimate_minutes": 240,
            "due_date": date(2026, 10, 13),
        },
        {
            "assignee_user_ids": [1],
            "estimate_minutes": 30,
            "due_date": date(2026, 10, 14),
        },
        {},
        {"assignee_user_ids": [2], "status": "completed"},
        {"assignee_user_ids": [2], "project_id": 4},
    )
    assert result(
        "assignee_open_workload",
        tasks=tasks,
        timelogs=entries({"task_id": 1}, {"task_id": 2}),
    ) == [
        (None, None, 1, 0, 1, 0),
        (1, "Zoe Ash", 2, 1, 0, 1.5),
        (9, None, 1, 1, 0, 1.5),
    ]
