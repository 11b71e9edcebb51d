"""Boundary tests for report business rules, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import collect_by_key, instant, collect_sorted_rows, get_sample_dir
from worklens import Settings
from worklens.reports import clients, detail, exceptions, staff
from worklens.reports.freshness import data_freshness

ACTIVITY_GROUP = {
    "activity": "Filing",
    "activity_group": "Tax & Co",
    "ag_sort": 1,
    "activity_sort": 10,
    "color": "blue",
}
BUDGETED_PROJECT = {
    "client_name": "Acme",
    "category_name": "Monthly Close",
    "budget_type": "FINANCIAL",
}


def entries(*rows: dict) -> list[dict]:
    return [
        {"timelog_id": timelog_id, "minutes": 60, **row}
        for timelog_id, row in enumerate(rows)
    ]


def make_billable_entry(day: date, hours: int, **overrides) -> dict:
    return {
        "log_date": day,
        "minutes": hours * 60,
        "hours": hours,
        "is_billable": True,
        "billable_rate": 100,
        **overrides,
    }


def test_activity_group_precedence_is_pto_lookup_internal_missing(spark, folder_with):
    data_dir = folder_with(
        activity_groups=[ACTIVITY_GROUP],
        projects=[{"project_id": 1, "company_id": 501}] * 2,
        tasks=[
            {"task_id": n, "activity": name}
            for n, name in [(7001, "Filing"), (2, "Filing"), (3, "filing")]
        ],
        timelogs=entries(
            *[{"task_id": task_id, "project_id": 1} for task_id in (7001, 2, 3, None)],
            {"task_id": 99},
        ),
    )
    assert collect_sorted_rows(
        detail.timelog_detail(spark, data_dir),
        "timelog_id",
        "activity_group",
        "ag_sort",
        "color",
    ) == [
        (0, "PTO", 970, None),
        (1, "Tax & Co", 1, "blue"),
        (2, None, None, None),
        (3, "Internal", 980, None),
        (4, "Missing", 999, None),
    ]


def test_task_review_keeps_orphans_and_rolls_up_one_level(spark, folder_with):
    tasks = [
        {"task_id": 1, "is_deleted": True},
        {"task_id": 2, "name": "child", "parent_task_id": 1},
        {"task_id": 3, "name": "grandchild", "parent_task_id": 2, "project_id": 99},
        {"task_id": 4, "name": "lost", "parent_task_id": 99},
        {"task_id": 5, "project_id": 1},
    ]
    data_dir = folder_with(
        tasks=tasks, projects=[{"project_id": 1, "archived_at": instant("2026-02-01")}]
    )
    assert collect_sorted_rows(
        detail.task_review(spark, data_dir),
        "task_id",
        "rollup_task_id",
        "rollup_task_name",
    ) == [(2, 1, None), (3, 2, "child"), (4, 4, "lost")]


def test_long_entries_exceed_threshold_and_exclude_pto(spark, folder_with):
    data_dir = folder_with(
        timelogs=entries(
            {"hours": 2.0}, {"hours": 2.0167}, {"hours": 8.0, "task_id": 7001}, {}
        )
    )
    assert collect_sorted_rows(
        exceptions.exception_long_time_entries(spark, data_dir), "timelog_id"
    ) == [(1,)]
    custom_settings = Settings(long_entry_hours=4, leave_task_id=1)
    assert collect_sorted_rows(
        exceptions.exception_long_time_entries(spark, data_dir, custom_settings),
        "timelog_id",
    ) == [(2,)]


def test_estimate_exemption_requires_exempt_tasklist_and_category(spark, folder_with):
    cases = [(1, "HR Advisory"), (1, None), (2, "HR Advisory")]
    data_dir = folder_with(
        projects=[
            {"project_id": 1, "category_name": "Non-Monthly"},
            {"project_id": 2, "category_name": "Payroll"},
        ],
        tasks=[
            {"task_id": n, "project_id": project_id, "tasklist_name": name}
            for n, (project_id, name) in enumerate(cases)
        ],
    )
    assert collect_sorted_rows(
        exceptions.exception_missing_estimate(spark, data_dir), "task_id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "today, actual_days, hours",
    [
        (11, 0, [6, 6, 6, 6, 6]),
        (12, 0, [6, 6, 6, 6, 6]),
        (13, 1, [5, 6, 6, 6, 7]),
        (14, 2, [5, 0, 6, 6, 13]),
        (15, 3, [5, 0, 12, 6, 7]),
        (16, 4, [5, 0, 12, 14, 0]),
        (17, 5, [5, 0, 12, 14, 3]),
    ],
    ids=["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"],
)
def test_weekly_hours_are_projected_from_any_day_of_week(
    spark, folder_with, today, actual_days, hours
):
    hours_by_day = {11: 1, 12: 4, 14: 12, 15: 14, 16: 1, 17: 2}
    data_dir = folder_with(
        people=[{"user_id": 1, "user_rate": 100}],
        user_minimums=[{"user_id": 1, "min_bill": 30}],
        timelogs=entries(
            *[
                make_billable_entry(date(2026, 10, day), daily_hours, user_id=1)
                for day, daily_hours in hours_by_day.items()
            ]
        ),
    )
    # Use late evening in the reporting time zone, when the UTC date is already the next day.
    report_df = staff.user_weekly_billable_hours(
        spark, data_dir, Settings(now=instant(f"2026-10-{today + 1}T03:00"))
    )
    rows = collect_sorted_rows(
        report_df, "week_start", "day_order", "value_type", "hours", "billable_revenue"
    )
    assert len({row[:2] for row in rows}) == len(rows) == 16 * 5
    value_types = ["actual"] * actual_days + [
        "minimum",
        "minimum",
        "minimum",
        "minimum",
        "plug",
    ][actual_days:]
    assert [row[2:] for row in rows[-5:]] == [
        (value_type, daily_hours, daily_hours * 100)
        for value_type, daily_hours in zip(value_types, hours)
    ]


def test_projected_revenue_is_null_without_user_rate(spark, folder_with):
    data_dir = folder_with(
        people=[{"user_id": 1}], user_minimums=[{"user_id": 1, "min_bill": 30}]
    )
    report_df = staff.user_weekly_billable_hours(spark, data_dir).select(
        "value_type", "hours", "billable_revenue"
    )
    assert collect_sorted_rows(report_df.distinct()) == [
        ("actual", 0, 0),
        ("minimum", 6, None),
        ("plug", 18, None),
    ]


def test_budget_applies_from_history_start_through_current_month(spark, folder_with):
    days = [
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 3, 31),
        date(2026, 10, 31),
        date(2026, 11, 1),
    ]
    short_project_dates = {
        "start_date": date(2026, 3, 10),
        "end_date": date(2026, 3, 11),
        "archived_at": instant("2026-04-01"),
    }
    data_dir = folder_with(
        projects=[
            {"project_id": 1, "budget_capacity": 500, **BUDGETED_PROJECT},
            {
                "project_id": 2,
                "budget_capacity": 40,
                **BUDGETED_PROJECT,
                **short_project_dates,
            },
        ],
        timelogs=entries(*[make_billable_entry(day, 1, project_id=1) for day in days]),
    )
    assert collect_sorted_rows(
        clients.client_month(spark, data_dir), "month_label", "monthly_budget"
    ) == [
        ("2025-12", 0),
        ("2026-01", 500),
        ("2026-03", 540),
        ("2026-10", 500),
        ("2026-11", 0),
    ]


def test_client_revenue_pivots_by_activity_group_and_sums_to_total(spark, folder_with):
    august = date(2026, 8, 3)
    logged_hours = [(1, 1, 30), (1, 2, 21), (1, None, 9), (2, 1, 59)]
    data_dir = folder_with(
        activity_groups=[ACTIVITY_GROUP],
        projects=[
            {"project_id": 1, "client_name": "At the limit"},
            {"project_id": 2, "client_name": "Below it"},
        ],
        tasks=[
            {"task_id": 1, "activity": "Filing"},
            {"task_id": 2, "activity": "Unlisted"},
        ],
        timelogs=entries(
            *[
                make_billable_entry(
                    august, hours, project_id=project_id, task_id=task_id
                )
                for project_id, task_id, hours in logged_hours
            ]
        ),
    )
    report_df = clients.client_activity_analysis(spark, data_dir)
    assert report_df.columns[-3:] == [
        "avg_revenue_tax_co",
        "avg_revenue_missing",
        "avg_revenue_ungrouped",
    ]
    assert collect_sorted_rows(
        report_df, "client_name", "avg_monthly_revenue", *report_df.columns[-3:]
    ) == [("At the limit", 2000, 1000, 300, 700)]


@pytest.mark.parametrize("groups", [["A B", "a-b"], ["&"], ["Ungrouped"], ["missing"]])
def test_rejects_groups_with_empty_or_conflicting_column_names(groups):
    with pytest.raises(ValueError, match="no column name"):
        clients.build_group_column_names(groups)


def test_time_split_reconciles_with_source_totals(spark):
    data_dir = get_sample_dir("sf0.01")
    report_totals_df = staff.user_daily_time_split(spark, data_dir).selectExpr(
        "sum(time_entry_count)",
        "sum(pto_hours + internal_hours + client_billable_hours + cnb_hours + no_client_hours)",
    )
    source_totals_df = spark.read.parquet(f"{data_dir}/timelogs.parquet").selectExpr(
        "count(*)", "sum(minutes) / 60"
    )
    assert tuple(report_totals_df.first()) == pytest.approx(
        tuple(source_totals_df.first())
    )


@pytest.mark.parametrize(
    "synced_at, is_stale",
    [("2026-10-14T08:30:01", False), ("2026-10-14T08:30:00", True)],
)
def test_freshness_uses_least_recently_synced_table(
    spark, folder_with, synced_at, is_stale
):
    data_dir = folder_with(
        people=[{"user_id": 1, "synced_at": instant(synced_at)}],
        timelogs=entries(
            {"synced_at": instant("2026-01-01")}, {"synced_at": instant("2026-10-15")}
        ),
    )
    row = collect_by_key(data_freshness(spark, data_dir), "tables_reporting")[2]
    assert (row["is_stale"], row["last_updated_label"]) == (
        is_stale,
        "Oct 14, 2026 at 04:30 AM",
    )
