from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support import instant, collect_sorted_rows, run_sql, get_sample_dir
from worklens.analytics import clients, recurrence, sketches, timesheets

EXACT_DISTINCT_SQL = """
    SELECT category_name, period, count(*), count(DISTINCT user_id), count(DISTINCT task_id), count(DISTINCT project_id)
    FROM (
        SELECT *, unnest([strftime(log_date, '%Y-%m'), year(log_date) || '-Q' || quarter(log_date), 'all']) AS period
        FROM timelogs LEFT JOIN (SELECT DISTINCT project_id, category_name FROM projects) USING (project_id)
        WHERE minutes > 0
    ) GROUP BY ALL
"""
ENTRY_DURATIONS_SQL = """
    SELECT activity, date_trunc('month', log_date)::DATE, list(minutes ORDER BY minutes)
    FROM timelogs LEFT JOIN tasks USING (task_id) WHERE minutes > 0 AND task_id IS DISTINCT FROM 7001 GROUP BY ALL
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_sample_dir("sf0.1")


def query_exact_results(folder: str, query: str) -> dict:
    return {
        row[:2]: row[2:]
        for row in zip(
            *[column.to_pylist() for column in run_sql(folder, query).columns]
        )
    }


def test_distinct_estimates_are_close_to_exact_counts(spark, folder):
    expected = query_exact_results(folder, EXACT_DISTINCT_SQL)
    rows = collect_sorted_rows(sketches.approx_distinct_activity(spark, folder))
    assert len(rows) == len(expected)
    for category, period, entry_count, *estimates in rows:
        exact_entry_count, *distinct_counts = expected[category, period]
        assert entry_count == exact_entry_count
        for estimate, count in zip(estimates, distinct_counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    expected = query_exact_results(folder, ENTRY_DURATIONS_SQL)
    rows = collect_sorted_rows(sketches.approx_entry_quantiles(spark, folder))
    assert len(rows) == len(expected)
    for (
        activity,
        month,
        entry_count,
        long_entry_count,
        max_duration,
        *estimates,
    ) in rows:
        (durations,) = expected[activity, month]
        assert (entry_count, long_entry_count, max_duration) == (
            len(durations),
            sum(duration > 120 for duration in durations),
            durations[-1],
        )
        assert estimates == sorted(estimates) and set(estimates) <= set(durations)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert bisect_left(durations, estimate) / entry_count <= quantile + 0.005
            assert bisect_right(durations, estimate) / entry_count >= quantile - 0.005


def test_detects_overlaps_across_midnight_and_ignores_adjacent_and_duplicate_entries(
    spark, folder_with
):
    intervals = [
        (1, "01T09:00", 60),
        (2, "01T10:00", 60),
        (2, "01T10:00", 60),
        (3, "02T23:30", 90),
        (4, "03T00:15", 30),
        (5, "03T00:30", 60),
    ]
    timelogs = [
        {
            "timelog_id": timelog_id,
            "user_id": 1,
            "logged_at": instant(f"2026-10-{start}"),
            "minutes": minutes,
        }
        for timelog_id, start, minutes in intervals
    ]
    assert collect_sorted_rows(
        timesheets.overlapping_time(spark, folder_with(timelogs=timelogs))
    ) == [(1, None, date(2026, 10, 3), 150, 90, 60, 3)]


def test_only_overlapping_duplicate_entries_count_as_surplus(spark, folder_with):
    entries = [
        *[
            (1, None, "09:00"),
            (2, "", "09:00"),
            (2, "", "09:00"),
            (3, "", "09:29"),
            (4, "", "09:59"),
        ],
        *[(5, "two sittings", "09:00"), (6, "two sittings", "14:00")],
        *[(7, "no start", None), (8, "no start", None)],
        *[(9, "loaded twice", "09:00")] * 2,
    ]
    base_timelog = {"user_id": 1, "minutes": 30}
    timelogs = [
        base_timelog
        | {
            "timelog_id": n,
            "description": text,
            "logged_at": start and instant(f"2026-10-01T{start}"),
        }
        for n, text, start in entries
    ]
    duplicates_df = timesheets.double_entered_time(
        spark, folder_with(timelogs=timelogs)
    )
    assert collect_sorted_rows(
        duplicates_df,
        "first_timelog_id",
        "last_timelog_id",
        "entries",
        "kind",
        "surplus_hours",
    ) == [
        (1, 4, 4, "repeated", 1),
        (5, 6, 2, "look_alike", 0),
        (7, 8, 2, "look_alike", 0),
    ]


def test_budget_pace_projects_rest_of_month_from_history_and_includes_idle_clients(
    spark, folder_with
):
    budget = {
        "category_name": "Monthly Close",
        "budget_type": "FINANCIAL",
        "budget_capacity": 1000,
    }
    base_timelog = {
        "timelog_id": 1,
        "project_id": 0,
        "minutes": 60,
        "is_billable": True,
        "billable_rate": 300,
    }
    days = [(6, 30), (7, 13), (8, 14), (9, 30), (10, 13), (10, 14)]
    folder = folder_with(
        projects=[
            {"project_id": n, "client_name": name, **budget}
            for n, name in enumerate(["Acme", "Idle"])
        ],
        timelogs=[base_timelog | {"log_date": date(2026, *day)} for day in days],
    )
    pace_df = clients.client_budget_pace(spark, folder)
    assert collect_sorted_rows(
        pace_df, "client_name", "revenue_so_far", "usual_so_far", "projected_ratio"
    ) == [("Acme", 300, 100, 0.5), ("Idle", 0, 0, 0)]


def test_series_lapses_when_next_task_is_overdue_and_no_task_is_open(
    spark, folder_with
):
    due_days = {1: [1, 7], 2: [2, 8], 3: [1, 1], 4: [1, 2], 5: [None, None]}
    completed_tasks = [
        {
            "sequence_id": sequence_id,
            "status": "completed",
            "due_date": day and date(2026, 10, day),
        }
        for sequence_id, days in due_days.items()
        for day in days
    ]
    incomplete_tasks = [{"sequence_id": 4}, {"sequence_id": 1, "is_deleted": True}]
    tasks = [
        {"task_id": task_id, "project_id": 5, **task}
        for task_id, task in enumerate(completed_tasks + incomplete_tasks)
    ]
    lapsed_df = recurrence.lapsed_recurring_series(
        spark, folder_with(tasks=tasks, projects=[{"project_id": 5}])
    )
    assert collect_sorted_rows(
        lapsed_df, "sequence_id", "usual_gap_days", "days_lapsed"
    ) == [(1, 6, 1)]


def test_gaps_skip_weekends_and_include_users_without_timelogs(spark, folder_with):
    days = [date(2026, 6, 28), date(2026, 7, 2), date(2026, 7, 8), date(2026, 10, 10)]
    folder = folder_with(
        people=[
            {"user_id": 1},
            {"user_id": 2},
            {"user_id": 3, "is_deleted": True},
            {"user_id": 4},
        ],
        user_minimums=[
            {"user_id": n, "min_bill": hours}
            for n, hours in [(1, 9), (2, 0), (2, 9), (3, 9), (4, 0)]
        ],
        timelogs=[
            {"timelog_id": 1, "user_id": 1, "log_date": day, "minutes": 5}
            for day in days
        ],
    )
    assert collect_sorted_rows(
        timesheets.timesheet_gaps(spark, folder).drop("full_name")
    ) == [
        (1, date(2026, 7, 3), date(2026, 7, 7), 3, False),
        (1, date(2026, 7, 9), date(2026, 10, 8), 66, False),
        (2, date(2026, 6, 29), date(2026, 10, 13), 77, True),
    ]
