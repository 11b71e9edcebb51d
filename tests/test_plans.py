"""Tests for the physical plan properties that let reports scale to tables of any size."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.support import (
    assert_tables_equal,
    instant,
    get_query_plan,
    collect_sorted_rows,
    create_session_with_options,
)
from worklens import Warehouse, schemas
from worklens.catalog import QUERIES
from worklens.operators import lookup
from worklens.operators.sizes import estimate_input_bytes
from worklens.periods import DateWindow
from worklens.plans.publish import REPORTS, with_shared_totals
from worklens.sources.tables import open_tables
from worklens.storage.scratch import materialize


def find_timelog_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "timelogs.parquet" in node
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_in_jvm_and_use_only_equi_joins(spark, awkward, name):
    assert not re.findall(
        "Cartesian|NestedLoop|Python|ExistingRDD|Window",
        get_query_plan(QUERIES[name](spark, awkward)),
    )


@pytest.mark.parametrize(
    "name", ["client_month", "client_margin_by_quarter", "timelog_join_coverage"]
)
def test_pre_aggregated_joins_do_not_require_broadcast(shuffling_spark, awkward, name):
    assert "Broadcast" not in get_query_plan(QUERIES[name](shuffling_spark, awkward))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("exception_long_time_entries", "GreaterThan(hours,2.0)"),
        ("exception_time_without_task", "GreaterThanOrEqual(log_date,2026-07-01)"),
        ("client_activity_analysis", "LessThan(log_date,2026-10-01)"),
        ("user_weekly_billable_hours", "GreaterThanOrEqual(log_date,2026-06-28)"),
        ("client_budget_attainment", "GreaterThanOrEqual(log_date,2026-01-01)"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, shuffling_spark, awkward, name, pushed
):
    for session in (spark, shuffling_spark):
        scans = find_timelog_scans(get_query_plan(QUERIES[name](session, awkward)))
        assert scans and all(pushed in scan and "tag_ids" not in scan for scan in scans)


def test_task_review_does_not_shuffle_descriptions_or_assignee_lists(
    shuffling_spark, awkward
):
    nodes = get_query_plan(QUERIES["task_review"](shuffling_spark, awkward)).split(
        "\n\n"
    )
    shuffles = [node for node in nodes if ") Exchange" in node]
    assert shuffles and not any(
        re.search(r"\b(description|assignee_user_ids)#", node) for node in shuffles
    )


def test_only_subtasks_are_shuffled_for_parent_join(spark, shuffling_spark, awkward):
    def get_parent_filters(session) -> list[list[str]]:
        nodes = get_query_plan(QUERIES["task_review"](session, awkward)).split("\n\n")
        scans = [
            node for node in nodes if "Scan parquet" in node and "web_link" in node
        ]
        return sorted(re.findall(r"(\w+)\(parent_task_id\)", scan) for scan in scans)

    assert get_parent_filters(shuffling_spark) == [["IsNotNull"], ["IsNull"]]
    assert get_parent_filters(spark) == [[]]


def test_task_review_preserves_duplicate_ids_and_null_keys_with_either_join_strategy(
    spark, shuffling_spark, folder_with
):
    subtask = {
        "task_id": 2,
        "project_id": 1,
        "parent_task_id": 1,
        "description": "",
        "assignee_user_ids": [7, None],
    }
    data_dir = folder_with(
        projects=[
            {"project_id": 1, "name": "Open"},
            {"project_id": 2, "archived_at": instant("2026-01-01")},
        ],
        tasks=[
            {"task_id": 1, "project_id": 1, "name": "First", "description": "Notes"},
            {"task_id": 1, "project_id": 2, "name": "Second"},
            subtask,
            subtask,
            {"task_id": 3, "parent_task_id": 9},
            {"task_id": 0, "project_id": 1},
        ],
        timelogs=[
            {"timelog_id": 1, "task_id": 2, "minutes": 30},
            {"timelog_id": 2, "minutes": 30},
        ],
    )
    columns = (
        "task_id",
        "project_name",
        "parent_task_name",
        "has_description",
        "assignee_count",
        "logged_hours",
    )
    for session in (spark, shuffling_spark):
        tables = open_tables(session, data_dir)
        tasks_df = tables["tasks"].replace(0, None, "task_id")
        assert collect_sorted_rows(
            QUERIES["task_review"](session, tables.replacing(tasks=tasks_df)), *columns
        ) == [
            (None, "Open", None, False, 0, 0),
            (1, "Open", None, True, 0, 0),
            *[(2, "Open", "First", False, 2, 0.5)] * 2,
            *[(2, "Open", "Second", False, 2, 0.5)] * 2,
            (3, None, None, False, 0, 0),
        ]
        assert QUERIES["task_review"](session, folder_with()).isEmpty()


@pytest.fixture(scope="module")
def by_month(spark, awkward, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("by-month")))
    dates_df = spark.range(1, 13).selectExpr("make_date(2026, id, 15) AS log_date")
    template_df = open_tables(spark, awkward)["timelogs"].drop("log_date").limit(1)
    table = warehouse.table("timelogs")
    table.replace(table.stage(dates_df.join(template_df), schemas.TIMELOGS))
    warehouse.adopt(awkward, schemas.WAREHOUSE_SCHEMAS)
    return warehouse


@pytest.mark.parametrize(
    "name, first, last",
    [
        ("exception_time_without_task", 7, 12),
        ("client_activity_analysis", 7, 9),
        ("user_weekly_billable_hours", 6, 10),
        ("timesheet_gaps", 6, 10),
        ("client_budget_pace", 7, 10),
        ("client_budget_attainment", 1, 10),
    ],
)
def test_queries_prune_month_partitions(spark, by_month, name, first, last):
    files = " ".join(QUERIES[name](spark, by_month.tables()).inputFiles())
    assert sorted(map(int, re.findall(r"part_month=2026-(\d+)", files))) == list(
        range(first, last + 1)
    )


def test_single_month_timelog_detail_uses_two_date_filtered_scans(
    shuffling_spark, awkward, monkeypatch
):
    plans, original_hot_keys = [], lookup.hot_keys
    monkeypatch.setattr(
        lookup,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    monkeypatch.setattr(
        lookup,
        "hot_keys",
        lambda df, keys: plans.append(get_query_plan(df))
        or original_hot_keys(df, keys),
    )
    october_tables = open_tables(shuffling_spark, awkward).during(
        DateWindow.month(date(2026, 10, 1))
    )
    plans.append(
        get_query_plan(QUERIES["timelog_detail"](shuffling_spark, october_tables))
    )
    scans = [scan for plan in plans for scan in find_timelog_scans(plan)]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(log_date,2026-10-01)" in scan for scan in scans
    )


@pytest.mark.parametrize("groups_fit", [False, True])
def test_selecting_only_hours_from_timelog_detail_avoids_shuffle(
    spark, awkward, groups_fit
):
    threshold = (
        estimate_input_bytes(open_tables(spark, awkward)["activity_groups"])
        if groups_fit
        else -1
    )
    session = create_session_with_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    )
    report_df = QUERIES["timelog_detail"](
        session, with_shared_totals(open_tables(session, awkward))
    )
    assert not re.findall(
        r"\) Exchange|tasks\.parquet", get_query_plan(report_df.select("hours"))
    )
    assert_tables_equal(report_df, QUERIES["timelog_detail"](spark, awkward).toArrow())


def test_duplicate_task_still_fans_out_when_selecting_only_hours(
    shuffling_spark, folder_with
):
    data_dir = folder_with(
        timelogs=[{"timelog_id": 1, "task_id": 5, "hours": 3.0}],
        tasks=[{"task_id": 5}] * 2,
    )
    tables = with_shared_totals(open_tables(shuffling_spark, data_dir))
    assert (
        collect_sorted_rows(
            QUERIES["exception_long_time_entries"](shuffling_spark, tables), "hours"
        )
        == [(3.0,)] * 2
    )
