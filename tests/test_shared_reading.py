"""Tests that reports sharing inputs avoid recomputation and match their standalone results."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from tests.support import assert_tables_equal, capture_job_ids, get_query_plan
from worklens import Settings, Warehouse, schemas
from worklens.operators import lookup
from worklens.operators.frames import run_concurrently_ordered
from worklens.plans import drills
from worklens.plans.publish import REPORTS, run_publish, with_shared_totals
from worklens.plans.run import Run
from worklens.sources.tables import open_tables


def test_timelogs_are_sampled_once_for_all_reports(
    shuffling_spark, awkward, monkeypatch
):
    sampled_files = []
    original_hot_keys = lookup.hot_keys

    def hot_keys_spy(df, keys):
        sampled_files.extend(
            path.rpartition("/")[2] for path in df.inputFiles() if keys
        )
        return original_hot_keys(df, keys)

    monkeypatch.setattr(lookup, "hot_keys", hot_keys_spy)
    tables = with_shared_totals(open_tables(shuffling_spark, awkward))
    run_concurrently_ordered(
        shuffling_spark,
        *[partial(report, shuffling_spark, tables) for report in REPORTS.values()],
    )
    assert (
        sampled_files.count("timelogs.parquet"),
        sampled_files.count("projects.parquet"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "name", ["timelog_detail", "task_review", "user_daily_time_split"]
)
def test_rebuilding_report_skips_planning_jobs_and_project_scan(
    shuffling_spark, awkward, name
):
    build_report = partial(
        REPORTS[name],
        shuffling_spark,
        with_shared_totals(open_tables(shuffling_spark, awkward)),
    )
    assert capture_job_ids(shuffling_spark, build_report) and not capture_job_ids(
        shuffling_spark, build_report
    )
    assert "projects.parquet" not in get_query_plan(build_report())


def test_collecting_metrics_at_second_timestamp_runs_no_extra_jobs(
    shuffling_spark, awkward, tmp_path
):
    warehouse = Warehouse(shuffling_spark, str(tmp_path))
    now = Settings().now
    warehouse.adopt(awkward, schemas.WAREHOUSE_SCHEMAS)
    reports = {
        name: REPORTS[name] for name in ("user_daily_time_split", "data_freshness")
    }
    run_publish(Run(warehouse, open_tables(shuffling_spark, awkward)), reports)
    collect_once = partial(drills._collect_report_metrics, warehouse, synced=now)
    collect_twice = partial(collect_once, later=now + timedelta(hours=19))
    assert len(capture_job_ids(shuffling_spark, collect_twice)) == len(
        capture_job_ids(shuffling_spark, collect_once)
    )


def test_shared_and_standalone_reports_match_with_duplicate_ids_and_null_keys(
    spark, shuffling_spark, folder_with
):
    project = {
        "project_id": 1,
        "category_name": "Payroll",
        "client_name": "Acme",
        "company_id": 3,
        "owner_id": 2,
    }
    task = {"task_id": 5, "project_id": 1, "assignee_user_ids": [2, None]}
    entry = {
        "timelog_id": 1,
        "task_id": 5,
        "project_id": 1,
        "user_id": 2,
        "minutes": 180,
        "hours": 3.0,
    }
    data_dir = folder_with(
        projects=[project, project, {"project_id": 2}],
        tasks=[task, task, {"task_id": 6, "parent_task_id": 5}],
        people=[{"user_id": 2, "full_name": "Sam Lee"}, {"user_id": 3}],
        timelogs=[
            entry,
            entry,
            {"timelog_id": 2, "minutes": 30},
            {"timelog_id": 3, "project_id": 9},
        ],
    )
    tables = with_shared_totals(open_tables(shuffling_spark, data_dir))

    def assert_matches_standalone(report) -> None:
        assert_tables_equal(
            report(shuffling_spark, tables), report(spark, data_dir).toArrow()
        )

    run_concurrently_ordered(
        spark,
        *[partial(assert_matches_standalone, report) for report in REPORTS.values()],
    )
