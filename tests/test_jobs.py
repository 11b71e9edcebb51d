"""Tests for job behavior on invalid input and interrupted runs. All failures are simulated."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from tests.support import (
    instant,
    make_page,
    collect_sorted_rows,
    make_timelog_page,
    time_record,
)
from worklens import Settings, Tables, schemas
from worklens.audits.scope import task_drop_accounting
from worklens.plans import maintenance, publish, stages, sync, task_history
from worklens.plans.backfill import run_backfill
from worklens.plans.drills import SimulatedCrash, reports_follow_sync
from worklens.plans.findings import read_findings
from worklens.plans.run import Run, run_checks
from worklens.sources.tables import open_tables

ACTIVE_PROJECT = make_page(1, "projects", [{"id": 5, "status": "active"}])
ONE_TASK = make_page(1, "tasks", [{"id": 1, "projectId": 5}])
LOOKUP_CSV_TEMPLATE = (
    "activity_group,ag_sort,activity,activity_sort,color\nTax,1,{},10,blue"
)


@pytest.fixture
def run_over(spark, warehouse, folder_with):
    """Return a factory that seeds the given warehouse tables and builds a Run over the given landing tables."""

    def make_run(**tables) -> Run:
        folder = folder_with(**tables)
        warehouse.adopt(folder, schemas.WAREHOUSE_SCHEMAS)
        return Run(warehouse, open_tables(spark, folder))

    return make_run


def read_stored_ids(warehouse, table_name: str) -> list:
    df = warehouse.table(table_name).read()
    return [value for (value,) in collect_sorted_rows(df, df.columns[0])]


def test_projects_failure_skips_tasks_but_runs_people_timelogs_and_audits(
    spark, warehouse, run_over
):
    run = run_over(
        projects=[{"project_id": 9}],
        tasks=[{"task_id": 9}],
        entity_pages=[
            make_page(1, "projects", None),
            make_page(2, "people", [{"id": 1, "userRate": "n/a"}, {}]),
        ],
        task_pages=[ONE_TASK],
        timelog_pages=[make_timelog_page(1, [time_record(1, userId=2)])],
    )
    summary = sync.run_sync(replace(run, allow_shrink=True))
    assert not summary["succeeded"]
    assert [stage["status"] for stage in summary["stages"].values()] == [
        "failed",
        "skipped",
        "success",
        "success",
    ]
    assert (
        "empty load" in summary["stages"]["projects"]["reason"]
        and summary["stages"]["tasks"]["reason"]
    )
    assert [read_stored_ids(warehouse, name) for name in schemas.SYNCED_SCHEMAS] == [
        [9],
        [9],
        [1],
        [1],
    ]
    people_stage = summary["stages"]["people"]
    assert (people_stage["rows_pulled"], people_stage["underfilled_columns"]) == (
        2,
        ["full_name"],
    )
    assert (
        people_stage["checks"]["junk_amounts"]
        == summary["findings"]["unresolved_user"]["count"]
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.quarantine_path(run.run_id, "*")),
        "endpoint",
        "reason",
    ) == [("people", "no_id"), ("projects", "unreadable_page")]
    assert warehouse.summaries() == [json.loads(json.dumps(summary, default=str))]


def test_staged_tasks_are_discarded_when_projects_load_is_rejected(warehouse, run_over):
    existing_projects = [{"project_id": project_id} for project_id in (7, 8, 9)]
    run = run_over(
        projects=existing_projects,
        tasks=[{"task_id": 9}],
        entity_pages=[ACTIVE_PROJECT],
        task_pages=[ONE_TASK],
    )
    assert sync.run_sync(run)["stages"]["tasks"]["status"] == "skipped"
    assert (
        read_stored_ids(warehouse, "tasks") == [9]
        and warehouse.table("tasks").unused_folders() == []
    )


def test_large_row_count_drop_requires_allow_shrink(warehouse, run_over, caplog):
    run = run_over(
        people=[{"user_id": n} for n in (7, 8, 9)],
        entity_pages=[make_page(1, "people", [{"id": 1}, {}])],
    )
    stage = stages.prepare_people(run).commit()
    assert (
        stage.refused
        and "--allow-shrink" in stage.reason
        and read_stored_ids(warehouse, "people") == [7, 8, 9]
    )
    stages.prepare_people(replace(run, allow_shrink=True)).commit()
    assert (
        read_stored_ids(warehouse, "people") == [1]
        and "shrinking from 3 to 1" in caplog.text
    )


def test_empty_project_scope_does_not_truncate_tasks(warehouse, run_over):
    stage = stages.prepare_tasks(
        run_over(tasks=[{"task_id": 9}], task_pages=[ONE_TASK])
    ).commit()
    assert "empty project scope" in stage.reason and read_stored_ids(
        warehouse, "tasks"
    ) == [9]


@pytest.mark.parametrize(
    "field, source, activity",
    [("Activity", "per_task_replies", "Filing"), ("Size", None, None)],
)
def test_tasks_load_without_sideload_or_activity_field(
    warehouse, run_over, field, source, activity
):
    response_body = json.dumps(
        {"customfieldTasks": [{"customfieldId": 8, "value": "Filing"}]}
    )
    run = run_over(
        entity_pages=[ACTIVE_PROJECT],
        task_pages=[ONE_TASK],
        lookup_pages=[make_page(1, "customfields", [{"id": 8, "name": field}])],
        task_field_replies=[{"task_id": 1, "body": response_body}],
    )
    assert stages.prepare_tasks(run).commit().checks["activity_source"] == source
    assert collect_sorted_rows(
        warehouse.table("tasks").read(), "task_id", "activity"
    ) == [(1, activity)]


def test_tasks_stage_outcome_counts_match_audit(spark, run_over):
    valid_task = {"id": 1, "projectId": 5}
    records = [
        {},
        *[{"id": 3}] * 2,
        *[valid_task | {"projectId": 6}] * 3,
        *[valid_task] * 5,
        valid_task | {"id": 2, "deletedAt": "x"},
    ]
    pages = [
        make_page(1, "tasks", records),
        make_page(2, "tasks", []),
        make_page(3, "tasks", None),
    ]
    run = run_over(entity_pages=[ACTIVE_PROJECT], task_pages=pages)
    stage = stages.prepare_tasks(run).commit()
    assert list(stage.checks["outcomes"].values()) == [
        1,
        2,
        3,
        4,
        1,
        1,
    ] and stage.rows_pulled == len(records)
    assert stage.checks["outcomes"] == dict(
        collect_sorted_rows(task_drop_accounting(spark, run.landing))
    )


def test_partial_window_pull_requires_allow_unpulled(warehouse, run_over, caplog):
    august_timelog = {"timelog_id": 8, "log_date": date(2026, 8, 31)}
    run = run_over(
        timelogs=[august_timelog],
        timelog_pages=[make_timelog_page(1, [time_record(1)])],
    )
    run = replace(run, settings=Settings(months_back=2))
    stage = sync.prepare_rolling_window(run).commit()
    assert stage.checks["dates_not_pulled"] == [["2026-08-01", "2026-09-01"]]
    assert (
        stage.refused
        and "--allow-unpulled" in stage.reason
        and read_stored_ids(warehouse, "timelogs") == [8]
    )
    sync.prepare_rolling_window(replace(run, allow_unpulled=True)).commit()
    assert "empties those dates" in caplog.text and read_stored_ids(
        warehouse, "timelogs"
    ) == [1]


@pytest.mark.parametrize("unreadable", ["lookup_pages", "task_field_replies"])
def test_tasks_load_with_null_activity_when_activity_source_is_unreadable(
    warehouse, run_over, unreadable
):
    run = run_over(
        entity_pages=[ACTIVE_PROJECT],
        task_pages=[ONE_TASK],
        lookup_pages=[make_page(1, "customfields", [{"id": 8, "name": "Activity"}])],
        task_field_replies=[{"task_id": 1}],
    )
    failing_df = run.landing[unreadable].withColumn(
        "body", raise_error(lit("made-up outage")).cast("string")
    )
    stage = stages.prepare_tasks(
        replace(run, landing=run.landing.replacing(**{unreadable: failing_df}))
    ).commit()
    assert (
        stage.status == "success" and "made-up outage" in stage.checks["activity_error"]
    )
    assert collect_sorted_rows(
        warehouse.table("tasks").read(), "task_id", "activity"
    ) == [(1, None)]


def test_web_links_fall_back_to_source_links_without_base_url(warehouse, run_over):
    run = run_over(
        entity_pages=[
            make_page(
                1,
                "projects",
                [
                    {
                        "id": 5,
                        "status": "active",
                        "meta": {"webLink": "https://x.test/5"},
                    }
                ],
            )
        ],
        task_pages=[
            make_page(
                1,
                "tasks",
                [
                    {"id": n, "projectId": 5, "meta": {"webLink": "t" * n}}
                    for n in (0, 1)
                ],
            )
        ],
    )
    for prepare_stage in (stages.prepare_projects, stages.prepare_tasks):
        prepare_stage(replace(run, settings=Settings(base_url=""))).commit()
    assert collect_sorted_rows(warehouse.table("projects").read(), "web_link") == [
        ("https://x.test/5",)
    ]
    assert collect_sorted_rows(warehouse.table("tasks").read(), "web_link") == [
        (None,),
        ("t",),
    ]


def test_all_findings_are_readable_from_run_summary(spark, warehouse, run_over):
    budget_projects = [
        {"id": n, "name": "Close", "status": " On Hold", "categoryId": 3}
        for n in (5, 6)
    ]
    run = run_over(
        timelogs=[
            {"timelog_id": n, "user_id": n, "log_date": date(2026, 1, 1)}
            for n in range(25)
        ],
        entity_pages=[make_page(1, "projects", budget_projects)],
        lookup_pages=[
            make_page(1, "projectcategories", [{"id": 3, "name": "Monthly Close"}]),
            make_page(2, "customfields", []),
        ],
    )
    error_expr = when(
        col("endpoint") == "customfields", raise_error(lit("made-up outage"))
    )
    failing_df = run.landing["lookup_pages"].withColumn(
        "body", error_expr.otherwise(col("body"))
    )
    sync.run_sync(replace(run, landing=run.landing.replacing(lookup_pages=failing_df)))

    (summary,) = warehouse.summaries()
    counts = {
        finding_type: metadata and metadata["count"]
        for finding_type, metadata in summary["findings"].items()
    }
    assert [
        counts[finding_type]
        for finding_type in ("unresolved_user", "outside_category", "color_drift")
    ] == [25, 0, None]
    findings = collect_sorted_rows(
        read_findings(spark, summary),
        "finding",
        "subject",
        "project_name",
        "affected_rows",
    )
    assert len(findings) == sum(filter(None, counts.values()))
    assert set(findings) > {
        *[("unresolved_user", str(n), None, 1) for n in range(25)],
        ("without_target", "5", "Close", None),
        ("excluded_status", "on hold", None, 2),
        ("join_gap", "missing_project", None, 25),
        ("underfilled", "timelogs.minutes", None, 25),
    }


def test_all_rejected_lookup_files_are_reported(spark, run_over, caplog):
    files = [
        {
            "file_name": f"v{n:02}.csv",
            "content": LOOKUP_CSV_TEMPLATE.format("" if n else "Filing"),
        }
        for n in range(26)
    ]
    run = run_over(reference_files=files)
    result = publish.load_lookup(run, run.landing["reference_files"])
    assert (result["loaded_file"], result["refused_files"]["count"]) == ("v00.csv", 25)
    violations = collect_sorted_rows(
        spark.read.parquet(result["refused_files"]["path"]), "file_name", "rule"
    )
    assert (
        violations == [(file["file_name"], "blank") for file in files[1:]]
        and caplog.text.count("is refused") == 25
    )


def test_task_history_appends_only_changes(spark, warehouse, folder_with):
    table = warehouse.table("tasks")
    appended_counts = []
    for estimates in [
        {1: 30, 2: None},
        {1: 30, 2: None},
        {1: 45},
        {1: 45},
        {1: 45, 2: None},
    ]:
        folder = folder_with(
            tasks=[
                {"task_id": task_id, "estimate_minutes": minutes}
                for task_id, minutes in estimates.items()
            ]
        )
        table.replace(table.stage(open_tables(spark, folder)["tasks"]))
        appended_counts.append(task_history.record_tasks(warehouse, Settings()))
    assert appended_counts == [2, 0, 2, 0, 1]
    history_df = task_history.read_history(warehouse).withColumn(
        "is_current", isnull("valid_to")
    )
    assert collect_sorted_rows(
        history_df, "task_id", "version", "change", "changed_columns", "is_current"
    ) == [
        (1, 1, "added", [], False),
        (1, 2, "changed", ["estimate_minutes"], True),
        (2, 1, "added", [], False),
        (2, 2, "removed", [], False),
        (2, 3, "added", [], True),
    ]


def test_replay_records_all_versions_skips_undersized_pull_and_resumes(
    warehouse, run_over
):
    def make_pull_pages(pull_id: int, estimates: dict) -> list[dict]:
        metadata = {"pull_id": pull_id, "run_at": instant(f"2026-10-2{pull_id}")}
        tasks = [
            {"id": task_id, "projectId": 5, "estimateMinutes": minutes}
            for task_id, minutes in estimates.items()
        ]
        return [
            ACTIVE_PROJECT | metadata | {"page_seq": 2 * pull_id},
            make_page(2 * pull_id + 1, "tasks", tasks, **metadata),
        ]

    pages = [
        *make_pull_pages(1, {1: 30, 2: 10, 3: 5}),
        *make_pull_pages(2, {1: 99}),
        *make_pull_pages(3, {1: 45, 2: 10}),
    ]
    run = run_over(task_pull_pages=pages)
    first_pull_landing = run.landing.replacing(
        task_pull_pages=run.landing["task_pull_pages"].where("pull_id = 1")
    )
    assert task_history.replay_task_pulls(
        replace(run, landing=first_pull_landing, token="first")
    )["succeeded"]
    stage_results = task_history.replay_task_pulls(run)["stages"]
    assert {name: stage["refused"] for name, stage in stage_results.items()} == {
        "pull_2": True,
        "pull_3": False,
    }

    first_pull_at = instant("2026-10-21")
    third_pull_at = instant("2026-10-23")
    assert collect_sorted_rows(
        task_history.read_history(warehouse),
        "task_id",
        "version",
        "change",
        "valid_from",
        "valid_to",
    ) == [
        (1, 1, "added", first_pull_at, third_pull_at),
        (1, 2, "changed", third_pull_at, None),
        (2, 1, "added", first_pull_at, None),
        (3, 1, "added", first_pull_at, third_pull_at),
        (3, 2, "removed", third_pull_at, None),
    ]
    for day, estimates in [
        ("20", []),
        ("22", [(1, 30), (2, 10), (3, 5)]),
        ("23", [(1, 45), (2, 10)]),
    ]:
        snapshot_df = task_history.tasks_as_of(warehouse, instant(f"2026-10-{day}"))
        assert (
            collect_sorted_rows(snapshot_df, "task_id", "estimate_minutes") == estimates
        )


def test_rolling_window_load_is_atomic_and_idempotent(warehouse, run_over):
    def simulate_crash(table: str) -> None:
        raise SimulatedCrash

    run = run_over(
        timelogs=[
            {"timelog_id": 8, "log_date": date(2026, 8, 31)},
            {"timelog_id": 9, "log_date": date(2026, 9, 1)},
        ],
        timelog_pages=[
            make_timelog_page(1, [time_record(1), time_record(2, "2026-08-31")])
        ],
    )
    with pytest.raises(SimulatedCrash):
        sync.prepare_rolling_window(replace(run, before_commit=simulate_crash)).commit()
    assert read_stored_ids(warehouse, "timelogs") == [8, 9]
    for expected_removed in (1, 0):
        stage = sync.prepare_rolling_window(Run(warehouse, run.landing)).commit()
        assert read_stored_ids(warehouse, "timelogs") == [1, 8]
        assert (
            stage.checks["removed_entries"]["removed"],
            stage.fates["outside_window"],
        ) == (expected_removed, 1)


def test_run_checks_returns_none_for_check_that_raises(spark):
    assert run_checks(spark, {"broken": lambda: 1 / 0, "clean": list}) == {
        "broken": None,
        "clean": [],
    }


def test_trial_run_propagates_errors_other_than_load_rejections(spark, tmp_path):
    with pytest.raises(RuntimeError, match="has no table entity_pages"):
        sync.sync_people(spark, str(tmp_path))


def test_backfill_continues_after_failed_month(warehouse, run_over):
    april_page = make_timelog_page(
        1,
        [time_record(40, "2026-04-02")],
        window=("2026-04-01", "2026-05-01"),
        pull_mode="backfill",
    )
    existing_timelogs = [
        {"timelog_id": month, "log_date": date(2026, month, 1)} for month in (3, 4, 5)
    ]
    empty_page = make_timelog_page(
        2, [], pull_id=2, window=("2026-02-01", "2026-03-01"), pull_mode="backfill"
    )
    summary = run_backfill(
        run_over(timelogs=existing_timelogs, timelog_pages=[april_page, empty_page]),
        "2026-04,2026-03,2026-02",
    )
    assert [month["status"] for month in summary["months"].values()] == [
        "success",
        "failed",
        "success",
    ]
    assert not summary["succeeded"] and read_stored_ids(warehouse, "timelogs") == [
        3,
        5,
        40,
    ]


def test_backfill_rejects_malformed_month_before_any_write(warehouse):
    with pytest.raises(ValueError, match="2026-3"):
        run_backfill(Run(warehouse, Tables()), "2026-04,2026-3")
    assert warehouse.folder.names() == []


def test_failed_reports_and_lookups_keep_previous_version(warehouse, run_over):
    reports = {
        "ratio": lambda spark, tables, settings: spark.range(9).where(
            col("id") / settings.min_idle_tasks == 2
        ),
        "labels": lambda spark, tables, settings: tables["activity_groups"].select(
            "activity"
        ),
    }
    files = [{"file_name": "v1.csv", "content": LOOKUP_CSV_TEMPLATE.format("Filing")}]
    assert publish.run_publish(
        run_over(reference_files=files), reports | {"retired": reports["labels"]}
    )["succeeded"]

    files.append({"file_name": "v2.csv", "content": LOOKUP_CSV_TEMPLATE.format("")})
    run = replace(run_over(reference_files=files), settings=Settings(min_idle_tasks=0))
    summary = publish.run_publish(run, reports, count_rows=True)
    assert not summary["succeeded"] and summary["undefined_reports"] == ["retired"]
    assert summary["activity_groups"]["refused_files"]["count"] == 1
    assert [result["status"] for result in summary["reports"].values()] == [
        "failed",
        "ok",
    ]
    published_rows = [
        collect_sorted_rows(
            publish.read_report(warehouse, name, run.settings.now, reports=reports)
        )
        for name in reports
    ]
    assert (
        published_rows == [[(6,)], [("Filing",)]]
        and "retired" in warehouse.report_names()
    )


def test_published_reports_reflect_latest_sync_and_query_time(spark, folder_with):
    twelve_hour_record = time_record(
        2, "2026-10-14", userId=1, billable=True, minutes=720
    )
    folder = folder_with(
        timelogs=[
            {
                "timelog_id": 9,
                "minutes": 30,
                "synced_at": Settings().now - timedelta(hours=18),
            }
        ],
        user_minimums=[{"user_id": 1, "min_bill": 10}],
        entity_pages=[ACTIVE_PROJECT, make_page(2, "people", [{"id": 1}])],
        task_pages=[ONE_TASK],
        timelog_pages=[make_timelog_page(1, [time_record(1), twelve_hour_record])],
    )
    metrics = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports_follow_sync(spark, folder))
    }
    assert len(metrics) == 51

    def get_phase_metrics(report: str) -> list[tuple]:
        return [metrics[phase, report] for phase in ("published", "synced", "later")]

    assert get_phase_metrics("timelog_detail") == [
        (1, 0.5, None),
        (2, 13, None),
        (2, 13, None),
    ]
    assert get_phase_metrics("data_freshness") == [
        (1, 18, True),
        (1, 0, False),
        (1, 19, True),
    ]
    # On Wednesday the weekly projection equals the minimum. On Thursday it also includes Wednesday's 12 hours.
    assert get_phase_metrics("user_weekly_billable_hours") == [
        (0, None, None),
        (80, 10, None),
        (80, 14, None),
    ]


def test_repair_deduplicates_timelogs_and_saves_dropped_rows(
    spark, warehouse, run_over, tmp_path
):
    duplicate_row = {"timelog_id": 1, "minutes": 30}
    run_over(
        timelogs=[
            duplicate_row,
            duplicate_row,
            {"timelog_id": 1, "log_date": date(2026, 3, 1)},
            {"timelog_id": 2},
        ]
    )
    table = warehouse.table("timelogs")
    repair_report_df = maintenance.repair_duplicates(table, str(tmp_path / "dropped"))
    assert collect_sorted_rows(
        repair_report_df, "timelog_id", "rows_dropped", "minutes_dropped"
    ) == [(1, 2, 30)]
    assert collect_sorted_rows(table.read(), "timelog_id", "minutes") == [
        (1, 30),
        (2, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "dropped")), "minutes"
    ) == [(None,), (30,)]
    assert maintenance.repair_duplicates(
        table, str(tmp_path / "dropped again")
    ).isEmpty()
