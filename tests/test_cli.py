from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import (
    instant,
    make_page,
    collect_sorted_rows,
    get_sample_dir,
    make_timelog_page,
    time_record,
)
from worklens import schemas
from worklens.cli import main
from worklens.reports.clients import client_month

NOW = ("--now", "2026-10-15T02:30:00")
LOOKUP_CSV = (
    "activity_group,ag_sort,activity,activity_sort,color\nTax,1,Filings,10,blue"
)


def test_end_to_end_from_empty_warehouse_to_report_query(
    spark, warehouse, folder_with, tmp_path, capsys
):
    warehouse_args = ("--warehouse", warehouse.folder.path, *NOW)
    common_args = ("--input", get_sample_dir("sf0.001"), *warehouse_args)
    assert main(["sync", *common_args]) == 0
    summary = json.loads(capsys.readouterr().out)
    for checks in (
        summary["audits"],
        *(stage["checks"] for stage in summary["stages"].values()),
    ):
        assert checks and None not in checks.values()

    assert main(["backfill", *common_args, "2026-03"]) == 0
    assert main(["import", *common_args, "user_minimums"]) == 0
    # The sample's latest lookup file is invalid, so the command fails even though every report succeeds.
    assert main(["publish", *common_args]) == 1
    assert {
        report["status"] for report in warehouse.summaries()[-1]["reports"].values()
    } == {"ok"}
    valid_lookup_folder = folder_with(
        reference_files=[{"file_name": "mended.csv", "content": LOOKUP_CSV}]
    )
    assert main(["publish", "--input", valid_lookup_folder, *warehouse_args]) == 0
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "--output",
                output_path,
                "SELECT client_name, month_label FROM client_month",
            ]
        )
        == 0
    )
    published_rows = collect_sorted_rows(spark.read.parquet(output_path))
    assert published_rows == collect_sorted_rows(
        client_month(spark, warehouse.tables()), "client_name", "month_label"
    )
    assert {month for _, month in published_rows} == {"2026-03", "2026-09", "2026-10"}

    for command in ("repair", "rebuild", "refresh-client-month", "unused-folders"):
        assert main([command, *warehouse_args]) == 0
    assert "/tables/timelogs/data/" in capsys.readouterr().out
    assert [run["job"] for run in warehouse.summaries()] == [
        "sync",
        "backfill",
        "publish",
        "publish",
        "repair",
    ]


def test_published_reports_are_not_materialized_and_use_query_time(
    spark, warehouse, folder_with, tmp_path
):
    timelogs = [
        {"timelog_id": month, "log_date": date(2026, month, 1)} for month in (8, 9, 10)
    ]
    folder = folder_with(
        timelogs=timelogs,
        reference_files=[{"file_name": "v1.csv", "content": LOOKUP_CSV}],
    )
    warehouse.adopt(folder, schemas.SYNCED_SCHEMAS)
    assert (
        main(["publish", "--input", folder, "--warehouse", warehouse.folder.path, *NOW])
        == 0
    )
    assert not list((tmp_path / "warehouse" / "reports").rglob("*.parquet"))
    query = "SELECT is_stale, (SELECT sum(timelog_id) FROM timelog_detail) AS ids FROM DATA_FRESHNESS"
    for hour, is_stale in [("05", False), ("07", True)]:
        args = (
            "--now",
            f"2026-10-15T{hour}",
            "--since",
            "2026-09-01",
            "--before",
            "2026-10-01",
            query,
        )
        assert (
            main(
                [
                    "sql",
                    "--warehouse",
                    warehouse.folder.path,
                    "--output",
                    str(tmp_path / hour),
                    *args,
                ]
            )
            == 0
        )
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / hour))) == [
            (is_stale, 9)
        ]


def test_backfill_clears_unpulled_dates_only_with_allow_unpulled(
    spark, warehouse, folder_with
):
    partial_month_page = make_timelog_page(
        1,
        [time_record(1, "2026-03-02")],
        window=("2026-03-01", "2026-03-15"),
        pull_mode="backfill",
    )
    folder = folder_with(
        timelogs=[{"timelog_id": 9, "log_date": date(2026, 3, 20)}],
        timelog_pages=[partial_month_page],
    )
    warehouse.adopt(folder, ["timelogs"])
    command = (
        "backfill",
        "--input",
        folder,
        "--warehouse",
        warehouse.folder.path,
        "2026-03",
    )
    for flags, exit_code, expected_id in [([], 1, 9), (["--allow-unpulled"], 0, 1)]:
        assert main([*command, *flags]) == exit_code
        assert collect_sorted_rows(
            warehouse.table("timelogs").read(), "timelog_id"
        ) == [(expected_id,)]


def test_check_landing_writes_all_incomplete_requests(
    spark, folder_with, tmp_path, capsys
):
    folder = folder_with(
        task_pages=[
            make_page(page_seq, "tasks", [], has_more=True) for page_seq in range(60)
        ]
    )
    assert (
        main(["check-landing", "--input", folder, "--output", str(tmp_path / "faulty")])
        == 1
    )
    assert (
        "60 rows" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path / "faulty")).count() == 60
    )


def test_history_tables_and_models_are_saved_to_warehouse(
    spark, warehouse, folder_with
):
    budget = {
        "projectId": 5,
        "type": "FINANCIAL",
        "startDate": "2026-09-01",
        "capacity": 100,
    }
    folder = folder_with(
        tasks=[
            {"task_id": 1, "status": "completed", "created_at": instant("2026-01-05")},
            {"task_id": 2},
        ],
        timelogs=[{"timelog_id": 1, "task_id": 1, "minutes": 40}],
        entity_pages=[make_page(1, "budgets", [budget])],
    )
    warehouse.adopt(folder, schemas.WAREHOUSE_SCHEMAS)
    warehouse_args = ("--warehouse", warehouse.folder.path, *NOW)
    assert main(["keep-history", *warehouse_args, "--input", folder]) == 0
    assert main(["keep-history", *warehouse_args, "--input", folder_with()]) == 1
    assert [
        warehouse.table(name).count() for name in ("task_history", "budget_history")
    ] == [2, 2]

    assert main(["learn", *warehouse_args, "effort_predictions"]) == 0
    assert collect_sorted_rows(warehouse.table("effort_predictions").read()) == [
        (2, None, 40.0)
    ]
    assert warehouse.folder.has(
        f"models/effort_predictions/{warehouse.summaries()[-1]['run_id']}/quality.json"
    )


def test_failed_stage_or_rejected_import_exits_nonzero(spark, warehouse, folder_with):
    common_args = ("--input", folder_with(), "--warehouse", warehouse.folder.path)
    assert main(["sync", *common_args, "--allow-shrink"]) == 1
    assert main(["import", *common_args, "people"]) == 1


@pytest.mark.parametrize("has_more, exit_code", [(False, 0), (True, 1)])
def test_check_landing_fails_on_incomplete_pagination(
    spark, folder_with, has_more, exit_code
):
    folder = folder_with(
        task_pages=[make_page(1, "tasks", [{"id": 1}], has_more=has_more)]
    )
    assert main(["check-landing", "--input", folder]) == exit_code


def test_query_loads_settings_from_file(spark, folder_with, tmp_path):
    settings_path = tmp_path / "firm.json"
    output_path = str(tmp_path / "result")
    settings_path.write_text(
        '{"long_entry_hours": 5, "long_entry_exempt_task_ids": [8]}'
    )
    folder = folder_with(
        timelogs=[
            {"timelog_id": hours, "task_id": hours, "hours": hours}
            for hours in (4, 6, 8)
        ]
    )
    args = (
        "--input",
        folder,
        "--settings",
        str(settings_path),
        "--output",
        output_path,
    )
    assert main(["query", "exception_long_time_entries", *args]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "timelog_id") == [(6,)]


@pytest.mark.parametrize(
    "arguments",
    [["backfill", "2026-13"], ["sync", "--settings", "missing.json"], ["query", "x"]],
)
def test_invalid_arguments_exit_before_any_write(tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--input", str(tmp_path), "--warehouse", str(tmp_path)])
    assert exc_info.value.code == 2 and not list(tmp_path.iterdir())
