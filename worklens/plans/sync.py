"""The scheduled sync job, plus entry points for running each stage individually.

Functions that take a folder are dry runs: they load the folder's landed pages into a scratch
warehouse seeded with the folder's stored tables, and return the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worklens import schemas
from worklens.ingest.timelogs import newest_rolling_pull
from worklens.operators.frames import (
    run_concurrently,
    create_local_df,
    run_concurrently_ordered,
)
from worklens.plans import stages
from worklens.plans.findings import BUDGET_FINDINGS, audit_warehouse, read_findings
from worklens.plans.run import SUCCESS, Run, raise_on_error
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import open_tables
from worklens.storage.warehouse import Warehouse

STAGE_REPORT_SCHEMA = (
    "stage string, status string, rows_before bigint, rows_pulled bigint, rows_written bigint, "
    "rows_after bigint, underfilled_columns array<string>"
)
# Finding types that are also referenced from a stage's section of the run summary.
STAGE_FINDINGS = {
    "projects": (*BUDGET_FINDINGS, "excluded_status"),
    "tasks": ("unmapped_activity", "color_drift"),
}


def run_sync(run: Run) -> dict:
    """Load projects, tasks, people and the rolling timelog window, audit the result and return the summary.

    A failed stage leaves its table unchanged and doesn't block the others, except that tasks are
    skipped if projects fail, because projects define their scope. All four loads are prepared
    concurrently and then committed in quick succession, timelogs last, so that entries never
    become visible before their tasks.
    """
    columns_added = run.warehouse.prepare(schemas.WAREHOUSE_SCHEMAS)
    prepare_fns = (
        stages.prepare_projects,
        stages.prepare_tasks,
        stages.prepare_people,
        prepare_rolling_window,
    )
    projects_load, tasks_load, people_load, timelogs_load = run_concurrently_ordered(
        run.spark, *[partial(prepare, run) for prepare in prepare_fns]
    )
    projects_succeeded = projects_load.commit().status == SUCCESS
    stage_results = {
        "projects": projects_load.stage,
        "tasks": (
            tasks_load.commit()
            if projects_succeeded
            else tasks_load.skip("tasks are skipped because projects failed")
        ),
        "people": people_load.commit(),
        "timelogs": timelogs_load.commit(),
    }
    audit_results = audit_warehouse(run)
    for name, finding_types in STAGE_FINDINGS.items():
        stage_results[name].checks |= {
            finding_type: audit_results["findings"][finding_type]
            for finding_type in finding_types
        }
    return run.finish(
        "sync",
        all(stage.status == SUCCESS for stage in stage_results.values()),
        window=run.settings.rolling_window.to_json(),
        months_covered=[
            f"{month:%Y-%m}" for month in run.settings.rolling_window.months()
        ],
        columns_added=columns_added,
        stages={name: asdict(stage) for name, stage in stage_results.items()},
        **audit_results,
    )


def prepare_rolling_window(run: Run) -> stages.PreparedLoad:
    """Stage the latest rolling pull for the current month and the preceding lookback months."""
    return stages.prepare_window(run, run.settings.rolling_window, newest_rolling_pull)


def create_dry_run(
    spark: SparkSession,
    folder: str,
    settings: Settings,
    *table_names: str,
    allow_shrink: bool = False,
) -> Run:
    """Create a run over the folder's landed pages and a scratch warehouse seeded with the named tables.

    No real data is at risk, so the selected pull is loaded even if it does not cover the whole window.
    """
    warehouse = Warehouse.trial(spark, folder, *table_names)
    landing = open_tables(spark, folder)
    return Run(warehouse, landing, settings, allow_shrink, allow_unpulled=True)


def full_sync_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the full sync and return each stage's status, table row counts before and after, and load metrics."""
    run = create_dry_run(
        spark, folder, settings, *schemas.SYNCED_SCHEMAS, "activity_groups"
    )

    def count_table_rows() -> dict[str, int]:
        return run_concurrently(
            spark,
            {name: run.warehouse.table(name).count for name in schemas.SYNCED_SCHEMAS},
        )

    counts_before = count_table_rows()
    summary = run_sync(run)
    counts_after = count_table_rows()
    raise_on_error(summary["stages"])
    rows = []
    for name, stage in summary["stages"].items():
        load_metrics = stage if stage["status"] == SUCCESS else {}
        rows_pulled, rows_written, underfilled_columns = (
            load_metrics.get(key)
            for key in ("rows_pulled", "rows_written", "underfilled_columns")
        )
        rows.append(
            (
                name,
                stage["status"],
                counts_before[name],
                rows_pulled,
                rows_written,
                counts_after[name],
                underfilled_columns,
            )
        )
    return create_local_df(spark, rows, STAGE_REPORT_SCHEMA)


def sync_run_findings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the full sync and return its audit findings, read back from the scratch warehouse."""
    summary = run_sync(
        create_dry_run(
            spark, folder, settings, *schemas.SYNCED_SCHEMAS, "activity_groups"
        )
    )
    raise_on_error(summary["stages"])
    return read_findings(spark, summary).drop("detail")


def sync_projects(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the projects stage and return the resulting table, unchanged if the load was rejected."""
    return _dry_run_stage(
        create_dry_run(spark, folder, settings, "projects"),
        "projects",
        stages.prepare_projects,
    )


def sync_tasks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the tasks stage and return the resulting table, unchanged if the load was rejected."""
    return _dry_run_stage(
        create_dry_run(spark, folder, settings, "tasks", "activity_groups"),
        "tasks",
        stages.prepare_tasks,
    )


def sync_people(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the people stage and return the resulting table, unchanged if the load was rejected."""
    return _dry_run_stage(
        create_dry_run(spark, folder, settings, "people"),
        "people",
        stages.prepare_people,
    )


def sync_timelogs_window(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the timelogs stage and return the full table, with the rolling window overwritten by the latest pull.

    Overwriting whole months propagates late-arriving entries, updates and deletes to the warehouse.
    """
    run = create_dry_run(spark, folder, settings, "timelogs", "projects")
    return _dry_run_stage(run, "timelogs", prepare_rolling_window)


def _dry_run_stage(
    run: Run, name: str, prepare: Callable[[Run], stages.PreparedLoad]
) -> DataFrame:
    stage = prepare(run).commit()
    raise_on_error(
        run.finish(
            f"sync_{name}", stage.status == SUCCESS, stages={name: asdict(stage)}
        )["stages"]
    )
    return run.warehouse.table(name).read()
