"""Change history for tasks (SCD Type 2). Each sync overwrites the tasks table, so without this history,
changes to an estimate, activity or due date are lost and past months are reported with current values.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from worklens import schemas
from worklens.functions.numbers import zero_if_null
from worklens.functions.text import is_true, matching_labels
from worklens.operators.frames import run_concurrently_ordered
from worklens.operators.picks import keep_max_per_key
from worklens.plans.run import SUCCESS, Run, StageResult, raise_on_error
from worklens.plans.stages import prepare_tasks
from worklens.plans.sync import create_dry_run
from worklens.schemas import INSTANT, LONG, TEXT, build_schema
from worklens.settings import DEFAULTS, Settings
from worklens.storage.warehouse import Warehouse

EPOCH = datetime.fromtimestamp(0, UTC)
TABLE = "task_history"
TRACKED_COLUMNS = (
    "project_id",
    "parent_task_id",
    "name",
    "status",
    "activity",
    "estimate_minutes",
    "due_date",
    "assignee_user_ids",
    "is_deleted",
)
SCHEMA = build_schema(
    task_id=LONG,
    version=LONG,
    change=TEXT,
    changed_columns=ArrayType(TEXT),
    **{name: schemas.TASKS[name].dataType for name in TRACKED_COLUMNS},
    valid_from=INSTANT,
)


def build_new_versions(
    history: DataFrame, tasks: DataFrame, settings: Settings
) -> DataFrame:
    """Return a history row for each task added, removed or changed in a tracked column since its latest version."""
    latest_versions = keep_max_per_key(history, ["task_id"], col("version"))
    existed_before = is_true(col("old.change") != "removed")
    exists_now = isnotnull("new.synced_at")
    changed_columns = matching_labels(
        **{
            name: existed_before
            & exists_now
            & ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
            for name in TRACKED_COLUMNS
        }
    )
    change_type = (
        when(exists_now & ~existed_before, "added")
        .when(existed_before & ~exists_now, "removed")
        .when(array_size(changed_columns) > 0, "changed")
    )
    joined = latest_versions.alias("old").join(tasks.alias("new"), "task_id", "full")
    return joined.where(change_type.isNotNull()).select(
        "task_id",
        (zero_if_null("old.version") + 1).alias("version"),
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
        *[f"new.{name}" for name in TRACKED_COLUMNS],
        coalesce("new.synced_at", lit(settings.now)).alias("valid_from"),
    )


def record_tasks(warehouse: Warehouse, settings: Settings) -> int:
    """Append task changes to the history table and return the row count. Run this after each sync.

    Only changes are written, and each version of the tasks table is recorded at most once.
    """
    tasks = warehouse.table("tasks")
    history = warehouse.table(TABLE)
    history.create(SCHEMA)
    version = tasks.current()
    staged = history.stage(
        build_new_versions(history.read(), tasks.read(version=version), settings),
        SCHEMA,
    )
    history.append(staged, version.number)
    return staged.rows


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return all versions with `valid_to` (null for the current one). A task has at most one version per sync."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("task_id").orderBy("version")
    )
    return warehouse.table(TABLE).read().withColumn("valid_to", next_valid_from)


def tasks_as_of(warehouse: Warehouse, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the tracked columns for all tasks that existed at `timestamp`."""
    versions = warehouse.table(TABLE).read().where(col("valid_from") <= timestamp)
    latest_versions = keep_max_per_key(versions, ["task_id"], col("version"))
    return latest_versions.where(col("change") != "removed").select(
        "task_id", *TRACKED_COLUMNS
    )


def replay_task_pulls(run: Run) -> dict:
    """Load and record, in order, each pull in `task_pull_pages` that is newer than the tasks table.

    This backfills after an outage without losing intermediate versions and is safe to rerun after any
    interruption. Each pull has its own project scope and uses its `run_at` as the timestamp. A pull rejected
    by the guards is not recorded in the history, and later pulls still load. An error aborts the replay.
    """
    run.warehouse.prepare(["tasks"])
    pulls = (
        run.landing["task_pull_pages"]
        .groupBy("pull_id")
        .agg(unix_micros(F.max("run_at")))
    )
    last_synced_at = (
        run.warehouse.table("tasks")
        .read()
        .agg(unix_micros(F.max("synced_at")))
        .first()[0]
        or 0
    )
    record_tasks(run.warehouse, _at(run.settings, last_synced_at))
    results: dict[str, StageResult] = {}
    for pull_id, run_at in sorted(pulls.dropna().collect()):
        if run_at > last_synced_at:
            stage = results[f"pull_{pull_id}"] = _load_pull(
                replace(run, settings=_at(run.settings, run_at)), pull_id
            )
            if stage.status != SUCCESS and not stage.refused:
                break
    succeeded = all(stage.status == SUCCESS for stage in results.values())
    return run.finish(
        "replay_task_pulls",
        succeeded,
        stages={name: asdict(stage) for name, stage in results.items()},
    )


def _at(settings: Settings, epoch_micros: int) -> Settings:
    return replace(settings, now=EPOCH + timedelta(microseconds=epoch_micros))


def _load_pull(run: Run, pull_id: int) -> StageResult:
    pages = (
        run.landing["task_pull_pages"]
        .where(col("pull_id") == pull_id)
        .select(*schemas.PAGES.names)
    )
    landing = run.landing.replacing(
        entity_pages=pages.where(col("endpoint") == "projects"),
        task_pages=pages.where(col("endpoint") == "tasks"),
    )
    stage = prepare_tasks(replace(run, landing=landing)).commit()
    if stage.status == SUCCESS:
        stage.checks["versions_recorded"] = record_tasks(run.warehouse, run.settings)
    return stage


def task_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record tasks before and after a dry-run sync and return each version with its validity interval."""
    run = create_dry_run(spark, folder, settings, "tasks", "activity_groups")
    _, prepared = run_concurrently_ordered(
        spark,
        partial(record_tasks, run.warehouse, settings),
        partial(prepare_tasks, run),
    )
    raise_on_error({"tasks": asdict(prepared.commit())})
    record_tasks(run.warehouse, settings)
    return read_history(run.warehouse)


def task_history_over_pulls(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay newer pulls onto the stored tasks in a dry run and return each version with its validity interval."""
    run = create_dry_run(spark, folder, settings, "tasks")
    raise_on_error(replay_task_pulls(run)["stages"])
    return read_history(run.warehouse)
