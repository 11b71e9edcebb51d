"""Ingest tasks. Deleted tasks are kept with a soft-delete flag because time entries still reference them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from worklens import schemas
from worklens.functions.payload import coalesce_ids, ids_or_empty, iso_date, iso_instant
from worklens.functions.text import first_non_empty, is_true
from worklens.ingest.activities import SIDELOAD_KEY
from worklens.ingest.projects import web_link
from worklens.operators.lookup import lookup
from worklens.operators.picks import keep_max_per_key
from worklens.settings import Settings
from worklens.sources.pages import (
    NO_ID,
    NO_PROJECT_ID,
    REF_TYPE,
    arrival_order,
    filter_live_records,
    read_records,
)
from worklens.sources.tables import Tables

KEY_FIELDS = f"""
    id: bigint, tasklist: struct<id: bigint, meta: struct<projectId: bigint, name: string>>,
    projectId: bigint, project: {REF_TYPE}, deletedAt: string
"""
FIELDS = f"""
    {KEY_FIELDS}, tasklistId: bigint, parentTaskId: bigint, sequenceId: bigint, sequence: {REF_TYPE},
    name: string, description: string, status: string, priority: string, progress: bigint, estimateMinutes: bigint,
    startDate: string, dueDate: string, assigneeUserIds: array<bigint>, tagIds: array<bigint>,
    isPrivate: boolean, isArchived: boolean, createdAt: string, createdByUserId: bigint, createdBy: bigint,
    updatedAt: string, dateUpdated: string, updatedBy: bigint, meta: struct<webLink: string>
"""


def parse_task_keys(tables: Tables) -> DataFrame:
    """Parse only the fields that determine whether a task is loaded. The parser skips all other fields."""
    return read_records(
        tables["task_pages"], "tasks", KEY_FIELDS, _key_columns(), _rejection_rules()
    )


def task_records(tables: Tables) -> DataFrame:
    """Parse task records into typed columns. The first row of each page holds its `sideload` of custom field values."""
    record = col("record")
    tasklist = record["tasklist"]
    columns = {
        **_key_columns(),
        "tasklist_id": coalesce_ids(record["tasklistId"], tasklist["id"]),
        "tasklist_name": tasklist["meta"]["name"],
        "parent_task_id": coalesce_ids(record["parentTaskId"]),
        "sequence_id": coalesce_ids(record["sequenceId"], record["sequence"]["id"]),
        "name": record["name"],
        "description": record["description"],
        "status": record["status"],
        "priority": record["priority"],
        "progress_pct": record["progress"],
        "estimate_minutes": record["estimateMinutes"],
        "start_date": iso_date(record["startDate"]),
        "due_date": iso_date(record["dueDate"]),
        "assignee_user_ids": ids_or_empty(record["assigneeUserIds"]),
        "tag_ids": ids_or_empty(record["tagIds"]),
        "is_private": is_true(record["isPrivate"]),
        "is_archived": record["isArchived"],
        "created_at": iso_instant(record["createdAt"]),
        "created_by": coalesce_ids(record["createdByUserId"], record["createdBy"]),
        "updated_at": iso_instant(
            first_non_empty(record["updatedAt"], record["dateUpdated"])
        ),
        "updated_by": record["updatedBy"],
        "web_link": first_non_empty(record["meta"]["webLink"]),
    }
    return read_records(
        tables["task_pages"],
        "tasks",
        FIELDS,
        columns,
        _rejection_rules(),
        sideload=SIDELOAD_KEY,
    )


def build_tasks_table(
    tasks_df: DataFrame,
    project_ids_df: DataFrame,
    activities_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the tasks table from each task's latest in-scope record, adding a `versions` count and its activity, if any."""
    in_scope_df = lookup(
        filter_live_records(tasks_df).drop("endpoint", "fate", "raw", "sideload"),
        project_ids_df,
        "project_id",
        "left_semi",
    )
    latest_df = keep_max_per_key(
        in_scope_df, ["task_id"], arrival_order(), versions=count("*")
    )
    enriched_df = latest_df.join(
        activities_df.select("task_id", "activity"), "task_id", "left"
    )
    link = coalesce(web_link(settings, "/app/tasks/", "task_id"), "web_link")
    metadata_columns = {"web_link": link, "synced_at": lit(settings.now)}
    return enriched_df.withColumns(metadata_columns).select(
        *schemas.TASKS.names, "versions"
    )


def _key_columns() -> dict[str, Column]:
    record = col("record")
    return {
        "task_id": record["id"],
        "project_id": coalesce_ids(
            record["tasklist"]["meta"]["projectId"],
            record["projectId"],
            record["project"]["id"],
        ),
        "is_deleted": is_true(record["deletedAt"] != ""),
    }


def _rejection_rules() -> dict[str, Column]:
    keys = _key_columns()
    return {NO_ID: keys["task_id"].isNull(), NO_PROJECT_ID: keys["project_id"].isNull()}
