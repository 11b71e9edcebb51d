"""Ingest time entries, which are fetched in pulls covering one date window each."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    desc,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from worklens import schemas
from worklens.functions.payload import (
    get_variant_field,
    coalesce_ids,
    ids_or_empty,
    iso_date,
    iso_instant,
)
from worklens.functions.text import first_non_empty, is_true
from worklens.periods import DateWindow
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    DELETED,
    LIVE,
    NO_DATE,
    NO_ID,
    OUTSIDE_WINDOW,
    REF_TYPE,
    filter_live_records,
    read_records,
    get_rejected_records,
)
from worklens.sources.tables import Source, open_tables
from worklens.storage.scratch import materialize, create_scratch_folder

FIELDS = f"""
    id: bigint, taskId: bigint, task: {REF_TYPE}, projectId: bigint, project: {REF_TYPE}, userId: bigint, user: {REF_TYPE},
    loggedByUserId: bigint, loggedBy: bigint, editedByUserId: bigint, updatedBy: variant,
    timeLogged: string, minutes: bigint, isBillable: boolean, billable: boolean,
    billableRate: double, costRate: double, description: string, isLocked: boolean,
    createdAt: string, dateCreated: string, updatedAt: string, dateEdited: string,
    tagIds: array<string>, tags: array<struct<id: string>>, deleted: boolean, deletedAt: string
"""
ENTRY_COLUMNS = [name for name in schemas.TIMELOGS.names if name != "synced_at"]
PULL_COLUMNS = ("pull_id", "pull_mode", "window_start", "window_end")


@dataclass(frozen=True)
class Pull:
    """A fetch of one full date window, either scheduled ('rolling') or manual ('backfill')."""

    pull_id: int
    mode: str
    window: DateWindow

    @classmethod
    def from_row(cls, row: Row) -> Pull:
        return cls(
            row.pull_id, row.pull_mode, DateWindow(row.window_start, row.window_end)
        )


def list_pulls(pages: DataFrame) -> list[Pull]:
    """Collect the landed pulls, oldest first. Their count depends on the schedule, not the data volume."""
    return [
        Pull.from_row(row)
        for row in sorted(pages.select(*PULL_COLUMNS).distinct().collect())
    ]


def get_latest_pull(pages: DataFrame) -> Pull | None:
    latest_row = pages.select(*PULL_COLUMNS).orderBy(desc("pull_id")).first()
    return latest_row and Pull.from_row(latest_row)


def newest_rolling_pull(pages: DataFrame) -> Pull | None:
    return get_latest_pull(pages.where(col("pull_mode") == "rolling"))


def newest_backfill_pull(pages: DataFrame, month: date) -> Pull | None:
    return get_latest_pull(
        pages.where(
            (col("pull_mode") == "backfill") & (col("window_start") == lit(month))
        )
    )


def filter_pages_by_pull(pages: DataFrame, pull: Pull | None) -> DataFrame:
    """Return the pages of the given pull, or no rows if `pull` is None."""
    return pages.where(col("pull_id") == pull.pull_id if pull else lit(False))


def parse_timelogs(
    pages: DataFrame, settings: Settings, paging: bool = False
) -> DataFrame:
    """Parse the records of all pulls into typed entries. DELETED takes precedence over NO_DATE.

    `carries_tag` checks both `tagIds` and `tags` for the out-of-scope tag. It is used to
    cross-check `is_out_of_scope`.
    """
    record = col("record")
    log_date = iso_date(record["timeLogged"])
    flat_tag_ids = record["tagIds"].try_cast("array<bigint>")
    nested_tag_ids = record["tags"]["id"].try_cast("array<bigint>")
    tag_ids = ids_or_empty(coalesce(flat_tag_ids, nested_tag_ids))
    updated_by = record["updatedBy"]
    editor_id = coalesce(
        record["editedByUserId"],
        get_variant_field(updated_by, "$.id", "bigint"),
        get_variant_field(updated_by, "$", "bigint"),
    )

    def has_out_of_scope_tag(ids: Column) -> Column:
        return is_true(array_contains(ids, settings.out_of_scope_tag_id))

    columns = {
        "timelog_id": record["id"],
        "task_id": coalesce_ids(record["taskId"], record["task"]["id"]),
        "project_id": coalesce_ids(record["projectId"], record["project"]["id"]),
        "user_id": coalesce_ids(record["userId"], record["user"]["id"]),
        "logged_by_user_id": coalesce_ids(record["loggedByUserId"], record["loggedBy"]),
        "log_date": log_date,
        "logged_at": iso_instant(record["timeLogged"]),
        "minutes": record["minutes"],
        "hours": F.round(record["minutes"] / 60, 4),
        "is_billable": coalesce(record["isBillable"], record["billable"]),
        "billable_rate": record["billableRate"],
        "cost_rate": record["costRate"],
        "description": record["description"],
        "is_locked": record["isLocked"],
        "created_at": iso_instant(
            first_non_empty(record["createdAt"], record["dateCreated"])
        ),
        "updated_at": iso_instant(
            first_non_empty(record["updatedAt"], record["dateEdited"])
        ),
        "tag_ids": sort_array(array_except(tag_ids, array(lit(None).cast("long")))),
        "is_out_of_scope": has_out_of_scope_tag(tag_ids),
        "edited_by_user_id": coalesce_ids(editor_id),
        "carries_tag": has_out_of_scope_tag(flat_tag_ids)
        | has_out_of_scope_tag(nested_tag_ids),
    }
    rejection_rules = {
        NO_ID: record["id"].isNull(),
        DELETED: record["deleted"] | (record["deletedAt"] != ""),
        NO_DATE: log_date.isNull(),
    }
    return read_records(
        pages,
        "timelogs",
        FIELDS,
        columns,
        rejection_rules,
        keep=(*PULL_COLUMNS, "fetched_at"),
        paging=paging,
    )


def quarantine_out_of_window(records_df: DataFrame, is_in_window: Column) -> DataFrame:
    """Mark live records for quarantine where `is_in_window` is false.

    Replacing a window deletes only its own dates, so an out-of-window record would be duplicated on every run.
    """
    is_out_of_window = (col("fate") == LIVE) & ~is_in_window
    return records_df.withColumns(
        {
            "fate": when(is_out_of_window, OUTSIDE_WINDOW).otherwise(col("fate")),
            "raw": when(is_out_of_window, to_json(struct(*ENTRY_COLUMNS))).otherwise(
                col("raw")
            ),
        }
    )


def is_in_pull_window() -> Column:
    """Return whether a record's date falls within the window of the pull that fetched it."""
    return (col("log_date") >= col("window_start")) & (
        col("log_date") < col("window_end")
    )


def normalize_timelog_records(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    quarantine: str | None = None,
) -> DataFrame:
    """Return the live time entries of all pulls as typed rows, each with its pull, page and position.

    Unreadable pages and records missing an ID or date are appended, with the rejection reason, to
    `quarantine`, which defaults to a scratch folder.
    """
    parsed_df = parse_timelogs(open_tables(spark, source)["timelog_pages"], settings)
    output_columns = ["pull_id", "page_seq", "position", *ENTRY_COLUMNS]
    records_df = materialize(
        parsed_df.select(*output_columns, "endpoint", "fate", "raw")
    )
    get_rejected_records(records_df).write.mode("append").parquet(
        quarantine or create_scratch_folder(spark, "quarantine")
    )
    return filter_live_records(records_df).select(*output_columns)
