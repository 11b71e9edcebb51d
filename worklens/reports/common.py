"""Measures and lookup tables shared across reports to keep their results consistent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    sort_array,
    when,
)

from worklens.functions.numbers import total
from worklens.functions.text import is_true
from worklens.operators.lookup import Lookup, lookup
from worklens.reports.shared import get_skew_source
from worklens.settings import Settings
from worklens.sources.tables import Source, Tables

Report = Callable[[SparkSession, Source, Settings], DataFrame]

# Fallback groups for time not classified by the activity lookup. They sort after the regular groups.
LEAVE_GROUP = ("PTO", 970)
INTERNAL_GROUP = ("Internal", 980)
MISSING_GROUP = ("Missing", 999)

PROJECT_HEADER_COLUMNS = (
    "project_id",
    "project_name",
    "category_name",
    "client_name",
    "proj_owner",
)


def sum_hours_where(condition: Column | str | None = None) -> Column:
    """Sum the hours of entries matching `condition`, or 0 if none match. Minutes are summed first for precision."""
    return sum_minutes_where(condition) / 60


def sum_minutes_where(condition: Column | str | None = None) -> Column:
    if condition is None:
        return total("minutes")
    return total(when(is_true(condition), col("minutes")))


def revenue() -> Column:
    """Return an entry's revenue in dollars; null unless it is marked billable and has minutes and a rate."""
    return when(col("is_billable"), col("minutes") / 60 * col("billable_rate"))


def is_leave(settings: Settings) -> Column:
    return col("task_id").eqNullSafe(settings.leave_task_id)


def is_external(settings: Settings) -> Column:
    """Return whether a project has a named client other than the firm itself."""
    return col("client_name").isNotNull() & ~col("company_id").eqNullSafe(
        settings.own_company_id
    )


def is_completed() -> Column:
    return col("status").eqNullSafe("completed")


def entries_with_time(tables: Tables) -> DataFrame:
    """Return entries with positive minutes; the source system also stores zero-minute entries."""
    return tables["timelogs"].where(col("minutes") > 0)


def undeleted_tasks(tables: Tables) -> DataFrame:
    return tables["tasks"].where(~is_true("is_deleted"))


def deduplicated_projects(tables: Tables, *columns: Column | str) -> DataFrame:
    """Return projects deduplicated by `project_id` to prevent join fan-out."""
    if (shared := tables.given("unique_projects")) is not None:
        return shared.select("project_id", *columns)
    return (
        tables["projects"].dropDuplicates(["project_id"]).select("project_id", *columns)
    )


def archived_projects(tables: Tables) -> DataFrame:
    return (
        tables["projects"]
        .where(col("archived_at").isNotNull())
        .select("project_id")
        .distinct()
    )


def current_tasks(tables: Tables, *columns: Column | str) -> DataFrame:
    """Return non-deleted tasks, excluding those on archived projects. Tasks with a missing project are kept."""
    tasks = undeleted_tasks(tables).select("task_id", "project_id", *columns)
    return lookup(tasks, archived_projects(tables), "project_id", "left_anti")


def full_name(tables: Tables, join_key: str, output_column: str) -> Lookup:
    """Build a lookup that joins on the user ID in `join_key` and adds the full name as `output_column`."""
    names = (
        tables["people"].select("user_id", "full_name").toDF(join_key, output_column)
    )
    return Lookup(names, join_key, unique=tables.is_keyed("people"))


def project_details_lookup(tables: Tables, condition: Column | None = None) -> Lookup:
    """Build a lookup that adds project details. If given, `condition` keeps only rows whose project matches it.

    `known_project_id` is null for unmatched rows.
    """
    projects = deduplicated_projects(
        tables,
        col("project_id").alias("known_project_id"),
        col("name").alias("project_name"),
        "category_name",
        "company_id",
        "client_name",
        "owner_id",
        col("status").alias("project_status"),
        col("is_billable").alias("project_is_billable"),
        col("archived_at").alias("project_archived_at"),
    )
    owner_lookups = [full_name(tables, "owner_id", "proj_owner")]
    skew_source = get_skew_source(tables, "projects")
    if condition is None:
        return Lookup(
            projects,
            "project_id",
            further=owner_lookups,
            unique=tables.is_keyed("projects"),
            skew_from=skew_source,
        )
    return Lookup(
        projects.where(condition),
        "project_id",
        "inner",
        owner_lookups,
        skew_from=skew_source,
    )


def parent_task_lookup(tables: Tables) -> Lookup:
    parents = tables["tasks"].select("task_id", "task_id", "name")
    renamed = parents.toDF("parent_task_id", "known_parent_id", "parent_task_name")
    return Lookup(renamed, "parent_task_id", unique=tables.is_keyed("tasks"))


def rollup_columns(id_column: str, name_column: str) -> dict[str, Column]:
    """Return the rollup ID and name: the parent's if matched, else the task's. Requires `parent_task_lookup`."""
    has_parent = col("known_parent_id").isNotNull()
    return {
        "rollup_task_id": coalesce("known_parent_id", id_column),
        "rollup_task_name": when(has_parent, col("parent_task_name")).otherwise(
            col(name_column)
        ),
    }


def activity_groups(tables: Tables) -> Lookup:
    return Lookup(
        tables["activity_groups"], "activity", unique=tables.is_keyed("activity_groups")
    )


def activity_bucket_columns(settings: Settings) -> dict[str, Column]:
    """Return the final group, sort keys and color. Requires `activity_groups` and the project's `company_id`.

    Leave takes precedence. An activity missing from the lookup gets a null group so the gap is visible.
    Rows without an activity are Internal for the firm's own work and Missing otherwise.
    """

    def resolve_column(lookup_column: str, fallback_index: int) -> Column:
        return (
            when(is_leave(settings), LEAVE_GROUP[fallback_index])
            .when(col("activity").isNotNull(), col(lookup_column))
            .when(
                col("company_id") == settings.own_company_id,
                INTERNAL_GROUP[fallback_index],
            )
            .otherwise(MISSING_GROUP[fallback_index])
        )

    return {
        "activity_group": resolve_column("activity_group", 0),
        "ag_sort": resolve_column("ag_sort", 1),
        "activity_sort": resolve_column("activity_sort", 1),
        "color": when(~is_leave(settings), col("color")),
    }


def time_class_conditions(settings: Settings) -> dict[str, Column]:
    """Return five mutually exclusive, exhaustive conditions on time entries, keyed by hours column name."""
    is_work = ~is_leave(settings)
    is_internal = col("company_id").eqNullSafe(settings.own_company_id)
    is_client_work = is_work & col("company_id").isNotNull() & ~is_internal
    return {
        "pto_hours": ~is_work,
        "internal_hours": is_work & is_internal,
        "client_billable_hours": is_client_work & is_true("is_billable"),
        "cnb_hours": is_client_work & ~is_true("is_billable"),
        "no_client_hours": is_work & col("company_id").isNull(),
    }


def billable_status() -> Column:
    is_billable = col("is_billable")
    return (
        when(is_billable, "Billable")
        .when(~is_billable, "Non-billable")
        .otherwise("Unknown")
    )


def assignee_names(tasks: DataFrame, tables: Tables) -> DataFrame:
    """Return (task_id, assignee_names) for tasks with a known assignee. List size is bounded by the assignee count."""
    assignments = tasks.select("task_id", explode("assignee_user_ids").alias("user_id"))
    people = (
        tables["people"]
        .select("user_id", "full_name")
        .where(col("full_name").isNotNull())
    )
    names = array_join(sort_array(collect_list("full_name")), ", ")
    matched = lookup(
        assignments,
        people,
        "user_id",
        "inner",
        skew_from=get_skew_source(tables, "assignments"),
    )
    return matched.groupBy("task_id").agg(names.alias("assignee_names"))


def minutes_per_task(tables: Tables) -> DataFrame:
    """Return (task_id, logged_minutes) for tasks with logged time. Pre-aggregating avoids skew in later joins."""
    if (shared := tables.given("minutes_per_task")) is not None:
        return shared
    entries = entries_with_time(tables).where(col("task_id").isNotNull())
    return entries.groupBy("task_id").agg(F.sum("minutes").alias("logged_minutes"))
