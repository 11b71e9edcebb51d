"""Drill-down reports with one row per time entry, task or project."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from worklens.functions import dates
from worklens.functions.numbers import zero_if_null, percent
from worklens.functions.text import is_true
from worklens.operators.frames import union_all
from worklens.operators.lookup import Lookup, SkewProfile, enrich, enrich_wide
from worklens.reports import common
from worklens.reports.shared import get_or_build_plan, get_skew_source
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables

TIMELOG_DETAIL_COLUMNS = """
    timelog_id log_date log_week_start log_month minutes hours is_billable billable_status is_out_of_scope
    timelog_description is_locked timelog_created_at timelog_updated_at billable_rate billable_amount
    user_id user_name user_email user_type user_is_deleted logged_by_user_id logged_by_name edited_by_user_id
    edited_by_name project_id project_name category_name company_id client_name proj_owner project_status
    project_is_archived task_id task_name tasklist_id tasklist_name activity activity_group ag_sort activity_sort
    color task_status task_is_deleted estimate_minutes task_due_date parent_task_id parent_task_name
    rollup_task_id rollup_task_name sequence_id task_join_status synced_at
""".split()

TASK_REVIEW_COLUMNS = """
    task_id task_name task_url project_id project_name proj_owner category_name client_name project_status
    project_is_billable tasklist_id tasklist_name parent_task_id has_parent_task parent_task_name rollup_task_id
    rollup_task_name assignee_names assignee_count has_assignee task_status is_completed priority progress_pct
    is_private sequence_id is_recurring activity has_activity activity_group ag_sort activity_sort color
    estimate_minutes estimate_hours has_estimate start_date due_date has_due_date is_overdue days_overdue
    logged_hours billable_logged_hours time_entry_count time_contributor_count has_time_logged
    first_time_logged_date last_time_logged_date estimate_variance_hours pct_of_estimate_used is_over_estimate
    created_at updated_at days_since_updated days_since_last_time has_description hygiene_gap_count synced_at
""".split()

PROJECT_DETAIL_COLUMNS = """
    project_id project_name project_url description client_name company_id category_name project_status sub_status
    project_is_billable proj_owner created_by_name completed_by_name start_date end_date created_at updated_at
    completed_at is_completed is_past_end_date days_since_updated budget_capacity budget_used budget_left
    has_budget pct_of_budget_used is_over_budget task_count open_task_count completed_task_count logged_hours
    billable_logged_hours time_entry_count last_time_logged_date days_since_last_time synced_at
""".split()


def timelog_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every time entry with its users, project, client, task, parent task, activity group and amount.

    Lookups never drop or duplicate entries, so totals in this report match the timelogs table.
    Cost rates are intentionally excluded because the report is widely shared.
    """
    tables = open_tables(spark, source)
    tasks = tables["tasks"].select(
        "task_id",
        col("task_id").alias("known_task_id"),
        col("name").alias("task_name"),
        col("status").alias("task_status"),
        col("is_deleted").alias("task_is_deleted"),
        col("due_date").alias("task_due_date"),
        "tasklist_id",
        "tasklist_name",
        "activity",
        "estimate_minutes",
        "parent_task_id",
        "sequence_id",
    )
    people = tables["people"].select(
        "user_id", "first_name", "email", "user_type", "is_deleted"
    )
    users = people.toDF(
        "user_id", "user_name", "user_email", "user_type", "user_is_deleted"
    )
    user_lookups = [
        Lookup(users, "user_id", unique=tables.is_keyed("people")),
        common.full_name(tables, "logged_by_user_id", "logged_by_name"),
        common.full_name(tables, "edited_by_user_id", "edited_by_name"),
    ]
    nested_lookups = [common.parent_task_lookup(tables), common.activity_groups(tables)]
    project_task_lookups = [
        common.project_details_lookup(tables),
        Lookup(
            tasks,
            "task_id",
            further=nested_lookups,
            unique=tables.is_keyed("tasks"),
            skew_from=get_skew_source(tables, "tasks"),
        ),
    ]
    entries = get_or_build_plan(
        tables,
        "described_entries",
        lambda: enrich_wide(tables["timelogs"], user_lookups, project_task_lookups),
    )
    join_status = (
        when(col("task_id").isNull(), "No task (project-level time)")
        .when(col("known_task_id").isNull(), "Task outside tasks-table scope")
        .otherwise("Task matched")
    )
    derived_columns = {
        "log_week_start": dates.week_start("log_date"),
        "log_month": dates.month_start("log_date"),
        "hours": col("minutes") / 60,
        "billable_status": common.billable_status(),
        "billable_amount": common.revenue(),
        "timelog_description": col("description"),
        "timelog_created_at": dates.to_local_timestamp("created_at", settings.timezone),
        "timelog_updated_at": dates.to_local_timestamp("updated_at", settings.timezone),
        "project_id": col("known_project_id"),
        "project_is_archived": col("project_archived_at").isNotNull(),
        "task_join_status": join_status,
        **common.activity_bucket_columns(settings),
        **common.rollup_columns("known_task_id", "task_name"),
    }
    return entries.withColumns(derived_columns).select(*TIMELOG_DETAIL_COLUMNS)


def task_review(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-deleted tasks with completeness flags, days overdue and estimated versus logged time.

    Tasks on archived projects are excluded. Tasks with a missing project are kept, since that is
    itself an issue to investigate.
    """
    tables = open_tables(spark, source)
    time_stats = (
        common.entries_with_time(tables)
        .where(col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(
            F.sum("minutes").alias("logged_minutes"),
            common.sum_minutes_where("is_billable").alias("billable_minutes"),
            count("*").alias("time_entry_count"),
            count_distinct("user_id").alias("time_contributor_count"),
            F.min("log_date").alias("first_time_logged_date"),
            F.max("log_date").alias("last_time_logged_date"),
        )
    )
    undeleted_tasks = common.undeleted_tasks(tables)
    # Compute these before the joins to avoid shuffling the description text and assignee array.
    summary_columns = {
        "has_description": is_true(col("description") != ""),
        "assignee_count": array_size("assignee_user_ids").cast("long"),
    }
    tasks = (
        _enrich_tasks(undeleted_tasks.withColumns(summary_columns), tables)
        .where(col("project_archived_at").isNull())
        .join(time_stats, "task_id", "left")
        .join(common.assignee_names(undeleted_tasks, tables), "task_id", "left")
    )
    today = lit(settings.today)
    logged = zero_if_null("logged_minutes")
    estimate = col("estimate_minutes")
    assignee_count = col("assignee_count")
    has_estimate = is_true(estimate > 0)
    is_overdue = is_true(col("due_date") < today) & ~common.is_completed()
    missing_flags = [
        assignee_count == 0,
        zero_if_null(estimate) == 0,
        col("activity").isNull(),
        col("due_date").isNull(),
    ]
    derived_columns = {
        "task_name": col("name"),
        "task_url": col("web_link"),
        "task_status": col("status"),
        "project_id": col("known_project_id"),
        "has_parent_task": col("parent_task_id").isNotNull(),
        "has_assignee": is_true(assignee_count > 0),
        "is_completed": common.is_completed(),
        "is_recurring": col("sequence_id").isNotNull(),
        "has_activity": col("activity").isNotNull(),
        "estimate_hours": estimate / 60,
        "has_estimate": has_estimate,
        "has_due_date": col("due_date").isNotNull(),
        "is_overdue": is_overdue,
        "days_overdue": when(is_overdue, dates.day_diff("due_date", today)),
        "logged_hours": logged / 60,
        "billable_logged_hours": zero_if_null("billable_minutes") / 60,
        "time_entry_count": zero_if_null("time_entry_count"),
        "time_contributor_count": zero_if_null("time_contributor_count"),
        "has_time_logged": logged > 0,
        "estimate_variance_hours": when(has_estimate, (logged - estimate) / 60),
        "pct_of_estimate_used": percent(logged, estimate),
        "is_over_estimate": has_estimate & (logged > estimate),
        "days_since_updated": dates.day_diff(
            dates.to_local_date("updated_at", settings.timezone), today
        ),
        "days_since_last_time": dates.day_diff("last_time_logged_date", today),
        "hygiene_gap_count": reduce(add, [flag.cast("long") for flag in missing_flags]),
        **common.activity_bucket_columns(settings),
        **common.rollup_columns("task_id", "name"),
    }
    return tasks.withColumns(derived_columns).select(*TASK_REVIEW_COLUMNS)


def project_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-archived projects with user names, budget usage, task counts and logged time."""
    tables = open_tables(spark, source)
    task_counts = (
        common.undeleted_tasks(tables)
        .groupBy("project_id")
        .agg(
            count("*").alias("task_count"),
            count_if(common.is_completed()).alias("completed_task_count"),
        )
    )
    time_stats = (
        common.entries_with_time(tables)
        .groupBy("project_id")
        .agg(
            common.sum_hours_where().alias("logged_hours"),
            common.sum_hours_where("is_billable").alias("billable_logged_hours"),
            count("*").alias("time_entry_count"),
            F.max("log_date").alias("last_time_logged_date"),
        )
    )
    unarchived = tables["projects"].where(col("archived_at").isNull())
    projects = (
        enrich(
            unarchived.dropDuplicates(["project_id"]),
            common.full_name(tables, "owner_id", "proj_owner"),
            common.full_name(tables, "created_by", "created_by_name"),
            common.full_name(tables, "completed_by", "completed_by_name"),
            skew_from=get_skew_source(tables, "projects", alone=unarchived),
        )
        .join(task_counts, "project_id", "left")
        .join(time_stats, "project_id", "left")
    )
    today = lit(settings.today)
    capacity = col("budget_capacity")
    used = col("budget_used")
    zero_fill_columns = (
        "task_count",
        "completed_task_count",
        "logged_hours",
        "billable_logged_hours",
        "time_entry_count",
    )
    derived_columns = {
        "project_name": col("name"),
        "project_url": col("web_link"),
        "project_status": col("status"),
        "project_is_billable": col("is_billable"),
        "is_completed": col("completed_at").isNotNull(),
        "is_past_end_date": col("completed_at").isNull()
        & is_true(col("end_date") < today),
        "days_since_updated": dates.day_diff(
            dates.to_local_date("updated_at", settings.timezone), today
        ),
        "has_budget": is_true(capacity > 0),
        "pct_of_budget_used": percent(used, capacity),
        "is_over_budget": is_true((capacity > 0) & (used > capacity)),
        "open_task_count": zero_if_null(
            col("task_count") - col("completed_task_count")
        ),
        "days_since_last_time": dates.day_diff("last_time_logged_date", today),
        **{name: zero_if_null(name) for name in zero_fill_columns},
    }
    return projects.withColumns(derived_columns).select(*PROJECT_DETAIL_COLUMNS)


def _enrich_tasks(tasks: DataFrame, tables: Tables) -> DataFrame:
    """Join tasks to their project, parent and activity group. Only subtasks are shuffled for the parent join.

    Splitting out subtasks costs a second scan, so it is skipped when that join is broadcast or can be eliminated.
    """
    project_lookup = common.project_details_lookup(tables)
    group_lookup = common.activity_groups(tables)
    parent_lookup = common.parent_task_lookup(tables)
    if parent_lookup.unique or not parent_lookup.is_large:
        return enrich(
            tasks,
            project_lookup,
            parent_lookup,
            group_lookup,
            skew_from=get_skew_source(tables, "tasks"),
        )
    skew_source = get_skew_source(tables, "tasks") or SkewProfile(
        tasks.select(project_lookup.key, parent_lookup.key, group_lookup.key)
    )
    is_subtask = col("parent_task_id").isNotNull()
    subtasks = enrich(tasks.where(is_subtask), parent_lookup, skew_from=skew_source)
    return enrich(
        union_all([subtasks, tasks.where(~is_subtask)]),
        project_lookup,
        group_lookup,
        skew_from=skew_source,
    )
