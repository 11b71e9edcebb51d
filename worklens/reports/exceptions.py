"""Reports for the seven exception rules, which flag tasks and time entries that need correction."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, trunc, when

from worklens import periods
from worklens.functions.dates import quarter_label
from worklens.functions.numbers import zero_if_null, total
from worklens.functions.text import is_true
from worklens.operators.frames import union_all
from worklens.operators.lookup import Lookup, enrich, lookup
from worklens.reports import common
from worklens.reports.common import PROJECT_HEADER_COLUMNS
from worklens.reports.shared import get_skew_source
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables

TASK_HEADER_COLUMNS = (
    *PROJECT_HEADER_COLUMNS,
    "tasklist_id",
    "tasklist_name",
    "task_id",
    "task_name",
    "status",
)
TASK_DATE_COLUMNS = ("due_date", "start_date", "created_at", "updated_at", "synced_at")


def is_long_entry(settings: Settings) -> Column:
    is_exempt = is_true(
        col("task_id").isin(
            settings.leave_task_id, *settings.long_entry_exempt_task_ids
        )
    )
    return (col("hours") > settings.long_entry_hours) & ~is_exempt


def is_billed_time() -> Column:
    return col("is_billable") & (col("minutes") > 0)


def is_internal_project(settings: Settings) -> Column:
    return col("category_name").isin(*settings.internal_categories)


def is_recent_without_task(settings: Settings) -> Column:
    """Match entries with no task since the start of the prior quarter, including future-dated entries."""
    return col("task_id").isNull() & (
        col("log_date") >= lit(settings.prior_quarter_start)
    )


def exception_missing_activity_with_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monitored tasks with logged time but no activity. Their hours are reported as Missing."""
    tables = open_tables(spark, source)
    candidates = common.undeleted_tasks(tables).where(_is_missing_activity())
    flagged_tasks = _filter_and_enrich_tasks(
        candidates, tables, _is_monitored(settings)
    ).where("has_time_logged")
    return _with_assignees(flagged_tasks, candidates, tables).select(
        *TASK_HEADER_COLUMNS, "assignee_names", *TASK_DATE_COLUMNS
    )


def exception_missing_activity_no_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return misconfigured task lists: those with several open tasks that have no activity and no logged time."""
    tables = open_tables(spark, source)
    candidates = common.undeleted_tasks(tables).where(
        _is_missing_activity() & ~common.is_completed()
    )
    count_column = "missing_activity_no_time_task_count"
    tasks = candidates.select("task_id", "project_id", "tasklist_id", "tasklist_name")
    return (
        _filter_and_enrich_tasks(tasks, tables, _is_monitored(settings))
        .where(~col("has_time_logged"))
        .groupBy(*PROJECT_HEADER_COLUMNS, "tasklist_id", "tasklist_name")
        .agg(count("*").alias(count_column))
        .where(col(count_column) >= settings.min_idle_tasks)
    )


def exception_missing_estimate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monitored tasks without an estimate, excluding task lists for open-ended work."""
    tables = open_tables(spark, source)
    candidates = common.undeleted_tasks(tables).where(_is_missing_estimate())
    flagged_tasks = _filter_and_enrich_tasks(
        candidates, tables, _is_monitored(settings)
    ).where(~_is_estimate_exempt(settings))
    return _with_assignees(flagged_tasks, candidates, tables).select(
        *TASK_HEADER_COLUMNS,
        "estimate_minutes",
        col("parent_task_id").isNotNull().alias("has_parent_task"),
        "assignee_names",
        "has_time_logged",
        *TASK_DATE_COLUMNS,
    )


def exception_recurring_compliance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return top-level maintenance tasks that are not part of a recurring series and so will not repeat."""
    tables = open_tables(spark, source)
    candidates = common.undeleted_tasks(tables).where(_is_non_recurring())
    flagged_tasks = _filter_and_enrich_tasks(
        candidates, tables, _requires_recurrence(settings)
    )
    return _with_assignees(flagged_tasks, candidates, tables).select(
        *TASK_HEADER_COLUMNS,
        "sequence_id",
        "parent_task_id",
        "assignee_names",
        "has_time_logged",
        *TASK_DATE_COLUMNS,
    )


def exception_billable_internal_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return billable time entries on internal projects, which have no client to bill."""
    tables = open_tables(spark, source)
    return _find_entry_exceptions(
        tables,
        is_billed_time(),
        common.project_details_lookup(tables, is_internal_project(settings)),
    )


def exception_long_time_entries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return entries exceeding `long_entry_hours`, which need splitting or come from a timer left running.

    Leave is exempt because it is logged by the day. Tasks in `long_entry_exempt_task_ids` are also exempt.
    """
    tables = open_tables(spark, source)
    return _find_entry_exceptions(
        tables, is_long_entry(settings), common.project_details_lookup(tables)
    )


def exception_time_without_task(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return time logged directly to a project since the prior quarter began. Without a task, it has no activity."""
    tables = open_tables(spark, source)
    entries = enrich(
        tables.entries(periods.DateWindow(settings.prior_quarter_start)).where(
            is_recent_without_task(settings)
        ),
        common.project_details_lookup(tables),
        Lookup(
            tables["people"].select("user_id", "first_name", "email"),
            "user_id",
            unique=tables.is_keyed("people"),
        ),
        common.full_name(tables, "logged_by_user_id", "logged_by_name"),
        skew_from=get_skew_source(tables, "timelogs"),
    )
    is_current_quarter = col("log_date") >= lit(periods.quarter_start(settings.today))
    return entries.select(
        "timelog_id",
        "log_date",
        trunc("log_date", "quarter").alias("log_quarter_start"),
        quarter_label("log_date").alias("quarter_label"),
        when(is_current_quarter, "Current QTD")
        .otherwise("Prior quarter")
        .alias("quarter_bucket"),
        "user_id",
        col("first_name").alias("user_name"),
        col("email").alias("user_email"),
        "logged_by_user_id",
        "logged_by_name",
        col("known_project_id").alias("project_id"),
        *PROJECT_HEADER_COLUMNS[1:],
        "project_status",
        col("project_archived_at").isNotNull().alias("project_is_archived"),
        "minutes",
        (col("minutes") / 60).alias("hours"),
        "is_billable",
        common.billable_status().alias("billable_status"),
        col("description").alias("timelog_description"),
        "synced_at",
    )


def exception_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per project owner with the number of findings for each of the seven rules.

    Reuses the rule predicates in one pass over tasks and one over entries instead of building all
    seven reports. Findings without a known owner are grouped into a single row.
    """
    tables = open_tables(spark, source)
    projects = common.deduplicated_projects(tables, "category_name", "owner_id")
    is_monitored = _is_monitored(settings)
    has_time = col("has_time_logged")

    tasks = common.undeleted_tasks(tables).select(
        "task_id",
        "project_id",
        "tasklist_id",
        "tasklist_name",
        "parent_task_id",
        "sequence_id",
        "status",
        "activity",
        "estimate_minutes",
    )
    is_idle = is_monitored & _is_missing_activity() & ~common.is_completed() & ~has_time
    per_tasklist = (
        _with_time_flag(lookup(tasks, projects, "project_id", "inner"), tables)
        .groupBy("owner_id", "project_id", "tasklist_id", "tasklist_name")
        .agg(
            count_if(is_monitored & _is_missing_activity() & has_time).alias(
                "missing_activity_with_time"
            ),
            (count_if(is_idle) >= settings.min_idle_tasks)
            .cast("long")
            .alias("missing_activity_lists"),
            count_if(
                is_monitored & _is_missing_estimate() & ~_is_estimate_exempt(settings)
            ).alias("missing_estimate"),
            count_if(_requires_recurrence(settings) & _is_non_recurring()).alias(
                "not_recurring"
            ),
        )
    )
    per_project = (
        tables["timelogs"]
        .groupBy("project_id")
        .agg(
            count_if(is_billed_time()).alias("billed"),
            count_if(is_long_entry(settings)).alias("long_entries"),
            count_if(is_recent_without_task(settings)).alias("time_without_task"),
        )
        .join(projects, "project_id", "left")
        .withColumn(
            "billable_internal", when(is_internal_project(settings), col("billed"))
        )
    )
    rules = (
        "missing_activity_with_time",
        "missing_activity_lists",
        "missing_estimate",
        "billable_internal",
        "long_entries",
        "not_recurring",
        "time_without_task",
    )
    per_owner = (
        union_all([per_tasklist, per_project])
        .groupBy("owner_id")
        .agg(*[total(rule).alias(rule) for rule in rules])
        .withColumn("total_findings", reduce(add, map(col, rules)))
        .where(col("total_findings") > 0)
    )
    owners = common.full_name(tables, "owner_id", "proj_owner").table
    return per_owner.join(owners, "owner_id", "left").select(
        "owner_id", "proj_owner", *rules, "total_findings"
    )


def _is_monitored(settings: Settings) -> Column:
    return col("category_name").isin(*settings.monitored_categories)


def _requires_recurrence(settings: Settings) -> Column:
    return col("category_name") == settings.recurring_category


def _is_missing_activity() -> Column:
    return col("activity").isNull()


def _is_missing_estimate() -> Column:
    return zero_if_null("estimate_minutes") == 0


def _is_non_recurring() -> Column:
    return col("parent_task_id").isNull() & col("sequence_id").isNull()


def _is_estimate_exempt(settings: Settings) -> Column:
    is_exempt_tasklist = col("tasklist_name").isin(*settings.estimate_exempt_tasklists)
    return is_true(
        (col("category_name") == settings.estimate_exempt_category) & is_exempt_tasklist
    )


def _with_time_flag(tasks: DataFrame, tables: Tables) -> DataFrame:
    tasks_with_time = common.minutes_per_task(tables).select(
        "task_id", lit(True).alias("has_time_logged")
    )
    return tasks.join(tasks_with_time, "task_id", "left").withColumn(
        "has_time_logged", is_true("has_time_logged")
    )


def _filter_and_enrich_tasks(
    tasks: DataFrame, tables: Tables, project_condition: Column
) -> DataFrame:
    """Keep tasks whose project matches `project_condition`, adding project details and `has_time_logged`."""
    project_lookup = common.project_details_lookup(tables, project_condition)
    return _with_time_flag(
        enrich(tasks, project_lookup, skew_from=get_skew_source(tables, "tasks")),
        tables,
    )


def _with_assignees(
    flagged_tasks: DataFrame, candidates: DataFrame, tables: Tables
) -> DataFrame:
    """Add assignee names, resolved from the unjoined `candidates` to avoid recomputing the joins in `flagged_tasks`."""
    names = common.assignee_names(candidates, tables)
    return flagged_tasks.join(names, "task_id", "left").withColumnRenamed(
        "name", "task_name"
    )


def _find_entry_exceptions(
    tables: Tables, condition: Column, project_lookup: Lookup
) -> DataFrame:
    entry_columns = (
        "timelog_id",
        "user_id",
        "log_date",
        "hours",
        "minutes",
        "is_billable",
        "description",
        "synced_at",
    )
    tasks = tables["tasks"].select(
        "task_id", "tasklist_id", "tasklist_name", col("name").alias("task_name")
    )
    people = (
        tables["people"]
        .select("user_id", "full_name", "email")
        .toDF("user_id", "user_name", "user_email")
    )
    entries = (
        tables["timelogs"]
        .where(condition)
        .select("project_id", "task_id", *entry_columns)
    )
    task_lookup = Lookup(tasks, "task_id", unique=tables.is_keyed("tasks"))
    user_lookup = Lookup(people, "user_id", unique=tables.is_keyed("people"))
    return enrich(
        entries,
        project_lookup,
        task_lookup,
        user_lookup,
        skew_from=get_skew_source(tables, "timelogs"),
    ).select(
        col("known_project_id").alias("project_id"),
        *PROJECT_HEADER_COLUMNS[1:],
        "tasklist_id",
        "tasklist_name",
        "task_id",
        "task_name",
        "timelog_id",
        "user_id",
        "user_name",
        "user_email",
        *entry_columns[2:],
    )
