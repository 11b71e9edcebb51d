"""Estimated versus logged time, by parent task, monthly close and assignee.

Time entries are always aggregated per task before joining to tasks, so join fan-out cannot
double-count an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    greatest,
    isnull,
    lit,
    regexp_extract,
    when,
)

from worklens.functions import dates
from worklens.functions.numbers import at_least_zero, zero_if_null, total
from worklens.operators.frames import union_all
from worklens.operators.lookup import enrich, lookup
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables

CLOSE_TASKLIST_PATTERN = r"^Close ((?!0000)[0-9]{4}-(?:0[1-9]|1[0-2]))\z"


def rollup_task_month_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly hours and revenue, rolling subtasks up to their direct parent.

    Entries without a known task are grouped under a null rollup task.
    """
    tables = open_tables(spark, source)
    monthly_task_totals = (
        tables["timelogs"]
        .groupBy("task_id", dates.month_start("log_date").alias("log_month"))
        .agg(
            count("*").alias("entries"),
            F.sum("minutes").alias("minutes"),
            F.sum(common.revenue()).alias("revenue"),
        )
    )
    rollup_lookup = _with_rollup_columns(
        tables["tasks"].select("task_id", "name", "parent_task_id"), tables
    )
    return (
        monthly_task_totals.join(rollup_lookup, "task_id", "left")
        .groupBy("rollup_task_id", "rollup_task_name", "log_month")
        .agg(
            count("rollup_task_id").alias("task_count"),
            F.sum("entries").alias("time_entry_count"),
            common.sum_hours_where().alias("logged_hours"),
            total("revenue").alias("billable_revenue"),
        )
    )


def rollup_estimate_vs_actual(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare estimated and logged hours, grouping each parent task with its direct subtasks.

    Variance and ratio include only tasks that have an estimate, so unestimated work never
    appears to be on budget.
    """
    tables = open_tables(spark, source)
    tasks = common.current_tasks(tables, "name", "parent_task_id", "estimate_minutes")
    tasks_with_minutes = _with_rollup_columns(tasks, tables).join(
        common.minutes_per_task(tables), "task_id", "left"
    )
    has_estimate = col("estimate_minutes") > 0
    estimated_minutes = F.sum(when(has_estimate, col("estimate_minutes")))
    actual_minutes = total(when(has_estimate, col("logged_minutes")))
    return tasks_with_minutes.groupBy("rollup_task_id", "rollup_task_name").agg(
        count("*").alias("task_count"),
        count_if(has_estimate).alias("estimated_task_count"),
        (zero_if_null(estimated_minutes) / 60).alias("estimate_hours"),
        (total("logged_minutes") / 60).alias("logged_hours"),
        ((actual_minutes - estimated_minutes) / 60).alias("estimate_variance_hours"),
        (actual_minutes / estimated_minutes).alias("estimate_ratio"),
    )


def close_effort_spread(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each monthly close's estimate and hours logged through its period, the next month and later.

    A close is a task list named 'Close YYYY-MM' on a project in the budget category. `ran_long` is
    true if time was logged two or more months after the month being closed.
    """
    tables = open_tables(spark, source)
    projects = common.deduplicated_projects(tables, "category_name").where(
        col("category_name") == settings.budget_category
    )
    close_tasks = common.undeleted_tasks(tables).where(
        col("tasklist_name").rlike(CLOSE_TASKLIST_PATTERN)
    )
    period = concat(
        regexp_extract("tasklist_name", CLOSE_TASKLIST_PATTERN, 1), lit("-01")
    ).try_cast("date")
    tasks = lookup(
        close_tasks.select(
            "task_id",
            "project_id",
            "tasklist_name",
            "estimate_minutes",
            period.alias("period_start"),
        ),
        projects,
        "project_id",
        "left_semi",
    )
    monthly_task_minutes = (
        common.entries_with_time(tables)
        .groupBy("task_id", dates.month_start("log_date").alias("month"))
        .agg(F.sum("minutes").alias("minutes"))
    )
    # The union has one estimate row per task (null month) and one logged-time row per task and month.
    is_task_row = isnull("month")
    month_offset = dates.month_diff("period_start", "month")
    estimated_minutes = total("estimate_minutes")
    logged_minutes = common.sum_minutes_where()
    return (
        union_all(
            [
                tasks,
                tasks.drop("estimate_minutes").join(monthly_task_minutes, "task_id"),
            ]
        )
        .groupBy("project_id", "tasklist_name", "period_start")
        .agg(
            count_if(is_task_row).alias("task_count"),
            (estimated_minutes / 60).alias("estimate_hours"),
            (logged_minutes / 60).alias("logged_hours"),
            common.sum_hours_where(month_offset <= 0).alias("hours_through_period"),
            common.sum_hours_where(month_offset == 1).alias("hours_next_month"),
            common.sum_hours_where(month_offset > 1).alias("hours_later"),
            when(estimated_minutes > 0, logged_minutes / estimated_minutes).alias(
                "estimate_ratio"
            ),
        )
        .withColumn("ran_long", col("hours_later") > 0)
    )


def assignee_open_workload(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open, overdue and unestimated task counts and remaining estimated hours per assignee.

    A task's remaining hours are split evenly among its assignees, so the column sums to the firm's
    backlog. Unassigned tasks are grouped under a null `user_id`.
    """
    tables = open_tables(spark, source)
    tasks = common.current_tasks(
        tables, "status", "due_date", "estimate_minutes", "assignee_user_ids"
    )
    assignees = array_distinct("assignee_user_ids")
    remaining_minutes = at_least_zero(
        zero_if_null("estimate_minutes") - zero_if_null("logged_minutes")
    )
    return (
        tasks.where(~common.is_completed())
        .join(common.minutes_per_task(tables), "task_id", "left")
        .withColumn(
            "share", remaining_minutes / greatest(array_size(assignees), lit(1))
        )
        .select(
            "due_date",
            "estimate_minutes",
            "share",
            explode_outer(assignees).alias("user_id"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("open_tasks"),
            count_if(col("due_date") < lit(settings.today)).alias("overdue_tasks"),
            count_if(zero_if_null("estimate_minutes") == 0).alias("unestimated_tasks"),
            (F.sum("share") / 60).alias("remaining_hours"),
        )
        .join(tables["people"].select("user_id", "full_name"), "user_id", "left")
        .select(
            "user_id",
            "full_name",
            "open_tasks",
            "overdue_tasks",
            "unestimated_tasks",
            "remaining_hours",
        )
    )


def _with_rollup_columns(tasks: DataFrame, tables: Tables) -> DataFrame:
    tasks_with_parents = enrich(
        tasks, common.parent_task_lookup(tables), skew_from=tables["tasks"]
    )
    return tasks_with_parents.withColumns(common.rollup_columns("task_id", "name"))
