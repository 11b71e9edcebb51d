"""Detect recurring task series that have stopped generating tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from worklens.functions import dates
from worklens.operators.lookup import enrich
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables


def lapsed_recurring_series(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recurring series on unarchived projects that have no open task and are past their next expected due date.

    These series pass the recurring-task rule and have no overdue tasks, so no other report shows them.
    The recurrence interval is the average gap between due dates, rounded up, and requires at least
    two distinct due dates.
    """
    tables = open_tables(spark, source)
    recurring_tasks = common.undeleted_tasks(tables).where(isnotnull("sequence_id"))
    interval_count = count_distinct("due_date") - 1
    series_stats = recurring_tasks.groupBy("project_id", "sequence_id").agg(
        count("*").alias("task_count"),
        bool_and(common.is_completed()).alias("is_done"),
        F.max("due_date").alias("last_due_date"),
        ceil(
            try_divide(
                dates.day_diff(F.min("due_date"), F.max("due_date")), interval_count
            )
        ).alias("usual_gap_days"),
    )
    days_lapsed = dates.day_diff("last_due_date", lit(settings.today)) - col(
        "usual_gap_days"
    )
    lapsed_series = series_stats.where(col("is_done") & (days_lapsed > 0))
    projects = common.project_details_lookup(tables, isnull("project_archived_at"))
    return enrich(lapsed_series, projects, skew_from=recurring_tasks).select(
        *common.PROJECT_HEADER_COLUMNS,
        "sequence_id",
        "task_count",
        "last_due_date",
        "usual_gap_days",
        days_lapsed.alias("days_lapsed"),
    )
