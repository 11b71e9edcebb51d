"""Audit historical time entries for months that need a backfill and entries that cause report discrepancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    last_day,
    lit,
)

from worklens.functions import dates
from worklens.functions.numbers import total
from worklens.functions.text import matching_labels
from worklens.operators.frames import create_local_df, union_all
from worklens.operators.lookup import lookup
from worklens.periods import DateWindow
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables


def backfill_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month before the rolling window, with any reasons to backfill it.

    The sync no longer refreshes these months. A month is `never_loaded` if it is in the history range
    but has no rows, and `loaded_early` if it was last loaded before it ended. It has `unknown_flags` if
    it was loaded before the out-of-scope flag existed, and `repeated_ids` if overlapping pages left duplicates.
    """
    history_window = DateWindow(settings.history_start, settings.rolling_window.start)
    entry_stats = (
        open_tables(spark, source)["timelogs"]
        .where(col("log_date") < lit(history_window.end))
        .groupBy(dates.month_start("log_date").alias("month_start"), "timelog_id")
        .agg(
            count("*").alias("copies"),
            count_if(isnull("is_out_of_scope")).alias("unknown"),
            F.max("synced_at").alias("synced_at"),
        )
    )
    month_spine = create_local_df(
        spark, [(month,) for month in history_window.months()], "month_start date"
    )
    monthly_stats = (
        union_all([entry_stats, month_spine])
        .groupBy("month_start")
        .agg(
            total("copies").alias("row_count"),
            total(col("copies") - 1).alias("surplus_rows"),
            total("unknown").alias("unknown_flag_rows"),
            F.max("synced_at").alias("last_synced_at"),
        )
    )
    reasons = matching_labels(
        never_loaded=col("row_count") == 0,
        loaded_early=dates.to_local_date("last_synced_at", settings.timezone)
        <= last_day("month_start"),
        unknown_flags=col("unknown_flag_rows") > 0,
        repeated_ids=col("surplus_rows") > 0,
    )
    return monthly_stats.withColumns(
        {"reasons": reasons, "needs_backfill": array_size(reasons) > 0}
    )


def misplaced_time_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize, by project and reason, the entries that make task and project reviews differ from time reports.

    The reviews exclude deleted tasks and archived projects, and attribute a moved task's time to its
    new project. The reasons are therefore `deleted_task`, `task_on_other_project`, and entries dated
    `after_archive` or `after_completion` of their project. An entry can match several reasons.
    """
    tables = open_tables(spark, source)
    entries = common.entries_with_time(tables)
    projects = common.deduplicated_projects(
        tables, "name", "client_name", "archived_at", "completed_at"
    )
    tasks = tables["tasks"].select(
        "task_id", "is_deleted", col("project_id").alias("task_project_id")
    )

    def aggregate_entries(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy("project_id", key).agg(
            count("*").alias("entries"),
            F.sum("minutes").alias("minutes"),
            F.sum(common.revenue()).alias("revenue"),
            F.max("log_date").alias("last_log_date"),
        )

    def is_dated_after(timestamp_column: str) -> Column:
        return col("log_date") > dates.to_local_date(timestamp_column, "UTC")

    task_entries = entries.where(isnotnull("task_id"))
    task_totals = lookup(
        aggregate_entries(task_entries, "task_id"),
        tasks,
        "task_id",
        "inner",
        skew_from=task_entries,
    ).withColumn(
        "reasons",
        matching_labels(
            deleted_task=col("is_deleted"),
            task_on_other_project=col("task_project_id") != col("project_id"),
        ),
    )
    daily_totals = (
        aggregate_entries(entries, "log_date")
        .join(projects, "project_id")
        .withColumn(
            "reasons",
            matching_labels(
                after_archive=is_dated_after("archived_at"),
                after_completion=is_dated_after("completed_at"),
            ),
        )
    )
    reason_totals = (
        union_all([task_totals, daily_totals])
        .withColumn("reason", explode("reasons"))
        .groupBy("project_id", "reason")
        .agg(
            F.sum("entries").alias("entries"),
            common.sum_hours_where().alias("hours"),
            total("revenue").alias("billable_revenue"),
            F.max("last_log_date").alias("last_log_date"),
        )
    )
    return reason_totals.join(projects, "project_id", "left").select(
        "project_id",
        col("name").alias("project_name"),
        "client_name",
        *reason_totals.columns[1:],
    )
