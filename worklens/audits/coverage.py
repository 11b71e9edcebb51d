"""Audit time entries with no matching user, project or task, which leave blank fields in the reports.

Entries are aggregated by id before any join, so skewed keys (the leave task and null) are one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, row_number, when

from worklens.functions.numbers import total
from worklens.operators.frames import aggregate_and_unpivot, union_all
from worklens.operators.lookup import lookup
from worklens.reports.common import deduplicated_projects
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables

TOP_PROJECTS = 10


def timelog_join_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Total the entries and hours, over all history, whose project or task is missing from the warehouse.

    Entries with no task are also counted but never trigger a warning, since the source system allows them.
    """
    tables = open_tables(spark, source)
    unmatched_keys = union_all(
        _find_unmatched_keys(tables, key, target_table).select(
            lit(key).alias("link"), col(key).alias("id"), "entries", "minutes"
        )
        for key, target_table in (("project_id", "projects"), ("task_id", "tasks"))
    )
    is_task_key = col("link") == "task_id"

    def build_metrics(condition: Column, warn: bool) -> dict[str, Column]:
        entries = total(when(condition, col("entries")))
        hours = F.round(total(when(condition, col("minutes"))) / 60, 1)
        return {
            "entries": entries,
            "hours": hours,
            "warning": (entries > 0) & lit(warn),
        }

    gap_metrics = {
        "missing_project": build_metrics(~is_task_key, warn=True),
        "missing_task": build_metrics(is_task_key & col("id").isNotNull(), warn=True),
        "no_task": build_metrics(is_task_key & col("id").isNull(), warn=False),
    }
    return aggregate_and_unpivot(unmatched_keys, "gap", gap_metrics)


def missing_task_top_projects(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten projects with the most entries on tasks missing from the warehouse, usually due to a scope gap."""
    tables = open_tables(spark, source)
    entries = _get_time_entries(tables).where(col("task_id").isNotNull())
    task_counts = entries.groupBy("task_id", "project_id").agg(
        F.sum("entries").alias("count")
    )
    missing_tasks = lookup(
        task_counts,
        tables["tasks"].select("task_id"),
        "task_id",
        "left_anti",
        skew_from=entries,
    )
    sort_order = [desc("entries"), asc_nulls_last("project_id")]
    project_names = deduplicated_projects(tables, col("name").alias("project_name"))
    project_counts = (
        missing_tasks.groupBy("project_id")
        .agg(F.sum("count").alias("entries"))
        .join(project_names, "project_id", "left")
    )
    # The unpartitioned window is safe because it runs after the limit, on at most ten rows.
    rank = row_number().over(Window.orderBy(*sort_order)).cast("long")
    top_projects = project_counts.orderBy(*sort_order).limit(TOP_PROJECTS)
    return top_projects.select(
        rank.alias("place"), "project_id", "project_name", "entries"
    )


def unresolved_timelog_users(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return user ids with time entries but no row in `people`. An empty result means every name resolves."""
    return _find_unmatched_keys(open_tables(spark, source), "user_id", "people").select(
        "user_id",
        "entries",
        F.round(col("minutes") / 60, 1).alias("hours"),
        "last_entry",
    )


def time_per_ids(tables: Tables, *extra_aggregates: Column) -> DataFrame:
    """Aggregate all time entries by project, task and user.

    Provide the result as the `time_per_ids` table to avoid a separate scan in each audit.
    """
    return (
        _get_time_entries(tables)
        .groupBy("project_id", "task_id", "user_id")
        .agg(*_time_aggregates(), *extra_aggregates)
    )


def _get_time_entries(tables: Tables) -> DataFrame:
    if (preaggregated := tables.given("time_per_ids")) is not None:
        return preaggregated
    return tables["timelogs"].withColumns(
        {"entries": lit(1), "last_entry": col("log_date")}
    )


def _time_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("entries", "minutes")),
        F.max("last_entry").alias("last_entry"),
    ]


def _find_unmatched_keys(tables: Tables, join_key: str, target_table: str) -> DataFrame:
    key_totals = _get_time_entries(tables).groupBy(join_key).agg(*_time_aggregates())
    return key_totals.join(
        tables[target_table].select(join_key).distinct(), join_key, "left_anti"
    )
