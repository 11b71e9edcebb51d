"""Audit which projects are in scope for task loading and why pulled task records are kept or dropped."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    when,
)

from worklens.functions.numbers import total
from worklens.functions.text import first_non_empty, normalize_label
from worklens.ingest.projects import (
    is_active,
    is_recently_archived,
    project_records,
    get_in_scope_project_ids,
)
from worklens.ingest.tasks import parse_task_keys
from worklens.operators.frames import (
    aggregate_and_unpivot,
    materialize_locally,
    run_concurrently_ordered,
    union_all,
)
from worklens.operators.lookup import lookup
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    LIVE,
    NO_ID,
    NO_PROJECT_ID,
    arrival_order,
    filter_live_records,
)
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.scratch import materialize

log = logging.getLogger(__name__)

SCOPES = ("A", "B", "C", "D")


def scope_bucket_conditions(settings: Settings) -> dict[str, Column]:
    """Map the four scope buckets to their conditions. Every live project record matches exactly one."""
    archived = isnotnull("archived_on")
    recently_archived = is_recently_archived(settings)
    active = is_active(settings)
    return {
        "in_scope_active": active,
        "in_scope_archived_on_or_after_cutoff": recently_archived,
        "excluded_not_active": ~archived & ~active,
        "excluded_archived_before_cutoff": archived & ~recently_archived,
    }


def task_scope_breakdown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pulled projects by status, archive date quality and scope, to show why tasks are skipped."""
    return summarize_project_scope(
        project_records(open_tables(spark, source)), settings
    )


def summarize_project_scope(projects_df: DataFrame, settings: Settings) -> DataFrame:
    bucket = coalesce(
        *[
            when(condition, name)
            for name, condition in scope_bucket_conditions(settings).items()
        ]
    )
    archived = col("archived_on").isNotNull()
    quality = (
        when(archived, "real")
        .when(col("has_archive_text"), "sentinel_or_invalid")
        .otherwise("unset")
    )
    status = coalesce(first_non_empty(normalize_label("status")), lit("(null)"))
    return (
        filter_live_records(projects_df)
        .groupBy(
            bucket.alias("scope_bucket"),
            status.alias("status"),
            quality.alias("archive_quality"),
        )
        .agg(
            count("*").alias("record_count"),
            count_distinct("project_id").alias("project_count"),
        )
    )


def warn_on_dropped_tasks(outcome_counts: Mapping[str, int]) -> None:
    if outcome_counts["out_of_scope"]:
        log.warning(
            "%d task records belong to projects that weren't asked for",
            outcome_counts["out_of_scope"],
        )
    if outcome_counts["duplicate"]:
        log.warning(
            "%d task records were superseded by a later one with the same id",
            outcome_counts["duplicate"],
        )


def task_drop_accounting(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pulled task records by outcome to reconcile the row count of the tasks table.

    Each record has exactly one outcome. Logs warnings for out-of-scope and duplicate records.
    """
    tables = open_tables(spark, source)
    task_keys_df, scope_df = _materialize_task_keys_and_projects(
        tables, get_in_scope_project_ids(project_records(tables), settings)
    )
    flagged_df = lookup(
        task_keys_df, scope_df.withColumn("in_scope", lit(True)), "project_id"
    )
    outcome = (
        when(col("fate") != LIVE, col("fate"))
        .when(col("in_scope"), "kept")
        .otherwise("out_of_scope")
    )
    task_outcomes_df = flagged_df.groupBy(outcome.alias("outcome"), "task_id").agg(
        count("*").alias("records"),
        max_by("is_deleted", arrival_order()).alias("is_deleted"),
    )
    is_kept = col("outcome") == "kept"
    drop_reasons = (NO_ID, NO_PROJECT_ID, "out_of_scope")
    count_exprs = {
        **{
            reason: total(when(col("outcome") == reason, col("records")))
            for reason in drop_reasons
        },
        "duplicate": total(when(is_kept, col("records") - 1)),
        "kept_deleted": count_if(is_kept & col("is_deleted")),
        "kept": count_if(is_kept & ~col("is_deleted")),
    }
    metrics = {
        name: {"record_count": count_expr} for name, count_expr in count_exprs.items()
    }
    rows, outcomes_df = materialize_locally(
        aggregate_and_unpivot(task_outcomes_df, "outcome", metrics)
    )
    warn_on_dropped_tasks(dict(rows))
    return outcomes_df


def explain_task_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the projects and tasks in each candidate scope, alongside the site-wide task count.

    A covers active projects; B, used by the sync, adds recently archived projects; C adds all other
    unarchived projects; D covers every project. The scopes are nested, so each project or task is
    assigned to its narrowest scope and the counts are cumulative. Logs a warning if A is as large
    as the site, which means the source is ignoring the project filter.
    """
    tables = open_tables(spark, source)
    scope_level = (
        when(is_active(settings), 0)
        .when(is_recently_archived(settings), 1)
        .when(col("archived_on").isNull(), 2)
        .otherwise(3)
    )
    scope_levels_df = (
        filter_live_records(project_records(tables))
        .groupBy("project_id")
        .agg(F.min(scope_level).alias("width"))
    )
    task_keys_df, projects_df = _materialize_task_keys_and_projects(
        tables, scope_levels_df
    )
    is_task = col("task_id").isNotNull()
    site_count = count("task_id")
    task_levels_df = lookup(
        task_keys_df.where(is_task).select("task_id", "project_id"),
        projects_df,
        "project_id",
    )
    tasks_df = task_levels_df.groupBy("task_id").agg(F.min("width").alias("width"))
    count_exprs = {
        name: (
            count_if(~is_task & (col("width") <= level)),
            count_if(is_task & (col("width") <= level)),
        )
        for level, name in enumerate(SCOPES)
    } | {"site": (lit(None).cast("long"), site_count)}
    metrics = {
        name: {
            "project_count": project_count,
            "task_count": task_count,
            "narrower_than_site": task_count < site_count,
        }
        for name, (project_count, task_count) in count_exprs.items()
    }
    rows, scopes_df = materialize_locally(
        aggregate_and_unpivot(union_all([projects_df, tasks_df]), "scope", metrics)
    )
    if not rows[0].narrower_than_site:
        log.warning(
            "the narrowest task scope is no smaller than the whole site; the project filter has no effect"
        )
    return scopes_df


def _materialize_task_keys_and_projects(
    tables: Tables, projects_df: DataFrame
) -> list[DataFrame]:
    """Materialize the task keys and projects so that sizing their join does not parse any page twice."""
    task_keys_df = (
        parse_task_keys(tables)
        .where(col("position").isNotNull())
        .drop("endpoint", "raw")
    )
    return run_concurrently_ordered(
        projects_df.sparkSession,
        partial(materialize, task_keys_df),
        partial(materialize, projects_df),
    )
