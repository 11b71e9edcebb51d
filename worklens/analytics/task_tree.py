"""Task hierarchy analysis at any depth. The reports only resolve one parent level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from worklens.functions.numbers import zero_if_null
from worklens.operators.forest import Forest, build_forest, sum_subtrees
from worklens.operators.lookup import lookup
from worklens.reports.common import minutes_per_task
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables


def task_tree_roots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each task's root task and its depth in the hierarchy.

    `tree_status` is 'rooted', or 'lost_parent' if the root references a parent missing from the
    warehouse. Tasks in or below a cycle of parent references have the status 'loop' and no root.
    """
    tables = open_tables(spark, source)
    root_lookup = tables["tasks"].select(
        col("task_id").alias("root_task_id"),
        col("name").alias("root_task_name"),
        when(isnull("parent_task_id"), "rooted")
        .otherwise("lost_parent")
        .alias("tree_status"),
    )
    rooted_tasks = lookup(
        _build_task_forest(tables).rooted.toDF("task_id", "root_task_id", "depth"),
        root_lookup,
        "root_task_id",
    )
    return (
        tables["tasks"]
        .select("task_id")
        .join(rooted_tasks, "task_id", "left")
        .fillna({"tree_status": "loop"})
        .select("task_id", "root_task_id", "root_task_name", "depth", "tree_status")
    )


def task_subtree_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum estimated and logged minutes over each task and its descendants, excluding cycles."""
    tables = open_tables(spark, source)
    logged_minutes = minutes_per_task(tables)
    task_metrics = (
        tables["tasks"]
        .join(logged_minutes, "task_id", "left")
        .select(
            col("task_id").alias("node"),
            lit(1).cast("long").alias("subtree_tasks"),
            zero_if_null("estimate_minutes").alias("subtree_estimate_minutes"),
            zero_if_null("logged_minutes").alias("subtree_logged_minutes"),
        )
    )
    return sum_subtrees(_build_task_forest(tables), task_metrics).select(
        col("node").alias("task_id"),
        "subtree_tasks",
        "height",
        "subtree_estimate_minutes",
        col("own.subtree_logged_minutes").alias("own_logged_minutes"),
        "subtree_logged_minutes",
    )


def _build_task_forest(tables: Tables) -> Forest:
    return build_forest(
        tables["tasks"].select("task_id", "parent_task_id").toDF("node", "parent")
    )
