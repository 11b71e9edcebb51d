"""Preview a sync's changes to the three full-refresh tables without writing to the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from worklens.functions.numbers import total
from worklens.functions.text import is_populated
from worklens.ingest import activities, people, projects, tasks
from worklens.operators.frames import (
    create_local_df,
    run_concurrently_ordered,
    union_all,
)
from worklens.operators.picks import keep_max_per_key
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import arrival_order, filter_live_records
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.scratch import materialize

CHANGE_TYPES = ("unchanged", "changed", "filled", "emptied")


def count_column_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Count unchanged, changed, filled and emptied values per column between two versions of a table.

    The row for the key column counts retained, inserted and deleted ids. All other rows cover only ids
    present in both versions. Nulls, blank strings and empty arrays all count as empty.
    """
    joined_df = old_df.alias("old").join(
        new_df.alias("new"), col(f"old.{key}") == col(f"new.{key}"), "full"
    )
    is_matched = isnotnull(f"old.{key}") & isnotnull(f"new.{key}")

    def classify_change(name: str) -> Column:
        old_populated = is_populated(old_df.schema[name], "old")
        new_populated = is_populated(new_df.schema[name], "new")
        change_type = (
            when(old_populated & ~new_populated, "emptied")
            .when(new_populated & ~old_populated, "filled")
            .when(old_populated & (col(f"old.{name}") != col(f"new.{name}")), "changed")
            .otherwise("unchanged")
        )
        return (change_type if name == key else when(is_matched, change_type)).alias(
            name
        )

    # There are few distinct change patterns, so aggregate by pattern before unpivoting.
    pattern_counts = joined_df.groupBy(*map(classify_change, old_df.columns)).agg(
        count("*").alias("_rows")
    )
    column_names_df = create_local_df(
        old_df.sparkSession, [(name,) for name in old_df.columns], "column_name string"
    )
    return (
        union_all(
            [
                pattern_counts.unpivot("_rows", None, "column_name", "change"),
                column_names_df,
            ]
        )
        .groupBy("column_name")
        .agg(
            *[
                total(when(col("change") == change_type, col("_rows"))).alias(
                    change_type
                )
                for change_type in CHANGE_TYPES
            ]
        )
    )


def build_incoming_tables(
    spark: SparkSession, landing: Tables, settings: Settings
) -> dict[str, DataFrame]:
    """Build the incoming projects, tasks and people tables for a sync, keeping the latest record for each id."""
    reused_readers = projects.project_records, tasks.task_records
    project_records, task_records = run_concurrently_ordered(
        spark, *[partial(materialize, reader(landing)) for reader in reused_readers]
    )
    lookups = (
        projects.budget_records(landing),
        projects.parse_categories(landing),
        projects.parse_companies(landing),
    )
    custom_fields = activities.parse_custom_fields(landing)
    activity_field = activities.find_activity_field(custom_fields, settings)
    _, activity_labels = activities.resolve_task_activities(
        landing, task_records, custom_fields, activity_field
    )
    latest_projects = keep_max_per_key(
        filter_live_records(project_records), ["project_id"], arrival_order()
    )
    return {
        "projects": projects.build_projects_table(latest_projects, *lookups, settings),
        "tasks": tasks.build_tasks_table(
            task_records,
            projects.get_in_scope_project_ids(project_records, settings),
            activity_labels,
            settings,
        ),
        "people": people.build_people_table(people.parse_people(landing), settings),
    }


def sync_change_preview(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run a sync, counting the values it would change in each column of projects, tasks and people.

    The write guards only check row counts. This also reveals columns that would be entirely emptied or
    rewritten, as happens when the source renames a field or changes its unit.
    """
    tables = open_tables(spark, source)

    def diff_table(name: str, incoming_df: DataFrame) -> DataFrame:
        key = incoming_df.columns[0]
        existing_df = (
            tables[name].dropDuplicates([key]) if name == "projects" else tables[name]
        )
        return count_column_changes(
            existing_df.drop("synced_at"), incoming_df, key
        ).select(lit(name).alias("table_name"), "*")

    return union_all(
        diff_table(name, incoming_df)
        for name, incoming_df in build_incoming_tables(spark, tables, settings).items()
    )
