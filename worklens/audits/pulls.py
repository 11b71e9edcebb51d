"""Audit the changes that a pull of time entries would make to the stored table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from worklens.functions.dates import month_start, month_sequence
from worklens.ingest.timelogs import (
    is_in_pull_window,
    newest_rolling_pull,
    filter_pages_by_pull,
    parse_timelogs,
)
from worklens.operators.frames import union_all
from worklens.operators.lookup import lookup
from worklens.operators.picks import top_n_per_key
from worklens.periods import DateWindow, merge_windows
from worklens.reports.common import archived_projects
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import arrival_order, filter_live_records
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.scratch import materialize

TOP_PROJECTS = 10
TRACKED_COLUMNS = (
    "task_id",
    "project_id",
    "user_id",
    "log_date",
    "minutes",
    "is_billable",
)


@dataclass(frozen=True)
class RemovedEntries:
    """Stored entries missing from each pull. Compares IDs rather than totals, since inserts could mask deletes.

    `tally` has one row per pull_id and removed timelog_id, plus one row with a null ID for the rest of
    the pull; `stored_ids` is the number of stored IDs that a row represents. `entries` has one row
    per pull_id, removed timelog_id and project_id it is stored under.
    """

    tally: DataFrame
    entries: DataFrame

    @classmethod
    def between(cls, stored_df: DataFrame, pulled_df: DataFrame) -> RemovedEntries:
        """Diff the inputs on pull_id and timelog_id. IDs are shuffled once; later steps see only removed IDs."""
        key_columns = ["pull_id", "timelog_id"]
        is_stored = col("is_stored")
        tagged_dfs = [
            stored_df.withColumn("is_stored", lit(True)),
            pulled_df.withColumn("is_stored", lit(False)),
        ]
        tally_df = materialize(
            union_all(df.select(*key_columns, is_stored) for df in tagged_dfs)
            .groupBy(*key_columns)
            .agg(
                bool_or(is_stored).alias("is_stored"),
                bool_and(is_stored).alias("is_removed"),
            )
            .groupBy(
                "pull_id",
                when(col("is_removed"), col("timelog_id")).alias("timelog_id"),
            )
            .agg(count_if(is_stored).alias("stored_ids"))
        )

        def select_with_join_key(df: DataFrame, *columns: str) -> DataFrame:
            return df.select(struct(*key_columns).alias("entry"), *columns)

        removed_df = lookup(
            select_with_join_key(stored_df, "project_id"),
            select_with_join_key(tally_df),
            "entry",
            "left_semi",
        )
        return cls(tally_df, removed_df.select("entry.*", "project_id").distinct())

    def counts(self, tables: Tables, settings: Settings) -> DataFrame:
        """Count stored and removed IDs per pull_id, and flag pulls that look incomplete.

        Archived projects are read-only in the source system, so their missing entries were missed, not deleted.
        """
        archived_df = lookup(
            self.entries, archived_projects(tables), "project_id", "left_semi"
        )
        archived_ids_df = archived_df.select(
            "pull_id", col("timelog_id").alias("archived_id")
        ).distinct()
        counts_df = (
            union_all([self.tally, archived_ids_df])
            .groupBy("pull_id")
            .agg(
                F.sum("stored_ids").alias("previously_stored"),
                count("timelog_id").alias("removed"),
                count("archived_id").alias("removed_on_archived_projects"),
            )
        )
        removed_fraction = try_divide("removed", "previously_stored")
        warning = when(col("removed_on_archived_projects") > 0, "archived").when(
            removed_fraction > settings.removed_warn_fraction, "over_threshold"
        )
        return counts_df.withColumn("warning", warning.otherwise("none"))

    def by_project(self) -> DataFrame:
        """Return the projects with the most removed entries per pull_id, breaking ties by project_id as a string."""
        counts_df = self.entries.groupBy("pull_id", "project_id").agg(
            count("*").alias("entries")
        )
        order_by = [desc("entries"), col("project_id").cast("string").asc_nulls_last()]
        return top_n_per_key(counts_df, ["pull_id"], order_by, TOP_PROJECTS).select(
            "pull_id", "place", "project_id", "entries"
        )


def removed_entries_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stored entries in each pull's window that are missing from the pull and would be deleted."""
    tables = open_tables(spark, source)
    return _find_all_removed_entries(tables, settings).counts(tables, settings)


def removed_entries_top_projects(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten projects that would lose the most entries per pull, as a starting point for investigation."""
    return _find_all_removed_entries(open_tables(spark, source), settings).by_project()


def timelog_change_feed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inserts, updates and deletes in the latest rolling pull, for downstream replicas.

    An entry is an update if none of its stored rows matches its latest pulled version on task,
    project, user, date, minutes and billable flag. The comparison uses an aggregation rather than
    a join, so heavily duplicated IDs are reduced before the shuffle.
    """
    tables = open_tables(spark, source)
    pages_df = tables["timelog_pages"]
    in_window = settings.rolling_window.holds("log_date")
    stored_df = tables.entries(settings.rolling_window).select(
        "timelog_id", *TRACKED_COLUMNS
    )
    pulled_df = filter_live_records(
        parse_timelogs(
            filter_pages_by_pull(pages_df, newest_rolling_pull(pages_df)), settings
        )
    ).where(in_window)
    is_stored = col("arrived").isNull()
    versions_df = (
        union_all(
            [
                stored_df,
                pulled_df.select(
                    "timelog_id", *TRACKED_COLUMNS, arrival_order().alias("arrived")
                ),
            ]
        )
        .groupBy("timelog_id", *TRACKED_COLUMNS)
        .agg(count_if(is_stored).alias("old_rows"), F.max("arrived").alias("arrived"))
    )
    entries_df = versions_df.groupBy("timelog_id").agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum(when(col("old_rows") > 0, col("old_rows") * col("minutes"))).alias(
            "old_minutes"
        ),
        max_by(
            struct("log_date", "minutes", (col("old_rows") > 0).alias("is_stored")),
            "arrived",
        ).alias("new"),
    )
    change_type = (
        when(col("old_rows") == 0, "insert")
        .when(isnull("new"), "delete")
        .when(~col("new.is_stored"), "update")
    )
    return entries_df.where(change_type.isNotNull()).select(
        "timelog_id",
        change_type.alias("change_type"),
        "old_rows",
        "old_minutes",
        col("new.log_date").alias("new_log_date"),
        col("new.minutes").alias("new_minutes"),
    )


def _find_all_removed_entries(tables: Tables, settings: Settings) -> RemovedEntries:
    pages_df = tables["timelog_pages"]
    pulled_df = filter_live_records(parse_timelogs(pages_df, settings)).where(
        is_in_pull_window()
    )
    # Add null-ID placeholder rows so a pull is reported even if it has no pulled or stored entries.
    pulled_ids_df = union_all(
        [pulled_df.select("pull_id", "timelog_id"), pages_df.select("pull_id")]
    )
    return RemovedEntries.between(
        join_entries_to_pulls(tables, pages_df), pulled_ids_df
    )


def join_entries_to_pulls(
    tables: Tables, pulls_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each stored entry to every pull whose window contains it, keyed by month to avoid a range join."""
    month_starts = month_sequence(col("window_start"), date_sub("window_end", 1))
    windows_df = pulls_df.select("pull_id", "window_start", "window_end").distinct()
    months_df = materialize(windows_df.withColumn("month", explode(month_starts)))
    scan_windows = merge_windows(
        DateWindow.month(month)
        for (month,) in months_df.select("month").distinct().collect()
    )
    stored_df = (
        union_all(map(tables.entries, scan_windows))
        if scan_windows
        else tables["timelogs"].where(lit(False))
    )
    entries_df = stored_df.select(
        "timelog_id", "project_id", "log_date", *extra_columns
    )
    return lookup(
        entries_df.withColumn("month", month_start("log_date")),
        months_df,
        "month",
        "inner",
    ).where(is_in_pull_window())
