"""Intermediate results and join skew profiles that are computed once and shared across reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from worklens.operators.frames import SharedResultCache
from worklens.operators.lookup import SkewProfile
from worklens.sources.tables import Tables
from worklens.storage.scratch import materialize

# Maps each row type on the left side of a report join to its source table and all of its join keys.
JOIN_KEYS = {
    "timelogs": ("timelogs", ["project_id", "task_id", "user_id", "logged_by_user_id"]),
    "tasks": ("tasks", ["project_id", "parent_task_id", "activity"]),
    "assignments": ("tasks", ["explode(assignee_user_ids) AS user_id"]),
    "projects": ("projects", ["owner_id", "created_by", "completed_by"]),
}


class SharedTables(Tables):
    """Tables and aggregates shared by multiple reports. Each of `results` is materialized on first use.

    Tables derived from this instance do not share its cache, because their data may differ.
    """

    def __init__(self, tables: Tables, **results: DataFrame):
        super().__init__(tables.__getitem__, tables.entries)
        self._tables = tables
        self._results = results
        self.shared = SharedResultCache()

    def given(self, name: str) -> DataFrame | None:
        if name in self._results:
            return self.shared.once(name, lambda: materialize(self._results[name]))
        return self._tables.given(name)


def get_skew_source(
    tables: Tables, row_type: str, alone: DataFrame | None = None
) -> DataFrame | SkewProfile | None:
    """Return the `skew_from` for a join from `row_type`: a shared profile, or `alone` for a standalone report."""
    if not isinstance(tables, SharedTables):
        return alone
    table_name, join_keys = JOIN_KEYS[row_type]
    return tables.shared.once(
        f"skew of {row_type}",
        lambda: SkewProfile(tables[table_name].selectExpr(*join_keys)),
    )


def get_or_build_plan(
    tables: Tables, name: str, build_plan: Callable[[], DataFrame]
) -> DataFrame:
    """Build a join plan, reusing it for shared tables. The plan must depend only on the tables, not on settings."""
    return (
        tables.shared.once(name, build_plan)
        if isinstance(tables, SharedTables)
        else build_plan()
    )
