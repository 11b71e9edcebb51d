"""Validation of staged loads before commit, to prevent data loss from a failed or partial pull."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from worklens.periods import DateWindow
from worklens.settings import DEFAULTS
from worklens.storage.table import StagedLoad, Table

log = logging.getLogger(__name__)


class LoadRejectedError(RuntimeError):
    """A load was discarded and its table left unchanged. `advice` describes the override, if there is one."""

    advice = ""

    def __init__(
        self, table: str, reason: str, rows_offered: int, rows_stored: int | None
    ):
        stored_summary = "no table" if rows_stored is None else f"{rows_stored} stored"
        super().__init__(
            f"{table}: refused {reason} ({rows_offered} rows offered, {stored_summary}){self.advice}"
        )
        self.rows_offered = rows_offered
        self.rows_stored = rows_stored


class EmptyLoadError(LoadRejectedError):
    """The load has no rows, which may indicate a source outage."""


class RowCountDropError(LoadRejectedError):
    """The load has far fewer rows than the existing table, which may indicate a partial pull."""

    advice = "; if the source has really shrunk, run again with --allow-shrink"


class DateCoverageError(LoadRejectedError):
    """The window includes dates that the pull did not request, so overwriting it would delete their entries."""

    advice = "; fetch those dates, or run again with --allow-unpulled to empty them"


def check_full_load(
    load: StagedLoad, rows_stored: int | None, allow_shrink: bool, min_ratio: float
) -> None:
    """Reject an empty load. Also reject one below `min_ratio` of the stored row count, unless `allow_shrink` is set."""
    if load.rows == 0:
        load.discard()
        raise EmptyLoadError(load.table.name, "an empty load", 0, rows_stored)
    if load.rows >= min_ratio * (rows_stored or 0):
        return
    if not allow_shrink:
        load.discard()
        raise RowCountDropError(
            load.table.name, f"a shrink below {min_ratio:.0%}", load.rows, rows_stored
        )
    log.warning(
        "%s: shrinking from %d to %d rows, as allowed",
        load.table.name,
        rows_stored,
        load.rows,
    )


def check_window_load(load: StagedLoad, window: DateWindow, rows_stored: int) -> None:
    """Reject an empty load if the window has existing rows. An empty load over an empty window is allowed."""
    if load.rows == 0 and rows_stored:
        load.discard()
        raise EmptyLoadError(
            load.table.name, f"an empty pull over {window}", 0, rows_stored
        )


def guarded_replace(
    table: Table,
    df: DataFrame,
    schema: StructType,
    allow_shrink: bool = False,
    min_ratio: float = DEFAULTS.min_replace_ratio,
) -> int:
    """Overwrite the table with `df` if it passes the row count checks, and return the number of rows written."""
    load = table.stage(df, schema)
    check_full_load(load, table.count(), allow_shrink, min_ratio)
    table.replace(load)
    return load.rows
