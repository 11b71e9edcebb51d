"""Access to a query's input tables by name."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from worklens import schemas
from worklens.periods import DateWindow
from worklens.storage.files import Folder

# Text formats fail on a type mismatch instead of reading it as null, and parse timestamps as UTC.
_TEXT_FORMAT_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TEXT_FORMAT_OPTIONS,
    "csv": {
        **_TEXT_FORMAT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    },
}


class Tables:
    """A catalog of named DataFrames, either passed in directly or loaded lazily by `load_table`.

    `load_entries` reads a date window of `timelogs`, for sources where that is cheaper than filtering a full scan.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame] | None = None,
        load_entries: Callable[[DateWindow], DataFrame] | None = None,
        **frames: DataFrame,
    ):
        self._open_table = load_table
        self._open_entries = load_entries
        self._frames = frames
        self._keyed: frozenset[str] = frozenset()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames and self._open_table:
            self._frames.setdefault(name, self._open_table(name))
        return self._frames[name]

    def entries(self, window: DateWindow) -> DataFrame:
        """Return the time entries in the window. A warehouse reads only the overlapping month partitions."""
        return (
            self._open_entries(window)
            if self._open_entries
            else self["timelogs"].where(window.holds("log_date"))
        )

    def during(self, window: DateWindow) -> Tables:
        """Return a catalog with time entries filtered to the window, so any query can run on that date range."""
        return Tables(
            lambda name: self.entries(window) if name == "timelogs" else self[name],
            lambda requested_window: self.entries(window & requested_window),
        )

    def given(self, name: str) -> DataFrame | None:
        """Return a supplied or already loaded DataFrame, such as a precomputed aggregate, or None if absent."""
        return self._frames.get(name)

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a catalog with tables replaced or added. Precomputed aggregates are dropped, as they may be stale."""
        return Tables(
            self.__getitem__, None if "timelogs" in frames else self.entries, **frames
        )

    def keyed(self, *names: str) -> Tables:
        """Return a copy with the named tables marked as having at most one row per join key."""
        keyed_tables = copy(self)
        keyed_tables._keyed = frozenset(names)
        return keyed_tables

    def is_keyed(self, name: str) -> bool:
        return name in self._keyed


Source = str | Tables


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{str(folder).rstrip('/')}/{name}.{file_format}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder NAME.parquet, NAME.json (JSON Lines) or NAME.csv with its declared schema.

    Versions of the activity lookup may also be stored as raw CSV files in a `reference_files` folder.
    """
    location = Folder(spark, folder)
    for file_format, options in FORMAT_OPTIONS.items():
        if location.has(f"{name}.{file_format}"):
            return spark.read.load(
                table_path(folder, name, file_format),
                file_format,
                schemas.ALL_SCHEMAS[name],
                **options,
            )
    if name == "reference_files" and location.has(name):
        files_df = spark.read.text(
            f"{location.path}/{name}", wholetext=True, pathGlobFilter="*.csv"
        )
        return files_df.select(
            col("_metadata.file_name").alias("file_name"), col("value").alias("content")
        )
    raise FileNotFoundError(f"{location.path} has no table {name}")


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return `source` if it is already a `Tables`; otherwise return a catalog that reads from that folder."""
    return (
        source
        if isinstance(source, Tables)
        else Tables(partial(read_table, spark, source))
    )
