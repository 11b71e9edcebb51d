"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and dynamic partition overwrite can neither clear a
month nor replace two months atomically. Rows are therefore *staged* in a separate folder and become
visible only when a new version of the table's manifest references that folder. Files are immutable:
readers keep the snapshot they opened, and an interrupted run exposes no partial writes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, isnull, lit, when
from pyspark.sql.types import ArrayType, StructType

from worklens.functions.dates import month_label
from worklens.operators.frames import alias_columns, create_local_df, union_all
from worklens.periods import DateWindow
from worklens.storage.files import Folder, Journal, ManagedFolder

ALL_DATES = DateWindow()
_SET_ASIDE = "set_aside"


class SchemaError(ValueError):
    """Raised when data or a schema change is incompatible with the table schema."""


class ConcurrentModificationError(RuntimeError):
    """Raised when the table changes during a rewrite; the rewrite must be retried."""


@dataclass(frozen=True)
class Part:
    """A Parquet folder and the date window it covers. If `trimmed`, it also contains superseded rows."""

    folder: str
    window: DateWindow = ALL_DATES
    trimmed: bool = False
    origin: int | None = None

    def within(self, window: DateWindow) -> Part:
        overlap = self.window & window
        return replace(
            self, window=overlap, trimmed=self.trimmed or overlap != self.window
        )

    def to_json(self) -> dict:
        return vars(self) | {"window": self.window.to_json()}

    @classmethod
    def from_json(cls, data: Mapping) -> Part:
        return cls(**{**data, "window": DateWindow.from_json(data["window"])})


@dataclass(frozen=True)
class Version:
    """A table snapshot. `last_batch` is the ID of the latest micro-batch it includes."""

    schema: StructType
    parts: Sequence[Part] = ()
    last_batch: int = -1
    number: int = field(default=0, compare=False)


@dataclass(frozen=True)
class StagedLoad:
    """Rows that are written but not yet committed, with the metrics collected during the write."""

    table: Table
    schema: StructType
    parts: Sequence[Part]
    own_folder: ManagedFolder
    rows: int
    figures: Mapping[str, int]
    aside_schema: StructType

    def read(self) -> DataFrame:
        return self.table.read(version=Version(self.schema, self.parts))

    def set_aside(self) -> DataFrame:
        """Return the side output for rows excluded from the load. Discarding the load also deletes it."""
        spark = self.table.spark
        folder = f"{self.own_folder.name}/part_kept=false"
        if self.table.folder.has(folder):
            df = spark.read.schema(self.aside_schema).parquet(
                f"{self.table.folder.path}/{folder}"
            )
        else:
            df = create_local_df(spark, [], self.aside_schema)
        return df.select(f"{_SET_ASIDE}.*")

    def discard(self) -> None:
        self.own_folder.remove()


class Table:
    """A table stored in its own folder. With a `date_column`, it is partitioned, read and replaced by month."""

    def __init__(self, spark: SparkSession, path: str, date_column: str | None = None):
        self.spark, self.date_column = spark, date_column
        self.folder = Folder(spark, path)
        self.name = self.folder.path.rpartition("/")[2]
        self._journal = Journal(self.folder, "versions")

    def current(self) -> Version | None:
        """Return the latest version, or None if the table doesn't exist."""
        return _parse_version(*self._journal.latest())

    def read(
        self,
        window: DateWindow = ALL_DATES,
        version: Version | None = None,
        origin_as: str | None = None,
    ) -> DataFrame:
        """Read the rows in the date window, pruning month partitions outside it.

        `origin_as` names an extra column containing the origin each row was staged with.
        """
        version = version or self._existing(self.current())
        by_origin = defaultdict(list)
        for part in version.parts:
            if part.window & window:
                by_origin[part.origin if origin_as else None].append(
                    part.within(window)
                )
        scans = {
            origin: self._scan(version.schema, parts)
            for origin, parts in (by_origin or {None: []}).items()
        }
        if origin_as:
            scans = {
                key: scan.withColumn(origin_as, lit(key).cast("long"))
                for key, scan in scans.items()
            }
        return union_all(scans.values())

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows from `start_date` through `end_date`, inclusive."""
        return self.read(DateWindow.inclusive(start_date, end_date))

    def count(self, window: DateWindow = ALL_DATES) -> int | None:
        """Return the row count for the date window, or None if the table doesn't exist."""
        version = self.current()
        return None if version is None else self.read(window, version).count()

    def stage(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        origin: str | None = None,
        figures: Mapping[str, Column] | None = None,
        aside: Column | None = None,
    ) -> StagedLoad:
        """Write the `schema` columns of `df` to a staging folder invisible to readers and other runs.

        The row count, null checks on required columns and aggregate metrics in `figures` are computed
        during the write to avoid a second scan. Output is partitioned by the integer column `origin`,
        if given. Rows where the `aside` struct is not null are excluded from the load but still count
        toward `figures`, and the struct is saved as a side output.
        """
        schema, figures = schema or df.schema, figures or {}
        df = self._conformed(df, schema)
        is_included, partition_cols, aside_schema = lit(True), {}, StructType()
        if aside is not None:
            df = df.withColumn(_SET_ASIDE, aside)
            is_included = partition_cols["part_kept"] = isnull(_SET_ASIDE)
            aside_schema.add(df.schema[_SET_ASIDE])
        if origin:
            partition_cols["part_origin"] = when(is_included, col(origin))
        if self.date_column:
            partition_cols["part_month"] = when(
                is_included, month_label(self.date_column)
            )
        null_check_cols = [
            column.name
            for column in schema
            if not column.nullable and df.schema[column.name].nullable
        ]
        null_counts = {
            f"_null_{name}": count_if(is_included & isnull(name))
            for name in null_check_cols
        }

        folder = self.folder.reserve("data")
        observation = Observation()
        observed_df = df.observe(
            observation,
            *alias_columns({"_rows": count_if(is_included), **null_counts, **figures}),
        )
        observed_df.select(
            *schema.names, *aside_schema.names, *alias_columns(partition_cols)
        ).write.partitionBy(*partition_cols).parquet(folder.path)
        metrics = observation.get
        if cols_with_nulls := [
            name for name in null_check_cols if metrics[f"_null_{name}"]
        ]:
            folder.remove()
            raise SchemaError(
                f"{self.name}: required columns hold nulls: {', '.join(cols_with_nulls)}"
            )

        parts = [Part(folder.name)]
        for _ in partition_cols:
            subfolders = (
                (part, name)
                for part in parts
                for name in self.folder.names(part.folder)
            )
            parts = [
                _subpart(part, name)
                for part, name in subfolders
                if name != "part_kept=false"
            ]
        return StagedLoad(
            self,
            schema,
            parts,
            folder,
            metrics["_rows"],
            {name: metrics[name] for name in figures},
            aside_schema,
        )

    def create(self, schema: StructType, source_path: str | None = None) -> bool:
        """Create the table if it doesn't exist, either empty or referencing existing Parquet files in place."""
        parts = [Part(Folder(self.spark, source_path).path)] if source_path else []
        return self._commit(lambda version: None if version else Version(schema, parts))

    def replace(self, load: StagedLoad, based_on: Version | None = None) -> None:
        """Overwrite the table with the load. If the load derives from the table, pass the version read as `based_on`."""

        def build_version(version: Version | None) -> Version:
            if based_on and version.number != based_on.number:
                load.discard()
                raise ConcurrentModificationError(
                    f"{self.name} changed while it was being rewritten"
                )
            return Version(
                load.schema, load.parts, version.last_batch if version else -1
            )

        self._commit(build_version)

    def replace_windows(
        self, windows: Iterable[DateWindow], parts: Sequence[Part]
    ) -> None:
        """Overwrite the date windows with the staged parts, without reading or rewriting other rows."""
        windows = list(windows)

        def build_version(version: Version) -> Version:
            retained_parts = self._existing(version).parts
            for window in windows:
                retained_parts = [
                    part.within(remainder)
                    for part in retained_parts
                    for remainder in part.window.minus(window)
                ]
            new_parts = [
                part.within(window)
                for window in windows
                for part in parts
                if part.window & window
            ]
            return replace(version, parts=[*retained_parts, *new_parts])

        self._commit(build_version)

    def append_batch(
        self, df: DataFrame, batch_id: int, schema: StructType | None = None
    ) -> None:
        """Stage and append a micro-batch."""
        self.append(self.stage(df, schema), batch_id)

    def append(self, load: StagedLoad, batch_id: int) -> None:
        """Append a staged micro-batch idempotently, skipping it if an interrupted run already committed it."""
        new_parts = load.parts if load.rows else []

        def build_version(version: Version | None) -> Version | None:
            if version and batch_id <= version.last_batch:
                return None
            return Version(
                load.schema, [*(version.parts if version else ()), *new_parts], batch_id
            )

        if not (self._commit(build_version) and new_parts):
            load.discard()

    def add_columns(self, schema: StructType) -> list[str]:
        """Append missing columns from `schema` to the table without rewriting data files.

        Existing rows read them as null or an empty array. Existing columns keep their position and type.
        """
        added_cols: list[str] = []

        def build_version(version: Version) -> Version | None:
            missing = [
                column
                for column in schema
                if column.name not in self._existing(version).schema.names
            ]
            required = [
                c.name
                for c in missing
                if not c.nullable and not isinstance(c.dataType, ArrayType)
            ]
            if required:
                raise SchemaError(
                    f"{self.name}: old rows have no value for required {', '.join(required)}"
                )
            added_cols[:] = [column.name for column in missing]
            return (
                replace(version, schema=StructType([*version.schema, *missing]))
                if missing
                else None
            )

        self._commit(build_version)
        return added_cols

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version.

        An operator can delete them once no reader, running job or pending pull could need them.
        """
        version = self.current()
        used = {
            "/".join(part.folder.split("/")[:2])
            for part in (version.parts if version else ())
        }
        return [
            f"{self.folder.path}/data/{name}"
            for name in self.folder.names("data")
            if f"data/{name}" not in used
        ]

    def _conformed(self, df: DataFrame, schema: StructType) -> DataFrame:
        if missing := [name for name in schema.names if name not in df.columns]:
            raise SchemaError(
                f"{self.name}: the rows lack the columns {', '.join(missing)}"
            )
        cast_fields = [
            column
            for column in schema
            if df.schema[column.name].dataType != column.dataType
        ]
        return (
            df.withColumns({c.name: col(c.name).cast(c.dataType) for c in cast_fields})
            if cast_fields
            else df
        )

    def _existing(self, version: Version | None) -> Version:
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return version

    def _scan(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        def read_folders(folders: Iterable[str]) -> DataFrame:
            paths = [
                f"{self.folder.path}/{name}" if name.startswith("data/") else name
                for name in folders
            ]
            return self.spark.read.schema(schema).parquet(*paths)

        unfiltered_folders = [part.folder for part in parts if not part.trimmed]
        filters_by_folder = defaultdict(list)
        for part in parts:
            if part.trimmed:
                filters_by_folder[part.folder].append(
                    part.window.holds(self.date_column)
                )
        scans = [read_folders(unfiltered_folders)] if unfiltered_folders else []
        scans += [
            read_folders([folder]).where(reduce(or_, filters))
            for folder, filters in filters_by_folder.items()
        ]
        df = union_all(scans) if scans else create_local_df(self.spark, [], schema)
        array_fields = [
            column
            for column in schema
            if isinstance(column.dataType, ArrayType) and not column.nullable
        ]
        return df.withColumns(
            {c.name: coalesce(c.name, array().cast(c.dataType)) for c in array_fields}
        )

    def _commit(
        self, build_version: Callable[[Version | None], Version | None]
    ) -> bool:
        def update_manifest(number: int, manifest: dict | None) -> dict | None:
            version = build_version(_parse_version(number, manifest))
            return version and {
                "schema": version.schema.jsonValue(),
                "parts": [part.to_json() for part in version.parts],
                "last_batch": version.last_batch,
            }

        return self._journal.update(update_manifest)


def _parse_version(number: int, manifest: dict | None) -> Version | None:
    if manifest is None:
        return None
    parts = [Part.from_json(part) for part in manifest["parts"]]
    return Version(
        StructType.fromJson(manifest["schema"]), parts, manifest["last_batch"], number
    )


def _subpart(parent: Part, name: str) -> Part:
    """Return the part for a `column=value` partition directory written by Spark."""
    partition_col, _, value = name.partition("=")
    part = replace(parent, folder=f"{parent.folder}/{name}")
    if partition_col == "part_origin":
        return replace(part, origin=int(value))
    if partition_col == "part_kept" or value == "__HIVE_DEFAULT_PARTITION__":
        return part
    return replace(part, window=DateWindow.month(date.fromisoformat(f"{value}-01")))
