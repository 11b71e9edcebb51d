"""The warehouse folder: synced tables, published reports, quarantined input and run summaries."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from worklens import schemas
from worklens.periods import DateWindow
from worklens.sources.tables import Tables, table_path
from worklens.storage.files import Folder, Journal
from worklens.storage.scratch import create_scratch_folder
from worklens.storage.table import ALL_DATES, Table

log = logging.getLogger(__name__)

DATE_COLUMNS = {"timelogs": "log_date", "stored_client_month": "month_start"}


class Warehouse:
    """A warehouse laid out as tables/NAME, reports/NAME, streams/NAME and models/NAME/RUN.

    Each run writes runs/RUN.json, findings/RUN/AUDIT and quarantine/RUN/STAGE.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def trial(
        cls, spark: SparkSession, source_folder: str = "", *names: str
    ) -> Warehouse:
        """Create a scratch warehouse seeded with the named tables from `source_folder`, which is not modified."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        warehouse.adopt(source_folder, names)
        return warehouse

    def table(self, name: str) -> Table:
        return Table(
            self.spark, f"{self.folder.path}/tables/{name}", DATE_COLUMNS.get(name)
        )

    def report_definitions(self, name: str) -> Journal:
        """Return the version history of a published report."""
        return Journal(self.folder, f"reports/{name}/definitions")

    def report_names(self) -> list[str]:
        return [
            name
            for name in self.folder.names("reports")
            if self.report_definitions(name).latest()[0]
        ]

    def tables(self) -> Tables:
        """Return the tables, each pinned to its latest version on first access."""
        get_version = cache(lambda name: self.table(name).current())

        def read_table(name: str, window: DateWindow = ALL_DATES) -> DataFrame:
            return self.table(name).read(window, get_version(name))

        return Tables(read_table, partial(read_table, "timelogs"))

    def adopt(self, source_folder: str, names: Iterable[str]) -> list[str]:
        """Register missing tables over plain Parquet in `source_folder`, without copying or modifying the files."""
        return [
            name
            for name in names
            if self.table(name).create(
                schemas.WAREHOUSE_SCHEMAS[name], table_path(source_folder, name)
            )
        ]

    def prepare(self, names: Iterable[str]) -> dict[str, list[str]]:
        """Create missing tables, add missing columns and return the columns added to each table."""
        added_cols = {}
        for name in names:
            table = self.table(name)
            table.create(schemas.WAREHOUSE_SCHEMAS[name])
            added_cols[name] = table.add_columns(schemas.WAREHOUSE_SCHEMAS[name])
            if added_cols[name]:
                log.warning(
                    "%s: added %s, which old rows lack until they are reloaded",
                    name,
                    ", ".join(added_cols[name]),
                )
        return added_cols

    def existing(self) -> dict[str, Table]:
        """Return all existing tables, keyed by name."""
        tables_by_name = {
            name: self.table(name) for name in self.folder.names("tables")
        }
        return {
            name: table for name, table in tables_by_name.items() if table.current()
        }

    def quarantine_path(self, run_id: str, stage: str) -> str:
        return f"{self.folder.path}/quarantine/{run_id}/{stage}"

    def findings_path(self, run_id: str, audit: str) -> str:
        return f"{self.folder.path}/findings/{run_id}/{audit}"

    def stream_path(self, name: str) -> str:
        return f"{self.folder.path}/streams/{name}"

    def model_path(self, name: str, run_id: str) -> str:
        return f"{self.folder.path}/models/{name}/{run_id}"

    def write_summary(self, run_id: str, summary: dict) -> None:
        self.folder.write_json(f"runs/{run_id}.json", summary)

    def summaries(self) -> list[dict]:
        """Return the summaries of all finished runs, oldest first."""
        return [
            self.folder.read_json(f"runs/{name}") for name in self.folder.names("runs")
        ]
