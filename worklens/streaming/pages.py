"""Streaming jobs that apply landed timelog pages as per-entry upserts or per-pull window overwrites."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from worklens import schemas
from worklens.audits.landing import summarize_request_progress
from worklens.functions.numbers import total
from worklens.ingest.timelogs import (
    ENTRY_COLUMNS,
    quarantine_out_of_window,
    is_in_pull_window,
    list_pulls,
    parse_timelogs,
)
from worklens.operators.frames import run_concurrently_ordered
from worklens.periods import DateWindow
from worklens.reports.common import sum_minutes_where
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    DELETED,
    LIVE,
    has_outcome,
    filter_live_records,
    get_rejected_records,
    reject_details_unless,
)
from worklens.storage.changes import ChangeTable
from worklens.storage.files import Folder, Journal
from worklens.storage.table import Part
from worklens.storage.warehouse import Warehouse
from worklens.streaming.job import FileStreamSource, StreamJob

log = logging.getLogger(__name__)

WAITING = "waiting"
APPLIED = "applied"
REFUSED = "refused"
NOTHING_TO_DO = "nothing_to_do"
PAGE = "page"
PAGE_COLUMNS = (
    "pull_id",
    "request_id",
    "page_no",
    "fetched_at",
    "is_readable",
    "declared_count",
    "has_more",
)


@dataclass(frozen=True)
class PullState:
    """Processing state of a pull. `in_effect` stays true while it waits to be reapplied with more pages."""

    window: DateWindow
    parts: tuple[Part, ...] = ()
    status: str = WAITING
    in_effect: bool = False

    def to_json(self) -> dict:
        return vars(self) | {
            "window": self.window.to_json(),
            "parts": [part.to_json() for part in self.parts],
        }

    @classmethod
    def from_json(cls, data: Mapping) -> PullState:
        parts = tuple(map(Part.from_json, data["parts"]))
        return cls(
            DateWindow.from_json(data["window"]),
            parts,
            data["status"],
            data["in_effect"],
        )


class TimelogUpsert(StreamJob):
    """Keeps the latest record for each time entry by arrival order, unless that record is a delete.

    Deletes are retained as tombstones, so a late-arriving page cannot restore a deleted entry.
    """

    name, streamed_table = "timelog_upsert", "timelog_pages"

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        super().__init__(warehouse, settings)
        entry_fields = [
            StructField(name, schemas.TIMELOGS[name].dataType) for name in ENTRY_COLUMNS
        ]
        cdc_fields = schemas.build_schema(
            page_seq=schemas.LONG, position=schemas.LONG, fate=schemas.TEXT
        )
        self.entries = ChangeTable(
            self.own_table("entries"),
            StructType([*entry_fields, *cdc_fields]),
            ["timelog_id"],
            ["page_seq", "position"],
        )
        self.quarantine = self.own_table("quarantine")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, pages: DataFrame, batch_id: int) -> None:
        records_df = parse_timelogs(pages, self.settings)
        changes = self.entries.table.stage(
            records_df, self.entries.schema, aside=reject_details_unless(LIVE, DELETED)
        )
        self.quarantine.append_batch(
            get_rejected_records(changes.set_aside()), batch_id
        )
        self.entries.apply(changes, batch_id)

    def read(self) -> DataFrame:
        return filter_live_records(self.entries.read()).select(
            *ENTRY_COLUMNS, "page_seq"
        )


class WindowReplace(StreamJob):
    """Applies each pull to the warehouse's timelogs table once all its pages have landed.

    Micro-batches only stage rows. A pull is committed once the job has drained the source, all the
    pull's requests have finished paginating, and none of its pages were fetched in the last `pull_quiet_minutes`.

    A pull never overwrites dates covered by a later applied pull, and is reapplied if more pages arrive,
    so the result matches applying complete pulls in order, regardless of batching. Once later pulls
    supersede all its dates, its state is dropped, leaving only a record in the `retired` folder.
    """

    name, streamed_table, stored_tables = (
        "window_replace",
        "timelog_pages",
        ("timelogs",),
    )

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        super().__init__(warehouse, settings)
        warehouse.prepare(["timelogs"])
        self.table, self.folder = warehouse.table("timelogs"), Folder(
            self.spark, self.path
        )
        self.pages_seen, self.quarantine = self.own_table("pages_seen"), self.own_table(
            "quarantine"
        )
        self._journal = Journal(self.folder, "pulls")
        state = self._journal.latest()[1] or {"last_batch": -1, "pulls": {}}
        self._last_batch: int = state["last_batch"]
        self.pulls = {
            int(pull_id): PullState.from_json(pull)
            for pull_id, pull in state["pulls"].items()
        }

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, pages: DataFrame, batch_id: int) -> None:
        if batch_id > self._last_batch:
            self._take_in(pages, batch_id)

    def catch_up(self, feed: FileStreamSource, now: datetime | None = None) -> None:
        """Ingest available pages and apply pulls that are complete and idle as of `now` (default: `settings.now`)."""
        super().catch_up(feed)
        idle_cutoff = (now or self.settings.now) - timedelta(
            minutes=self.settings.pull_quiet_minutes
        )
        if pending_ids := self.pulls_with_status(WAITING):
            self._apply(self._settled(pending_ids, idle_cutoff))

    def follow(self, feed: FileStreamSource, every: str) -> None:
        """Poll with `catch_up`, because a running query cannot detect when its source is drained."""
        poll_interval = (
            self.spark.range(1).select(expr(f"INTERVAL '{every}'")).first()[0]
        )
        while True:
            self.catch_up(feed, datetime.now(UTC))
            sleep(poll_interval.total_seconds())

    def apply_waiting_pulls(self) -> None:
        """Apply all pending pulls, even if recent or missing pages. Use when the source is known to be complete."""
        self._apply(self.pulls_with_status(WAITING))

    def pulls_with_status(self, status: str) -> list[int]:
        return sorted(
            pull_id for pull_id, pull in self.pulls.items() if pull.status == status
        )

    def read(self) -> DataFrame:
        """Return the timelogs table with each row's source `pull_id`, or null for rows loaded another way."""
        return self.table.read(origin_as="pull_id")

    def _take_in(self, pages: DataFrame, batch_id: int) -> None:
        records_df = quarantine_out_of_window(
            parse_timelogs(pages, self.settings, paging=True), is_in_pull_window()
        )
        # Duplicate each page's first row as a page marker, so one parse yields both records and page metadata.
        outcomes = when(col("position") > 1, array("fate")).otherwise(
            array("fate", lit(PAGE))
        )
        # A stream has no run timestamp, so use the page's fetch time as the sync time.
        exploded_df = records_df.withColumn("fate", explode(outcomes)).withColumn(
            "synced_at", col("fetched_at")
        )
        side_output = reject_details_unless(LIVE, more=PAGE_COLUMNS)
        load, pulls = run_concurrently_ordered(
            self.spark,
            lambda: self.table.stage(
                exploded_df, schemas.TIMELOGS, origin="pull_id", aside=side_output
            ),
            lambda: list_pulls(pages),
        )
        side_output_df = load.set_aside()
        is_page = has_outcome(PAGE)
        self.quarantine.append_batch(
            get_rejected_records(side_output_df.where(~is_page)), batch_id
        )
        self.pages_seen.append_batch(
            side_output_df.where(is_page).select("page_seq", *PAGE_COLUMNS), batch_id
        )
        updated_pulls = {}
        for pull in pulls:
            previous = self.pulls.get(pull.pull_id, PullState(pull.window))
            staged_parts = [part for part in load.parts if part.origin == pull.pull_id]
            updated_pulls[pull.pull_id] = replace(
                previous, status=WAITING, parts=(*previous.parts, *staged_parts)
            )
        self._save(self.pulls | updated_pulls, batch_id)

    def _settled(self, pull_ids: Collection[int], idle_cutoff: datetime) -> list[int]:
        pages_df = self.pages_seen.read().where(col("pull_id").isin(*pull_ids))
        incomplete_df = summarize_request_progress(
            pages_df, "pull_id", "request_id"
        ).where(~col("is_complete"))
        recent_df = pages_df.where(col("fetched_at") > lit(idle_cutoff))
        pending_rows = (
            incomplete_df.select("pull_id")
            .union(recent_df.select("pull_id"))
            .distinct()
            .collect()
        )
        return sorted(set(pull_ids) - {row.pull_id for row in pending_rows})

    def _apply(self, pull_ids: Collection[int]) -> None:
        for pull_id in sorted(pull_ids):
            pull = self.pulls[pull_id]
            if pull.parts:
                self.table.replace_windows(self._dates_left_for(pull_id), pull.parts)
                pull = replace(pull, status=APPLIED, in_effect=True)
            elif self.table.read(pull.window).isEmpty():
                pull = replace(pull, status=NOTHING_TO_DO)
            else:
                log.warning(
                    "pull %d is refused: it is empty, but %s holds entries",
                    pull_id,
                    pull.window,
                )
                pull = replace(pull, status=REFUSED)
            self._save(self.pulls | {pull_id: pull}, self._last_batch)
        self._retire_superseded()

    def _retire_superseded(self) -> None:
        active_pulls = {
            pull_id: pull
            for pull_id, pull in self.pulls.items()
            if self._dates_left_for(pull_id)
        }
        if len(active_pulls) == len(self.pulls):
            return
        retired_ids = sorted(self.pulls.keys() - active_pulls.keys())
        for pull_id in retired_ids:
            pull, name = self.pulls[pull_id], f"retired/{pull_id}.json"
            if not self.folder.has(name):
                self.folder.write_json(
                    name, {"window": pull.window.to_json(), "status": pull.status}
                )
        self._save(active_pulls, self._last_batch)
        self.pages_seen.replace(
            self.pages_seen.stage(
                self.pages_seen.read().where(~col("pull_id").isin(retired_ids))
            )
        )

    def _dates_left_for(self, pull_id: int) -> list[DateWindow]:
        windows = [self.pulls[pull_id].window]
        for other_id, other in self.pulls.items():
            if other_id > pull_id and other.in_effect:
                windows = [
                    remainder
                    for window in windows
                    for remainder in window.minus(other.window)
                ]
        return windows

    def _save(self, pulls: dict[int, PullState], last_batch: int) -> None:
        state = {
            "last_batch": last_batch,
            "pulls": {pull_id: pull.to_json() for pull_id, pull in pulls.items()},
        }
        self._journal.update(lambda *_: state)
        self.pulls, self._last_batch = pulls, last_batch


def stream_timelog_upsert(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay landed timelog pages as a stream of inserts, updates and deletes, and return the final table."""
    return TimelogUpsert.replay(spark, folder, settings).read()


def stream_window_replace(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay all pulls as a stream over the stored timelogs table and return totals by date and source pull."""
    job = WindowReplace.replay(spark, folder, settings)
    job.apply_waiting_pulls()
    return (
        job.read()
        .groupBy("log_date", "pull_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("timelog_id").alias("distinct_ids"),
            total("minutes").alias("total_minutes"),
            sum_minutes_where("is_billable").alias("billable_minutes"),
        )
    )
