"""Shared infrastructure for streaming jobs: file source, checkpointing and historical replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from worklens import schemas
from worklens.operators.sizes import estimate_input_bytes
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import open_tables, table_path
from worklens.storage.files import Folder
from worklens.storage.scratch import create_scratch_folder
from worklens.storage.table import Table
from worklens.storage.warehouse import Warehouse

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
REPLAY_FILE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class FileStreamSource:
    """A Parquet landing folder and the maximum number of files per micro-batch."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    @classmethod
    def of_stored(cls, spark: SparkSession, folder: str, name: str) -> FileStreamSource:
        """Create a multi-batch source from a stored table, copying it unless it has enough Parquet files."""
        df = open_tables(spark, folder)[name]
        file_count = len(df.inputFiles())
        if file_count >= REPLAY_BATCHES and Folder(spark, folder).has(
            f"{name}.parquet"
        ):
            return cls(
                table_path(folder, name),
                min(file_count // REPLAY_BATCHES, FILES_PER_BATCH),
            )
        path = f"{create_scratch_folder(spark, 'feed')}/{name}"
        files_per_batch = 1 + estimate_input_bytes(df) // (
            REPLAY_BATCHES * REPLAY_FILE_BYTES
        )
        df.repartition(REPLAY_BATCHES * files_per_batch).write.parquet(path)
        return cls(path, files_per_batch)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under streams/NAME in the warehouse.

    When restarted on the same warehouse, it resumes from the checkpoint and applies input exactly once.
    """

    name: ClassVar[str]
    streamed_table: ClassVar[str]
    stored_tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self.warehouse = warehouse
        self.settings = settings
        self.spark = warehouse.spark
        self.path = warehouse.stream_path(self.name)
        self.input_schema = schemas.ALL_SCHEMAS[self.streamed_table]

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for `stream_df`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, feed: FileStreamSource, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. Without one, process available files and stop."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxFilesPerTrigger", feed.files_per_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(reader.parquet(feed.path))
        return (
            writer.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: FileStreamSource) -> None:
        self.start(feed).awaitTermination()

    def follow(self, feed: FileStreamSource, every: str) -> None:
        """Run until the query is stopped or fails."""
        self.start(feed, every).awaitTermination()

    def own_table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    @classmethod
    def replay(cls, spark: SparkSession, folder: str, settings: Settings):
        """Replay the historical data in `folder` into a scratch warehouse and return the job."""
        job = cls(Warehouse.trial(spark, folder, *cls.stored_tables), settings)
        job.catch_up(FileStreamSource.of_stored(spark, folder, cls.streamed_table))
        return job
