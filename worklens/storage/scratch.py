"""Scratch space in the folder that the cluster shares, `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from worklens.storage.files import Folder, ManagedFolder

# For each active step in the current thread, the folders created since it started.
_OPEN_STEPS: ContextVar[tuple[list[ManagedFolder], ...]] = ContextVar(
    "open_steps", default=()
)


class RollingScratch:
    """Scratch space for a job in which each step reads only the previous step's output.

    When a step succeeds, the previous step's folders are deleted, so at most two steps use storage
    at a time. Folders created by the final step or by other threads are retained.
    """

    def __init__(self) -> None:
        self._latest: list[ManagedFolder] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        step_folders: list[ManagedFolder] = []
        token = _OPEN_STEPS.set((*_OPEN_STEPS.get(), step_folders))
        try:
            yield
        finally:
            _OPEN_STEPS.reset(token)
        for folder in self._latest:
            folder.remove()
        self._latest = step_folders


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="worklens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted on application exit, or earlier by a `RollingScratch`."""
    folder = Folder(spark, get_shared_folder(spark)).reserve(label=f"worklens-{label}-")
    folder.remove_at_exit()
    for step_folders in _OPEN_STEPS.get():
        step_folders.append(folder)
    return folder.path


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch and read it back to compute it once, truncate lineage and get size statistics."""
    path = f"{create_scratch_folder(frame.sparkSession, 'step')}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder, pinning its partitions and the row order within each."""
    sc = frame.sparkSession.sparkContext
    folder = get_shared_folder(frame.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return frame.checkpoint()


def materialize_counting(
    frame: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the DataFrame and count the rows matching each condition during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation,
            *[count_if(cond).alias(name) for name, cond in conditions.items()],
        )
    )
    return materialized_df, observation.get
