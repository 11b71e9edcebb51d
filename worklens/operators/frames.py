"""Helpers for building, combining and caching DataFrames and for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_locally(df: DataFrame) -> tuple[list, DataFrame]:
    """Collect a small, bounded result and return it both as rows and as a local DataFrame."""
    rows = df.collect()
    return rows, create_local_df(df.sparkSession, rows, df.schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def aggregate_and_unpivot(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate in a single pass and unpivot to one row per label, even if the input is empty."""
    structs = [
        struct(lit(label).alias(label_col), *alias_columns(exprs))
        for label, exprs in aggregates.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


@contextmanager
def cached(*frames: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Persist DataFrames for reuse within the block. Lineage is kept, so executor loss only costs a recompute."""
    try:
        yield tuple(df.persist() for df in frames)
    finally:
        for df in frames:
            df.unpersist()


class SharedResultCache:
    """Thread-safe cache in which the first caller computes each result. Failures are not cached."""

    def __init__(self) -> None:
        self._turns: dict[str, Lock] = {}
        self._results: dict[str, object] = {}

    def once(self, key: str, compute: Callable[[], T]) -> T:
        with self._turns.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def run_concurrently_ordered(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Like `run_concurrently`, but return the results as a list in argument order."""
    return list(
        run_concurrently(
            spark, {str(index): action for index, action in enumerate(actions)}
        ).values()
    )
