"""Estimate a DataFrame's size without executing it. PySpark exposes these statistics only through the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total bytes of the DataFrame's source files and local relations; very large if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a keyed table is known to be within `spark.sql.autoBroadcastJoinThreshold`.

    Either its whole input is, or the part of it that Spark expects the selected columns to take.
    Neither says anything about the output of a join or an explode, which can repeat one long value any
    number of times. Such a table never counts as small, and is left to adaptive execution to measure.
    """
    execution = table._jdf.queryExecution()
    threshold = get_broadcast_threshold(table)
    patterns = table.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    if any(
        execution.analyzed().containsPattern(pattern)
        for pattern in (patterns.JOIN(), patterns.GENERATE())
    ):
        return False
    return (
        estimate_input_bytes(table) <= threshold
        or int(execution.optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
