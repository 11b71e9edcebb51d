"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

BLOCK_BITS = 10


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], position: str, value: str, output: str
) -> DataFrame:
    """Add the column `output` with the sum of `value` over the group's rows at smaller positions.

    Positions must be integers, unique within a group, and the grouping `keys` must be non-null. A plain
    window would sort a whole group in one task. Here each window covers one block of 1,024 positions,
    and the block totals are summed recursively. `df` is scanned once per level.
    """
    low, high = df.agg(F.min(position), F.max(position)).first()
    return _exclusive_prefix_sum(
        df, list(keys), position, value, output, low or 0, high or 0
    )


def _exclusive_prefix_sum(
    df: DataFrame,
    keys: list[str],
    position: str,
    value: str,
    output: str,
    low: int,
    high: int,
) -> DataFrame:
    def sum_preceding(*block_cols: str):
        window = (
            Window.partitionBy(*keys, *block_cols)
            .orderBy(position)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - col(value)

    if high - low < 1 << BLOCK_BITS:
        return df.withColumn(output, sum_preceding())
    with_block = df.withColumn("_block", shiftright(position, BLOCK_BITS))
    totals = with_block.groupBy(*keys, col("_block").alias(position)).agg(
        F.sum(value).alias(value)
    )
    offsets = _exclusive_prefix_sum(
        totals, keys, position, value, output, low >> BLOCK_BITS, high >> BLOCK_BITS
    ).select(*keys, col(position).alias("_block"), col(output).alias("_offset"))
    return (
        with_block.join(offsets, [*keys, "_block"])
        .withColumn(output, col("_offset") + sum_preceding("_block"))
        .drop("_block", "_offset")
    )
