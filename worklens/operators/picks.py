"""Select the top row or top N rows per key. Rows are reduced before the shuffle, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from worklens.operators.frames import alias_columns


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, plus any `aggregates` over all rows of the key."""
    payload = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        max_by(payload, order_by).alias("_kept"), *alias_columns(aggregates)
    )
    return deduplicated.select(*keys, "_kept.*", *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in the column `place`.

    Spark turns the row number filter into a limit that each input partition applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("place", row_number).where(col("place") <= n)
    return ranked.withColumn("place", col("place").cast("long"))
