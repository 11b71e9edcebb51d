"""Shared DataFrame helpers for the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from worklens.sources.tables import table_path
from worklens.storage.files import Folder

BUCKETS_PER_PARTITION = 8


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read `<table_name>.parquet` from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def document_key(*extra_cols: str) -> Column:
    """Build a composite join key from doc_id, text_hash and any extra string columns.

    The key distinguishes documents with duplicate or null ids, and structs with null fields still join.
    It is cast to the type it has when read back from a stored table; any other type would make a join
    reshuffle rows that are already partitioned by the key.
    """
    fields = ", ".join(
        [
            "doc_id: bigint",
            "text_hash: bigint",
            *(f"{name}: string" for name in extra_cols),
        ]
    )
    return struct("doc_id", xxhash64(text_bytes()), *extra_cols).cast(
        f"struct<{fields}>"
    )


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of rows, embedded as a literal in the query plan."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_bits(spark: SparkSession) -> int:
    """Return the number of bucket id bits needed to spread even a single group across all shuffle partitions."""
    return (BUCKETS_PER_PARTITION * get_shuffle_partitions(spark) - 1).bit_length()


def with_offsets(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    bucket: Column,
    *order_cols: str,
) -> DataFrame:
    """Add the exclusive cumulative sum of `value` within each group, ordered by `bucket` and then `order_cols`.

    No task processes a whole group: one window runs within each bucket, and a second runs over the
    group's bucket totals. `df` is read twice, and neither the group nor the bucket may be null.
    """
    keys = [group_col, "_bucket"]
    bucketed_df = df.withColumn("_bucket", bucket)
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    bucket_offset = exclusive_cumsum(
        col("_total"), Window.partitionBy(group_col).orderBy("_bucket")
    )
    return (
        bucketed_df.withColumn(
            output_col,
            exclusive_cumsum(value, Window.partitionBy(*keys).orderBy(*order_cols)),
        )
        .join(totals_df.select(*keys, bucket_offset.alias("_base")), keys)
        .withColumn(output_col, col("_base") + col(output_col))
        .drop("_bucket", "_base")
    )


def write_binary_files(
    blobs_df: DataFrame, path: str, suffix: str, blobs_per_file: int
) -> list[str]:
    """Write a binary column to a new directory as NUL-terminated values and return the non-empty file paths.

    Spark's text sink passes the bytes through unchanged, so its commit protocol handles failed and
    retried tasks on any file system. The sink cannot set the file extension, so files are renamed afterwards.
    """
    lines_df = blobs_df.select(blobs_df[0].cast("string"))
    lines_df.write.option("maxRecordsPerFile", blobs_per_file).text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(blobs_df.sparkSession, path)
    renames = {name: name.removesuffix(".txt") + suffix for name in folder.names()}
    for name, new_name in renames.items():
        folder.rename(name, new_name)
    return [f"{folder.path}/{name}" for name in renames.values() if folder.size(name)]
