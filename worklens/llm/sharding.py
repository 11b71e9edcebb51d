"""Uniform random shuffle into shards of exact sizes, using a communication matrix (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution. These counts are sampled first, using only partition sizes.
Each partition then permutes its rows and splits them into runs of the sampled lengths. The runs are
exchanged in one shuffle, and each shard is permuted again across multiple tasks.

Rows are moved using only DataFrame operations. Each random sort key is a hash of a position in a
checkpoint, so task retries are deterministic and duplicate rows are distributed like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    get,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from worklens.llm.frames import (
    bucket_bits,
    read_corpus_table,
    literal_frame,
    text_bytes,
    with_offsets,
)
from worklens.storage.scratch import checkpoint_df

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_BITS = 33


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the row count each partition sends to each shard. Remainder rows go to the first shards, one each."""
    total_rows = sum(partition_sizes)
    rng = np.random.default_rng(seed)
    capacity = total_rows // num_shards + (
        np.arange(num_shards) < total_rows % num_shards
    )
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for partition, row_count in enumerate(partition_sizes):
        matrix[partition] = _sample_hypergeometric(rng, capacity, row_count)
        capacity -= matrix[partition]
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, capacity: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact sample of `sample_size` slots without replacement. NumPy's sampler is limited to a billion slots.

    Slots are added or removed independently with equal probability until the sample size is reached.
    All slots are treated symmetrically, so every subset of that size is equally likely.
    """
    counts = np.zeros_like(capacity)
    while delta := sample_size - counts.sum():
        pool = capacity - counts if delta > 0 else counts
        counts += np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return counts


def shuffle_into_shards(
    df: DataFrame, num_shards: int = 16, seed: int = 0, max_cells: int = 2**21
) -> DataFrame:
    """Assign each row a random `shard` and `slot` (0-based position in the shard), replacing columns of those names.

    Shard sizes differ by at most one row, and slots are contiguous. Values are never inspected, so nulls, long
    texts and duplicates pass through unchanged. With fewer rows than shards, the trailing shards are empty.
    Results are deterministic for the same partitions and seed. The communication matrix is broadcast, so
    input partitions are coalesced as needed to keep it within `max_cells`.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    spark = df.sparkSession
    packed_df = df.drop("shard", "slot").select(struct("*").alias("row"))
    partitioned_df = checkpoint_df(
        packed_df.coalesce(max(1, max_cells // num_shards))
    ).withColumn("part", spark_partition_id())
    partition_sizes = dict(sorted(partitioned_df.groupBy("part").count().collect()))
    run_ends = sample_communication_matrix(
        list(partition_sizes.values()), num_shards, seed
    ).cumsum(axis=1)
    run_ends_df = literal_frame(
        spark,
        zip(partition_sizes, run_ends.tolist()),
        "part int, run_ends array<bigint>",
    )

    permuted_df = (
        partitioned_df.withColumn(
            "draw", xxhash64(lit(seed), monotonically_increasing_id())
        )
        .sortWithinPartitions("draw")
        .withColumn("place", monotonically_increasing_id() % 2**ROW_BITS)
    )
    sharded_df = _with_shard(
        permuted_df.join(broadcast(run_ends_df), "part"), num_shards
    ).select("row", "shard", xxhash64(lit(seed), "part", "place").alias("draw"))
    bucket = shiftright("draw", 64 - bucket_bits(spark))
    return with_offsets(sharded_df, "slot", lit(1), "shard", bucket, "draw").select(
        "row.*", "shard", "slot"
    )


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Add `shard`, the number of `run_ends` at or below each row's `place`, using a bitwise binary search."""
    sharded_df = df.withColumn("shard", lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        candidate_shard = col("shard") + 2**bit
        is_past_boundary = get("run_ends", candidate_shard - 1) <= col("place")
        sharded_df = sharded_df.withColumn(
            "shard", when(is_past_boundary, candidate_shard).otherwise(col("shard"))
        )
    return sharded_df


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot, without a shuffle."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row counts; return each document's position, size and checksum."""
    return shuffle_into_shards(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
