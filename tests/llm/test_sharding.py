from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_native_plan,
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_dir
from worklens.llm.sharding import (
    sample_communication_matrix,
    document_shards,
    shuffle_into_shards,
    write_shards,
)


def assert_exact_shards(sharded_df, num_rows: int, num_shards: int) -> None:
    sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_matrix_has_exact_marginals_above_a_billion_rows():
    partition_sizes = [40_000_000_001, 0, 7, 9_000_000_000]
    matrix = sample_communication_matrix(partition_sizes, 16, seed=0)
    assert (
        matrix.sum(axis=1).tolist() == partition_sizes
        and np.ptp(matrix.sum(axis=0)) == 1
        and matrix.min() >= 0
    )


def test_matrix_follows_hypergeometric_distribution():
    frequencies = Counter(
        sample_communication_matrix([3, 5, 4], 3, seed)[1, 2] for seed in range(4000)
    )
    for num_rows in range(5):
        assert frequencies[num_rows] / 4000 == pytest.approx(
            math.comb(4, num_rows) * math.comb(8, 5 - num_rows) / 792, abs=0.025
        )


def test_sharding_preserves_sample_corpus(spark):
    sharded_df = document_shards(spark, get_sample_dir("sf0.01"))
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows("documents")
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_exact_shards(sharded_df, len(texts), 16)
    assert_native_plan(sharded_df)


def test_shuffle_matches_matrix_and_randomizes_order_by_seed(shuffling_spark):
    df = shuffling_spark.range(6000, numPartitions=6)
    assignments = collect_sorted_rows(shuffle_into_shards(df, 7, seed=3))
    ids, shards, slots = np.array(assignments).T
    assert (
        np.bincount(ids // 1000 * 7 + shards).reshape(6, 7)
        == sample_communication_matrix([1000] * 6, 7, 3)
    ).all()
    for before in (ids, ids % 1000):
        assert (
            max(abs(np.corrcoef(before, after)[0, 1]) for after in (shards, slots))
            < 0.05
        )
    assert (
        collect_sorted_rows(shuffle_into_shards(df, 7, seed=3))
        == assignments
        != collect_sorted_rows(shuffle_into_shards(df, 7, seed=4))
    )


def test_write_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, make_text(2, 300_000)), *[(3, "the same")] * 100]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "part", "place", "SHARD"
    )
    sharded_df = shuffle_into_shards(docs_df, 4, max_cells=8)
    assert_exact_shards(sharded_df, len(rows), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot")
    ) == collect_sorted_rows(docs_df.drop("shard"))


@pytest.mark.parametrize("total", [0, 3])
def test_fewer_rows_than_shards(spark, total):
    assert_exact_shards(
        shuffle_into_shards(make_documents(spark, [(n,) for n in range(total)])),
        total,
        16,
    )


@pytest.mark.parametrize("shards", [1, 1025])
def test_shard_sizes_are_exact_for_any_shard_count(spark, shards):
    assert_exact_shards(
        shuffle_into_shards(spark.range(3000, numPartitions=5), shards), 3000, shards
    )
