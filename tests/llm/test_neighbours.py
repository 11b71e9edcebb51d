from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, table, with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_dir
from worklens.llm.neighbours import (
    HASH_BITS,
    PrefixForest,
    embedding_neighbours,
    nearest_neighbours,
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@5, asserting that each query has five ranked rows with exact cosine scores."""
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [cosines[row[0], row[2]] for row in results], abs=1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


def test_recall_on_sample_embeddings(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    results = collect_sorted_rows(embedding_neighbours(spark, get_sample_dir("sf0.1")))
    assert (
        compute_recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
        )
        >= 0.9
    )


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(0).standard_normal((600, 16)) * np.arange(1, 601)[:, None]
    )
    df = table(spark, "embeddings", enumerate(vectors.tolist()))
    results = collect_sorted_rows(
        nearest_neighbours(df.where("vec_id % 2 = 0"), df, rows_per_task=200)
    )
    assert compute_recall(results, vectors, range(0, 600, 2)) >= 0.95


def test_search_on_clustered_vectors_compares_few_candidates():
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(
        np.repeat(rng.standard_normal((200, 32)), 20, axis=0)
        + 0.1 * rng.standard_normal((4000, 32))
    )
    forest = PrefixForest(np.arange(4000), unit_vectors, trees=32, seed=0)
    ids, _, comparisons = forest.search(
        0, unit_vectors[0], forest.keys_of(unit_vectors[:1])[:, 0], k=5, recall=0.99
    )
    assert ids.tolist() == np.argsort(-unit_vectors @ unit_vectors[0])[1:6].tolist()
    assert comparisons < 40


def test_similarity_threshold_stops_search_early_in_shard_without_neighbours():
    unit_vectors = l2_normalize(np.random.default_rng(3).standard_normal((4000, 64)))
    forest = PrefixForest(np.arange(4000), unit_vectors, trees=32, seed=0)
    query = (0, unit_vectors[0], forest.keys_of(unit_vectors[:1])[:, 0])
    _, _, baseline_comparisons = forest.search(*query, k=5, recall=0.95)
    ids, _, comparisons = forest.search(*query, k=5, recall=0.95, bar=0.9)
    assert baseline_comparisons > 1000 and comparisons < 40 and not len(ids)


def reference_search(
    forest: PrefixForest,
    unit_vectors: np.ndarray,
    query_id: int,
    threshold: float,
    candidate_budget: float,
) -> tuple[list, int]:
    """Return the expected top five IDs and comparison count at 0.95 recall by scanning every vector's hash prefix."""
    keys = forest.keys_of(unit_vectors)
    cosines = np.einsum("ij,j->i", unit_vectors, unit_vectors[query_id])
    prefix_lengths = [
        HASH_BITS - int(difference).bit_length()
        for difference in (keys ^ keys[:, [query_id]]).min(axis=0)
    ]
    top_ids, candidates = [], []
    for depth in range(HASH_BITS, -1, -1):
        candidates += [
            row
            for row in range(len(unit_vectors))
            if prefix_lengths[row] == depth and row != query_id
        ]
        top_ids = sorted(
            (row for row in candidates if cosines[row] >= threshold),
            key=lambda row: (-cosines[row], row),
        )[:5]
        threshold = cosines[top_ids[-1]] if len(top_ids) == 5 else threshold
        bit_collision_prob = 1 - math.acos(np.clip(threshold, -1, 1)) / math.pi
        if (
            len(candidates) >= candidate_budget
            or (1 - bit_collision_prob**depth) ** len(keys) < 0.05
        ):
            break
    return top_ids, len(candidates)


@pytest.mark.parametrize("enough", [40, math.inf])
def test_batch_search_matches_reference_search(enough):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 24))
    # Include exact duplicates and vectors that are indistinguishable in single precision.
    vectors[:200], vectors[200:300] = vectors[0], vectors[200] + 1e-5 * vectors[200:300]
    unit_vectors = l2_normalize(vectors)
    query_ids = np.arange(0, 900, 15)
    thresholds = np.resize([-math.inf, 0.3, 0.99], len(query_ids))
    forest = PrefixForest(np.arange(900), unit_vectors, trees=16, seed=0)
    results = forest.search_together(
        query_ids,
        unit_vectors[query_ids],
        forest.keys_of(unit_vectors[query_ids]),
        5,
        0.95,
        thresholds,
        enough,
    )
    expected = [
        reference_search(forest, unit_vectors, query_id, threshold, enough)
        for query_id, threshold in zip(query_ids, thresholds)
    ]
    assert [(ids.tolist(), comparisons) for ids, _, comparisons in results] == expected


def test_exact_scoring_skips_candidates_well_below_threshold(monkeypatch):
    unit_vectors = l2_normalize(np.random.default_rng(6).standard_normal((4000, 64)))
    forest = PrefixForest(np.arange(4000), unit_vectors, trees=32, seed=0)
    scored_counts, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, rows, query: scored_counts.append(len(rows))
        or original_einsum(subscripts, rows, query),
    )
    _, _, comparisons = forest.search(
        0, unit_vectors[0], forest.keys_of(unit_vectors[:1])[:, 0], k=5, recall=0.95
    )
    assert comparisons > 1000 and sum(scored_counts) < 100


def test_recall_when_clusters_span_shards(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(
        rng.standard_normal((150, 32)), 8, axis=0
    ) + 0.3 * rng.standard_normal((1200, 32))
    df = table(spark, "embeddings", enumerate(vectors.tolist()))
    results = collect_sorted_rows(
        nearest_neighbours(df.where("vec_id % 15 = 0"), df, rows_per_task=100)
    )
    assert compute_recall(results, vectors, range(0, 1200, 15)) >= 0.95


def test_breaks_ties_by_smallest_id(spark):
    vector = np.random.default_rng(2).standard_normal(67).tolist()
    df = table(spark, "embeddings", [(n, vector) for n in range(300)])
    neighbours_df = nearest_neighbours(df.where("vec_id = 2"), df, rows_per_task=100)
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
        (2, [5.0, 5.0]),
    ]
    unmatched_rows = [
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 4),
    ]
    df = with_conflicting_columns(
        table(spark, "embeddings", valid_rows + unmatched_rows),
        "id",
        "vector",
        "score",
        "shard",
    )
    neighbours_df = nearest_neighbours(df.where("vec_id NOT IN (1, 2)"), df)
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 1, pytest.approx(math.sqrt(0.5))),
        (0, 2, 2, -1.0),
    ]
    assert nearest_neighbours(df, table(spark, "embeddings")).count() == 0
    assert nearest_neighbours(table(spark, "embeddings"), df).count() == 0
