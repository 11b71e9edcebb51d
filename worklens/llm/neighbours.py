"""Approximate nearest neighbour search by cosine similarity using LSH forests (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of long random-hyperplane hashes, so vectors that share a prefix form a
contiguous range. A search descends to the longest prefix the query shares with any vector, then ascends
all trees synchronously. It stops once a vector as similar as the current k-th neighbour would have been
found with the target probability (Aumüller et al., 2019). Recall therefore needs no tuning: the
search ends near the leaves for clustered vectors and ascends further for unstructured ones.

Vectors are partitioned into shards of bounded size, each with its own forest, and queries into blocks.
Each task searches one shard for one block and emits only the top k per query. Most shards contain no
true neighbour of a query and, searched independently, would ascend almost to the root. A first pass
therefore searches only near the leaves, and its global top k set the similarity threshold for every shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from worklens.llm.batches import concat_ranges
from worklens.llm.frames import read_corpus_table
from worklens.operators.picks import top_n_per_key
from worklens.storage.scratch import materialize, materialize_counting

HASH_BITS = 48
QUERY_ID_INTERVAL = 50
# The first pass stops searching a shard after comparing this many candidates per requested neighbour.
INITIAL_CANDIDATES = 8
# These batch sizes keep a search's working arrays smaller than those used to build the forest.
QUERY_BATCH_SIZE = 64
ENTRY_BATCH_SIZE = 2**15


class PrefixForest:
    """LSH forest for one shard. Each key is a tree index followed by a hash, so one array holds all trees."""

    def __init__(
        self, ids: np.ndarray, unit_vectors: np.ndarray, trees: int, seed: int
    ):
        self._ids, self._units = ids, unit_vectors
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, unit_vectors.shape[1], HASH_BITS)
        )
        keys = self.keys_of(unit_vectors)
        order = np.argsort(keys, axis=1)
        # Pad both ends with sentinel keys that belong to no tree.
        self._keys = np.concatenate(
            ([-1], np.take_along_axis(keys, order, 1).ravel(), [trees << HASH_BITS])
        )
        self._rows = np.pad(order.ravel().astype(np.int32), 1)
        del keys, order
        self._rough_units = unit_vectors.astype(np.float32)
        # Precompute prefix start offsets down to the depth where each prefix has only a few vectors.
        self._table_depth = max(len(ids).bit_length() - 3, 0)
        prefixes = np.arange((trees << self._table_depth) + 1)
        self._starts = np.searchsorted(
            self._keys, prefixes << (HASH_BITS - self._table_depth)
        )

    def keys_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the hash keys, with one row per tree and one column per vector."""
        powers = 2.0 ** np.arange(HASH_BITS)
        hashes = np.array(
            [(unit_vectors @ planes > 0) @ powers for planes in self._planes], np.int64
        )
        return hashes + (np.arange(len(hashes)) << HASH_BITS)[:, None]

    def search(
        self,
        query_id: int,
        unit_vector: np.ndarray,
        keys: np.ndarray,
        k: int,
        recall: float,
        bar: float = -math.inf,
        max_candidates: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and cosine similarities of the k nearest vectors found, and the number of comparisons.

        `bar` is a similarity threshold that k vectors are already known to meet, so lower scores are discarded.
        The search stops early, without the recall guarantee, once it has compared at least `max_candidates` vectors.
        """
        return self.search_together(
            np.array([query_id]),
            unit_vector[None],
            keys[:, None],
            k,
            recall,
            [bar],
            max_candidates,
        )[0]

    def search_together(
        self,
        query_ids: np.ndarray,
        unit_vectors: np.ndarray,
        keys: np.ndarray,
        k: int,
        recall: float,
        thresholds: Sequence[float],
        max_candidates: float = math.inf,
    ) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Run `search` for a batch of queries, sharing work at each depth. Results match individual searches."""
        unseen = self._ids != query_ids[:, None]
        ids = [self._ids[:0]] * len(unit_vectors)
        cosines = [np.empty(0)] * len(unit_vectors)
        thresholds, num_compared = np.array(thresholds, float), np.zeros(
            len(unit_vectors), int
        )
        low = np.searchsorted(self._keys, keys)
        high = low.copy()
        next_depth = self._longest_prefix_outside(keys, low, high)
        for depth in range(HASH_BITS, -1, -1):
            active = np.flatnonzero(
                (next_depth == depth) & (num_compared < max_candidates)
            )
            if depth < HASH_BITS:
                active = active[
                    [
                        _miss_probability(threshold, depth + 1, len(keys)) >= 1 - recall
                        for threshold in thresholds[active]
                    ]
                ]
            if not len(active):
                continue
            new_low, new_high = self._widened(
                keys[:, active], low[:, active], high[:, active], depth
            )
            starts = np.vstack([new_low, high[:, active]])
            ends = np.vstack([low[:, active], new_high])
            candidate_mask = self._held_in(starts.T, ends.T) & unseen[active]
            low[:, active], high[:, active] = new_low, new_high
            next_depth[active] = self._longest_prefix_outside(
                keys[:, active], new_low, new_high
            )
            unseen[active] &= ~candidate_mask
            num_compared[active] += [np.count_nonzero(mask) for mask in candidate_mask]

            for query, rows in zip(
                active,
                self._in_reach(
                    candidate_mask, unit_vectors[active], thresholds[active]
                ),
            ):
                if len(rows):
                    # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
                    scores = np.einsum(
                        "ij,j->i", self._units[rows], unit_vectors[query]
                    )
                    meets_threshold = scores >= thresholds[query]
                    ids[query], cosines[query] = _select_top_k(
                        np.append(ids[query], self._ids[rows[meets_threshold]]),
                        np.append(cosines[query], scores[meets_threshold]),
                        k,
                    )
                    if len(ids[query]) == k:
                        thresholds[query] = cosines[query][-1]
        return list(zip(ids, cosines, num_compared.tolist()))

    def _widened(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the range bounds for each key's prefix at `depth`, given the bounds for a longer prefix."""
        suffix_mask = (1 << (HASH_BITS - depth)) - 1
        key_limits = np.array([keys & ~suffix_mask, (keys | suffix_mask) + 1])
        if depth <= self._table_depth:
            return self._starts[key_limits >> (HASH_BITS - self._table_depth)]
        bounds = np.array([low, high])
        needs_update = np.array(
            [self._keys[low - 1] >= key_limits[0], self._keys[high] < key_limits[1]]
        )
        bounds[needs_update] = np.searchsorted(self._keys, key_limits[needs_update])
        return bounds

    def _held_in(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors in any of a query's key ranges, with one row per query.

        Duplicate vectors fill a range in every tree, so long ranges are expanded in smaller query batches.
        """
        lengths = ends - starts
        totals = lengths.sum(axis=1)
        mask = np.zeros((len(starts), len(self._ids)), bool)
        for batch in _batch_slices(
            len(starts), max(1, ENTRY_BATCH_SIZE // max(1, totals.max()))
        ):
            rows = self._rows[
                concat_ranges(starts[batch].ravel(), lengths[batch].ravel())
            ]
            mask[np.repeat(np.arange(len(starts))[batch], totals[batch]), rows] = True
        return mask

    def _in_reach(
        self,
        candidate_mask: np.ndarray,
        unit_vectors: np.ndarray,
        thresholds: np.ndarray,
    ) -> list[np.ndarray]:
        """Prefilter candidates with one float32 matrix product, dropping those clearly below each query's threshold."""
        rows = np.flatnonzero(candidate_mask.any(axis=0))
        # Twice the worst-case float32 rounding error when comparing a cosine of this dimension to its threshold.
        margin = (unit_vectors.shape[1] + 3) * float(np.finfo(np.float32).eps)
        approx_scores = unit_vectors.astype(np.float32) @ self._rough_units[rows].T
        meets_threshold = approx_scores >= (thresholds[:, None] - margin).astype(
            np.float32
        )
        return [
            rows[mask] for mask in candidate_mask.take(rows, axis=1) & meets_threshold
        ]

    def _longest_prefix_outside(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        differences = np.vstack(
            [self._keys[low - 1] ^ keys, self._keys[high] ^ keys]
        ).view(np.uint64)
        return np.array(
            [
                max(HASH_BITS - min_diff.bit_length(), 0)
                for min_diff in differences.min(axis=0).tolist()
            ]
        )


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _select_top_k(
    ids: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
        ids = ids[meets_cutoff]
        cosines = cosines[meets_cutoff]
    top_indices = np.lexsort((ids, -cosines))[:k]
    return ids[top_indices], cosines[top_indices]


def _miss_probability(cosine: float, depth: int, trees: int) -> float:
    """Return the probability that a vector with this similarity matches the query's `depth`-bit prefix in no tree."""
    bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return (1 - bit_collision_prob**depth) ** trees


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 96,
    rows_per_task: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours: query_id, rank (1-based), vec_id and score (exact cosine).

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed, and
    each true neighbour is found with probability at least `recall`. A vector with the query's id is
    excluded. Ties are broken by the smaller id, and a query with fewer than k candidates returns them all.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the first vector in sort order. Only vectors of
    the same dimension are compared. `rows_per_task` sets the size of both shards and query blocks.
    """
    index_df, num_shards = _prepare_vectors(vectors, rows_per_task)
    query_df, num_blocks = _prepare_vectors(queries, rows_per_task)
    dimension = size("vector").alias("length")
    group_keys = ["length", "block", "shard"]
    shards_df = index_df.select(
        "*",
        dimension,
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )

    def run_search_pass(
        thresholded_queries: DataFrame, max_candidates: float
    ) -> DataFrame:
        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(block) and len(shard):
                forest = PrefixForest(
                    shard["id"].to_numpy(), _l2_normalize_rows(shard), trees, seed
                )
                unit_vectors = _l2_normalize_rows(block)
                query_ids = block["id"].to_numpy()
                keys = forest.keys_of(unit_vectors)
                thresholds = block["bar"].to_numpy()
                for batch in _batch_slices(len(block), QUERY_BATCH_SIZE):
                    neighbours = forest.search_together(
                        query_ids[batch],
                        unit_vectors[batch],
                        keys[:, batch],
                        k,
                        recall,
                        thresholds[batch],
                        max_candidates,
                    )
                    for query_id, (ids, cosines, _) in zip(
                        query_ids[batch], neighbours
                    ):
                        results.append((np.full(len(ids), query_id), ids, cosines))
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        blocks_df = thresholded_queries.select(
            "*",
            dimension,
            _hash_partition_id(num_blocks).alias("block"),
            _explode_partition_ids(num_shards).alias("shard"),
        )
        cogrouped = blocks_df.groupBy(*group_keys).cogroup(
            shards_df.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )

    first_pass_df = materialize(
        _top_k_per_query(
            run_search_pass(
                query_df.withColumn("bar", lit(-math.inf)), INITIAL_CANDIDATES * k
            ),
            k,
        )
    )
    thresholds_df = first_pass_df.where(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("bar")
    )
    second_pass_df = run_search_pass(
        query_df.join(thresholds_df, "id", "left").fillna({"bar": -math.inf}), math.inf
    )
    return _top_k_per_query(
        second_pass_df.unionByName(first_pass_df.drop("rank")).dropDuplicates(
            ["query_id", "vec_id"]
        ),
        k,
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_key(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], k
    )
    return top_k_df.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def _prepare_vectors(vectors: DataFrame, rows_per_task: int) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of tasks needed to process them."""
    typed_df = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = typed_df.where(
        col("id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.min("embedding").alias("vector"))
    materialized_df, counts = materialize_counting(deduplicated_df, rows=lit(True))
    return materialized_df, max(1, math.ceil(counts["rows"] / rows_per_task))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _l2_normalize_rows(table: pa.Table) -> np.ndarray:
    matrix = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    # Rescale first to avoid overflow or underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbours in the corpus for each embedding whose id is a multiple of 50."""
    embeddings_df = read_corpus_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.where(col("vec_id") % QUERY_ID_INTERVAL == 0), embeddings_df
    )
