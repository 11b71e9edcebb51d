from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from tests.support import (
    get_query_plan,
    collect_sorted_rows,
    create_session_with_options,
)
from worklens.operators.forest import build_forest, sum_subtrees
from worklens.operators.frames import create_local_df
from worklens.operators.lookup import (
    Lookup,
    SkewProfile,
    enrich,
    enrich_wide,
    hot_keys,
    lookup,
    lookup_salted,
)
from worklens.operators.picks import keep_max_per_key, top_n_per_key
from worklens.operators.running import with_exclusive_prefix_sum
from worklens.storage.scratch import materialize

PARTITIONS = 16


@pytest.fixture(scope="module")
def fixed_spark(spark):
    """Return a session with auto-broadcast and AQE disabled so that neither can mask join skew."""
    options = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": str(PARTITIONS),
    }
    return create_session_with_options(
        spark, {f"spark.sql.{key}": value for key, value in options.items()}
    )


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(num_rows).select(
        "id", key.alias("key"), nullif(col("id") % 4, lit(0)).alias("other")
    )


def names(spark, join_key: str = "key"):
    return spark.range(2, 500).select(
        col("id").alias(join_key), concat(lit("#"), "id").alias(f"{join_key}_name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(fixed_spark, how):
    df = make_skewed_df(fixed_spark, 3000)
    lookup_df = names(fixed_spark)
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_struct_key_salting_ignores_field_nullability(fixed_spark):
    struct_key = struct(lit("kind").alias("kind"), "key").alias("pair")
    df = make_skewed_df(fixed_spark, 3000).select("id", struct_key)
    lookup_df = materialize(names(fixed_spark).select(struct_key, "key_name"))
    expected_df = df.join(lookup_df, "pair", "left")
    assert collect_sorted_rows(
        lookup(df, lookup_df, "pair"), "id", "key_name"
    ) == collect_sorted_rows(expected_df, "id", "key_name")


def max_partition_share(joined_df) -> float:
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("key_name")
    )
    row_counts = [partition.rows for partition in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def test_salted_lookup_distributes_hot_keys_across_partitions(fixed_spark):
    df = make_skewed_df(fixed_spark, 60_000)
    lookup_df = names(fixed_spark)
    assert max_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup(df, lookup_df, "key")) < 2.5 / PARTITIONS


def test_salted_lookup_distributes_duplicate_rows_across_partitions(fixed_spark):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    df = fixed_spark.range(0, 60_000, numPartitions=4 * PARTITIONS).select(
        key.alias("key")
    )
    assert max_partition_share(lookup(df, names(fixed_spark), "key")) < 2.5 / PARTITIONS


def test_numeric_join_key_is_shuffled_without_hash_column(fixed_spark):
    plan = get_query_plan(
        lookup(make_skewed_df(fixed_spark, 3000), names(fixed_spark), "key")
    )
    salt_lines = [line for line in plan.splitlines() if "AS _slot#" in line]
    assert salt_lines and not any("_digest" in line for line in salt_lines)


def test_only_hot_keys_are_salted(fixed_spark):
    hot_keys_by_column = hot_keys(make_skewed_df(fixed_spark, 60_000), ["key", "id"])
    assert set(hot_keys_by_column) == {"key"}
    assert list(hot_keys_by_column["key"].values()) == [22, 22]


def test_full_table_skew_profile_balances_join_on_subset(fixed_spark):
    df = make_skewed_df(fixed_spark, 60_000)
    lookup_df = names(fixed_spark)
    subset_df = df.where("id % 2 = 0")
    skew_profile = SkewProfile(df.select("key"))
    joined_df = lookup(subset_df, lookup_df, "key", skew_from=skew_profile)
    assert max_partition_share(joined_df) < 2.5 / PARTITIONS
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        subset_df.join(lookup_df, "key", "left")
    )
    with pytest.raises(ValueError, match="other"):
        lookup(subset_df, names(fixed_spark, "other"), "other", skew_from=skew_profile)


def test_enrich_wide_matches_plain_joins(fixed_spark):
    df = make_skewed_df(fixed_spark, 3000)
    key_lookup_df = names(fixed_spark)
    other_lookup_df = names(fixed_spark, "other")
    expected_df = df.join(key_lookup_df, "key", "left").join(
        other_lookup_df, "other", "left"
    )
    enriched_df = enrich_wide(
        df, [Lookup(key_lookup_df, "key"), Lookup(other_lookup_df, "other")]
    )
    assert collect_sorted_rows(
        enriched_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_enrich_wide_distributes_hot_key_combinations_across_partitions(fixed_spark):
    df = make_skewed_df(fixed_spark, 60_000).withColumn("other", col("key") + 1)
    lookups = [
        Lookup(names(fixed_spark), "key"),
        Lookup(names(fixed_spark, "other"), "other"),
    ]
    assert max_partition_share(enrich_wide(df, lookups)) < 2.5 / PARTITIONS


def test_uniform_salting_balances_partitions_without_sampling(fixed_spark):
    df = make_skewed_df(fixed_spark, 6000)
    lookup_df = names(fixed_spark)
    assert max_partition_share(lookup_salted(df, lookup_df, "key")) < 2.5 / PARTITIONS
    assert collect_sorted_rows(
        lookup_salted(df, lookup_df, "key")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_chained_lookup_tables_are_broadcast_separately(spark):
    children_df = spark.range(50_000).select(
        col("id").alias("key"), lit(0).cast("long").alias("parent")
    )
    parents_df = create_local_df(
        spark, [(0, "x" * 200_000)], "parent bigint, parent_name string"
    )
    assert Lookup(children_df.join(parents_df, "parent"), "key").is_large
    joined_df = enrich(
        spark.range(3).toDF("key"),
        Lookup(children_df, "key", further=[Lookup(parents_df, "parent")]),
    )
    broadcasts = [
        node
        for node in get_query_plan(joined_df).split("\n\n")
        if ") BroadcastExchange" in node
    ]
    assert len(broadcasts) == 2 and not any(
        "key#" in node and "parent_name" in node for node in broadcasts
    )
    assert (
        collect_sorted_rows(joined_df.select(length("parent_name"))) == [(200_000,)] * 3
    )


@pytest.mark.parametrize("table_rows, is_broadcast", [(1000, True), (10**9, False)])
def test_lookup_broadcasts_only_small_tables(spark, table_rows, is_broadcast):
    joined_df = lookup(
        spark.range(100),
        spark.range(table_rows).withColumn("twice", col("id") * 2),
        "id",
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


def test_max_and_top_n_per_key_preserve_entire_rows(spark):
    df = create_local_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (None, 5, "keyless")],
        "key int, rank int, value string",
    )
    deduplicated_df = keep_max_per_key(df, ["key"], col("rank"), versions=count("*"))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 5, "keyless", 1),
        (1, 2, None, 2),
    ]
    assert collect_sorted_rows(top_n_per_key(df, ["key"], [col("rank")], 1)) == [
        (None, 5, "keyless", 1),
        (1, 1, "old", 1),
    ]


@pytest.mark.parametrize("span", [500, 2**40])
def test_exclusive_prefix_sum_matches_python_reference(spark, span):
    rng, rows, expected = random.Random(span), [], []
    for group in "ab":
        positions = sorted(
            rng.sample(range(-span, span), 200) + list(range(span, span + 20))
        )
        values = [rng.randint(0, 9) for _ in positions]
        rows += [(group, *row) for row in zip(positions, values)]
        expected += [
            (group, *row) for row in zip(positions, accumulate(values, initial=0))
        ]
    df = create_local_df(spark, rows, "group string, position bigint, value bigint")
    totals_df = with_exclusive_prefix_sum(df, ["group"], "position", "value", "before")
    assert collect_sorted_rows(totals_df, "group", "position", "before") == expected


def test_forest_matches_naive_traversal(spark):
    rng = random.Random(5)
    chain = {node: node - 1 for node in range(1, 70)} | {0: None}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101, 104: 103}
    parents = chain | cycles | {200: 999}
    for node in range(300, 500):
        parents[node] = rng.choice(list(parents))

    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths[node] = path
    paths_by_ancestor = {
        node: [path for path in paths.values() if node in path] for node in paths
    }

    forest = build_forest(
        create_local_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert collect_sorted_rows(forest.rooted) == sorted(
        (node, path[-1], len(path) - 1) for node, path in paths.items()
    )
    assert len(forest.jumps) <= 8
    sums_df = sum_subtrees(
        forest,
        create_local_df(
            spark, [(node, node) for node in parents], "node bigint, weight bigint"
        ),
    )
    assert collect_sorted_rows(sums_df, "node", "height", "weight") == sorted(
        (
            node,
            max(path.index(node) for path in subtree_paths),
            sum(path[0] for path in subtree_paths),
        )
        for node, subtree_paths in paths_by_ancestor.items()
    )
