"""Near-duplicate detection by SimHash (Charikar, 2002) with deletion variants (Zhang et al., 2013).

To find all fingerprints within Hamming distance k, each is split into only k // 2 + 1 segments, so at
least one segment differs by at most one bit. Such segment values are either equal or share a variant
with a wildcard at that bit. An equi-join on the variants yields candidate pairs, which are then verified.

Fingerprints and segment values are deduplicated before the search. When near-duplicates make a segment
value a hot key, its fingerprints are not compared pairwise. They are connected through their midpoints
in Hamming space instead, which is still exact and has a fixed cost per fingerprint.

Spark estimates the size of exploded rows from their input, so it would broadcast all segments or
variants of a mid-sized corpus. These joins therefore use a sort-merge hint, as that join can spill.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    format_string,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from worklens.llm.batches import compute_text_columns
from worklens.llm.components import connected_components
from worklens.llm.frames import read_corpus_table, document_key
from worklens.operators.frames import alias_columns
from worklens.operators.lookup import lookup
from worklens.storage.scratch import materialize, materialize_counting

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
# Beyond this, segments get too short to tell unrelated texts apart.
MAX_HAMMING_DISTANCE = 4


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed 64-bit integer: the bitwise strict majority of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than `shingle_words` forms a single shingle; a text without words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, hot_key_threshold: int = 64
) -> DataFrame:
    """Return edges (fingerprint, other) that connect all distinct fingerprints within `max_distance` bits.

    A segment value is a hot key if more than `hot_key_threshold` fingerprints share it. The threshold
    selects between two exact strategies, so it does not affect the connected components.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_HAMMING_DISTANCE}")
    segments = [
        part.tolist() for part in np.array_split(np.arange(BITS), max_distance // 2 + 1)
    ]
    segment_values = array(
        *[col("fingerprint").bitwiseAND(_build_bitmask(bits)) for bits in segments]
    )
    segment_rows = fingerprints.select(
        "fingerprint", posexplode(segment_values).alias("segment", "value")
    )
    value_counts = segment_rows.groupBy("segment", "value").agg(
        count("*").alias("holders")
    )
    is_hot_key = col("holders") > hot_key_threshold
    matches, counts = materialize_counting(
        _match_segment_values(value_counts, segments), crowded=is_hot_key
    )

    edges = (
        matches.where(~is_hot_key)
        .join(segment_rows.hint("merge"), ["segment", "value"])
        .join(
            segment_rows.toDF("other", "segment", "other_value").hint("merge"),
            ["segment", "other_value"],
        )
        .where(
            (col("value") != col("other_value")) | (col("fingerprint") < col("other"))
        )
        .select("fingerprint", "other")
    )
    if counts["crowded"]:
        hot_keys = matches.where(is_hot_key).select(
            "segment", explode(array("value", "other_value")).alias("value")
        )
        hot_fingerprints = (
            segment_rows.join(hot_keys, ["segment", "value"], "left_semi")
            .select("fingerprint")
            .distinct()
        )
        edges = edges.unionByName(_build_midpoint_edges(hot_fingerprints, max_distance))
    return edges.where(
        bit_count(col("fingerprint").bitwiseXOR(col("other"))).between(1, max_distance)
    )


def _build_bitmask(bits) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _long_array_literal(numbers: list) -> Column:
    """Return a flat or nested list of integers as a single array literal."""
    return from_json(
        lit(str(numbers)),
        "array<array<bigint>>" if isinstance(numbers[0], list) else "array<bigint>",
    )


def _match_segment_values(
    value_counts: DataFrame, segments: list[list[int]]
) -> DataFrame:
    """Return (segment, value, other_value) for values at most one bit apart, with the larger fingerprint count.

    At most two values share a variant, one for each state of the wildcard bit, so the join has no hot keys.
    """
    wildcards = get(
        _long_array_literal(
            [[_build_bitmask([bit]) for bit in bits] for bits in segments]
        ),
        "segment",
    )
    variants = value_counts.withColumn("wildcard", explode(wildcards)).select(
        "segment",
        "wildcard",
        col("value").bitwiseAND(bitwise_not("wildcard")).alias("rest"),
        (col("value").bitwiseAND(col("wildcard")) != 0).alias("is_set"),
        "holders",
    )
    bit_unset = variants.where(~col("is_set")).drop("is_set")
    bit_set = (
        variants.where("is_set")
        .drop("is_set")
        .withColumnRenamed("holders", "other_holders")
    )
    one_bit_pairs = bit_unset.join(
        bit_set.hint("merge"), ["rest", "wildcard", "segment"]
    ).select(
        "segment",
        col("rest").alias("value"),
        col("rest").bitwiseOR(col("wildcard")).alias("other_value"),
        greatest("holders", "other_holders").alias("holders"),
    )
    return one_bit_pairs.unionByName(
        value_counts.where("holders > 1").withColumn("other_value", col("value"))
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints through shared midpoints in Hamming space.

    Two fingerprints are within k bits if and only if some point is within k // 2 bits of one and
    k - k // 2 bits of the other. Each neighbor of a point gets an edge to a hub within k // 2 bits of
    that point. For k = 2, a point has at most 65 neighbors, regardless of skew.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    flip_masks = [
        _build_bitmask(bits)
        for num_bits in range(outer_radius + 1)
        for bits in combinations(range(BITS), num_bits)
    ]
    neighbors = fingerprints.withColumn(
        "flip", explode(_long_array_literal(flip_masks))
    ).select(
        "fingerprint",
        col("fingerprint").bitwiseXOR(col("flip")).alias("point"),
        bit_count("flip").alias("away"),
    )
    hub = F.min(when(col("away") <= inner_radius, col("fingerprint"))).over(
        Window.partitionBy("point")
    )
    return neighbors.select("fingerprint", hub.alias("other"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_key_threshold: int = 64,
) -> DataFrame:
    """Return `document`, `fingerprint` and the group's `leader` for each (doc_id, text) row.

    A group is a connected component of fingerprints at most `max_distance` bits apart. Its leader is the
    document with the smallest id, nulls last. `document` and `leader` are (doc_id, text_hash) structs, so
    different texts with the same id remain distinct. Null and blank texts share fingerprint zero.
    Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprint_columns = compute_text_columns(
        lambda text: (fingerprint(text, shingle_words),), "fingerprint bigint"
    )
    documents = materialize(
        docs.select(
            document_key().alias("document"), *alias_columns(fingerprint_columns)
        )
    )
    fingerprints = materialize(
        documents.groupBy("fingerprint").agg(
            _first("document"), count("*").alias("copies")
        )
    )

    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, hot_key_threshold)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .where(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", "leader", coalesce("root", "fingerprint").alias("root"))
    )
    leaders = materialize(
        lookup(
            duplicates.drop("leader"),
            duplicates.groupBy("root").agg(_first("leader")),
            "root",
        )
    )
    labelled = lookup(documents, leaders.drop("root"), "fingerprint")
    return labelled.select(
        "document", "fingerprint", coalesce("leader", "document").alias("leader")
    )


def _first(key_column: str) -> Column:
    return F.min(struct(col(f"{key_column}.doc_id").isNull(), key_column))[
        key_column
    ].alias("leader")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified leader row per group, even if that row is duplicated. Texts are shuffled only once."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    leaders = (
        groups.where(col("document") == col("leader")).select("document").distinct()
    )
    unique_rows = docs.select(
        document_key().alias("document"), struct("*").alias("row")
    ).dropDuplicates(["document"])
    return unique_rows.join(leaders, "document", "left_semi").select("row.*")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest doc_id in its component (Hamming distance <= 2)."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "document.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )
