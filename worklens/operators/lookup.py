"""Skew-tolerant joins from a large DataFrame to lookup tables.

The leave task, the internal project and the null key each hold a large share of all time entries,
and every lookup table grows with the data, so a table is broadcast only after a size check.
For larger tables, the join key is sampled to detect hot keys. Each hot key is salted over a number of
buckets proportional to its frequency, and only the lookup rows of hot keys are replicated per bucket.

The salt is a hash of the row's values and its source partition ID. Both are stable when a task is
retried after executor loss, and the partition ID spreads out exact duplicates. Adaptive query
execution would miss those: it detects skew by size in bytes, and duplicates compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StructType

from worklens.operators.frames import SharedResultCache, create_local_df
from worklens.operators.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_input_bytes,
)
from worklens.storage.scratch import materialize

SALT_BUCKETS_PER_PARTITION = 4
TARGET_SAMPLE_BYTES = 16 * 2**20
MIN_SAMPLE_FRACTION = 0.001

# Maps the hash of each hot value in a key column to its number of salt buckets.
HotKeys = Mapping[int, int]


class SkewProfile:
    """Hot keys of a table that many queries join from, sampled lazily and at most once.

    The profile also applies to any subset of the table: a key that fits one task overall has no more rows in a subset.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df
        self._sampled = SharedResultCache()

    def of(self, keys: Sequence[str]) -> dict[str, HotKeys]:
        if unknown := sorted(set(keys) - set(self._keys.columns)):
            raise ValueError(f"not among the sampled keys: {', '.join(unknown)}")
        return (
            self._sampled.once("hot", lambda: hot_keys(self._keys, self._keys.columns))
            if keys
            else {}
        )


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table and its join column `key`, which has the same name on both sides.

    `further` lists nested left lookups on the table's own columns, such as a project's owner. `skew_from`
    applies to those nested lookups; see `enrich`.

    `unique` declares that the table has no duplicate keys. A left join then preserves the row count, and is
    planned so that Spark can eliminate it when none of its columns are used.
    """

    table: DataFrame
    key: str
    how: str = "left"
    further: Sequence[Lookup] = ()
    unique: bool = False
    skew_from: DataFrame | SkewProfile | None = None

    @cached_property
    def is_large(self) -> bool:
        return not fits_broadcast(self.table)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    skew_from: DataFrame | SkewProfile | None = None,
) -> DataFrame:
    """Skew-tolerant equivalent of `rows.join(table, key, how)` for a left, inner, semi or anti join."""
    return enrich(rows, Lookup(table, key, how), skew_from=skew_from)


def enrich(
    rows: DataFrame, *lookups: Lookup, skew_from: DataFrame | SkewProfile | None = None
) -> DataFrame:
    """Join several lookups to `rows`, with at most one sampling pass for all of them.

    Pass `skew_from` to sample it instead of `rows` when `rows` is streaming or expensive to recompute.
    A `SkewProfile` shares its sampling pass with other queries.
    """
    steps = list(_plan_lookups(lookups))
    shuffle_keys = [spec.key for spec in steps if spec.is_large]
    if isinstance(skew_from, SkewProfile):
        return _apply_lookups(rows, steps, skew_from.of(shuffle_keys))
    return _apply_lookups(
        rows, steps, hot_keys(rows if skew_from is None else skew_from, shuffle_keys)
    )


def enrich_wide(rows: DataFrame, *lookup_groups: Sequence[Lookup]) -> DataFrame:
    """Left-join lookups to wide rows, shuffling once per lookup group instead of once per lookup.

    A group's keys should have few distinct combinations, such as an entry's three user IDs. Its
    lookups are joined to those combinations, and the result is joined to the rows as one table. A single
    pass over the key columns finds the combinations of all groups and detects the hot ones.
    """
    steps = [list(_plan_lookups(group)) for group in lookup_groups]
    large = {
        f"_keys_{i}": specs
        for i, group in enumerate(steps)
        if (specs := [s for s in group if s.is_large])
    }
    if all(len(members) == 1 for members in large.values()):
        return enrich(rows, *chain(*steps))
    # Struct equality is null-safe on its fields, so every row matches its key combination.
    keyed = rows.withColumns(
        {
            name: struct(*[spec.key for spec in members])
            for name, members in large.items()
        }
    )
    key_counts = materialize(
        keyed.groupingSets([[name] for name in large], *large).count()
    )

    def build_group_lookup(name: str) -> Lookup:
        combinations = key_counts.where(isnotnull(name)).select(name, f"{name}.*")
        table = enrich(combinations, *large[name]).drop(
            *[spec.key for spec in large[name]]
        )
        return Lookup(table, name, unique=all(spec.unique for spec in large[name]))

    hashes = [when(isnotnull(name), xxhash64(name)) for name in large]
    hashes.append(when(isnotnull(hashes[0]), lit(0).cast("long")))
    skewed_keys = _select_hot_keys(
        key_counts.select(posexplode(array(*hashes)), "count").dropna(), list(large)
    )
    small = [spec for spec in chain(*steps) if not spec.is_large]
    return _apply_lookups(
        keyed, [*map(build_group_lookup, large), *small], skewed_keys
    ).drop(*large)


def lookup_salted(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    num_buckets: int = 32,
) -> DataFrame:
    """Streaming variant of `lookup`. Hot keys are unknown in advance, so a large table is salted on every key."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))
    )
    salted = rows.withColumn("_salt", pmod(_row_hash(rows), lit(num_buckets)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Return the hot values of each skewed key column. Inputs small enough for a single task have none."""
    if not keys or (
        input_bytes := estimate_input_bytes(rows)
    ) <= get_broadcast_threshold(rows):
        return {}
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, TARGET_SAMPLE_BYTES / max(input_bytes, 1))
    )
    hashes = array(*[xxhash64(key) for key in keys], lit(0).cast("long"))
    sample = rows.select(*dict.fromkeys(keys)).sample(fraction, seed=0)
    return _select_hot_keys(
        sample.select(posexplode(hashes), lit(1).alias("count")), keys
    )


def _select_hot_keys(hash_counts: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Select hot keys from counts by key index (`pos`) and value hash (`col`).

    A sentinel after the last key carries the total row count. With p salt buckets in total, a value is
    hot if its share of the rows exceeds 1/p, so a column has fewer than p hot values.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        hash_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    totals = hash_counts.groupBy("pos", "col").agg(F.sum("count").alias("count"))
    top_counts = (
        totals.orderBy(desc("count")).limit(total_buckets * len(keys) + 1).collect()
    )
    skewed_keys: dict[str, dict[int, int]] = {}
    for key_index, key_hash, count in top_counts:
        num_buckets = ceil(total_buckets * count / top_counts[0]["count"])
        if key_index < len(keys) and num_buckets > 1:
            skewed_keys.setdefault(keys[key_index], {})[key_hash] = num_buckets
    return skewed_keys


def _plan_lookups(lookups: Iterable[Lookup]) -> Iterator[Lookup]:
    """Flatten nested lookups into a sequence of joins.

    Large nested tables are pre-joined to their parent lookup table, which has fewer rows than the input.
    Small ones are broadcast separately.
    """
    for spec in lookups:
        large_nested = [nested for nested in spec.further if nested.is_large]
        unique = all(part.unique for part in (spec, *large_nested))
        table = enrich(spec.table, *large_nested, skew_from=spec.skew_from)
        yield Lookup(table, spec.key, spec.how, unique=unique) if spec.further else spec
        yield from (nested for nested in spec.further if not nested.is_large)


def _apply_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], skewed_keys: Mapping[str, HotKeys]
) -> DataFrame:
    """Apply the joins, with broadcast left joins last so that the columns they add are never shuffled."""
    joined = rows
    for spec in sorted(
        lookups, key=lambda spec: spec.how == "left" and not spec.is_large
    ):
        if not spec.is_large:
            joined = joined.join(
                broadcast(_enable_join_elimination(spec, spec.table, spec.key)),
                spec.key,
                spec.how,
            )
        elif spec.key in skewed_keys:
            joined = _salted_join(joined, spec, skewed_keys[spec.key], _row_hash(rows))
        else:
            joined = joined.join(
                _enable_join_elimination(spec, spec.table, spec.key), spec.key, spec.how
            )
    return joined


def _enable_join_elimination(spec: Lookup, table: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a unique left lookup on its join keys, since Spark infers uniqueness only from an aggregation.

    For a large table, the join reuses the same shuffle.
    """
    if not spec.unique or spec.how != "left":
        return table
    return (table.repartition(*keys) if spec.is_large else table).dropDuplicates(
        list(keys)
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash the partition ID and the integer and date columns.

    Floats are excluded because a retry may change the last bit of a sum. Spark cannot push filters through
    an expression on the partition ID, so filter rows before the lookup.
    """
    return xxhash64(spark_partition_id(), *_stable_columns(rows.schema))


def _stable_columns(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{name}" for name in _stable_columns(field.dataType)
            )
        elif isinstance(field.dataType, (IntegralType, DateType)):
            yield field.name


def _salted_join(
    rows: DataFrame, spec: Lookup, buckets: HotKeys, row_hash: Column
) -> DataFrame:
    buckets_df = broadcast(
        create_local_df(
            rows.sparkSession, buckets.items(), "_digest bigint, _pieces bigint"
        )
    )
    # Equal keys need the same type to hash equally. simpleString() drops "not null", which a cast can't guarantee.
    key_hash = xxhash64(
        col(spec.key).try_cast(rows.schema[spec.key].dataType.simpleString())
    )
    num_buckets = coalesce("_pieces", lit(1))
    # A sort-merge join is fastest with a selective numeric leading key. An integer key goes first, and `_slot` is
    # just the salt, which compresses well. For other key types `_slot` goes first, with the key's hash mixed in.
    is_integral = isinstance(rows.schema[spec.key].dataType, IntegralType)
    join_keys = [spec.key, "_slot"] if is_integral else ["_slot", spec.key]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.withColumn("_digest", key_hash)
            .join(buckets_df, "_digest", "left")
            .withColumn("_salt", salt)
        )
        salt_key = (
            col("_salt") if is_integral else col("_digest").bitwiseXOR(col("_salt"))
        )
        return salted.withColumn("_slot", salt_key).drop("_digest", "_pieces", "_salt")

    left = add_salt(rows, pmod(row_hash, num_buckets))
    right = add_salt(
        spec.table, explode(sequence(lit(0).cast("long"), num_buckets - 1))
    )
    return left.join(
        _enable_join_elimination(spec, right, *join_keys), join_keys, spec.how
    ).drop("_slot")
