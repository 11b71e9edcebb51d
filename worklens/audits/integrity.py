"""Check the warehouse tables for the completeness, key uniqueness and referential integrity that reports rely on."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from worklens import schemas
from worklens.functions.numbers import total
from worklens.functions.text import is_populated
from worklens.operators.frames import (
    alias_columns,
    run_concurrently,
    aggregate_and_unpivot,
    create_local_df,
    union_all,
)
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

PRIMARY_KEYS = {
    "timelogs": "timelog_id",
    "projects": "project_id",
    "tasks": "task_id",
    "people": "user_id",
    "user_minimums": "user_id",
    "activity_groups": "activity",
}

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "timelogs": {
        "project_id": "projects",
        "task_id": "tasks",
        "user_id": "people",
        "logged_by_user_id": "people",
        "edited_by_user_id": "people",
    },
    "tasks": {
        "project_id": "projects",
        "parent_task_id": "tasks",
        "assignee_user_ids": "people",
    },
    "projects": {
        "owner_id": "people",
        "created_by": "people",
        "completed_by": "people",
    },
    "user_minimums": {"user_id": "people"},
}

FILL_REPORT_SCHEMA = (
    "table_name string, column_name string, total_rows bigint, populated_rows bigint, fill_rate double, "
    "underfilled boolean"
)


class ColumnFillRate(NamedTuple):
    table_name: str
    column_name: str
    total_rows: int
    populated_rows: int
    fill_rate: float
    underfilled: bool


def populated_counts(table: str, among: Column | bool = True) -> dict[str, Column]:
    """Build aggregates that count the populated rows matching `among` for each required column of a synced table."""
    fields = [
        schemas.SYNCED_SCHEMAS[table][name]
        for name in schemas.ALWAYS_POPULATED_COLUMNS[table]
    ]
    return {field.name: count_if(is_populated(field) & among) for field in fields}


def compute_fill_rates(
    table: str, total_rows: int, populated_rows: Mapping[str, int], settings: Settings
) -> list[ColumnFillRate]:
    """Compute fill rates to four decimals from `populated_counts` results, warning on any below `min_fill_rate`."""
    column_rates = []
    for column in schemas.ALWAYS_POPULATED_COLUMNS[table] if total_rows else ():
        rate = float(
            (Decimal(populated_rows[column]) / total_rows).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
        )
        column_rates.append(
            ColumnFillRate(
                table,
                column,
                total_rows,
                populated_rows[column],
                rate,
                rate < settings.min_fill_rate,
            )
        )
        if column_rates[-1].underfilled:
            log.warning("%s.%s is only %.2f%% filled", table, column, 100 * rate)
    return column_rates


def fill_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the fill rate of each required column, to catch fields that silently stopped loading.

    Empty tables are omitted rather than reported with a rate of 0. A table is not scanned if its
    `total_rows` and `populated_counts` are provided as `<table>_populated`.
    """
    tables = open_tables(spark, source)

    def profile_table(name: str) -> list[ColumnFillRate]:
        counts_df = tables.given(f"{name}_populated")
        if counts_df is None:
            counts_df = tables[name].agg(
                count("*").alias("total_rows"), *alias_columns(populated_counts(name))
            )
        counts = counts_df.first()
        return compute_fill_rates(name, counts.total_rows, counts.asDict(), settings)

    rates_by_table = run_concurrently(
        spark, {name: partial(profile_table, name) for name in schemas.SYNCED_SCHEMAS}
    )
    return create_local_df(
        spark, chain.from_iterable(rates_by_table.values()), FILL_REPORT_SCHEMA
    )


def row_fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit hash of the whole row. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return xxhash64(
        *df.columns, *map(isnull, df.columns), *map(array_size, _get_array_columns(df))
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of how many keys are duplicated and how many of those have conflicting rows.

    Rows are compared by fingerprint, so only the key and 24 additional bytes are shuffled.
    """
    key_stats = (
        df.select(col(key).alias("key"), row_fingerprint(df).alias("fingerprint"))
        .groupBy("key")
        .agg(
            count("*").alias("copies"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("differ"),
        )
    )
    has_key = col("key").isNotNull()
    rows_per_key = col("copies")
    return key_stats.agg(
        total(rows_per_key).alias("row_count"),
        total(when(~has_key, rows_per_key)).alias("null_keys"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
        total(when(has_key, rows_per_key - 1)).alias("surplus_rows"),
        count_if(has_key & col("differ")).alias("conflicting_keys"),
    )


def duplicate_key_probe(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate primary keys in each warehouse table, which silently double-count hours and targets."""
    tables = open_tables(spark, source)
    return union_all(
        profile_duplicate_keys(tables[name], key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in PRIMARY_KEYS.items()
    )


def dangling_reference_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the values in each foreign key column that have no match in the referenced table.

    Reports silently drop these rows or show blanks for them. Each table is read once, and values are
    aggregated by id before the join.
    """
    tables = open_tables(spark, source)
    foreign_keys = [
        (table, column, target)
        for table, columns in FOREIGN_KEYS.items()
        for column, target in columns.items()
    ]
    target_tables = sorted({target for _, _, target in foreign_keys})

    def extract_references(table: str) -> DataFrame:
        df = tables[table]
        reference_structs = [
            struct(
                lit(index).alias("link"),
                lit(target_tables.index(target)).alias("target"),
                (
                    col(column) if column in _get_array_columns(df) else array(column)
                ).alias("ids"),
            )
            for index, (referencing_table, column, target) in enumerate(foreign_keys)
            if referencing_table == table
        ]
        return df.select(inline(array(*reference_structs))).select(
            "link", "target", explode("ids").alias("id")
        )

    reference_counts = (
        union_all(map(extract_references, FOREIGN_KEYS))
        .where(col("id").isNotNull())
        .groupBy("link", "target", "id")
        .count()
    )
    target_ids = union_all(
        tables[name].select(
            lit(index).alias("target"), col(PRIMARY_KEYS[name]).alias("id")
        )
        for index, name in enumerate(target_tables)
    )
    is_dangling = col("is_known").isNull()
    foreign_key_stats = (
        reference_counts.join(
            target_ids.distinct().withColumn("is_known", lit(True)),
            ["target", "id"],
            "left",
        )
        .groupBy("link")
        .agg(
            F.sum("count").alias("value_count"),
            F.sum(when(is_dangling, col("count"))).alias("dangling_count"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )
    metrics = {
        f"{table}.{column}": {
            name: total(when(col("link") == index, col(name)))
            for name in foreign_key_stats.columns[1:]
        }
        for index, (table, column, _) in enumerate(foreign_keys)
    }
    return aggregate_and_unpivot(foreign_key_stats, "reference", metrics)


def _get_array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]
