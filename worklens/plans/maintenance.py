"""One-off rewrites of the timelogs table. A rewrite is rejected if a concurrent sync modified the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
)

from worklens.functions.dates import month_start
from worklens.functions.numbers import zero_if_null, total
from worklens.operators.frames import alias_columns, union_all
from worklens.operators.lookup import lookup
from worklens.settings import DEFAULTS, Settings
from worklens.storage.scratch import materialize
from worklens.storage.table import Table, Version
from worklens.storage.warehouse import Warehouse


def monthly_totals(timelogs_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate row count, distinct ids and minutes per month, to reconcile a rewrite with the original."""
    return timelogs_df.groupBy(month_start("log_date").alias("month_start")).agg(
        count("*").alias("row_count"),
        count_distinct("timelog_id").alias("distinct_ids"),
        total("minutes").alias("total_minutes"),
        *alias_columns(extra_aggs),
    )


def rewrite_table(
    table: Table, base_version: Version, df: DataFrame, expected_rows: int
) -> None:
    """Stage the rows as well-sized files partitioned by month, and commit if the row count matches.

    Rebalancing by day keeps a month's rows together while splitting skewed days.
    """
    load = table.stage(df.hint("rebalance", table.date_column), base_version.schema)
    if (staged_count := load.read().count()) != expected_rows:
        load.discard()
        raise RuntimeError(
            f"{table.name}: the rewrite holds {staged_count} rows instead of {expected_rows}"
        )
    table.replace(load, based_on=base_version)


def rebuild_by_month(table: Table) -> None:
    """Rewrite a table into monthly partitions without changing its data. This also compacts small files."""
    base_version = table.current()
    df = table.read(version=base_version)
    rewrite_table(table, base_version, df, df.count())


def repair_duplicates(table: Table, quarantine_path: str) -> DataFrame:
    """Deduplicate on `timelog_id`, keeping the row with the highest (`synced_at`, `updated_at`, `minutes`).

    Dropped rows are written to `quarantine_path` first. Returns the dropped totals and retained
    values for each duplicated id. Only rows with a duplicated id are ranked; the rest pass through.
    """
    base_version = table.current()
    df = table.read(version=base_version)
    duplicate_ids_df = materialize(
        df.groupBy("timelog_id").count().where(col("count") > 1).select("timelog_id")
    )
    # `row_no` breaks ties between exact duplicates. It is nondeterministic, so materialize it to keep it stable.
    duplicates_df = materialize(
        lookup(df, duplicate_ids_df, "timelog_id", "left_semi").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    duplicate_stats_df = duplicates_df.groupBy("timelog_id").agg(
        F.max(struct("synced_at", "updated_at", "minutes", "row_no")).alias("kept"),
        count("*").alias("copies"),
        total("minutes").alias("all_minutes"),
    )
    latest_row_ids_df = duplicate_stats_df.select(col("kept.row_no").alias("row_no"))
    duplicates_df.join(latest_row_ids_df, "row_no", "left_anti").drop(
        "row_no"
    ).write.parquet(quarantine_path)
    dropped_count = (
        table.spark.read.schema(base_version.schema).parquet(quarantine_path).count()
    )
    if dropped_count:
        unique_df = lookup(df, duplicate_ids_df, "timelog_id", "left_anti")
        deduplicated_df = union_all(
            [
                unique_df,
                duplicates_df.join(latest_row_ids_df, "row_no", "left_semi").drop(
                    "row_no"
                ),
            ]
        )
        rewrite_table(table, base_version, deduplicated_df, df.count() - dropped_count)
    return duplicate_stats_df.select(
        "timelog_id",
        (col("copies") - 1).alias("rows_dropped"),
        (col("all_minutes") - zero_if_null("kept.minutes")).alias("minutes_dropped"),
        *[
            col(f"kept.{name}").alias(f"kept_{name}")
            for name in ("synced_at", "updated_at", "minutes")
        ],
    )


def rebuild_timelogs_by_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run partitioning the timelogs table by month and return monthly totals from the rebuilt table."""
    table = Warehouse.trial(spark, folder, "timelogs").table("timelogs")
    rebuild_by_month(table)
    return monthly_totals(
        table.read(),
        first_log_date=F.min("log_date"),
        last_log_date=F.max("log_date"),
        last_synced_at=F.max("synced_at"),
    )


def repair_duplicate_timelogs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run removing timelog duplicates caused by overlapping pages and return one row per repaired entry."""
    warehouse = Warehouse.trial(spark, folder, "timelogs")
    return repair_duplicates(
        warehouse.table("timelogs"), warehouse.quarantine_path("repair", "timelogs")
    )
