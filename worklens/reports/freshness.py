"""Data freshness metrics for the tables used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    date_format,
    greatest,
    least,
    lit,
    unix_micros,
)

from worklens import schemas
from worklens.functions.dates import to_local_timestamp
from worklens.operators.frames import union_all
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables


def data_freshness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row showing when the warehouse was last synced and whether any stage is lagging.

    Table freshness is the latest `synced_at`, since older months of time entries keep their timestamps.
    Warehouse freshness is the minimum across tables, so a single failing stage is still detected.
    """
    tables = open_tables(spark, source)
    table_names = list(schemas.SYNCED_SCHEMAS)
    sync_times = union_all(
        tables[name].select(col("synced_at").alias(name)) for name in table_names
    ).agg(*[F.max(name).alias(name) for name in table_names])
    oldest_sync = least(*table_names)
    latest_sync = greatest(*table_names)

    def to_local(timestamp: Column | str) -> Column:
        return to_local_timestamp(timestamp, settings.timezone)

    def elapsed_units(unit_seconds: int, end_time: Column) -> Column:
        return (
            (unix_micros(end_time) - unix_micros(oldest_sync))
            / (unit_seconds * 1_000_000)
        ).cast("long")

    now = lit(settings.now)
    return sync_times.select(
        to_local(oldest_sync).alias("last_synced_at_et"),
        date_format(to_local(oldest_sync), "MMM dd, yyyy 'at' hh:mm a").alias(
            "last_updated_label"
        ),
        oldest_sync.alias("last_synced_at_utc"),
        elapsed_units(60, now).alias("minutes_since_sync"),
        F.round(elapsed_units(1, now) / 3600, 1).alias("hours_since_sync"),
        (elapsed_units(3600, now) >= settings.stale_hours).alias("is_stale"),
        array_size(array_compact(array(*table_names)))
        .cast("long")
        .alias("tables_reporting"),
        to_local(latest_sync).alias("newest_synced_at_et"),
        elapsed_units(60, latest_sync).alias("stage_skew_minutes"),
        *[to_local(name).alias(f"{name}_synced_at_et") for name in table_names],
    )
