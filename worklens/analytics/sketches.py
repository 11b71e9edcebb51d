"""Approximate distinct counts and quantiles using sketches whose size is independent of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from worklens.functions import dates
from worklens.operators.lookup import lookup
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
DISTINCT_COLUMNS = {
    "approx_people": "user_id",
    "approx_tasks": "task_id",
    "approx_projects": "project_id",
}


def approx_distinct_activity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct people, tasks and projects with logged time, per project category and period.

    The periods are month, quarter and all time. Distinct counts are not additive, but HyperLogLog
    sketches are mergeable, so sketches are built once per month and merged for the longer periods.
    """
    tables = open_tables(spark, source)
    entries = common.entries_with_time(tables).select(
        "log_date", *DISTINCT_COLUMNS.values()
    )
    monthly_sketches = (
        lookup(
            entries, common.deduplicated_projects(tables, "category_name"), "project_id"
        )
        .groupBy("category_name", dates.month_start("log_date").alias("month"))
        .agg(
            count("*").alias("entries"),
            *[
                hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
                for name, column in DISTINCT_COLUMNS.items()
            ],
        )
    )
    periods = array(
        dates.month_label("month"), dates.quarter_label("month"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("entries").alias("entries"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in DISTINCT_COLUMNS
            ],
        )
    )


def approx_entry_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate entry duration quantiles per activity and month, to help tune the long-entry threshold."""
    tables = open_tables(spark, source)
    entries = (
        common.entries_with_time(tables)
        .where(~common.is_leave(settings))
        .select("task_id", "log_date", "minutes")
    )
    return (
        lookup(entries, tables["tasks"].select("task_id", "activity"), "task_id")
        .groupBy("activity", dates.month_start("log_date").alias("month_start"))
        .agg(
            count("*").alias("entries"),
            count_if(col("minutes") > settings.long_entry_hours * 60).alias(
                "long_entries"
            ),
            F.max("minutes").alias("max_minutes"),
            percentile_approx(
                "minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
