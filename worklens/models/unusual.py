"""Detect time entries that are outliers for the user and activity, beyond the fixed exception rules.

Durations and rates are scored on a log scale with a robust z-score: the distance from the group
median, divided by the spread. Medians and quartiles are used because outliers would distort a mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expm1,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    percentile,
    struct,
    when,
)

from worklens.functions.text import is_true
from worklens.operators.frames import run_concurrently
from worklens.operators.lookup import Lookup, enrich, lookup
from worklens.operators.running import with_exclusive_prefix_sum
from worklens.reports import common, exceptions
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.scratch import materialize

MIN_ANOMALY_SCORE = 3.5
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

OUTPUT_COLUMNS = (
    "timelog_id",
    "log_date",
    "user_id",
    "project_id",
    "task_id",
    "activity",
    "minutes",
    "billable_rate",
)


@dataclass(frozen=True)
class Measure:
    """A log-scale column and the parameters for estimating its baseline.

    Entries are grouped by the `alike` columns, and each user's statistics are shrunk toward those of
    the group. Both have equal weight when the user has `prior_entries` entries. The spread is floored
    at `min_spread`; otherwise any discount on a fixed rate would look extreme.
    """

    name: str
    alike: tuple[str, ...]
    prior_entries: int
    min_spread: float

    def keys(self) -> dict[str, Column]:
        """Return the group and user join keys as structs, so that a null user or activity still matches."""
        group_key = struct(lit(self.name).alias("measure"), *self.alike)
        return {
            f"{self.name}_group": group_key,
            f"{self.name}_key": struct("user_id", *self.alike),
        }

    def usual(self, entries: DataFrame) -> DataFrame:
        """Estimate each user's baseline centre and spread. Values are rounded to 1% to bound aggregation state."""
        group_key, user_key = self.keys()
        values = entries.where(isnotnull(self.name)).select(
            group_key, user_key, F.round(self.name, 2).alias("value")
        )
        quartiles = percentile("value", [0.25, 0.5, 0.75], col("count"))
        centre = get(quartiles, 1)
        spread = (get(quartiles, 2) - get(quartiles, 0)) / NORMAL_IQR
        histogram = values.groupBy(group_key, user_key, "value").count()
        group_stats = histogram.groupBy(group_key).agg(
            centre.alias("common_centre"), spread.alias("common_spread")
        )
        user_stats = histogram.groupBy(group_key, user_key).agg(
            F.sum("count").alias("n"), centre.alias("centre"), spread.alias("spread")
        )
        weight = col("n") / (col("n") + self.prior_entries)

        def apply_shrinkage(statistic: str) -> Column:
            return weight * col(statistic) + (1 - weight) * col(f"common_{statistic}")

        baselines = lookup(
            user_stats, materialize(group_stats), group_key, skew_from=values
        ).select(
            user_key,
            apply_shrinkage("centre").alias(f"{self.name}_centre"),
            greatest(apply_shrinkage("spread"), lit(self.min_spread)).alias(
                f"{self.name}_spread"
            ),
        )
        return materialize(baselines)

    def deviation(self) -> Column:
        return (col(self.name) - col(f"{self.name}_centre")) / col(
            f"{self.name}_spread"
        )


LENGTH = Measure("length", ("activity",), prior_entries=10, min_spread=0.35)
RATE = Measure("rate", (), prior_entries=2, min_spread=0.2)


def compute_entry_measures(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the measures for non-leave entries with logged time. Only billable entries have a rate."""
    work_entries = common.entries_with_time(tables).where(~common.is_leave(settings))
    entries = enrich(
        work_entries.select(
            *[name for name in OUTPUT_COLUMNS if name != "activity"],
            "hours",
            "is_billable",
        ),
        Lookup(tables["tasks"].select("task_id", "activity"), "task_id"),
        Lookup(common.deduplicated_projects(tables, "category_name"), "project_id"),
    )
    matches_rule = (
        exceptions.is_long_entry(settings)
        | (exceptions.is_billed_time() & exceptions.is_internal_project(settings))
        | exceptions.is_recent_without_task(settings)
    )
    has_rate = col("is_billable") & isnotnull("billable_rate")
    return entries.select(
        *OUTPUT_COLUMNS,
        is_true(matches_rule).alias("caught_by_rules"),
        log("minutes").alias(LENGTH.name),
        when(has_rate, log1p(greatest("billable_rate", lit(0.0)))).alias(RATE.name),
    )


def with_score_rank(anomalies: DataFrame) -> DataFrame:
    """Rank by descending score, with ties sharing a rank. Uses counts per score to avoid a single-task sort."""
    histogram = (
        anomalies.groupBy("score")
        .count()
        .withColumn("step", F.round(col("score") * -100).cast("long"))
    )
    cumulative_counts = with_exclusive_prefix_sum(
        histogram, [], "step", "count", "ahead"
    )
    ranks = cumulative_counts.select("score", (col("ahead") + 1).alias("place"))
    return lookup(anomalies, ranks, "score").select("place", *anomalies.columns)


def unusual_time_entries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return entries far longer than the user's baseline for the activity, or billed far from their usual rate.

    Baselines are estimated from all entries, but only those not flagged by a fixed exception rule are
    ranked. Entries scoring at least 3.5 are returned with their rank (`place`), the `reason` and the
    baseline values. Leave is not scored, and unusually short entries are not flagged.
    """
    measures = materialize(compute_entry_measures(open_tables(spark, source), settings))
    entries = measures.withColumns(LENGTH.keys() | RATE.keys())
    baselines = run_concurrently(
        spark,
        {
            "length_key": lambda: LENGTH.usual(entries),
            "rate_key": lambda: RATE.usual(entries),
        },
    )
    length_z = LENGTH.deviation()
    rate_z = RATE.deviation()
    reason = when(
        F.abs(rate_z) > length_z,
        when(rate_z > 0, "rate_too_high").otherwise("rate_too_low"),
    )
    unflagged_entries = entries.where(~col("caught_by_rules"))
    scored = enrich(
        unflagged_entries, *[Lookup(table, key) for key, table in baselines.items()]
    ).select(
        *OUTPUT_COLUMNS,
        F.round(greatest(length_z, F.abs(rate_z)), 2).alias("score"),
        reason.otherwise("too_long").alias("reason"),
        F.round(exp("length_centre"), 1).alias("usual_minutes"),
        F.round(expm1("rate_centre"), 2).alias("usual_rate"),
    )
    return with_score_rank(materialize(scored.where(col("score") >= MIN_ANOMALY_SCORE)))
