"""Time entry analytics: late changes, changes by other users, billable rates and weekly time mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from worklens.functions import dates
from worklens.functions.numbers import at_least_zero, round_float_noise, total
from worklens.operators.lookup import enrich, lookup
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables

# A rate at or above this multiple of the standard rate was most likely entered in cents.
CENT_LIKE_FACTOR = 50
TREND_WEEKS = 4


def late_change_window_sizing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group entries by months between log date and last modification, to help choose `months_back`.

    Each row gives the share of entries that a sync with that lookback window would capture.
    """
    last_modified_date = dates.to_local_date(
        greatest("created_at", "updated_at"), settings.timezone
    )
    totals_by_lateness = (
        open_tables(spark, source)["timelogs"]
        .where(col("created_at").isNotNull() | col("updated_at").isNotNull())
        .groupBy(
            at_least_zero(dates.month_diff("log_date", last_modified_date)).alias(
                "months_late"
            )
        )
        .agg(count("*").alias("entries"), common.sum_hours_where().alias("hours"))
    )
    # There is one row per `months_late` value, so these unpartitioned windows stay small at any scale.
    lateness_window = Window.orderBy("months_late")
    cumulative_entries = F.sum("entries").over(lateness_window)
    total_entries = F.sum("entries").over(
        lateness_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return totals_by_lateness.withColumns(
        {
            "covered_share": cumulative_entries / total_entries,
            "missed_entries": total_entries - cumulative_entries,
        }
    )


def entries_changed_by_others(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize time logged or edited on behalf of another user, comparing IDs because names are not unique."""
    tables = open_tables(spark, source)
    entry_columns = ["user_id", "minutes", "log_date"]
    actor_columns = col("logged_by_user_id").alias("logged"), col(
        "edited_by_user_id"
    ).alias("edited")
    actions = (
        tables["timelogs"]
        .select(*entry_columns, *actor_columns)
        .unpivot(entry_columns, None, "action", "actor_id")
        .where(col("actor_id") != col("user_id"))
    )
    action_totals = actions.groupBy("action", "user_id", "actor_id").agg(
        count("*").alias("entries"),
        common.sum_hours_where().alias("hours"),
        F.max("log_date").alias("last_log_date"),
    )
    name_lookups = common.full_name(tables, "user_id", "user_name"), common.full_name(
        tables, "actor_id", "actor_name"
    )
    return enrich(action_totals, *name_lookups, skew_from=actions).select(
        "action",
        "user_id",
        "actor_id",
        "user_name",
        "actor_name",
        "entries",
        "hours",
        "last_log_date",
    )


def billable_rate_check(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each user's billed rates with their standard rate.

    Discounts appear as a realization below 1. Entries without a rate contribute no revenue to the
    reports, and rates entered in cents overstate revenue by a factor of 100.
    """
    tables = open_tables(spark, source)
    billable_entries = common.entries_with_time(tables).where("is_billable")
    totals_by_rate = billable_entries.groupBy("user_id", "billable_rate").agg(
        count("*").alias("entries"), F.sum("minutes").alias("minutes")
    )
    standard_rates = tables["people"].select(
        "user_id", col("user_rate").alias("standard_rate")
    )
    rate = col("billable_rate")
    standard_rate = col("standard_rate")
    entry_count = col("entries")
    effective_rate = F.sum(rate * col("minutes")) / F.sum(
        when(rate.isNotNull(), col("minutes"))
    )
    is_likely_cents = (standard_rate > 0) & (
        round_float_noise(rate - CENT_LIKE_FACTOR * standard_rate) >= 0
    )
    return (
        lookup(totals_by_rate, standard_rates, "user_id", skew_from=billable_entries)
        .groupBy("user_id", "standard_rate")
        .agg(
            F.sum(entry_count).alias("entries"),
            total(when(rate.isNull(), entry_count)).alias("unrated_entries"),
            max_by(rate, when(rate.isNotNull(), struct(entry_count, -rate))).alias(
                "usual_rate"
            ),
            effective_rate.alias("effective_rate"),
            when(standard_rate > 0, effective_rate / standard_rate).alias(
                "realization"
            ),
            total(when(is_likely_cents, entry_count)).alias("cent_like_entries"),
        )
    )


def user_weekly_time_mix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's weekly hours in the five time classes, with weekly and rolling four-week billable shares.

    PTO is excluded from the shares so that time off does not lower them.
    """
    tables = open_tables(spark, source)
    entries = tables["timelogs"].select(
        "user_id", "log_date", "project_id", "task_id", "minutes", "is_billable"
    )
    class_conditions = common.time_class_conditions(settings)
    weekly_totals = (
        lookup(
            entries, common.deduplicated_projects(tables, "company_id"), "project_id"
        )
        .groupBy("user_id", dates.week_start("log_date").alias("week_start"))
        .agg(
            *[
                common.sum_hours_where(condition).alias(name)
                for name, condition in class_conditions.items()
            ],
            common.sum_hours_where().alias("total_hours"),
            common.sum_minutes_where(class_conditions["client_billable_hours"]).alias(
                "billed"
            ),
            common.sum_minutes_where(~class_conditions["pto_hours"]).alias("worked"),
        )
    )
    # There is one row per user and week, so each window partition is bounded by the number of weeks.
    rolling_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (TREND_WEEKS - 1), 0)
    )
    share_columns = {
        "billable_share": try_divide("billed", "worked"),
        "billable_share_4w": try_divide(
            F.sum("billed").over(rolling_window), F.sum("worked").over(rolling_window)
        ),
    }
    return weekly_totals.withColumns(share_columns).drop("billed", "worked")
