"""Per-user time reports: billable hours against minimum targets, and hours by time category."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from worklens import periods
from worklens.functions import dates
from worklens.functions.numbers import at_least_zero, zero_if_null, total
from worklens.functions.text import is_true
from worklens.operators.lookup import Lookup, enrich, lookup
from worklens.reports import common
from worklens.reports.shared import get_skew_source
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables

WORKING_DAYS_PER_WEEK = len(dates.WORKING_DAYS)


@dataclass(frozen=True)
class WorkingDays:
    """Zero-indexed working-day calendar for the weekly report. Indexes below `elapsed` are completed days."""

    first_week: date
    this_week: date
    elapsed: int
    last: int

    @classmethod
    def of(cls, settings: Settings) -> WorkingDays:
        first_week = periods.week_start(settings.prior_quarter_start)
        this_week = periods.week_start(settings.today)
        prior_days = (this_week - first_week).days // 7 * WORKING_DAYS_PER_WEEK
        # Sunday's work counts toward Monday, so no working day has elapsed until Tuesday.
        elapsed_this_week = max((settings.today - this_week).days - 1, 0)
        return cls(
            first_week,
            this_week,
            prior_days + elapsed_this_week,
            prior_days + WORKING_DAYS_PER_WEEK - 1,
        )

    @property
    def window(self) -> periods.DateWindow:
        return periods.DateWindow(self.first_week, self.this_week + timedelta(weeks=1))

    def number_of(self, date_col: Column | str) -> Column:
        """Map a date in the window to its working-day index."""
        weeks = floor(datediff(date_col, lit(self.first_week)) / 7)
        return (weeks * WORKING_DAYS_PER_WEEK + dates.working_day(date_col) - 1).cast(
            "int"
        )

    def date_of(self, day_index: Column) -> Column:
        weeks = (day_index / WORKING_DAYS_PER_WEEK).cast("int")
        return date_add(
            lit(self.first_week), weeks * 7 + day_index % WORKING_DAYS_PER_WEEK + 1
        )


def user_minimum_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly and daily minimum targets for current staff from the manually maintained `user_minimums`.

    Names and rates come from the people table. Users listed more than once are not deduplicated.
    """
    tables = open_tables(spark, source)
    staff_df = tables["people"].where(~is_true("is_deleted"))
    user_columns = (
        "user_id",
        "email",
        "first_name",
        "last_name",
        "user_type",
        "user_rate",
        "user_cost",
    )
    minimums_df = tables["user_minimums"].select(
        "user_id", "min_bill", "min_value", "pto_day", "as_of"
    )
    return lookup(
        minimums_df, staff_df.select(*user_columns), "user_id", "inner"
    ).select(
        *user_columns,
        col("min_bill").alias("wkly_min_bill"),
        (col("min_bill") / WORKING_DAYS_PER_WEEK).alias("daily_min_bill"),
        col("min_value").alias("wkly_min_value"),
        (col("min_value") / WORKING_DAYS_PER_WEEK).alias("daily_min_value"),
        "pto_day",
        "as_of",
    )


def billable_by_working_day(entries_df: DataFrame) -> DataFrame:
    """Aggregate billable entries, hours and revenue by user, week and working day, in batch or streaming mode."""
    day_columns = dates.week_start("log_date").alias("week_start"), dates.working_day(
        "log_date"
    ).alias("day_order")
    return (
        entries_df.where("is_billable")
        .groupBy("user_id", *day_columns)
        .agg(
            count("*").alias("entries"),
            F.sum("hours").alias("hours"),
            F.sum(common.revenue()).alias("billable_revenue"),
        )
    )


def user_daily_billable_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return billable hours and revenue per user and working day. Saturday counts as Friday, Sunday as Monday."""
    return billable_by_working_day(open_tables(spark, source)["timelogs"]).select(
        "user_id",
        dates.working_day_name(col("day_order")).alias("day_bucket"),
        "day_order",
        "week_start",
        col("week_start").cast("string").alias("week_label"),
        "hours",
        "billable_revenue",
    )


def user_weekly_billable_hours(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each user's billable hours with their minimum for every working day since the prior quarter began.

    Elapsed days show actuals. From today on, Monday to Thursday are projected at the daily minimum,
    and Friday is the balancing figure ("plug"): the remainder needed to reach the weekly minimum.
    """
    tables = open_tables(spark, source)
    calendar = WorkingDays.of(settings)
    daily_df = user_daily_billable_hours(
        spark, tables.during(calendar.window), settings
    )
    targets_df = user_minimum_targets(spark, tables, settings).withColumn(
        "daily_min_revenue", col("daily_min_bill") * col("user_rate")
    )
    user_days_df = (
        lookup(
            targets_df,
            _compute_weekly_progress(targets_df, daily_df, calendar),
            "user_id",
            skew_from=tables["user_minimums"],
        )
        .withColumn("day_no", explode(sequence(lit(0), lit(calendar.last))))
        .withColumn("day", try_element_at("logged", col("day_no")))
    )
    day_index = col("day_no")
    is_elapsed = day_index < calendar.elapsed
    is_last_day = day_index == calendar.last

    def get_actual_or_projected(
        actual_col: str, min_col: str, by_thursday_col: str
    ) -> Column:
        remaining = at_least_zero(
            WORKING_DAYS_PER_WEEK * col(min_col) - col(by_thursday_col)
        )
        return (
            when(is_elapsed, zero_if_null(f"day.{actual_col}"))
            .when(is_last_day, remaining)
            .otherwise(col(min_col))
        )

    week_start = dates.week_start(calendar.date_of(day_index))
    day_order = (day_index % WORKING_DAYS_PER_WEEK + 1).cast("long")
    hours = get_actual_or_projected("hours", "daily_min_bill", "hours_by_thursday")
    return user_days_df.select(
        "user_id",
        col("email").alias("user_email"),
        "first_name",
        "last_name",
        week_start.alias("week_start"),
        week_start.cast("string").alias("week_label"),
        dates.working_day_name(day_order).alias("day_bucket"),
        day_order.alias("day_order"),
        "daily_min_bill",
        "daily_min_revenue",
        when(is_elapsed, "actual")
        .when(is_last_day, "plug")
        .otherwise("minimum")
        .alias("value_type"),
        hours.alias("hours"),
        get_actual_or_projected(
            "billable_revenue", "daily_min_revenue", "revenue_by_thursday"
        ).alias("billable_revenue"),
        try_divide(hours, "daily_min_bill").alias("pct_of_min"),
    )


def user_daily_time_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's daily hours by client and activity, split into five categories that sum to the total.

    The categories are leave, internal, billable, client non-billable and time without a client. Leave
    is also reported in days, using each user's hours per leave day.
    """
    tables = open_tables(spark, source)
    # The aggregation groups by this lookup's columns, so there is no benefit in planning for join elimination.
    group_lookup = replace(common.activity_groups(tables), unique=False)
    activities_df = tables["tasks"].select("task_id", "activity")
    entries_df = enrich(
        tables["timelogs"].select(
            "log_date", "user_id", "project_id", "task_id", "minutes", "is_billable"
        ),
        Lookup(
            common.deduplicated_projects(tables, "company_id", "client_name"),
            "project_id",
        ),
        Lookup(
            activities_df,
            "task_id",
            further=[group_lookup],
            skew_from=get_skew_source(tables, "tasks"),
        ),
        skew_from=get_skew_source(tables, "timelogs"),
    ).withColumns(common.activity_bucket_columns(settings))

    activity_columns = (
        "activity",
        "activity_group",
        "ag_sort",
        "activity_sort",
        "color",
    )
    categories = common.time_class_conditions(settings)
    minutes = col("minutes")
    daily_df = entries_df.groupBy(
        "log_date", "user_id", "company_id", "client_name", *activity_columns
    ).agg(
        *[
            (F.sum(when(condition, minutes).otherwise(0)) / 60).alias(name)
            for name, condition in categories.items()
        ],
        (F.sum("minutes") / 60).alias("total_hours"),
        count("*").alias("time_entry_count"),
    )
    # A user may exist in `user_minimums` but not in `people`, or vice versa.
    pto_day_df = (
        tables["user_minimums"]
        .groupBy("user_id")
        .agg(F.max("pto_day").alias("pto_day"))
    )
    names_df = (
        tables["people"]
        .select("user_id", "first_name", "email")
        .toDF("user_id", "user_name", "user_email")
    )
    user_lookups = Lookup(
        names_df, "user_id", unique=tables.is_keyed("people")
    ), Lookup(pto_day_df, "user_id", unique=True)

    company_id = col("company_id")
    pto_hours = col("pto_hours")
    client_type = when(company_id.isNull(), "No client").when(
        company_id == settings.own_company_id, "Internal"
    )
    return enrich(
        daily_df,
        *user_lookups,
        skew_from=get_skew_source(tables, "timelogs", alone=tables["timelogs"]),
    ).select(
        "log_date",
        dates.week_start("log_date").alias("week_start"),
        dates.week_start("log_date").cast("string").alias("week_label"),
        "user_id",
        "user_name",
        "user_email",
        "company_id",
        "client_name",
        client_type.otherwise("External").alias("client_type"),
        *activity_columns,
        "pto_hours",
        when(pto_hours == 0, 0.0)
        .otherwise(try_divide(pto_hours, "pto_day"))
        .alias("pto_in_days"),
        *list(categories)[1:],
        "total_hours",
        "time_entry_count",
    )


def _compute_weekly_progress(
    targets_df: DataFrame, daily_df: DataFrame, calendar: WorkingDays
) -> DataFrame:
    """Return each user's actuals per elapsed day (`logged`) and this week's projected totals through Thursday.

    Actuals are collected into one map, which the calendar bounds to two quarters. A user with duplicate
    targets has multiple rows per day, and Friday's balancing figure accounts for all of them.
    """
    day_index = calendar.number_of(date_add("week_start", col("day_order").cast("int")))
    is_this_week = col("week_start") == lit(calendar.this_week)
    map_entries = collect_list(struct(day_index, struct("hours", "billable_revenue")))
    actuals_df = (
        daily_df.where((day_index >= 0) & (day_index < calendar.elapsed))
        .groupBy("user_id")
        .agg(
            map_from_entries(map_entries).alias("logged"),
            F.sum(when(is_this_week, col("hours"))).alias("hours"),
            F.sum(when(is_this_week, col("billable_revenue"))).alias("revenue"),
        )
    )
    target_totals_df = targets_df.groupBy("user_id").agg(
        count("*").alias("lines"),
        total("daily_min_bill").alias("hours_a_day"),
        total("daily_min_revenue").alias("revenue_a_day"),
    )
    projected_days = max(calendar.last - calendar.elapsed, 0)
    return target_totals_df.join(actuals_df, "user_id", "left").select(
        "user_id",
        "logged",
        *[
            (
                col("lines") * zero_if_null(name)
                + projected_days * col(f"{name}_a_day")
            ).alias(f"{name}_by_thursday")
            for name in ("hours", "revenue")
        ],
    )
