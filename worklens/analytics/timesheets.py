"""Detect timesheet anomalies: duplicate entries, overlapping entries and working days with no logged time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from worklens.functions.text import is_true
from worklens.operators.frames import union_all
from worklens.reports import common
from worklens.reports.staff import WorkingDays
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, open_tables

MINUTES_PER_DAY = 24 * 60


def double_entered_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find entries with different ids but the same user, date, project, task, duration and description.

    An entry counts toward `repeated_entries` and `surplus_hours` only if it starts at the same time as
    a matching entry or before that entry ends. Matches at other or unknown times may be separate work
    sessions, so a group with only those is a `look_alike` with no surplus. Unlike duplicates caused by
    overlapping pages, these entries exist in the source system, so repairing the warehouse won't remove them.
    """
    match_keys = (
        "user_id",
        "log_date",
        "project_id",
        "task_id",
        "minutes",
        "description",
    )
    entries = common.entries_with_time(open_tables(spark, source)).where(
        isnotnull("user_id")
    )
    entries_per_start = (
        entries.fillna({"description": ""})
        .groupBy(*match_keys, "timelog_id")
        .agg(floor(unix_seconds(F.min("logged_at")) / 60).alias("start"))
        .groupBy(*match_keys, "start")
        .agg(
            count("*").alias("entries"),
            F.min("timelog_id").alias("first"),
            F.max("timelog_id").alias("last"),
        )
    )
    # One row per minute bounds each window partition to a day's minutes, regardless of entry count.
    previous_end = lag("start").over(
        Window.partitionBy(*match_keys).orderBy("start")
    ) + col("minutes")
    duplicate_count = when(isnull("start"), 0).when(
        col("start") < previous_end, col("entries")
    )
    repeated_entries = col("repeated_entries")
    return (
        entries_per_start.withColumn(
            "repeats", duplicate_count.otherwise(col("entries") - 1)
        )
        .groupBy(*match_keys)
        .agg(
            F.sum("entries").alias("entries"),
            F.min("first").alias("first_timelog_id"),
            F.max("last").alias("last_timelog_id"),
            F.sum("repeats").alias("repeated_entries"),
        )
        .where(col("entries") > 1)
        .withColumn(
            "kind", when(repeated_entries > 0, "repeated").otherwise("look_alike")
        )
        .withColumn("surplus_hours", repeated_entries * col("minutes") / 60)
    )


def overlapping_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the UTC days on which a user's time entries overlap and may be double-billed.

    Each entry is an interval of `minutes` starting at `logged_at`. Leave is excluded, and entries loaded
    twice are deduplicated. A sweep line avoids a self-join: each interval emits +1 at its start and -1
    at its exclusive end, and the running sum is the number of concurrent entries.
    """
    tables = open_tables(spark, source)
    start_minute = floor(unix_seconds("logged_at") / 60)
    intervals = (
        common.entries_with_time(tables)
        .where(
            ~common.is_leave(settings) & isnotnull("user_id") & isnotnull("logged_at")
        )
        .select(
            "timelog_id",
            "user_id",
            start_minute.alias("start"),
            (start_minute + col("minutes")).alias("end"),
        )
        .distinct()
    )
    spanned_days = sequence(
        floor(col("start") / MINUTES_PER_DAY), floor((col("end") - 1) / MINUTES_PER_DAY)
    )
    day_start = col("day") * MINUTES_PER_DAY
    boundary_events = array(
        struct(greatest("start", day_start).alias("minute"), lit(1).alias("step")),
        struct(
            least("end", day_start + MINUTES_PER_DAY).alias("minute"),
            lit(-1).alias("step"),
        ),
    )
    deltas = (
        intervals.withColumn("day", explode(spanned_days))
        .select("user_id", "day", inline(boundary_events))
        .groupBy("user_id", "day", "minute")
        .agg(F.sum("step").alias("step"))
    )
    # One row per minute bounds each window partition to a day's minutes, regardless of entry count.
    user_day_window = Window.partitionBy("user_id", "day").orderBy("minute")
    segments = deltas.withColumns(
        {
            "under_way": F.sum("step").over(user_day_window),
            "length": lead("minute").over(user_day_window) - col("minute"),
        }
    )
    concurrent_entries = col("under_way")
    duration = col("length")
    daily_totals = (
        segments.where(concurrent_entries > 0)
        .groupBy("user_id", "day")
        .agg(
            F.sum(concurrent_entries * duration).alias("logged_minutes"),
            F.sum(duration).alias("clock_minutes"),
            F.sum((concurrent_entries - 1) * duration).alias("doubled_minutes"),
            F.max(concurrent_entries).alias("most_at_once"),
        )
    )
    return (
        daily_totals.where(col("most_at_once") > 1)
        .join(tables["people"].select("user_id", "full_name"), "user_id", "left")
        .select(
            "user_id",
            "full_name",
            date_from_unix_date("day").alias("day"),
            *daily_totals.columns[2:],
        )
    )


def timesheet_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps of at least `min_gap_days` consecutive working days with no logged time.

    Covers users with a positive billable minimum, over the days the weekly report shows as actuals.
    That report shows 0 hours for both empty days and days of non-billable work. A gap that includes
    the last covered day is flagged `is_ongoing`.
    """
    tables = open_tables(spark, source)
    calendar = WorkingDays.of(settings)
    billable_staff = (
        tables["people"]
        .where(~is_true("is_deleted"))
        .join(
            tables["user_minimums"]
            .where(col("min_bill") > 0)
            .select("user_id")
            .distinct(),
            "user_id",
            "left_semi",
        )
    )
    day_no = col("day_no")
    logged_days = (
        common.entries_with_time(tables.during(calendar.window))
        .select("user_id", calendar.number_of("log_date").alias("day_no"))
        .where(day_no < calendar.elapsed)
        .distinct()
    )
    # A sentinel row after the last day closes any ongoing gap, including for users with no logged time.
    days_with_sentinel = union_all(
        [
            logged_days,
            billable_staff.select("user_id", lit(calendar.elapsed).alias("day_no")),
        ]
    )
    previous_day_no = lag("day_no", default=-1).over(
        Window.partitionBy("user_id").orderBy("day_no")
    )
    gap_start = col("first_no")
    return (
        days_with_sentinel.withColumn("first_no", previous_day_no + 1)
        .where(day_no - gap_start >= settings.min_gap_days)
        .join(billable_staff, "user_id")
        .select(
            "user_id",
            "full_name",
            calendar.date_of(gap_start).alias("first_day"),
            calendar.date_of(day_no - 1).alias("last_day"),
            (day_no - gap_start).cast("long").alias("working_days"),
            (day_no == calendar.elapsed).alias("is_ongoing"),
        )
    )
