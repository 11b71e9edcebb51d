"""Streaming jobs over time entries. None sets a watermark, because entries arrive months late and must still count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    current_timestamp,
    date_add,
    dayofmonth,
    element_at,
    explode,
    lit,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from worklens.functions.dates import month_start
from worklens.functions.numbers import total
from worklens.functions.text import matching_labels
from worklens.operators.lookup import lookup_salted
from worklens.reports import common, exceptions
from worklens.reports.clients import monthly_budgets
from worklens.reports.staff import billable_by_working_day
from worklens.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from worklens.settings import DEFAULTS, Settings
from worklens.storage.changes import ChangeTable
from worklens.storage.scratch import materialize
from worklens.storage.warehouse import Warehouse
from worklens.streaming.job import StreamJob

# Revenue must exceed the budget by more than floating-point error to count as over budget.
BUDGET_TOLERANCE = 0.001
MONTH_DAY_OFFSETS = range(31)


class _StatefulAggregationJob(StreamJob):
    """Base job that aggregates in Spark's state store and upserts the groups updated by each micro-batch."""

    streamed_table = "timelogs"
    key: dict
    figures: dict

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        super().__init__(warehouse, settings)
        schema = build_schema(**self.key, **self.figures, batch_id=LONG)
        self.totals = ChangeTable(
            self.own_table("totals"), schema, list(self.key), ["batch_id"]
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().drop("batch_id")


class DailyBillableHours(_StatefulAggregationJob):
    """Aggregates billable hours and revenue by user, week and working day."""

    name = "daily_billable_hours"
    key = {"user_id": LONG, "week_start": DATE, "day_order": LONG}
    figures = {"entries": LONG, "hours": DOUBLE, "billable_revenue": DOUBLE}

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            billable_by_working_day(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.upsert)
        )


class BudgetBurn(_StatefulAggregationJob):
    """Tracks each client's revenue against its monthly budget and the date the budget was first exceeded.

    The state holds cumulative daily revenue per project and month. Plain sums allow partial aggregation
    before the shuffle regardless of project skew, and late entries update the date without a replay.
    Current clients and budgets are joined at read time.
    """

    name, stored_tables = "budget_burn", ("projects",)
    key = {"project_id": LONG, "month_start": DATE}
    figures = {"running": ArrayType(DOUBLE)}

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        running_totals = [
            total(when(dayofmonth("log_date") <= day + 1, common.revenue()))
            for day in MONTH_DAY_OFFSETS
        ]
        grouped = stream_df.groupBy(
            "project_id", month_start("log_date").alias("month_start")
        )
        return (
            grouped.agg(array(*running_totals).alias("running"))
            .writeStream.outputMode("update")
            .foreachBatch(self.upsert)
        )

    def read(self) -> DataFrame:
        tables = self.warehouse.tables()
        client_month_keys = ["client_name", "month_start"]
        is_over_budget = transform(
            "running",
            lambda revenue: revenue - col("monthly_budget") > BUDGET_TOLERANCE,
        )
        first_overrun_day = array_position(is_over_budget, True).cast("int")
        project_totals_df = (
            super()
            .read()
            .join(common.deduplicated_projects(tables, "client_name"), "project_id")
        )
        return (
            project_totals_df.groupBy(*client_month_keys)
            .agg(
                array(*[F.sum(col("running")[day]) for day in MONTH_DAY_OFFSETS]).alias(
                    "running"
                )
            )
            .join(monthly_budgets(tables, self.settings), client_month_keys)
            .select(
                *client_month_keys,
                "monthly_budget",
                element_at("running", -1).alias("billable_revenue"),
                when(
                    first_overrun_day > 0,
                    date_add("month_start", first_overrun_day - 1),
                ).alias("passed_on"),
            )
        )


class EntryExceptions(StreamJob):
    """Appends one alert for each entry-level exception rule an entry matches, ignoring duplicate deliveries.

    Alerts are deduplicated with a stateful aggregation, which unlike streaming `dropDuplicates` combines
    duplicates before the shuffle. The internal project lookup is loaded when the job starts.
    """

    name, streamed_table, stored_tables = "entry_exceptions", "timelogs", ("projects",)
    alert = build_schema(
        rule=TEXT,
        timelog_id=LONG,
        user_id=LONG,
        project_id=LONG,
        log_date=DATE,
        minutes=LONG,
    )

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        super().__init__(warehouse, settings)
        self.alerts = self.own_table("alerts")
        self.alerts.create(self.alert)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        projects_df = self.warehouse.tables()["projects"].where(
            exceptions.is_internal_project(self.settings)
        )
        internal_lookup_df = materialize(
            projects_df.select("project_id", lit(True).alias("is_internal")).distinct()
        )
        rules = {
            "long_entry": exceptions.is_long_entry(self.settings),
            "billable_internal": exceptions.is_billed_time() & col("is_internal"),
            "no_task": exceptions.is_recent_without_task(self.settings),
        }
        candidates_df = stream_df.where(
            rules["long_entry"] | rules["no_task"] | exceptions.is_billed_time()
        )
        entries_df = candidates_df.select(
            *self.alert.names[1:], "task_id", "hours", "is_billable"
        )
        alerts_df = (
            lookup_salted(entries_df, internal_lookup_df, "project_id")
            .withColumn("rule", explode(matching_labels(**rules)))
            # In a streaming query this is the micro-batch timestamp, which is stable across retries.
            .withColumn("batch", current_timestamp())
            .groupBy(*self.alert.names)
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        )
        return alerts_df.writeStream.outputMode("update").foreachBatch(self.append_new)

    def append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append_batch(batch_df.where("is_new"), batch_id, self.alert)

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_daily_billable_hours(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay time entries as a stream and return the final billable totals per user and working day."""
    return DailyBillableHours.replay(spark, folder, settings).read()


def stream_budget_burn(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay time entries as a stream and return each budgeted client month with the date it went over budget."""
    return BudgetBurn.replay(spark, folder, settings).read()


def stream_entry_exceptions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay time entries as a stream and return all alerts for long, billable internal and no-task entries."""
    return EntryExceptions.replay(spark, folder, settings).read()
