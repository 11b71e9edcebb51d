"""Revenue versus budget reports by client."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, when

from worklens.functions import dates
from worklens.functions.numbers import round_float_noise, zero_if_null, total
from worklens.functions.text import is_true
from worklens.operators.frames import alias_columns
from worklens.operators.lookup import Lookup, enrich
from worklens.reports import common
from worklens.reports.shared import get_skew_source
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables


def has_budget_target(settings: Settings) -> Column:
    """Return whether a project has a positive dollar budget."""
    return is_true(
        (col("budget_type") == settings.budget_type) & (col("budget_capacity") > 0)
    )


def monthly_budgets(tables: Tables, settings: Settings) -> DataFrame:
    """Return the active budget per client and month, summed over the projects that define the monthly target.

    The source stores only a project's current budget, so that value applies to every month the project spans.
    """
    window = settings.budget_window
    projects = common.deduplicated_projects(
        tables,
        "client_name",
        "category_name",
        "budget_type",
        "budget_capacity",
        "start_date",
        "end_date",
    ).where(
        (col("category_name") == settings.budget_category) & has_budget_target(settings)
    )
    months = dates.month_sequence(
        greatest("start_date", lit(window.start)),
        least("end_date", lit(window.last_day)),
    )
    return (
        projects.select(
            "client_name", "budget_capacity", explode(months).alias("month_start")
        )
        .groupBy("client_name", "month_start")
        .agg(
            F.sum("budget_capacity").alias("monthly_budget"),
            count("*").alias("budgeted_project_count"),
        )
    )


def aggregate_by_client(
    entries: DataFrame, projects: DataFrame, period: Column, **aggregates: Column
) -> DataFrame:
    """Aggregate entries on the given projects by client and period, and add `project_count`.

    Entries are pre-aggregated to one row per project and period to avoid skew in the join.
    Every aggregate must therefore be additive.
    """
    per_project = entries.groupBy("project_id", period).agg(*alias_columns(aggregates))
    clients = projects.where(col("client_name").isNotNull()).select(
        "project_id", "client_name"
    )
    return (
        per_project.join(clients, "project_id")
        .groupBy("client_name", per_project.columns[1])
        .agg(
            *[F.sum(name).alias(name) for name in aggregates],
            count("*").alias("project_count"),
        )
    )


def client_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hours, revenue and budget for each client and month with time entries.

    Ratios are left to consumers so that every measure is additive over any range of months.
    """
    tables = open_tables(spark, source)
    time_totals = aggregate_by_client(
        tables["timelogs"],
        common.deduplicated_projects(tables, "client_name"),
        dates.month_start("log_date").alias("month_start"),
        billable_revenue=total(common.revenue()),
        billable_minutes=common.sum_minutes_where("is_billable"),
        logged_minutes=common.sum_minutes_where(),
        time_entry_count=count("*"),
    )
    return time_totals.join(
        monthly_budgets(tables, settings), ["client_name", "month_start"], "left"
    ).select(
        "client_name",
        "month_start",
        dates.month_label("month_start").alias("month_label"),
        zero_if_null("monthly_budget").alias("monthly_budget"),
        "billable_revenue",
        (col("billable_minutes") / 60).alias("billable_hours"),
        (col("logged_minutes") / 60).alias("logged_hours"),
        "time_entry_count",
        zero_if_null("budgeted_project_count").alias("budgeted_project_count"),
        "project_count",
        col("monthly_budget").isNotNull().alias("has_budget"),
    )


def build_group_column_names(groups: Iterable[str]) -> dict[str, str]:
    """Map revenue column names to activity groups, with Missing last. Raise on empty or colliding names."""
    columns: dict[str, str] = {}
    for group in (*groups, common.MISSING_GROUP[0]):
        slug = re.sub("[^a-z0-9]+", "_", group.lower()).strip("_")
        if not slug or slug == "ungrouped" or f"avg_revenue_{slug}" in columns:
            raise ValueError(
                f"the activity group {group!r} has no column name of its own"
            )
        columns[f"avg_revenue_{slug}"] = group
    return columns


def client_activity_analysis(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return average monthly budget and revenue for high-revenue clients over the last complete months.

    Revenue is pivoted into one column per activity group in the lookup, and these columns sum to the
    overall average. Averages divide by all months in the window, so inactive months lower them.
    """
    tables = open_tables(spark, source)
    window = settings.client_window
    num_months = settings.client_window_months
    group_columns = build_group_column_names(
        _collect_ordered_groups(tables, settings.max_group_columns)
    )

    billable_entries = tables.entries(window).where("is_billable")
    per_task = billable_entries.groupBy("project_id", "task_id").agg(
        F.sum("minutes").alias("minutes"), F.sum(common.revenue()).alias("revenue")
    )
    clients = common.deduplicated_projects(tables, "client_name", "company_id").where(
        common.is_external(settings)
    )
    groups = tables["activity_groups"].select("activity", "activity_group")
    activities = tables["tasks"].select("task_id", "activity")
    task_lookup = Lookup(
        activities,
        "task_id",
        further=[Lookup(groups, "activity")],
        skew_from=get_skew_source(tables, "tasks"),
    )
    skew_source = get_skew_source(tables, "timelogs", alone=billable_entries)
    entries = enrich(
        per_task,
        Lookup(clients, "project_id", "inner"),
        task_lookup,
        skew_from=skew_source,
    ).withColumn(
        "activity_group", common.activity_bucket_columns(settings)["activity_group"]
    )
    group = col("activity_group")
    group_conditions = {column: group == name for column, name in group_columns.items()}
    group_conditions["avg_revenue_ungrouped"] = ~is_true(
        group.isin(*group_columns.values())
    )
    per_client = (
        entries.groupBy("client_name")
        .agg(
            total("revenue").alias("total_revenue"),
            common.sum_hours_where().alias("billable_hours"),
            *[
                (total(when(condition, col("revenue"))) / num_months).alias(column)
                for column, condition in group_conditions.items()
            ],
        )
        .where(round_float_noise(col("total_revenue")) >= settings.min_client_revenue)
    )

    budgets = (
        client_month(spark, tables.during(window), settings)
        .groupBy("client_name")
        .agg(F.sum("monthly_budget").alias("budget"))
    )
    return per_client.join(budgets, "client_name", "left").select(
        "client_name",
        lit(window.start).alias("window_start"),
        lit(window.last_day).alias("window_end"),
        lit(f"{window.start:%Y-%m} to {window.last_day:%Y-%m}").alias("window_label"),
        (zero_if_null("budget") / num_months).alias("avg_monthly_budget"),
        (col("total_revenue") / num_months).alias("avg_monthly_revenue"),
        "total_revenue",
        (col("billable_hours") / num_months).alias("avg_monthly_billable_hours"),
        *group_conditions,
    )


def _collect_ordered_groups(tables: Tables, max_groups: int) -> list[str]:
    groups = (
        tables["activity_groups"]
        .groupBy("activity_group")
        .agg(F.min("ag_sort").alias("ag_sort"))
    )
    rows = groups.orderBy("ag_sort", "activity_group").limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(
            f"more than {max_groups} activity groups would each get a column; see max_group_columns"
        )
    return [row.activity_group for row in rows]
