"""Client revenue analytics: budget attainment, margins and out-of-scope work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from worklens import periods
from worklens.functions import dates
from worklens.functions.numbers import round_float_noise, zero_if_null, total
from worklens.functions.text import is_true, matching_labels
from worklens.ingest.projects import budget_records
from worklens.operators.picks import keep_max_per_key
from worklens.periods import DateWindow
from worklens.reports import common
from worklens.reports.clients import aggregate_by_client, client_month, monthly_budgets
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import filter_live_records, reverse_arrival_order
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.table import Table
from worklens.storage.warehouse import Warehouse


def client_budget_attainment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue as a share of budget for last month, last quarter and the year to date.

    Each period has one row per client and a firm-wide total with a null client name. The share is a
    ratio of sums, not an average of monthly ratios.
    """
    tables = open_tables(spark, source)
    today = settings.today
    period_windows = {
        "last_month": DateWindow.month(periods.month_start(today, -1)),
        "last_quarter": DateWindow(
            settings.prior_quarter_start, periods.quarter_start(today)
        ),
        "year_to_date": DateWindow(
            today.replace(month=1, day=1), periods.month_start(today, 1)
        ),
    }
    scan_window = DateWindow(
        min(window.start for window in period_windows.values()),
        period_windows["year_to_date"].end,
    )
    client_months = client_month(spark, tables.during(scan_window), settings)
    period_labels = matching_labels(
        **{name: window.holds("month_start") for name, window in period_windows.items()}
    )
    return (
        client_months.withColumn("period", explode(period_labels))
        .groupingSets([["period", "client_name"], ["period"]], "period", "client_name")
        .agg(
            count("*").alias("client_months"),
            count_if(~col("has_budget")).alias("unbudgeted_months"),
            F.sum("billable_revenue").alias("billable_revenue"),
            F.sum("monthly_budget").alias("budget"),
        )
        .withColumn("budget_ratio", try_divide("billable_revenue", "budget"))
    )


def client_budget_pace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast this month's revenue for each budgeted client, including those with no logged time yet.

    Work is unevenly distributed over a month, so month-to-date revenue is not extrapolated linearly.
    Instead, the forecast adds the client's average revenue from today's day of the month onward,
    calculated over the most recent complete months.
    """
    tables = open_tables(spark, source)
    today = settings.today
    current_month = lit(periods.month_start(today))
    lookback_months = settings.client_window_months
    phase = (
        when(col("log_date") >= current_month, "now")
        .when(dayofmonth("log_date") < today.day, "early")
        .otherwise("late")
    )
    entries = tables.entries(DateWindow(settings.client_window.start, today))
    projects = common.deduplicated_projects(tables, "client_name")
    revenue_by_phase = aggregate_by_client(
        entries.where("is_billable"),
        projects,
        phase.alias("phase"),
        revenue=total(common.revenue()),
    )
    revenue = (
        revenue_by_phase.groupBy("client_name")
        .pivot("phase", ["now", "early", "late"])
        .sum("revenue")
    )
    budgets = monthly_budgets(tables, settings).where(
        isnotnull("client_name") & (col("month_start") == current_month)
    )
    projected_revenue = zero_if_null("now") + zero_if_null("late") / lookback_months
    return budgets.join(revenue, "client_name", "left").select(
        "client_name",
        "month_start",
        "monthly_budget",
        zero_if_null("now").alias("revenue_so_far"),
        (zero_if_null("early") / lookback_months).alias("usual_so_far"),
        (zero_if_null("late") / lookback_months).alias("usual_still_to_come"),
        projected_revenue.alias("projected_revenue"),
        (projected_revenue / col("monthly_budget")).alias("projected_ratio"),
    )


def budget_history(tables: Tables, settings: Settings) -> DataFrame:
    """Return the effective dollar budget per project and month: the latest one starting by month end."""
    window = settings.budget_window
    budgets = (
        filter_live_records(budget_records(tables))
        .where(col("budget_type") == settings.budget_type)
        .where(
            col("budget_capacity").isNotNull() & (col("budget_start") < lit(window.end))
        )
        .select(
            "project_id",
            "budget_id",
            "budget_start",
            "budget_capacity",
            "page_seq",
            "position",
            greatest(dates.month_start("budget_start"), lit(window.start)).alias(
                "from_month"
            ),
        )
    )
    # Deduplicating by project and month bounds each window partition below by the number of months.
    budget_changes = keep_max_per_key(
        budgets,
        ["project_id", "from_month"],
        struct("budget_start", reverse_arrival_order()),
    )
    next_change = lead("from_month").over(
        Window.partitionBy("project_id").orderBy("from_month")
    )
    effective_ranges = budget_changes.withColumn(
        "until", date_sub(coalesce(next_change, lit(window.end)), 1)
    )
    return effective_ranges.select(
        "project_id",
        explode(dates.month_sequence(col("from_month"), col("until"))).alias(
            "month_start"
        ),
        "budget_id",
        "budget_start",
        col("budget_capacity").alias("monthly_budget"),
    )


def budget_history_by_month(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: Table | None = None,
) -> DataFrame:
    """Compare each project's monthly revenue with the budget in effect that month.

    The sync stores only the current budget, so an increase applies retroactively in the client reports.
    This function overwrites `history` (a scratch table by default) with the full budget history.
    """
    tables = open_tables(spark, source)
    history = history or Warehouse.trial(spark).table("budget_history")
    history.replace(history.stage(budget_history(tables, settings)))
    revenue = (
        tables.entries(settings.budget_window)
        .where("is_billable")
        .groupBy("project_id", dates.month_start("log_date").alias("month_start"))
        .agg(F.sum(common.revenue()).alias("billable_revenue"))
    )
    budgets_with_revenue = history.read().join(
        revenue, ["project_id", "month_start"], "left"
    )
    return budgets_with_revenue.withColumn(
        "billable_revenue", zero_if_null("billable_revenue")
    )


def client_margin_by_quarter(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue, labor cost and margin per external client and quarter.

    Cost covers both billable and non-billable time. Hours without a cost rate are reported because
    they inflate the margin. The output contains sensitive cost data, so share it with care.
    """
    tables = open_tables(spark, source)
    quarterly_totals = aggregate_by_client(
        tables["timelogs"],
        common.deduplicated_projects(tables, "client_name", "company_id").where(
            common.is_external(settings)
        ),
        trunc("log_date", "quarter").alias("quarter_start"),
        billable_revenue=total(common.revenue()),
        labor_cost=total(col("minutes") / 60 * col("cost_rate")),
        uncosted_minutes=common.sum_minutes_where(isnull("cost_rate")),
    )
    revenue = col("billable_revenue")
    margin = revenue - col("labor_cost")
    return quarterly_totals.select(
        "client_name",
        dates.quarter_label("quarter_start").alias("quarter_label"),
        "billable_revenue",
        "labor_cost",
        (col("uncosted_minutes") / 60).alias("uncosted_hours"),
        margin.alias("margin"),
        when(round_float_noise(revenue) != 0, margin / revenue).alias("margin_ratio"),
    )


def out_of_scope_work(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate out-of-scope hours and the revenue billed for them by client and month.

    Entries loaded before the flag existed have a null flag and count as unknown rather than in scope.
    """
    tables = open_tables(spark, source)
    is_out_of_scope = col("is_out_of_scope")
    monthly_totals = aggregate_by_client(
        tables["timelogs"],
        common.deduplicated_projects(tables, "client_name"),
        dates.month_start("log_date").alias("month_start"),
        out_of_scope_entries=count_if(is_out_of_scope),
        out_of_scope_hours=common.sum_hours_where(is_out_of_scope),
        in_scope_hours=common.sum_hours_where(~is_out_of_scope),
        unknown_hours=common.sum_hours_where(is_out_of_scope.isNull()),
        out_of_scope_revenue=total(when(is_out_of_scope, common.revenue())),
        unbilled_out_of_scope_hours=common.sum_hours_where(
            is_out_of_scope & ~is_true("is_billable")
        ),
    )
    return monthly_totals.drop("project_count")
