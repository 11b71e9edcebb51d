"""Audit how a pull of time entries would restate the hours and revenue reported for each client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from worklens import periods
from worklens.audits.pulls import join_entries_to_pulls
from worklens.functions.dates import month_start
from worklens.functions.numbers import total
from worklens.ingest.timelogs import PULL_COLUMNS, is_in_pull_window, parse_timelogs
from worklens.operators.frames import union_all
from worklens.reports import common
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import filter_live_records
from worklens.sources.tables import Source, open_tables
from worklens.storage.scratch import materialize

# Ignore revenue differences caused by floating-point noise.
REVENUE_TOLERANCE = 0.001


def revenue_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stored and pulled hours and revenue for the client months that each pull would change.

    Replacing a window silently overwrites figures that may already have been invoiced, especially
    for past months (`is_over`). Entries without a client are grouped together. Empty pulls are
    never loaded, so they produce no restatements.
    """
    tables = open_tables(spark, source)

    def sum_by_project_month(
        entries_df: DataFrame, prefix: str, *pull_columns: str
    ) -> DataFrame:
        return entries_df.groupBy(
            *pull_columns, "project_id", month_start("log_date").alias("month_start")
        ).agg(
            F.sum("minutes").alias(f"{prefix}_minutes"),
            F.sum(common.revenue()).alias(f"{prefix}_revenue"),
        )

    pulled_df = filter_live_records(
        parse_timelogs(tables["timelog_pages"], settings)
    ).where(is_in_pull_window())
    pulled_totals_df = materialize(
        sum_by_project_month(pulled_df, "pulled", *PULL_COLUMNS)
    )
    stored_df = join_entries_to_pulls(
        tables, pulled_totals_df, "minutes", "is_billable", "billable_rate"
    )
    client_months_df = (
        union_all(
            [pulled_totals_df, sum_by_project_month(stored_df, "stored", "pull_id")]
        )
        .join(common.deduplicated_projects(tables, "client_name"), "project_id", "left")
        .groupBy("pull_id", "client_name", "month_start")
        .agg(
            *[
                (total(f"{prefix}_minutes") / 60).alias(f"{prefix}_hours")
                for prefix in ("stored", "pulled")
            ],
            *[
                total(f"{prefix}_revenue").alias(f"{prefix}_revenue")
                for prefix in ("stored", "pulled")
            ],
        )
    )
    revenue_change = col("pulled_revenue") - col("stored_revenue")
    is_past_month = col("month_start") < lit(periods.month_start(settings.today))
    restated_df = client_months_df.where(
        (col("stored_hours") != col("pulled_hours"))
        | (F.abs(revenue_change) > REVENUE_TOLERANCE)
    )
    return restated_df.withColumns(
        {"revenue_change": revenue_change, "is_over": is_past_month}
    )
