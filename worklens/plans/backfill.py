"""Backfill time entries for past months outside the rolling sync window."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from worklens.functions.dates import month_label
from worklens.functions.numbers import zero_if_null
from worklens.ingest.timelogs import newest_backfill_pull
from worklens.operators.frames import run_concurrently, create_local_df, union_all
from worklens.periods import DateWindow, parse_months
from worklens.plans import stages
from worklens.plans.findings import audit_warehouse, join_gap
from worklens.plans.run import SUCCESS, Run, StageResult, raise_on_error
from worklens.plans.sync import create_dry_run
from worklens.settings import DEFAULTS, Settings

SAMPLE_MONTHS = "2026-05, 2026-03,2025-12,2026-03,,2025-11"
MONTH_REPORT_SCHEMA = (
    "month_label string, status string, rows_before bigint, rows_pulled bigint, rows_written bigint, "
    "removed_entries bigint"
)


def prepare_month(run: Run, month: date) -> stages.PreparedLoad:
    """Stage the latest backfill pull that starts at the given month."""
    return stages.prepare_window(
        run, DateWindow.month(month), partial(newest_backfill_pull, month=month)
    )


def run_backfill(run: Run, months: str) -> dict:
    """Overwrite each month in a list such as '2026-03,2026-05' independently, and return the run summary.

    A malformed list is rejected before anything is written. A failed month is left unchanged and
    doesn't block the others. Rerunning the same list is idempotent.
    """
    target_months = parse_months(months)
    run.warehouse.prepare(["timelogs"])

    def reload_month(month: date) -> StageResult:
        return prepare_month(run, month).commit()

    results = run_concurrently(
        run.spark,
        {f"{month:%Y-%m}": partial(reload_month, month) for month in target_months},
    )
    return run.finish(
        "backfill",
        all(stage.status == SUCCESS for stage in results.values()),
        months={label: asdict(stage) for label, stage in results.items()},
        **audit_warehouse(run, [join_gap]),
    )


def backfill_months(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    months: str = SAMPLE_MONTHS,
) -> DataFrame:
    """Dry-run a backfill and report each month's status, row counts before and after, and removed entries."""
    windows = [DateWindow.month(month) for month in parse_months(months)]
    run = create_dry_run(spark, folder, settings, "timelogs", "projects", "tasks")
    results = run_backfill(run, months)["months"]
    report_rows = []
    raise_on_error(results)
    for label, stage in results.items():
        removals = (
            (stage["checks"]["removed_entries"] or {})
            if stage["rows_written"]
            else {"removed": 0}
        )
        counts = (
            stage["rows_before"],
            stage["rows_pulled"],
            stage["rows_written"] or 0,
            removals.get("removed"),
        )
        report_rows.append((label, stage["status"], *counts))
    report = create_local_df(spark, report_rows, MONTH_REPORT_SCHEMA)
    table = run.warehouse.table("timelogs")
    totals = (
        union_all(table.read(window) for window in windows)
        .groupBy(month_label("log_date").alias("month_label"))
        .agg(count("*").alias("rows_after"), F.sum("minutes").alias("minutes_after"))
    )
    return report.join(totals, "month_label", "left").select(
        *report.columns[:-1],
        *[zero_if_null(name).alias(name) for name in totals.columns[1:]],
        "removed_entries",
    )
