"""Recovery drills: real runs on a firm's own data in a scratch warehouse, showing what readers see
when a sync crashes, two jobs overlap or syncs stop running."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from worklens import schemas
from worklens.operators.frames import run_concurrently, create_local_df, union_all
from worklens.plans.backfill import prepare_month
from worklens.plans.maintenance import monthly_totals
from worklens.plans.publish import read_report, run_publish, with_shared_totals
from worklens.plans.run import Run, raise_on_error
from worklens.plans.sync import prepare_rolling_window, run_sync, create_dry_run
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import open_tables
from worklens.storage.warehouse import Warehouse

SAMPLE_MONTH = date(2026, 3, 1)
HOURS_COLUMNS = ("hours", "logged_hours", "total_hours", "hours_since_sync")
REPORT_METRICS_SCHEMA = (
    "phase string, report_name string, row_count bigint, hours double, is_stale boolean"
)


class SimulatedCrash(BaseException):
    """Simulates a killed process: no stage catches it, and nothing is cleaned up."""


def full_sync_restart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Crash a sync just before it commits its time entries, then restart it.

    Returns metrics for each table after the crash and after the restart. The two runs share
    only the warehouse folder.
    """

    def crash_before_timelogs_commit(table_name: str) -> None:
        if table_name == "timelogs":
            raise SimulatedCrash

    first_run = create_dry_run(
        spark, folder, settings, *schemas.SYNCED_SCHEMAS, "activity_groups"
    )
    path = first_run.warehouse.folder.path
    with suppress(SimulatedCrash):
        run_sync(replace(first_run, before_commit=crash_before_timelogs_commit))
    crash_metrics = _compute_table_metrics(Warehouse(spark, path), "stopped", settings)
    raise_on_error(
        run_sync(Run(Warehouse(spark, path), open_tables(spark, folder), settings))[
            "stages"
        ]
    )
    return crash_metrics.unionByName(
        _compute_table_metrics(Warehouse(spark, path), "restarted", settings)
    )


def overlapping_sync_and_backfill(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    month: date = SAMPLE_MONTH,
) -> DataFrame:
    """Stage both a backfill and the rolling window sync before either commits.

    Returns monthly totals of the final table, which match those of running the two jobs sequentially.
    """
    sync = create_dry_run(spark, folder, settings, "timelogs", "projects")
    backfill = Run(Warehouse(spark, sync.warehouse.folder.path), sync.landing, settings)
    prepared_loads = run_concurrently(
        spark,
        {
            "sync": lambda: prepare_rolling_window(sync),
            "backfill": lambda: prepare_month(backfill, month),
        },
    )
    results = run_concurrently(
        spark, {name: load.commit for name, load in prepared_loads.items()}
    )
    raise_on_error({name: asdict(stage) for name, stage in results.items()})
    fresh_count = count_if(col("synced_at") == lit(settings.now))
    return monthly_totals(
        sync.warehouse.table("timelogs").read(), fresh_rows=fresh_count
    )


def reports_follow_sync(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish once, then read every report by name: immediately, after a sync, and an hour after it goes stale.

    Returns each report's row count and hours per phase. Reports are never republished, and the readers
    share only the warehouse folder with the runs.
    """
    publish_run = create_dry_run(spark, folder, settings, *schemas.WAREHOUSE_SCHEMAS)
    path = publish_run.warehouse.folder.path
    stale_time = settings.now + timedelta(hours=settings.stale_hours + 1)
    run_publish(publish_run)
    metrics = _collect_report_metrics(Warehouse(spark, path), published=settings.now)
    sync_run = Run(
        Warehouse(spark, path),
        publish_run.landing,
        settings,
        allow_unpulled=publish_run.allow_unpulled,
    )
    raise_on_error(run_sync(sync_run)["stages"])
    metrics += _collect_report_metrics(
        Warehouse(spark, path), synced=settings.now, later=stale_time
    )
    return create_local_df(spark, metrics, REPORT_METRICS_SCHEMA)


def _collect_report_metrics(warehouse: Warehouse, **phases: datetime) -> list[tuple]:
    """Collect metrics for every report at each phase's timestamp, using the current table versions.

    All phases of a report run as one query, so that Spark reuses the stages that don't depend on the timestamp.
    """
    tables = with_shared_totals(warehouse.tables())

    def compute_phase_metrics(name: str, phase: str) -> DataFrame:
        report = read_report(warehouse, name, phases[phase], tables)
        hours = next(
            (F.sum(column) for column in HOURS_COLUMNS if column in report.columns),
            lit(None),
        )
        is_stale = bool_or("is_stale") if "is_stale" in report.columns else lit(None)
        metrics = report.agg(
            count("*").alias("row_count"),
            hours.alias("hours"),
            is_stale.alias("is_stale"),
        )
        return metrics.select(
            lit(phase).alias("phase"), lit(name).alias("report_name"), "*"
        )

    def collect_metrics(name: str) -> list[tuple]:
        return union_all(
            compute_phase_metrics(name, phase) for phase in phases
        ).collect()

    jobs = {name: partial(collect_metrics, name) for name in warehouse.report_names()}
    return [
        row for rows in run_concurrently(warehouse.spark, jobs).values() for row in rows
    ]


def _compute_table_metrics(
    warehouse: Warehouse, phase: str, settings: Settings
) -> DataFrame:
    """Compute metrics on the current snapshot of each synced table, unaffected by later commits."""
    return union_all(
        warehouse.table(name)
        .read()
        .agg(
            count("*").alias("row_count"),
            count_distinct(schema.names[0]).alias("distinct_ids"),
            count_if(col("synced_at") == lit(settings.now)).alias("fresh_rows"),
        )
        .select(lit(phase).alias("phase"), lit(name).alias("table_name"), "*")
        for name, schema in schemas.SYNCED_SCHEMAS.items()
    )
