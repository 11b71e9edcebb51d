"""Load the manually maintained activity lookup and publish the warehouse reports.

A published report works like a view: only its name and publish-time settings are stored, not its data.
It is evaluated at read time against the current tables, using the reader's timestamp as `now`. Readers
therefore see every sync without republishing, and the freshness report shows stale data when syncs stop.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from worklens import schemas
from worklens.operators.frames import (
    cached,
    run_concurrently,
    create_local_df,
    run_concurrently_ordered,
    union_all,
)
from worklens.periods import DateWindow
from worklens.plans.run import SUCCESS, Run, raise_on_error
from worklens.plans.sync import prepare_rolling_window, create_dry_run
from worklens.reports import clients, detail, exceptions, freshness, staff
from worklens.reports.common import Report, minutes_per_task, deduplicated_projects
from worklens.reports.shared import SharedTables
from worklens.settings import DEFAULTS, Settings
from worklens.sources.lookup_files import csv_lines, typed_rows, violations
from worklens.sources.tables import Tables
from worklens.storage.guards import guarded_replace
from worklens.storage.scratch import materialize
from worklens.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

OK, FAILED = "ok", "failed"

# Reports are listed in dependency order, upstream first.
REPORTS: Mapping[str, Report] = {
    report.__name__: report
    for report in (
        detail.timelog_detail,
        detail.task_review,
        detail.project_detail,
        clients.client_month,
        clients.client_activity_analysis,
        staff.user_minimum_targets,
        staff.user_daily_billable_hours,
        staff.user_weekly_billable_hours,
        staff.user_daily_time_split,
        exceptions.exception_missing_activity_with_time,
        exceptions.exception_missing_activity_no_time,
        exceptions.exception_missing_estimate,
        exceptions.exception_billable_internal_time,
        exceptions.exception_long_time_entries,
        exceptions.exception_recurring_compliance,
        exceptions.exception_time_without_task,
        freshness.data_freshness,
    )
}


def load_lookup(run: Run, files_df: DataFrame) -> dict:
    """Overwrite the activity lookup with the last valid CSV file, ordered by file name.

    All files are validated before the table is written. Every rule violation is logged and
    quarantined; the result includes the rejected file count and the quarantine path.
    """
    path = run.warehouse.quarantine_path(run.run_id, "activity_groups")
    with cached(csv_lines(files_df)) as (lines_df,):
        violations_df = violations(lines_df)
        violations_df.write.parquet(path)
        quarantined_df = run.spark.read.schema(violations_df.schema).parquet(path)
        for violation in quarantined_df.toLocalIterator():
            log.warning(
                "%(file_name)s is refused: %(rule)s (%(violations)d)",
                violation.asDict(),
            )
        violation_counts_df = (
            union_all([files_df.select("file_name"), quarantined_df])
            .groupBy("file_name")
            .agg(count("rule").alias("n"))
        )
        is_valid = col("n") == 0
        latest_valid_file, rejected_count = violation_counts_df.agg(
            F.max(when(is_valid, col("file_name"))), count_if(~is_valid)
        ).first()
        if latest_valid_file is not None:
            lookup_df = typed_rows(
                lines_df.where(col("file_name") == latest_valid_file)
            )
            guarded_replace(
                run.warehouse.table("activity_groups"),
                lookup_df,
                schemas.ACTIVITY_GROUPS,
                allow_shrink=True,
            )
    status = FAILED if latest_valid_file is None else OK
    return {
        "status": status,
        "loaded_file": latest_valid_file,
        "refused_files": {"count": rejected_count, "path": path},
    }


def run_publish(
    run: Run, reports: Mapping[str, Report] = REPORTS, count_rows: bool = False
) -> dict:
    """Reload the lookup from its latest file, publish every report and return the run summary.

    Each report is first validated by resolving it against the tables, which reads no time entries. With
    `count_rows`, its rows are counted over the full history instead. A report that fails keeps its previous
    definition. Published reports that are no longer defined are listed but not dropped.
    """
    warehouse = run.warehouse
    warehouse.prepare(schemas.WAREHOUSE_SCHEMAS)

    def reload_lookup() -> dict:
        try:
            result = load_lookup(
                run, run.landing["reference_files"].orderBy(desc("file_name")).limit(1)
            )
        except Exception as error:
            log.exception("the activity lookup could not be loaded")
            result = {"status": FAILED, "reason": str(error)}
        return result | {"row_count": warehouse.table("activity_groups").count()}

    def build_validation_tables() -> Tables:
        tables = warehouse.tables()
        empty_window = DateWindow(run.settings.today, run.settings.today)
        return (
            with_shared_totals(tables)
            if count_rows
            else SharedTables(tables.during(empty_window))
        )

    def validate_report(name: str) -> dict:
        try:
            report_df = reports[name](
                run.spark,
                run.shared.once("tried_tables", build_validation_tables),
                run.settings,
            )
            return {
                "status": OK,
                "row_count": report_df.count() if count_rows else None,
            }
        except Exception as error:
            log.exception("report %s failed", name)
            return {"status": FAILED, "row_count": None, "reason": str(error)}

    lookup_result = reload_lookup()
    report_results = run_concurrently(
        run.spark, {name: partial(validate_report, name) for name in reports}
    )
    definition = {"run_id": run.run_id, "settings": run.settings.to_mapping()}
    for name in reports:
        if report_results[name]["status"] == OK:
            warehouse.report_definitions(name).update(lambda *_: definition)

    if undefined_reports := sorted(set(warehouse.report_names()) - set(reports)):
        log.warning("published but no longer defined: %s", ", ".join(undefined_reports))
    succeeded = all(
        result["status"] == OK for result in (lookup_result, *report_results.values())
    )
    return run.finish(
        "publish",
        succeeded,
        activity_groups=lookup_result,
        reports=report_results,
        undefined_reports=undefined_reports,
    )


def with_shared_totals(tables: Tables) -> Tables:
    """Prepare tables for reading multiple reports by materializing minutes per task, which four reports use.

    Also marks tables with unique keys, so counting or summing a report avoids shuffles for their unused
    columns. Projects are always marked as unique because reports deduplicate them.
    The deduplicated projects and the hot key samples are shared across reports as well.
    """
    unique_key_tables = [
        name
        for name in ("tasks", "people", "activity_groups")
        if not _has_duplicate_keys(tables, name)
    ]
    tables_with_totals = tables.replacing(
        minutes_per_task=materialize(minutes_per_task(tables))
    )
    projects_df = deduplicated_projects(
        tables, *tables["projects"].drop("project_id").columns
    )
    return SharedTables(tables_with_totals, unique_projects=projects_df).keyed(
        "projects", *unique_key_tables
    )


def _has_duplicate_keys(tables: Tables, name: str) -> bool:
    return (
        not tables[name]
        .groupBy(schemas.WAREHOUSE_SCHEMAS[name].names[0])
        .count()
        .where("count > 1")
        .isEmpty()
    )


def read_report(
    warehouse: Warehouse,
    name: str,
    now: datetime,
    tables: Tables | None = None,
    reports: Mapping[str, Report] = REPORTS,
) -> DataFrame:
    """Evaluate a published report using `now` as the current time.

    Pass the warehouse's `tables` to read several reports from the same table versions, or
    `tables.during(window)` to scan and join only the entries in that date range.
    """
    _, definition = warehouse.report_definitions(name).latest()
    if definition is None or name not in reports:
        raise LookupError(
            f"{name} is not a published report that this version of the library defines"
        )
    settings = replace(Settings.from_mapping(definition["settings"]), now=now)
    return reports[name](warehouse.spark, tables or warehouse.tables(), settings)


def refresh_client_months(
    warehouse: Warehouse, window: DateWindow, settings: Settings
) -> None:
    """Refresh `stored_client_month`, a materialized copy of the client report for frequent readers.

    The first refresh is a full build. Later ones recompute only the window's months, from their entries alone.
    """
    target_table = warehouse.table("stored_client_month")
    tables = warehouse.tables()
    if target_table.current() is None:
        target_table.replace(
            target_table.stage(clients.client_month(warehouse.spark, tables, settings))
        )
    else:
        refreshed_df = clients.client_month(
            warehouse.spark, tables.during(window), settings
        )
        target_table.replace_windows([window], target_table.stage(refreshed_df).parts)


def load_reference_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the lookup load over all file versions and return the table. Invalid files never overwrite it."""
    run = create_dry_run(spark, folder, settings, "activity_groups")
    result = load_lookup(run, run.landing["reference_files"])
    run.finish("load_lookup", result["status"] == OK, activity_groups=result)
    return run.warehouse.table("activity_groups").read()


def publish_reports(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the publish job and return the status and row count of the lookup and of each report."""
    summary = run_publish(
        create_dry_run(spark, folder, settings, *schemas.WAREHOUSE_SCHEMAS),
        count_rows=True,
    )
    results = {"activity_groups": summary["activity_groups"], **summary["reports"]}
    rows = [
        (name, result["status"], result["row_count"])
        for name, result in results.items()
    ]
    return create_local_df(
        spark, rows, "object_name string, status string, row_count bigint"
    )


def refresh_client_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run an incremental refresh of the stored client report from a new pull and return the full report."""
    run = create_dry_run(spark, folder, settings, "timelogs", "projects")
    refresh = partial(
        refresh_client_months, run.warehouse, settings.rolling_window, settings
    )
    _, prepared_load = run_concurrently_ordered(
        spark, refresh, partial(prepare_rolling_window, run)
    )
    stage = prepared_load.commit()
    raise_on_error({"timelogs": asdict(stage)})
    if stage.status == SUCCESS:
        refresh()
    return run.warehouse.table("stored_client_month").read()
