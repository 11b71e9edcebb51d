"""Command line: python -m worklens COMMAND. Exits with 1 if any part of a job fails, and 2 on invalid arguments."""

from __future__ import annotations

import argparse
import json
import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from worklens import schemas
from worklens.analytics.clients import budget_history
from worklens.audits.landing import page_completeness_audit
from worklens.audits.scope import explain_task_scope, task_scope_breakdown
from worklens.catalog import QUERIES
from worklens.models.activity import suggest_missing_activity
from worklens.models.effort import predict_task_effort
from worklens.operators.frames import cached
from worklens.periods import DateWindow, parse_months
from worklens.plans import maintenance, publish, task_history
from worklens.plans.backfill import run_backfill
from worklens.plans.run import Run
from worklens.plans.sync import run_sync
from worklens.session import build_session
from worklens.settings import Settings
from worklens.sources.tables import Tables, open_tables
from worklens.storage.guards import LoadRejectedError, guarded_replace
from worklens.storage.warehouse import Warehouse
from worklens.streaming.entries import BudgetBurn, DailyBillableHours, EntryExceptions
from worklens.streaming.job import FILES_PER_BATCH, FileStreamSource
from worklens.streaming.pages import TimelogUpsert, WindowReplace

log = logging.getLogger(__name__)

STREAMS = {
    job.name: job
    for job in (
        TimelogUpsert,
        WindowReplace,
        DailyBillableHours,
        EntryExceptions,
        BudgetBurn,
    )
}
MODELS = {
    "activity_suggestions": suggest_missing_activity,
    "effort_predictions": predict_task_effort,
}
PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("worklens").setLevel(logging.INFO)
    try:
        settings = read_settings(options.settings, options.now)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_session()
    return 0 if options.command(spark, options, settings) else 1


def read_settings(path: str | None, now: datetime | None) -> Settings:
    """Load settings from a JSON file. The run timestamp is `now`, else the file's value, else the current time."""
    values = json.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    settings = Settings.from_mapping({"now": datetime.now(UTC).isoformat(), **values})
    return (
        replace(settings, now=now if now.tzinfo else now.replace(tzinfo=UTC))
        if now
        else settings
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="worklens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    help_texts = {
        "input": "folder of landed tables, each as NAME.parquet, NAME.json or NAME.csv",
        "warehouse": "warehouse folder",
        "output": "new folder for the whole result as Parquet; without it, some rows are shown",
    }

    def add_command(
        name: str, handler, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=help_texts[option]
            )
        subparser.add_argument("--settings", help="JSON file with settings")
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="run instant, ISO 8601; default: the clock",
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_query_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("--output", help=help_texts["output"])
        date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
        subparser.add_argument(
            "--since",
            **date_kwargs,
            default=date.min,
            help="open only the time entries from this date on",
        )
        subparser.add_argument(
            "--before",
            **date_kwargs,
            default=date.max,
            help="open only the time entries before this date",
        )

    shrink_kwargs = {
        "action": "store_true",
        "help": "accept a table that shrinks by more than half",
    }
    unpulled_kwargs = {
        "action": "store_true",
        "help": "empty the dates of a window that its pull didn't ask for",
    }
    sync_parser = add_command("sync", sync, "input", "warehouse")
    sync_parser.add_argument("--allow-shrink", **shrink_kwargs)
    sync_parser.add_argument("--allow-unpulled", **unpulled_kwargs)

    backfill_parser = add_command("backfill", backfill, "input", "warehouse")
    backfill_parser.add_argument(
        "months", type=_validate_month_list, help="YYYY-MM,YYYY-MM,..."
    )
    backfill_parser.add_argument("--allow-unpulled", **unpulled_kwargs)

    add_command("publish", publish_reports, "input", "warehouse").add_argument(
        "--count-rows",
        action="store_true",
        help="run each report over all history before publishing it",
    )
    add_command("refresh-client-month", refresh_client_month, "warehouse")
    add_command("keep-history", keep_history, "input", "warehouse")
    add_command("replay-tasks", replay_tasks, "input", "warehouse").add_argument(
        "--allow-shrink", **shrink_kwargs
    )
    add_command("learn", learn, "warehouse").add_argument("name", choices=list(MODELS))
    add_command("explain-scope", explain_scope, "input").add_argument(
        "--output", help=help_texts["output"]
    )
    add_command("check-landing", check_landing, "input").add_argument(
        "--output", help=help_texts["output"]
    )
    add_command("rebuild", rebuild, "warehouse")
    add_command("repair", repair, "warehouse")
    add_command("unused-folders", unused_folders, "warehouse")

    import_parser = add_command("import", import_tables, "input", "warehouse")
    import_parser.add_argument(
        "tables", nargs="+", choices=list(schemas.WAREHOUSE_SCHEMAS), metavar="TABLE"
    )
    import_parser.add_argument("--allow-shrink", **shrink_kwargs)

    query_parser = add_command("query", query)
    query_parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--input", help=help_texts["input"])
    query_parser.add_argument(
        "--warehouse",
        help="warehouse folder; without it, stored tables are read from the input",
    )
    add_query_options(query_parser)

    sql_parser = add_command("sql", sql, "warehouse")
    sql_parser.add_argument(
        "statement", help="Spark SQL over the tables and published reports"
    )
    add_query_options(sql_parser)

    stream_parser = add_command("stream", stream, "warehouse")
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which Parquet files land"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--every",
        help="interval such as '1 minute'; without it, stops once it has caught up",
    )
    stream_parser.add_argument(
        "--final",
        action="store_true",
        help="window_replace: also apply pulls that aren't settled",
    )
    return parser


def sync(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> bool:
    """Load projects, tasks, users and the rolling window of time entries, and audit the result."""
    return _report_summary(run_sync(_create_run(spark, options, settings)))


def backfill(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Reload past months of time entries."""
    return _report_summary(
        run_backfill(_create_run(spark, options, settings), options.months)
    )


def publish_reports(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Reload the activity lookup and publish all reports."""
    return _report_summary(
        publish.run_publish(
            _create_run(spark, options, settings), count_rows=options.count_rows
        )
    )


def refresh_client_month(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Recompute the stored_client_month table for the months in the rolling window."""
    publish.refresh_client_months(
        Warehouse(spark, options.warehouse), settings.rolling_window, settings
    )
    return True


def keep_history(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """After a sync, record the history it discards: task changes in task_history, past budgets in budget_history."""
    run = _create_run(spark, options, settings)
    details = {
        "task_versions_added": task_history.record_tasks(run.warehouse, settings)
    }
    budgets_df = budget_history(run.landing, settings)
    try:
        details["budget_months"] = guarded_replace(
            run.warehouse.table("budget_history"), budgets_df, budgets_df.schema
        )
    except LoadRejectedError as error:
        details["refusal"] = str(error)
    return _report_summary(
        run.finish("keep_history", "refusal" not in details, **details)
    )


def replay_tasks(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Load pending task pulls in order, and record every version in task_history."""
    return _report_summary(
        task_history.replay_task_pulls(_create_run(spark, options, settings))
    )


def learn(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> bool:
    """Train a model, save it in the warehouse, and write its predictions to the table of the same name."""
    run = Run(Warehouse(spark, options.warehouse), Tables(), settings)
    model_path = run.warehouse.model_path(options.name, run.run_id)
    table = run.warehouse.table(options.name)
    staged = table.stage(
        MODELS[options.name](spark, run.warehouse.tables(), settings, model_path)
    )
    table.replace(staged)
    return _report_summary(
        run.finish(
            "learn",
            True,
            table=options.name,
            rows_written=staged.rows,
            model_folder=model_path,
        )
    )


def explain_scope(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Show which projects and tasks each candidate task scope covers."""
    breakdown_df = task_scope_breakdown(spark, options.input, settings)
    _write_or_show(
        breakdown_df.orderBy(desc("record_count")),
        options.output and f"{options.output}/breakdown",
    )
    _write_or_show(
        explain_task_scope(spark, options.input, settings),
        options.output and f"{options.output}/scopes",
    )
    return True


def check_landing(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Show paginated requests that are incomplete or missing records, and fail if any is incomplete."""
    requests_df = page_completeness_audit(spark, options.input, settings)
    is_incomplete = ~col("is_complete")
    flagged_df = requests_df.where(is_incomplete | (col("shortfall") > 0))
    _write_or_show(flagged_df.orderBy("is_complete", desc("shortfall")), options.output)
    return requests_df.where(is_incomplete).isEmpty()


def import_tables(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Overwrite warehouse tables from plain Parquet, such as an export or the minimums sheet. Load guards apply."""
    warehouse = Warehouse(spark, options.warehouse)
    input_tables = open_tables(spark, options.input)
    rejected_tables = []
    for name in options.tables:
        table = warehouse.table(name)
        schema = schemas.WAREHOUSE_SCHEMAS[name]
        try:
            row_count = guarded_replace(
                table,
                input_tables[name],
                schema,
                options.allow_shrink,
                settings.min_replace_ratio,
            )
            log.info("%s: %d rows", name, row_count)
        except LoadRejectedError as error:
            log.error("%s", error)
            rejected_tables.append(name)
    return not rejected_tables


def rebuild(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Rewrite the timelogs table, partitioned by month and compacted into well-sized files."""
    maintenance.rebuild_by_month(Warehouse(spark, options.warehouse).table("timelogs"))
    return True


def repair(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Deduplicate time entries and quarantine the dropped rows."""
    run = Run(Warehouse(spark, options.warehouse), Tables(), settings)
    quarantine_path = run.warehouse.quarantine_path(run.run_id, "timelogs-repair")
    repaired_df = maintenance.repair_duplicates(
        run.warehouse.table("timelogs"), quarantine_path
    )
    return _report_summary(
        run.finish(
            "repair",
            True,
            entries_repaired=repaired_df.count(),
            dropped_rows_path=quarantine_path,
        )
    )


def unused_folders(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """List data folders not referenced by any current table or report, without deleting them."""
    for table in Warehouse(spark, options.warehouse).existing().values():
        for folder in table.unused_folders():
            print(folder)
    return True


def query(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> bool:
    """Run a report, audit, analysis or model."""

    def resolve_source(name: str) -> Tables:
        if options.warehouse and name in schemas.WAREHOUSE_SCHEMAS:
            return warehouse_tables
        if not options.input:
            raise SystemExit(f"{options.name} reads {name}; give --input")
        return open_tables(spark, options.input)

    warehouse_tables = (
        Warehouse(spark, options.warehouse).tables() if options.warehouse else None
    )
    tables = Tables(
        lambda name: resolve_source(name)[name],
        lambda window: resolve_source("timelogs").entries(window),
    )
    filtered_tables = tables.during(DateWindow(options.since, options.before))
    _write_or_show(
        QUERIES[options.name](spark, filtered_tables, settings), options.output
    )
    return True


def sql(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> bool:
    """Run a SQL statement that references tables and published reports by name."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = warehouse.tables().during(DateWindow(options.since, options.before))
    tokens = set(re.findall(r"\w+", options.statement.lower()))
    for name in tokens.intersection(warehouse.existing()):
        tables[name].createOrReplaceTempView(name)
    for name in tokens.intersection(warehouse.report_names()):
        publish.read_report(
            warehouse, name, settings.now, tables
        ).createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options.output)
    return True


def stream(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> bool:
    """Run a streaming job, resuming from its checkpoint on restart."""
    job = STREAMS[options.name](Warehouse(spark, options.warehouse), settings)
    source = FileStreamSource(options.feed, options.files_per_batch)
    if options.every:
        job.follow(source, options.every)
    else:
        job.catch_up(source)
    if options.final and isinstance(job, WindowReplace):
        job.apply_waiting_pulls()
    return True


def _create_run(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> Run:
    overrides = {
        name: getattr(options, name, False)
        for name in ("allow_shrink", "allow_unpulled")
    }
    return Run(
        Warehouse(spark, options.warehouse),
        open_tables(spark, options.input),
        settings,
        **overrides,
    )


def _report_summary(summary: dict) -> bool:
    print(json.dumps(summary, default=str))
    return summary["succeeded"]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write the DataFrame as Parquet, or show a preview if no path is given, then print the row count."""
    if output_path:
        df.write.parquet(output_path)
        print(
            f"{df.sparkSession.read.parquet(output_path).count()} rows written to {output_path}"
        )
    else:
        with cached(df):
            df.show(PREVIEW_ROWS, truncate=False)
            print(f"{df.count()} rows in all; --output writes every one of them")


def _validate_month_list(text: str) -> str:
    try:
        parse_months(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text
