"""The four load stages. Each parses its pages once, stages the new rows, quarantines invalid records
and validates the load. Nothing is visible to readers until the load is committed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from worklens import schemas
from worklens.audits import landing, pulls, scope
from worklens.audits.integrity import populated_counts, compute_fill_rates
from worklens.ingest import activities, people, projects, tasks, timelogs
from worklens.ingest.parsed import ParsedRecords, materialize_records
from worklens.ingest.timelogs import Pull
from worklens.operators.frames import run_concurrently_ordered, union_all
from worklens.periods import DateWindow
from worklens.plans.run import (
    SKIPPED,
    SUCCESS,
    Run,
    StageResult,
    collect_as_dicts,
    isolated,
    run_checks,
)
from worklens.sources.pages import (
    RECORD_OUTCOMES,
    LIVE,
    NO_ID,
    NO_PROJECT_ID,
    has_outcome,
    get_rejected_records,
    reject_details_unless,
)
from worklens.storage.guards import (
    LoadRejectedError,
    DateCoverageError,
    check_full_load,
    check_window_load,
)
from worklens.storage.scratch import materialize_counting
from worklens.storage.table import ALL_DATES, StagedLoad

log = logging.getLogger(__name__)

Checks = Mapping[str, Callable[[], object]]

# An empty lookup pull shows up as projects with an id but no resolved name.
RESOLVED_COLUMNS = ("category_id", "category_name", "company_id", "client_name")


@dataclass(frozen=True)
class PreparedLoad:
    """A staged and validated load for a table, or one date window of it. `load` is None if preparation failed."""

    run: Run
    stage: StageResult
    load: StagedLoad | None = None
    window: DateWindow | None = None

    def commit(self) -> StageResult:
        """Commit the staged rows. A window load preserves concurrent changes to dates outside the window."""
        stage, load = self.stage, self.load
        if load is None:
            return stage
        with isolated(load.table.name, stage):
            self.run.before_commit(load.table.name)
            if self.window is None:
                load.table.replace(load)
            elif load.rows:
                load.table.replace_windows([self.window], load.parts)
            else:
                load.discard()
            stage.status, stage.rows_written, stage.rows_after = (
                SUCCESS,
                load.rows,
                load.rows,
            )
        return stage

    def skip(self, reason: str) -> StageResult:
        """Discard the staged rows and leave the table unchanged."""
        log.warning(reason)
        if self.load:
            self.load.discard()
        return StageResult(SKIPPED, reason)


def pulled_projects(run: Run) -> ParsedRecords:
    """Return the landed project records, parsed once per run for the projects load, tasks load and audits."""
    return run.shared.once(
        "projects",
        lambda: materialize_records(
            projects.project_records(run.landing),
            **scope.scope_bucket_conditions(run.settings),
        ),
    )


def read_custom_fields(
    run: Run,
) -> tuple[ParsedRecords, activities.ActivityField | None]:
    """Return the landed custom fields and the activity field, if there is one."""

    def parse_fields() -> tuple[ParsedRecords, activities.ActivityField | None]:
        custom_fields = materialize_records(activities.parse_custom_fields(run.landing))
        return custom_fields, activities.find_activity_field(
            custom_fields.records, run.settings
        )

    return run.shared.once("fields", parse_fields)


def prepare_projects(run: Run) -> PreparedLoad:
    """Stage a full load of the projects table."""
    with isolated("projects") as stage:
        parsed_projects, parsed_budgets, *_ = parsed = run_concurrently_ordered(
            run.spark,
            partial(pulled_projects, run),
            lambda: materialize_records(
                projects.budget_records(run.landing),
                junk_amounts=col("has_junk_amount"),
            ),
            lambda: materialize_records(projects.parse_categories(run.landing)),
            lambda: materialize_records(projects.parse_companies(run.landing)),
        )
        projects_df = projects.build_projects_table(
            *[endpoint.records for endpoint in parsed], run.settings
        )
        load = _stage_rows(
            run,
            "projects",
            projects_df,
            **{name: F.count(name) for name in RESOLVED_COLUMNS},
        )
        checks = {
            "name_resolution": lambda: {
                f"with_{name}": load.figures[name] for name in RESOLVED_COLUMNS
            },
            "task_scope": lambda: {
                bucket: parsed_projects.counts[bucket]
                for bucket in scope.scope_bucket_conditions(run.settings)
            },
            "junk_amounts": lambda: _count_invalid_amounts(parsed_budgets, "budgets"),
        }
        _audit_load(run, stage, load, parsed, checks)
        return _apply_load_guards(run, stage, load)
    return PreparedLoad(run, stage)


def prepare_tasks(run: Run) -> PreparedLoad:
    """Stage a full load of the tasks table, limited to the projects that are in scope in the landed data.

    If activities cannot be read, tasks are staged without them and `activity_error` records the reason.
    """

    def read_project_scope() -> tuple[DataFrame, dict[str, int]]:
        in_scope_ids_df = projects.get_in_scope_project_ids(
            pulled_projects(run).records, run.settings
        )
        return materialize_counting(in_scope_ids_df, projects_in_scope=lit(True))

    def prefetch_custom_fields() -> None:
        with suppress(Exception):
            read_custom_fields(run)

    def stage_tasks(activities_df: DataFrame) -> StagedLoad:
        tasks_df = tasks.build_tasks_table(
            parsed_tasks.records, in_scope_ids_df, activities_df, run.settings
        )
        metrics = {
            "versions": F.sum("versions"),
            "deleted": count_if("is_deleted"),
            "labelled": F.count("activity"),
        }
        return _stage_rows(run, "tasks", tasks_df, **metrics)

    with isolated("tasks") as stage:
        (in_scope_ids_df, diagnostics), parsed_tasks, _ = run_concurrently_ordered(
            run.spark,
            read_project_scope,
            lambda: materialize_records(tasks.task_records(run.landing)),
            prefetch_custom_fields,
        )
        if not diagnostics["projects_in_scope"]:
            raise LoadRejectedError(
                "tasks",
                "an empty project scope",
                0,
                run.warehouse.table("tasks").count(),
            )
        try:
            custom_fields, activity_field = read_custom_fields(run)
            activity_source, activities_df = activities.resolve_task_activities(
                run.landing, parsed_tasks.records, custom_fields.records, activity_field
            )
            load, parsed = stage_tasks(activities_df), [parsed_tasks, custom_fields]
        except Exception as error:
            log.warning(
                "the activities could not be read, so tasks are loaded without: %s",
                error,
            )
            activity_source, diagnostics["activity_error"] = None, str(error)
            load, parsed = stage_tasks(activities.empty_activities(run.spark)), [
                parsed_tasks
            ]
        checks = {"outcomes": lambda: _count_task_outcomes(parsed_tasks, load)}
        if activity_source == activities.PER_TASK_REPLIES:
            checks["failed_fetches"] = activities_df.where("fetch_failed").count
        _audit_load(run, stage, load, parsed, checks)
        stage.checks |= {
            **diagnostics,
            "activity_source": activity_source,
            "tasks_with_activity": load.figures["labelled"],
        }
        return _apply_load_guards(run, stage, load)
    return PreparedLoad(run, stage)


def prepare_people(run: Run) -> PreparedLoad:
    """Stage a full load of the people table."""
    with isolated("people") as stage:
        parsed_people = materialize_records(
            people.parse_people(run.landing), junk_amounts=col("has_junk_amount")
        )
        load = _stage_rows(
            run,
            "people",
            people.build_people_table(parsed_people.records, run.settings),
        )
        _audit_load(
            run,
            stage,
            load,
            [parsed_people],
            {"junk_amounts": lambda: _count_invalid_amounts(parsed_people, "people")},
        )
        return _apply_load_guards(run, stage, load)
    return PreparedLoad(run, stage)


def prepare_window(
    run: Run, window: DateWindow, select_pull: Callable[[DataFrame], Pull | None]
) -> PreparedLoad:
    """Stage the timelogs for a date window from the selected pull. Row counts cover only that window.

    This is the largest load, so a single shuffle-free pass over the pages produces the monthly
    files, the rows to quarantine and all metrics.
    """
    with isolated(f"timelogs {window}") as stage:
        pages_df = run.landing["timelog_pages"]
        pull = select_pull(pages_df)
        _check_date_coverage(run, stage, window, pull)
        records_df = timelogs.parse_timelogs(
            timelogs.filter_pages_by_pull(pages_df, pull), run.settings
        )
        timelogs_df = timelogs.quarantine_out_of_window(
            records_df, window.holds("log_date")
        ).withColumn("synced_at", lit(run.settings.now))
        metrics = {
            **populated_counts("timelogs", among=has_outcome(LIVE)),
            **{outcome: count_if(has_outcome(outcome)) for outcome in RECORD_OUTCOMES},
            **landing.tag_counts(),
        }
        load = run.warehouse.table("timelogs").stage(
            timelogs_df,
            schemas.TIMELOGS,
            figures=metrics,
            aside=reject_details_unless(LIVE),
        )
        checks = {
            "removed_entries": lambda: _summarize_removed_entries(run, window, load),
            "out_of_scope_tag": lambda: _reconcile_tag_counts(load),
        }
        _audit_load(
            run,
            stage,
            load,
            [ParsedRecords(load.set_aside(), load.figures)],
            checks,
            window,
        )
        check_window_load(load, window, stage.rows_before)
        return PreparedLoad(run, stage, load, window)
    return PreparedLoad(run, stage)


def _stage_rows(run: Run, name: str, rows: DataFrame, **figures: Column) -> StagedLoad:
    return run.warehouse.table(name).stage(
        rows, schemas.SYNCED_SCHEMAS[name], figures=populated_counts(name) | figures
    )


def _audit_load(
    run: Run,
    stage: StageResult,
    load: StagedLoad,
    parsed: Sequence[ParsedRecords],
    checks: Checks,
    window: DateWindow = ALL_DATES,
) -> None:
    """Count existing rows, quarantine invalid records, run the checks and record the results in `stage`.

    The first item in `parsed` is the stage's primary endpoint; the rest are its lookup endpoints.
    """
    table_name = load.table.name
    existing_count, check_results, _ = run_concurrently_ordered(
        run.spark,
        partial(load.table.count, window),
        partial(run_checks, run.spark, checks),
        partial(
            _quarantine,
            run,
            table_name if window == ALL_DATES else f"{table_name}-{window.start}",
            parsed,
        ),
    )
    stage.checks |= check_results
    stage.rows_before = stage.rows_after = existing_count
    stage.fates, stage.rows_pulled = parsed[0].fates, parsed[0].rows_pulled
    column_stats = compute_fill_rates(table_name, load.rows, load.figures, run.settings)
    stage.fill_rates = {stats.column_name: stats.fill_rate for stats in column_stats}
    stage.underfilled_columns = sorted(
        stats.column_name for stats in column_stats if stats.underfilled
    )


def _quarantine(run: Run, label: str, parsed: Sequence[ParsedRecords]) -> None:
    if endpoints_with_rejects := [endpoint for endpoint in parsed if endpoint.unusable]:
        path = run.warehouse.quarantine_path(run.run_id, label)
        union_all(
            get_rejected_records(endpoint.records)
            for endpoint in endpoints_with_rejects
        ).write.mode("append").parquet(path)
        log.warning(
            "%s: quarantined %s in %s",
            label,
            [endpoint.unusable for endpoint in endpoints_with_rejects],
            path,
        )


def _apply_load_guards(run: Run, stage: StageResult, load: StagedLoad) -> PreparedLoad:
    check_full_load(
        load, stage.rows_before, run.allow_shrink, run.settings.min_replace_ratio
    )
    return PreparedLoad(run, stage, load)


def _count_invalid_amounts(parsed: ParsedRecords, endpoint: str) -> int:
    if count := parsed.counts["junk_amounts"]:
        log.warning(
            "%d %s records have an amount that isn't a number; it is stored as null",
            count,
            endpoint,
        )
    return count


def _count_task_outcomes(
    parsed_tasks: ParsedRecords, load: StagedLoad
) -> dict[str, int]:
    """Derive the `task_drop_accounting` counts from metrics already collected during the load."""
    in_scope_count = load.figures["versions"] or 0
    outcomes = {
        NO_ID: parsed_tasks.counts[NO_ID],
        NO_PROJECT_ID: parsed_tasks.counts[NO_PROJECT_ID],
        "out_of_scope": parsed_tasks.counts[LIVE] - in_scope_count,
        "duplicate": in_scope_count - load.rows,
        "kept_deleted": load.figures["deleted"],
        "kept": load.rows - load.figures["deleted"],
    }
    scope.warn_on_dropped_tasks(outcomes)
    return outcomes


def _summarize_removed_entries(
    run: Run, window: DateWindow, load: StagedLoad
) -> dict | None:
    """Summarize the entries the load would remove from the window. Empty loads never overwrite, so they are skipped."""
    if not load.rows:
        return None
    existing_df, staged_df = (
        df.withColumn("pull_id", lit(0))
        for df in (load.table.read(window), load.read())
    )
    removals = pulls.RemovedEntries.between(existing_df, staged_df)
    (counts,), by_project = run_concurrently_ordered(
        run.spark,
        lambda: collect_as_dicts(
            removals.counts(run.warehouse.tables(), run.settings).drop("pull_id")
        ),
        lambda: collect_as_dicts(removals.by_project().drop("pull_id")),
    )
    report = {**counts, "by_project": sorted(by_project, key=lambda row: row["place"])}
    if report["warning"] != "none":
        log.warning(
            "the pull for %s lacks stored entries and may be short: %s", window, report
        )
    return report


def _check_date_coverage(
    run: Run, stage: StageResult, window: DateWindow, pull: Pull | None
) -> None:
    """Reject a window that the pull does not fully cover, e.g. if the pull is stale or `months_back` was increased."""
    gaps = window.minus(pull.window) if pull else [window]
    stage.checks |= {
        "pull_id": pull and pull.pull_id,
        "dates_not_pulled": [gap.to_json() for gap in gaps],
    }
    gaps_text = " and ".join(map(str, gaps))
    if gaps and not run.allow_unpulled:
        stage.rows_before = stage.rows_after = run.warehouse.table("timelogs").count(
            window
        )
        raise DateCoverageError(
            "timelogs",
            f"a window of which {gaps_text} was never pulled",
            0,
            stage.rows_before,
        )
    if gaps and pull:
        log.warning(
            "pull %d did not ask for %s; loading it empties those dates",
            pull.pull_id,
            gaps_text,
        )


def _reconcile_tag_counts(load: StagedLoad) -> dict:
    flagged_count = load.figures["marked"]
    source_count = load.figures["source_count"]
    if flagged_count != source_count:
        log.warning(
            "%d entries are flagged out of scope, but %d carry the tag",
            flagged_count,
            source_count,
        )
    return {
        "marked": flagged_count,
        "source_count": source_count,
        "mismatch": flagged_count != source_count,
    }
