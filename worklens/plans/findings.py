"""End-of-run audits and their findings: data quality and setup issues that need fixing.

All findings are written to the warehouse under findings/RUN, with no row limit. The run summary
records the count and output path for each finding type, or null if the audit could not run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct, to_json

from worklens import schemas
from worklens.audits import coverage, integrity, scope, setup
from worklens.functions.numbers import total
from worklens.operators.frames import (
    alias_columns,
    create_local_df,
    materialize_locally,
)
from worklens.plans.run import Run, collect_as_dicts, run_checks
from worklens.plans.stages import read_custom_fields, pulled_projects
from worklens.schemas import LONG, TEXT
from worklens.sources.tables import Tables
from worklens.storage.scratch import materialize

log = logging.getLogger(__name__)

# `detail` holds the original audit row, serialized as JSON.
FINDING_SCHEMA = schemas.build_schema(
    finding=TEXT,
    subject=TEXT,
    project_name=TEXT,
    client_name=TEXT,
    affected_rows=LONG,
    detail=TEXT,
)
BUDGET_FINDINGS = ("without_target", "outside_category", setup.SEVERAL_PER_CLIENT)


def budget_setup(run: Run) -> DataFrame:
    findings_df = setup.budget_findings(run.warehouse.tables(), run.settings).where(
        col("finding").isin(*BUDGET_FINDINGS)
    )
    return _with_finding_columns(findings_df, col("project_id"))


def excluded_status(run: Run) -> DataFrame:
    excluded_df = scope.summarize_project_scope(
        pulled_projects(run).records, run.settings
    ).where("scope_bucket = 'excluded_not_active'")
    status_counts_df = excluded_df.groupBy("status").agg(
        F.sum("record_count").alias("record_count")
    )
    return _with_finding_columns(status_counts_df, col("status"), col("record_count"))


def unmapped_activity(run: Run) -> DataFrame:
    custom_fields, activity_field = read_custom_fields(run)
    unmapped_df = setup.find_unmapped_labels(
        run.warehouse.tables(), custom_fields.records, activity_field
    )
    return _with_finding_columns(unmapped_df, col("activity"), col("task_count"))


def color_drift(run: Run) -> DataFrame:
    custom_fields, activity_field = read_custom_fields(run)
    return _with_finding_columns(
        setup.color_drift(
            run.warehouse.tables(), custom_fields.records, activity_field
        ),
        col("activity"),
    )


def unresolved_user(run: Run) -> DataFrame:
    return _with_finding_columns(
        coverage.unresolved_timelog_users(run.spark, _build_audit_tables(run)),
        col("user_id"),
        col("entries"),
    )


def join_gap(run: Run) -> DataFrame:
    return _with_finding_columns(
        _get_join_coverage(run).where("warning"), col("gap"), col("entries")
    )


def underfilled(run: Run) -> DataFrame:
    underfilled_df = integrity.fill_rates(
        run.spark, _build_audit_tables(run), run.settings
    ).where("underfilled")
    return _with_finding_columns(
        underfilled_df,
        concat_ws(".", "table_name", "column_name"),
        col("total_rows") - col("populated_rows"),
    )


Audit = Callable[[Run], DataFrame]

# Maps each audit to the finding types it produces.
AUDITS: Mapping[Audit, Sequence[str]] = {
    budget_setup: BUDGET_FINDINGS,
    excluded_status: ["excluded_status"],
    unmapped_activity: ["unmapped_activity"],
    color_drift: ["color_drift"],
    unresolved_user: ["unresolved_user"],
    join_gap: ["join_gap"],
    underfilled: ["underfilled"],
}


def audit_warehouse(
    run: Run, audits: Iterable[Audit] = tuple(AUDITS)
) -> dict[str, dict]:
    """Audit the tables at the end of a run and return the `findings` and `audits` summary sections.

    The full timelog history is audited, in a single scan, because a scope change can orphan old entries.
    """
    metric_checks = {
        "join_coverage": lambda: collect_as_dicts(_get_join_coverage(run)),
        "missing_tasks_by_project": lambda: collect_as_dicts(
            coverage.missing_task_top_projects(run.spark, _build_audit_tables(run))
        ),
    }
    results = run_checks(
        run.spark,
        {audit.__name__: partial(_store, run, audit) for audit in audits}
        | metric_checks,
    )
    return {
        "findings": {
            finding_type: (results[audit.__name__] or {}).get(finding_type)
            for audit in audits
            for finding_type in AUDITS[audit]
        },
        "audits": {name: results[name] for name in metric_checks},
    }


def read_findings(spark: SparkSession, summary: Mapping) -> DataFrame:
    """Read all findings referenced by a run summary."""
    paths = sorted(
        {result["path"] for result in summary["findings"].values() if result}
    )
    return (
        spark.read.schema(FINDING_SCHEMA).parquet(*paths)
        if paths
        else create_local_df(spark, [], FINDING_SCHEMA)
    )


def _with_finding_columns(
    df: DataFrame, subject: Column, affected_rows: Column | None = None
) -> DataFrame:
    return df.withColumns(
        {
            "subject": subject,
            "affected_rows": lit(affected_rows),
            "detail": to_json(struct(*df.columns)),
        }
    )


def _store(run: Run, audit: Audit) -> dict[str, dict]:
    audit_df = audit(run)
    finding_types = AUDITS[audit]
    observation = Observation()
    defaults = {
        "finding": lit(finding_types[0]),
        "project_name": lit(None),
        "client_name": lit(None),
    }
    findings_df = audit_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in audit_df.columns
        }
    )
    typed_df = findings_df.select(
        *[col(field.name).cast(field.dataType) for field in FINDING_SCHEMA]
    )
    path = run.warehouse.findings_path(run.run_id, audit.__name__)
    typed_df.observe(
        observation,
        *[
            count_if(col("finding") == finding_type).alias(finding_type)
            for finding_type in finding_types
        ],
    ).write.parquet(path)
    for finding_type, count in observation.get.items():
        if count:
            log.warning(
                "%d findings of the kind %s are listed in %s", count, finding_type, path
            )
    return {
        finding_type: {"count": count, "path": path}
        for finding_type, count in observation.get.items()
    }


def _build_audit_tables(run: Run) -> Tables:
    """Return the warehouse tables plus the timelog aggregates the audits need, computed in a single pass."""

    def aggregate_timelogs() -> Tables:
        tables = run.warehouse.tables()
        populated_exprs = integrity.populated_counts("timelogs")
        aggregated_df = materialize(
            coverage.time_per_ids(
                tables, struct(*alias_columns(populated_exprs)).alias("populated")
            )
        )
        total_exprs = {
            "total_rows": total("entries"),
            **{name: total(f"populated.{name}") for name in populated_exprs},
        }
        return tables.replacing(
            time_per_ids=aggregated_df,
            timelogs_populated=aggregated_df.agg(*alias_columns(total_exprs)),
        )

    return run.shared.once("history", aggregate_timelogs)


def _get_join_coverage(run: Run) -> DataFrame:
    return run.shared.once(
        "coverage",
        lambda: materialize_locally(
            coverage.timelog_join_coverage(run.spark, _build_audit_tables(run))
        )[1],
    )
