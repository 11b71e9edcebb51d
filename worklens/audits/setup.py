"""Check that budgets and activities are configured in the source system as the reports expect."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from worklens.functions.text import is_true
from worklens.ingest.activities import (
    ActivityField,
    activity_options,
    parse_custom_fields,
    find_activity_field,
)
from worklens.operators.frames import union_all
from worklens.operators.lookup import lookup
from worklens.operators.picks import keep_max_per_key
from worklens.reports.clients import has_budget_target
from worklens.settings import DEFAULTS, Settings
from worklens.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

SEVERAL_PER_CLIENT = "several_per_client"


def budget_findings(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per budget setup finding and project. Every pulled version of a project is checked."""
    budget_columns = ("category_name", "budget_type", "budget_capacity", "archived_at")
    projects_df = tables["projects"].select(
        "project_id", col("name").alias("project_name"), "client_name", *budget_columns
    )
    in_category = col("category_name").eqNullSafe(settings.budget_category)
    has_target = has_budget_target(settings)
    finding = (
        when(in_category & has_target, "with_target")
        .when(in_category, "without_target")
        .when(col("budget_type") != "", "outside_category")
    )
    project_findings_df = projects_df.where(
        col("archived_at").isNull() & finding.isNotNull()
    ).withColumn("finding", finding)

    targets_df = projects_df.where(
        in_category & has_target & (col("client_name") != "")
    )
    has_multiple_budgets = F.min("project_id") < F.max("project_id")
    multi_budget_clients_df = (
        targets_df.groupBy("client_name")
        .agg(has_multiple_budgets.alias("has_several"))
        .where("has_several")
    )
    multi_budget_findings_df = lookup(
        targets_df, multi_budget_clients_df, "client_name", "left_semi"
    ).withColumn("finding", lit(SEVERAL_PER_CLIENT))
    key_columns = ["finding", "project_id"]
    detail_columns = ["project_name", "client_name", "budget_type"]
    return keep_max_per_key(
        union_all([project_findings_df, multi_budget_findings_df]).select(
            *key_columns, *detail_columns
        ),
        key_columns,
        struct(*detail_columns),
    )


def warn_on_multiple_budgets(project_count: int) -> None:
    """Warn about clients with multiple budgets. Only this finding is logged, since it inflates a reported figure."""
    if project_count:
        log.warning(
            "%d projects are one of several budget projects of a client, whose targets are added up",
            project_count,
        )


def budget_setup_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate projects against the rule of one monthly dollar budget per client, set on its budget project.

    A budget project without a target leaves its client without a budget, a budget on any other
    project is ignored, and multiple targets for one client are summed.
    """
    findings_df = budget_findings(open_tables(spark, source), settings)
    warn_on_multiple_budgets(
        findings_df.where(col("finding") == SEVERAL_PER_CLIENT).count()
    )
    return findings_df


def find_unmapped_labels(
    tables: Tables, fields_df: DataFrame, activity_field: ActivityField | None
) -> DataFrame:
    options_df = activity_options(fields_df, activity_field).select(
        col("label").alias("activity"), lit(True).alias("is_offered")
    )
    return (
        union_all([tables["tasks"].select("activity"), options_df])
        .where(col("activity").isNotNull())
        .groupBy("activity")
        .agg(
            is_true(bool_or("is_offered")).alias("is_offered"),
            count_if(isnull("is_offered")).alias("task_count"),
        )
        .join(tables["activity_groups"], "activity", "left_anti")
    )


def unmapped_activities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return activity options and task activities missing from the lookup; their time entries get a blank group."""
    tables = open_tables(spark, source)
    fields_df = parse_custom_fields(tables)
    return find_unmapped_labels(
        tables, fields_df, find_activity_field(fields_df, settings)
    )


def color_drift(
    tables: Tables, fields_df: DataFrame, activity_field: ActivityField | None
) -> DataFrame:
    is_activity_field = lit(False)
    if activity_field:
        is_activity_field = (col("page_seq") == activity_field.page_seq) & (
            col("position") == activity_field.position
        )
    source_colors_df = (
        fields_df.where(is_activity_field)
        .select(posexplode("choices").alias("place", "choice"))
        .where(col("choice.color").isNotNull())
        .groupBy(col("choice.label").alias("activity"))
        .agg(max_by("choice.color", "place").alias("source_color"))
    )
    reference_df = tables["activity_groups"].select(
        "activity", col("color").alias("reference_color")
    )
    return source_colors_df.join(reference_df, "activity").where(
        col("source_color") != col("reference_color")
    )


def activity_color_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return activities whose color in the source system no longer matches the lookup table."""
    tables = open_tables(spark, source)
    fields_df = parse_custom_fields(tables)
    return color_drift(tables, fields_df, find_activity_field(fields_df, settings))
