"""Ingest projects and their related budgets, categories and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    struct,
    when,
)

from worklens import schemas
from worklens.functions.payload import (
    cents_to_dollars,
    coalesce_ids,
    ids_or_empty,
    is_invalid_amount,
    iso_date,
    iso_instant,
)
from worklens.functions.text import first_non_empty, normalize_label, is_true
from worklens.operators.lookup import Lookup, enrich
from worklens.operators.picks import keep_max_per_key
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    DELETED,
    NO_ID,
    NO_PROJECT_ID,
    REF_TYPE,
    arrival_order,
    filter_live_records,
    read_records,
    reverse_arrival_order,
)
from worklens.sources.tables import Source, Tables, open_tables

PROJECT_FIELDS = f"""
    id: bigint, name: string, description: string, status: string, subStatus: string,
    categoryId: bigint, category: {REF_TYPE}, companyId: bigint, company: {REF_TYPE}, projectOwnerId: bigint, ownerId: bigint,
    isBillable: boolean, startAt: string, startDate: string, endAt: string, endDate: string, health: string,
    tagIds: array<bigint>, createdAt: string, createdBy: bigint, updatedAt: string, updatedBy: bigint,
    completedAt: string, completedBy: bigint, archivedAt: string, deletedAt: string, meta: struct<webLink: string>
"""
BUDGET_FIELDS = f"""
    id: bigint, projectId: bigint, project: {REF_TYPE}, status: string, startDate: string, type: string,
    capacity: variant, capacityUsed: variant
"""


def project_records(tables: Tables) -> DataFrame:
    """Parse project records into typed columns. `archived_on` is null for a project that was never archived."""
    record = col("record")
    columns = {
        "project_id": record["id"],
        "name": record["name"],
        "description": record["description"],
        "status": record["status"],
        "sub_status": record["subStatus"],
        "category_id": coalesce_ids(record["categoryId"], record["category"]["id"]),
        "company_id": coalesce_ids(record["companyId"], record["company"]["id"]),
        "owner_id": coalesce_ids(record["projectOwnerId"], record["ownerId"]),
        "is_billable": record["isBillable"],
        "start_date": iso_date(first_non_empty(record["startAt"], record["startDate"])),
        "end_date": iso_date(first_non_empty(record["endAt"], record["endDate"])),
        "health": record["health"],
        "tag_ids": ids_or_empty(record["tagIds"]),
        "created_at": iso_instant(record["createdAt"]),
        "created_by": record["createdBy"],
        "updated_at": iso_instant(record["updatedAt"]),
        "updated_by": record["updatedBy"],
        "completed_at": iso_instant(record["completedAt"]),
        "completed_by": record["completedBy"],
        "archived_at": iso_instant(record["archivedAt"]),
        "archived_on": iso_date(record["archivedAt"]),
        "has_archive_text": is_true(record["archivedAt"] != ""),
        "web_link": first_non_empty(record["meta"]["webLink"]),
    }
    rejection_rules = {
        NO_ID: record["id"].isNull(),
        DELETED: (record["status"] == "deleted") | (record["deletedAt"] != ""),
    }
    return read_records(
        tables["entity_pages"], "projects", PROJECT_FIELDS, columns, rejection_rules
    )


def budget_records(tables: Tables) -> DataFrame:
    """Parse budget records with amounts in dollars. TIME budgets are measured in minutes, so their amounts are null."""
    record = col("record")
    project_id = coalesce_ids(record["projectId"], record["project"]["id"])
    is_monetary = ~record["type"].eqNullSafe("TIME")
    columns = {
        "project_id": project_id,
        "budget_id": record["id"],
        "budget_status": record["status"],
        "budget_type": record["type"],
        "start_text": coalesce(record["startDate"], lit("")),
        "budget_start": iso_date(record["startDate"]),
        "budget_capacity": when(is_monetary, cents_to_dollars(record["capacity"])),
        "budget_used": when(is_monetary, cents_to_dollars(record["capacityUsed"])),
        "has_junk_amount": is_invalid_amount(record["capacity"])
        | is_invalid_amount(record["capacityUsed"]),
    }
    rejection_rules = {NO_PROJECT_ID: project_id.isNull()}
    return read_records(
        tables["entity_pages"], "budgets", BUDGET_FIELDS, columns, rejection_rules
    )


def parse_categories(tables: Tables) -> DataFrame:
    return _parse_named_records(tables["lookup_pages"], "projectcategories")


def parse_companies(tables: Tables) -> DataFrame:
    return _parse_named_records(tables["entity_pages"], "companies")


def get_latest_names(records_df: DataFrame) -> DataFrame:
    """Return (id, name) with the latest name for each category or company."""
    return (
        filter_live_records(records_df)
        .groupBy("id")
        .agg(max_by("name", arrival_order()).alias("name"))
    )


def get_current_budgets(budgets_df: DataFrame) -> DataFrame:
    """Select one budget per project, preferring active status, then latest start date, then earliest arrival."""
    candidates_df = filter_live_records(budgets_df).drop(
        "endpoint", "fate", "raw", "budget_start", "has_junk_amount"
    )
    rank = struct(
        is_true(col("budget_status") == "ACTIVE"), "start_text", reverse_arrival_order()
    )
    return keep_max_per_key(
        candidates_df, ["project_id"], rank, budget_records=count("*")
    ).select(
        "project_id",
        "budget_records",
        "budget_id",
        "budget_status",
        "budget_type",
        "budget_capacity",
        "budget_used",
        (col("budget_capacity") - col("budget_used")).alias("budget_left"),
    )


def build_projects_table(
    projects_df: DataFrame,
    budgets_df: DataFrame,
    categories_df: DataFrame,
    companies_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the projects table from live records, archived or not, adding category name, client name and current budget."""
    enriched_df = enrich(
        filter_live_records(projects_df),
        Lookup(
            get_latest_names(categories_df).toDF("category_id", "category_name"),
            "category_id",
        ),
        Lookup(
            get_latest_names(companies_df).toDF("company_id", "client_name"),
            "company_id",
        ),
        Lookup(get_current_budgets(budgets_df), "project_id"),
    )
    metadata_columns = {
        "web_link": coalesce(
            web_link(settings, "/app/projects/", "project_id", "/tasks/list"),
            "web_link",
        ),
        "synced_at": lit(settings.now),
    }
    return enriched_df.withColumns(metadata_columns).select(*schemas.PROJECTS.names)


def web_link(
    settings: Settings, prefix: str, id_column: str, suffix: str = ""
) -> Column:
    """Build the source system URL for an ID. Null without a base URL, so callers can fall back to the record's own link."""
    base_url = settings.base_url.rstrip("/")
    return concat(
        lit(base_url + prefix if base_url else None),
        col(id_column).cast("string"),
        lit(suffix),
    )


def is_active(settings: Settings) -> Column:
    """Return whether a project has an active status and was never archived."""
    return col("archived_on").isNull() & is_true(
        normalize_label("status").isin(*settings.active_statuses)
    )


def is_recently_archived(settings: Settings) -> Column:
    return is_true(col("archived_on") >= lit(settings.archive_cutoff))


def get_in_scope_project_ids(projects_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the IDs of active and recently archived projects, whose tasks are in scope for loading."""
    return (
        filter_live_records(projects_df)
        .where(is_active(settings) | is_recently_archived(settings))
        .select("project_id")
        .distinct()
    )


def current_project_budget(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each project's current budget in dollars. The source also sends past and future budgets."""
    return get_current_budgets(budget_records(open_tables(spark, source)))


def _parse_named_records(pages: DataFrame, endpoint: str) -> DataFrame:
    record = col("record")
    columns = {"id": record["id"], "name": record["name"]}
    return read_records(
        pages,
        endpoint,
        "id: bigint, name: string",
        columns,
        {NO_ID: record["id"].isNull()},
    )
