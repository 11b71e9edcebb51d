"""Audit landed data for completeness and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from worklens.functions.numbers import zero_if_null, total
from worklens.functions.payload import json_type
from worklens.functions.text import is_true
from worklens.ingest import projects
from worklens.ingest.page_index import ENDPOINTS, union_page_tables, index_pages
from worklens.ingest.timelogs import parse_timelogs
from worklens.operators.frames import alias_columns, aggregate_and_unpivot, union_all
from worklens.operators.lookup import lookup
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    LIVE,
    OUTSIDE_WINDOW,
    has_outcome,
    filter_live_records,
    with_records,
)
from worklens.sources.tables import Source, open_tables
from worklens.storage.scratch import materialize


def summarize_request_progress(page_index: DataFrame, *request_keys: str) -> DataFrame:
    """Summarize each paginated request: its attempts, its missing pages and whether pagination completed."""
    is_readable = col("is_readable")
    last_page = max_by(
        struct("declared_count", "has_more"),
        when(is_readable, struct("page_no", "page_seq")),
    )
    request_stats = page_index.groupBy(*request_keys).agg(
        count("*").alias("attempts"),
        count_if(~is_readable).alias("unreadable_attempts"),
        (F.max("page_no") - count_distinct(when(is_readable, col("page_no")))).alias(
            "missing_pages"
        ),
        last_page.alias("last_page"),
    )
    reached_last_page = col("last_page").isNotNull() & ~is_true("last_page.has_more")
    return request_stats.withColumns(
        {
            "declared_count": col("last_page.declared_count"),
            "is_complete": reached_last_page & (col("missing_pages") == 0),
        }
    ).drop("last_page")


def page_completeness_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report failed, missing and overlapping pages and the record shortfall for each paginated request.

    The source uses offset pagination, so an edit during a pull duplicates some records and skips others.
    Comparing the distinct id count with the source's declared count shows how many were skipped.
    """
    request_keys = ["source_table", "request_id"]
    page_index = materialize(
        index_pages(union_page_tables(open_tables(spark, source))).drop("raw")
    )
    id_counts = (
        page_index.select(*request_keys, "page_no", explode("ids").alias("id"))
        .groupBy(*request_keys, "id")
        .agg(
            count("*").alias("records"),
            (F.min("page_no") != F.max("page_no")).alias("overlaps"),
        )
        .groupBy(*request_keys)
        .agg(
            F.sum("records").alias("records"),
            count("id").alias("distinct_ids"),
            count_if(col("id").isNotNull() & col("overlaps")).alias("overlapping_ids"),
        )
    )
    return (
        summarize_request_progress(page_index, *request_keys)
        .join(id_counts, request_keys, "left")
        .select(
            *request_keys,
            "attempts",
            "unreadable_attempts",
            "missing_pages",
            *[
                zero_if_null(name).alias(name)
                for name in ("records", "distinct_ids", "overlapping_ids")
            ],
            "declared_count",
            (col("declared_count") - zero_if_null("distinct_ids")).alias("shortfall"),
            "is_complete",
        )
    )


def payload_field_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the fields each endpoint returns, with their frequency and JSON types.

    This exposes fields that ingestion expects but the source never sends, which silently load
    as null.
    """
    pages = with_records(
        union_page_tables(open_tables(spark, source)), ENDPOINTS, "map<string, variant>"
    )
    fields = (
        pages.select("endpoint", posexplode_outer("records").alias("index", "record"))
        .where(col("index").isNotNull())
        .select(
            "endpoint", posexplode_outer("record").alias("place", "field_name", "value")
        )
    )
    # Count each record once, at its first field.
    type_counts = fields.groupBy(
        "endpoint", "field_name", json_type("value").alias("kind")
    ).agg(
        count("*").alias("present"),
        count_if(zero_if_null("place") == 0).alias("records"),
    )
    profile = type_counts.groupBy("endpoint", "field_name").agg(
        F.sum("records").alias("records"),
        F.sum("present").alias("present_count"),
        total(when(col("kind").isNull(), col("present"))).alias("null_count"),
        sort_array(collect_list("kind")).alias("json_types"),
    )
    # Materialize to avoid parsing the pages again for the totals.
    profile = materialize(profile)
    endpoint_totals = profile.groupBy("endpoint").agg(
        F.sum("records").alias("endpoint_records")
    )
    return lookup(
        profile.where(col("field_name").isNotNull()), endpoint_totals, "endpoint"
    ).select(
        "endpoint",
        "field_name",
        "endpoint_records",
        "present_count",
        "null_count",
        "json_types",
    )


def summarize_name_resolution(
    project_records: DataFrame, categories: DataFrame, companies: DataFrame
) -> DataFrame:
    """For the category and client lookups, count the projects that have a reference and those that resolve to a name."""
    reference_counts = (
        filter_live_records(project_records)
        .select(col("category_id").alias("category"), col("company_id").alias("client"))
        .unpivot([], None, "lookup", "id")
        .groupBy("lookup", "id")
        .agg(count("*").alias("projects"))
    )
    names = union_all(
        projects.get_latest_names(records).withColumns(
            {"lookup": lit(label), "is_listed": lit(True)}
        )
        for label, records in (("category", categories), ("client", companies))
    )
    project_count = col("projects")
    has_id = col("id").isNotNull()
    has_name = col("name").isNotNull()

    def build_metrics(condition: Column) -> dict[str, Column]:
        return {
            "lookup_ids": count_if(condition & col("is_listed")),
            "project_records": total(when(condition, project_count)),
            "with_reference": total(when(condition & has_id, project_count)),
            "with_name": total(when(condition & has_name, project_count)),
            "unresolved_ids": count_if(
                condition & has_id & project_count.isNotNull() & ~has_name
            ),
        }

    metrics = {
        label: build_metrics(col("lookup") == label) for label in ("category", "client")
    }
    return aggregate_and_unpivot(
        reference_counts.join(names, ["lookup", "id"], "full"), "lookup", metrics
    )


def name_resolution_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pulled projects whose category and client names resolve. An empty lookup pull lowers these counts."""
    tables = open_tables(spark, source)
    return summarize_name_resolution(
        projects.project_records(tables),
        projects.parse_categories(tables),
        projects.parse_companies(tables),
    )


def tag_counts() -> dict[str, Column]:
    """Build aggregates that count entries flagged out of scope at ingestion and entries with the tag in any format."""
    is_live = has_outcome(LIVE, OUTSIDE_WINDOW)
    return {
        "marked": count_if(is_live & col("is_out_of_scope")),
        "source_count": count_if(is_live & col("carries_tag")),
    }


def tag_flag_cross_check(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile out-of-scope flag and tag counts for each pull, to detect changes in the source's tag format."""
    records = parse_timelogs(open_tables(spark, source)["timelog_pages"], settings)
    counts = records.groupBy("pull_id").agg(*alias_columns(tag_counts()))
    return counts.withColumn("mismatch", col("marked") != col("source_count"))
