"""Index the contents of landed pages across all endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, lit, posexplode, when

from worklens import schemas
from worklens.functions.payload import ids_or_empty
from worklens.operators.frames import union_all
from worklens.operators.running import with_exclusive_prefix_sum
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    PAGINATION_FIELDS,
    REF_TYPE,
    UNREADABLE_PAGE,
    pagination_status_columns,
    repartition_small_input,
    with_records,
)
from worklens.sources.tables import Source, Tables, open_tables
from worklens.storage.scratch import materialize, create_scratch_folder

ENDPOINTS = (
    "timelogs",
    "tasks",
    "projects",
    "budgets",
    "companies",
    "people",
    "projectcategories",
    "customfields",
)
UNKNOWN_ENDPOINT = "unknown_endpoint"


def union_page_tables(tables: Tables) -> DataFrame:
    """Union the four page tables, tagging each row with its `source_table`."""
    return repartition_small_input(
        union_all(
            tables[name].select(*schemas.PAGES.names, lit(name).alias("source_table"))
            for name in schemas.PAGED_SCHEMAS
        )
    )


def index_pages(pages_df: DataFrame) -> DataFrame:
    """Replace each page body with its pagination status and record `ids`, keeping unusable bodies in `raw`."""
    columns = {
        **pagination_status_columns(),
        "ids": ids_or_empty(col("records.id")),
        "raw": when(isnull("payload") | _is_unknown_endpoint(), col("body")),
    }
    return (
        with_records(pages_df, ENDPOINTS, REF_TYPE, PAGINATION_FIELDS)
        .withColumns(columns)
        .drop("body", "payload", "records")
    )


def page_record_scan(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    quarantine: str | None = None,
) -> DataFrame:
    """Return the records of every endpoint, numbered in arrival order.

    The loads rely on this order for keep-first and keep-last deduplication. Numbers are computed from
    page offsets and in-page positions to avoid sorting an endpoint in a single partition. Unreadable pages
    and pages from unknown endpoints are appended to `quarantine`, which defaults to a scratch folder.
    """
    index_df = materialize(index_pages(union_page_tables(open_tables(spark, source))))
    reason = when(~col("is_readable"), UNREADABLE_PAGE).when(
        _is_unknown_endpoint(), UNKNOWN_ENDPOINT
    )
    classified_df = index_df.select(
        "source_table", "endpoint", "page_seq", reason.alias("reason"), "raw"
    )
    classified_df.dropna(subset="reason").write.mode("append").parquet(
        quarantine or create_scratch_folder(spark, "quarantine")
    )

    group_keys = ["source_table", "endpoint"]
    page_counts_df = index_df.select(
        *group_keys, "page_seq", "ids", array_size("ids").cast("long").alias("records")
    )
    page_offsets_df = with_exclusive_prefix_sum(
        page_counts_df, group_keys, "page_seq", "records", "earlier"
    )
    position = (col("index") + 1).cast("long")
    return page_offsets_df.select(
        *group_keys,
        "page_seq",
        "earlier",
        posexplode("ids").alias("index", "record_id"),
    ).select(
        *group_keys,
        "page_seq",
        position.alias("position"),
        "record_id",
        (col("earlier") + position).alias("arrival_no"),
    )


def _is_unknown_endpoint() -> Column:
    return ~col("endpoint").isin(*ENDPOINTS)
