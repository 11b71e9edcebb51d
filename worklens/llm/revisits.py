"""Crawl payload deduplication: duplicates become WARC revisit records, which are resolved on read.

To find duplicates, only headers are shuffled by payload digest. An aggregation selects the original
for each digest, and heavily skewed digests are salted in the join. Payloads are not shuffled if the
list of revisits can be broadcast; otherwise they are shuffled once, by record id.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sha1,
    struct,
    when,
)

from worklens.llm.frames import read_corpus_table, text_bytes
from worklens.llm.warc import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    read_archives,
    write_archives,
)
from worklens.operators.frames import alias_columns
from worklens.operators.lookup import lookup
from worklens.storage.scratch import materialize, create_scratch_folder

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:invalid"
REFERENCE_COLUMNS = {
    "original_id": "record_id",
    "original_url": "url",
    "original_date": "date",
}


def source_row_position() -> Column:
    """Return each row's source file path and row index, for a DataFrame read directly from Parquet."""
    return concat_ws("#", "_metadata.file_path", "_metadata.row_index")


def build_response_records(
    pages: DataFrame, captured_at: datetime, row_key: Column | None = None
) -> DataFrame:
    """Build a response record from each row's page_id, url and html; other columns are ignored.

    A null html becomes an empty payload, and a null url becomes `about:invalid`. Duplicate rows produce
    separate records. Record ids are derived from `row_key`, which must be unique per row and stable
    across reads. If it is omitted, the pages are assigned generated ids and materialized first.
    """
    row_id = monotonically_increasing_id() if row_key is None else row_key
    normalized_df = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit(PLACEHOLDER_URL)).alias("url"),
        text_bytes("html").alias("payload"),
        row_id.cast("string").alias("identity"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = {
        "record_type": lit(RESPONSE),
        "record_id": _record_id(concat_ws(" ", lit(date), "identity", "url")),
        "date": lit(date),
        **dict.fromkeys(REFERENCE_COLUMNS, lit(None).cast("string")),
        "payload_digest": sha1("payload"),
        "payload_bytes": length("payload").cast("long"),
        "http_head": format_string(HTTP_HEADER_TEMPLATE, length("payload")).cast(
            "binary"
        ),
    }
    return (
        (materialize(normalized_df) if row_key is None else normalized_df)
        .withColumns(columns)
        .select(*RECORD_SCHEMA.names)
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID (version 3)."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _select_original_responses(headers: DataFrame, min_bytes: int) -> DataFrame:
    """For each duplicated digest, select the eligible response with the largest page_id as the `original`."""
    is_eligible = (col("record_type") == RESPONSE) & (col("payload_bytes") >= min_bytes)
    candidate = when(
        is_eligible, struct("page_id", "date", "record_id", "url", "payload_bytes")
    )
    return (
        headers.groupBy("payload_digest")
        .agg(F.max(candidate).alias("original"), count("*").alias("records"))
        .where(col("original").isNotNull() & (col("records") > 1))
        .drop("records")
    )


def deduplicate_records(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Deduplicate payloads of at least `min_bytes`, keeping one response and converting the rest to revisits.

    The response with the largest page_id is kept; nulls sort lowest, and ties are broken by latest date,
    then largest record id. Each revisit is a new record with its own id and the original's id, url and
    date. Existing revisits are updated to reference the same response, or left unchanged if their
    payload is missing from the input. Rows with the same record id are kept or replaced together.
    """
    records = records.select(*RECORD_SCHEMA.names)
    headers_df = materialize(records.drop("payload"))
    duplicates_df = materialize(
        lookup(
            headers_df,
            materialize(_select_original_responses(headers_df, min_bytes)),
            "payload_digest",
            "inner",
        ).where(col("record_id") != col("original.record_id"))
    )
    revisit_columns = {
        "record_type": lit(REVISIT),
        "record_id": _record_id(concat_ws(" ", "record_id", "original.record_id")),
        **{name: col("original")[field] for name, field in REFERENCE_COLUMNS.items()},
        "payload_bytes": lit(None).cast("long"),
        "payload": lit(None).cast("binary"),
    }
    revisits_df = duplicates_df.withColumns(revisit_columns).select(
        *RECORD_SCHEMA.names
    )
    return revisits_df.unionByName(
        records.join(duplicates_df.select("record_id"), "record_id", "left_anti")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all record headers, joining each revisit to the response that contains its payload.

    Each revisit gets the response's `payload_bytes`, and its page_id as `refers_to`. If the payload is
    missing from the input, both are null and `resolved` is false.
    """
    headers_df = materialize(
        records.select(*RECORD_SCHEMA.names).drop("payload", "http_head")
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisit_columns = {
        "payload_bytes": col("original.payload_bytes"),
        "refers_to": col("original.page_id"),
        "resolved": col("original").isNotNull(),
    }
    revisits_df = lookup(
        headers_df.where(is_revisit),
        materialize(_select_original_responses(headers_df, 0)),
        "payload_digest",
    )
    response_columns = {"refers_to": lit(None).cast("long"), "resolved": lit(True)}
    responses_df = headers_df.where(~is_revisit).select(
        "*", *alias_columns(response_columns)
    )
    return responses_df.unionByName(
        revisits_df.withColumns(revisit_columns).drop("original")
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Populate each revisit's `payload` and `payload_bytes` from a response with the same digest.

    Both stay null if the payload is missing from the input. Duplicate rows are preserved.
    This is the only step that shuffles payloads by digest; they are deduplicated map-side first.
    """
    records = records.select(*RECORD_SCHEMA.names)
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits_df = materialize(
        records.where(is_revisit).drop("payload", "payload_bytes")
    )
    payloads_df = (
        records.where(col("record_type") == RESPONSE)
        .select("payload_digest", "payload", "payload_bytes")
        .dropDuplicates(["payload_digest"])
        .join(
            revisits_df.select("payload_digest").distinct(),
            "payload_digest",
            "left_semi",
        )
    )
    return records.where(~is_revisit).unionByName(
        lookup(revisits_df, payloads_df, "payload_digest")
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Archive all pages with large payloads deduplicated, then read back and return the record metadata.

    Archives are written to the new directory `archive_path`, or to scratch space by default.
    """
    path = archive_path or f"{create_scratch_folder(spark, 'crawl')}/archives"
    records_df = build_response_records(
        read_corpus_table(spark, corpus_dir, "pages"),
        datetime.now(UTC),
        source_row_position(),
    )
    write_archives(deduplicate_records(records_df), path)
    resolved_df = resolve_revisits(read_archives(spark, path, payloads=False))
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
