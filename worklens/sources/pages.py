"""Parsing of raw API pages, which land as one row per response with the JSON text in `body`.

Reading an endpoint yields one row per record, plus one for each empty or malformed page, so that nothing
is silently dropped. The `fate` column holds each row's parse outcome.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from worklens.functions.text import is_true
from worklens.operators.sizes import estimate_input_bytes

LIVE = "live"
DELETED = "deleted"
EMPTY_PAGE = "empty_page"
UNREADABLE_PAGE = "unreadable_page"
NO_ID = "no_id"
NO_DATE = "no_date"
NO_PROJECT_ID = "no_project_id"
OUTSIDE_WINDOW = "outside_window"
NON_ERROR_OUTCOMES = (LIVE, DELETED, EMPTY_PAGE)
RECORD_OUTCOMES = (
    *NON_ERROR_OUTCOMES,
    UNREADABLE_PAGE,
    NO_ID,
    NO_DATE,
    NO_PROJECT_ID,
    OUTSIDE_WINDOW,
)

# In some responses, the key of the record array is spelled differently from the endpoint name.
PAYLOAD_KEY_ALIASES = {
    "companies": "Companies",
    "projectcategories": "projectCategories",
}

REF_TYPE = "struct<id: bigint>"
PAGINATION_FIELDS = "meta: struct<page: struct<count: bigint, hasMore: boolean>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_END_MARKER_FIELD = "_end: boolean"
# Spark reads an input below this size in a single task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def arrival_order() -> Column:
    """Return a sort key that orders records as the source sent them."""
    return struct("page_seq", "position")


def reverse_arrival_order() -> Column:
    """Return a sort key that is greatest for the record that arrived first."""
    return struct(
        bitwise_not("page_seq").alias("page"), bitwise_not("position").alias("place")
    )


def with_payload(pages_df: DataFrame, fields: str) -> DataFrame:
    """Parse `fields` from the body into `payload`, which is null unless the body is exactly one JSON object.

    Spark's parser ignores text after the first value and returns partial results for truncated input.
    To detect both, the body is wrapped in an array and followed by an end marker that is only reached
    if the body terminates correctly. A well-formed page is parsed once. On error, a second pass
    distinguishes malformed JSON from a type mismatch, in which case the mismatched value reads as null.
    """
    wrapped_json = concat(lit('{"items":['), "body", lit(',{"_end":true}]}'))

    def parse_wrapped(*ddl: str) -> Column:
        return from_json(
            wrapped_json,
            f"items array<struct<{', '.join(ddl)}>>, _error string",
            _STRICT_JSON_OPTIONS,
        )

    def is_well_formed(parsed: Column) -> Column:
        items = parsed["items"]
        has_end_marker = (array_size(items) == 2) & get(items, 1)["_end"]
        return parsed["_error"].isNull() & has_end_marker & get(items, 0).isNotNull()

    first_pass = col("_first")
    second_pass = col("_second")
    payload = when(is_well_formed(first_pass), get(first_pass["items"], 0)).when(
        is_well_formed(second_pass),
        from_json("body", f"struct<{fields}, {_END_MARKER_FIELD}>"),
    )
    return (
        pages_df.withColumn("_first", parse_wrapped(fields, _END_MARKER_FIELD))
        .withColumn(
            "_second",
            when(first_pass["_error"].isNotNull(), parse_wrapped(_END_MARKER_FIELD)),
        )
        .withColumn("payload", payload)
        .drop("_first", "_second")
    )


def pagination_status_columns() -> dict[str, Column]:
    """Return a page's pagination status columns. Requires a `payload` parsed with `PAGINATION_FIELDS`."""
    return {
        "is_readable": isnotnull("payload"),
        "declared_count": col("payload.meta.page.count"),
        "has_more": col("payload.meta.page.hasMore"),
    }


def repartition_small_input(pages_df: DataFrame) -> DataFrame:
    """Repartition a small input across cores, as compressed JSON costs far more to parse than its size suggests."""
    parallelism = pages_df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(pages_df)
    num_partitions = min(parallelism, input_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions > 1 and input_bytes < parallelism * _MIN_SPLIT_BYTES:
        return pages_df.repartition(num_partitions, pages_df.columns[0])
    return pages_df


def with_records(
    pages_df: DataFrame,
    endpoints: Sequence[str],
    record_type: str,
    extra_fields: str = "",
) -> DataFrame:
    """Add `payload`, including `extra_fields`, and `records`, the record array for each page's endpoint."""
    payload_keys = [
        (name, key)
        for name in endpoints
        for key in (name, PAYLOAD_KEY_ALIASES.get(name))
        if key
    ]

    def build_fields_ddl(names: Iterable[str]) -> str:
        return ", ".join(
            filter(
                None,
                [*(f"{name}: array<{record_type}>" for name in names), extra_fields],
            )
        )

    # Keys that differ only in case are ambiguous by name, so the array fields are renamed by position.
    aliases = [f"list_{index}" for index in range(len(payload_keys))]
    payload = col("payload")
    record_arrays = [
        when(col("endpoint") == name, payload[alias])
        for (name, _), alias in zip(payload_keys, aliases)
    ]
    return (
        with_payload(pages_df, build_fields_ddl(key for _, key in payload_keys))
        .withColumn(
            "payload",
            payload.cast(f"struct<{build_fields_ddl(aliases)}, {_END_MARKER_FIELD}>"),
        )
        .withColumn("records", coalesce(*record_arrays))
    )


def read_records(
    pages_df: DataFrame,
    endpoint: str,
    fields: str,
    columns: Mapping[str, Column],
    outcome_rules: Mapping[str, Column],
    keep: tuple[str, ...] = (),
    sideload: str | None = None,
    paging: bool = False,
) -> DataFrame:
    """Parse an endpoint's records into typed rows with page_seq, position, the page columns in `keep`, and `columns`.

    `fields` is the record schema in DDL; `columns` and `outcome_rules` reference it as the struct `record`.
    A record's `fate` is the first matching outcome in `outcome_rules`, or live by default. Rows to be
    quarantined retain their text in `raw`. If `sideload` is set, the first row of each page holds the
    sideloaded JSON under that name, which avoids parsing the page again. Similarly, `paging` adds the
    page's request_id, page_no and pagination status.
    """
    endpoint_pages_df = repartition_small_input(
        pages_df.where(col("endpoint") == endpoint)
    )
    sideload_field = f"included: struct<{sideload}: string>" if sideload else ""
    extra_fields = ", ".join(
        filter(None, [sideload_field, PAGINATION_FIELDS if paging else ""])
    )
    parsed_df = with_records(
        endpoint_pages_df, [endpoint], f"struct<{fields}>", extra_fields
    )
    page_columns = ["endpoint", "page_seq", *keep]
    is_unreadable = isnull("payload")
    if paging:
        parsed_df = parsed_df.withColumns(status_columns := pagination_status_columns())
        page_columns += ["request_id", "page_no", *status_columns]
    page_outcome = when(is_unreadable, UNREADABLE_PAGE).when(
        ~is_true(array_size("records") > 0), EMPTY_PAGE
    )
    parsed_df = parsed_df.withColumns(
        {"_page_fate": page_outcome, "_body": when(is_unreadable, col("body"))}
    )
    passthrough = (*page_columns, "_page_fate", "_body")
    if sideload:
        # Zip the sideloaded JSON with the records to avoid copying it to every exploded row.
        sideload_array = array(f"payload.included.{sideload}").alias("sideload")
        items = arrays_zip(coalesce("records", array()).alias("record"), sideload_array)
        exploded_df = parsed_df.select(
            *passthrough, posexplode_outer(items).alias("_index", "item")
        ).select("*", "item.*")
        page_columns.append("sideload")
    else:
        exploded_df = parsed_df.select(
            *passthrough, posexplode_outer("records").alias("_index", "record")
        )

    is_record = isnull("_page_fate")
    outcome = when(~is_record, col("_page_fate"))
    for name, condition in outcome_rules.items():
        outcome = outcome.when(condition, name)
    return exploded_df.withColumn("fate", outcome.otherwise(LIVE)).select(
        *page_columns,
        when(is_record, col("_index") + 1).cast("long").alias("position"),
        "fate",
        when(
            ~has_outcome(*NON_ERROR_OUTCOMES), coalesce("_body", to_json("record"))
        ).alias("raw"),
        *[expr.alias(name) for name, expr in columns.items()],
    )


def has_outcome(*outcomes: str) -> Column:
    return col("fate").isin(*outcomes)


def filter_live_records(records_df: DataFrame) -> DataFrame:
    return records_df.where(has_outcome(LIVE))


def reject_details_unless(*outcomes: str, more: Sequence[str] = ()) -> Column:
    """Return a struct of the columns `get_rejected_records` needs plus `more`, or null for the given outcomes."""
    return when(
        ~has_outcome(*outcomes),
        struct("endpoint", "page_seq", "position", "fate", "raw", *more),
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed pages and invalid records to quarantine, with their location, reason and raw text."""
    return records_df.where(~has_outcome(*NON_ERROR_OUTCOMES)).select(
        "endpoint", "page_seq", "position", col("fate").alias("reason"), "raw"
    )
