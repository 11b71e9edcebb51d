"""Extract task activities, which the source system stores in a custom field.

Values are normally sideloaded with the task pages. If no page has a sideload, they are read from
the per-task responses instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    map_values,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from worklens.functions.payload import (
    color_name,
    get_variant_field,
    json_type,
    option_label,
)
from worklens.functions.text import normalize_label
from worklens.operators.frames import create_local_df
from worklens.operators.lookup import lookup
from worklens.operators.picks import keep_max_per_key
from worklens.settings import DEFAULTS, Settings
from worklens.sources.pages import (
    NO_ID,
    arrival_order,
    filter_live_records,
    read_records,
    reverse_arrival_order,
    repartition_small_input,
    with_payload,
)
from worklens.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

SIDELOAD = "sideload"
PER_TASK_REPLIES = "per_task_replies"
SIDELOAD_KEY = "customfieldTasks"
ENTRY_SCHEMA = "struct<customfield: variant, customfieldId: bigint, taskId: bigint, task: variant, value: variant>"
CHOICES_SCHEMA = "array<variant>"


@dataclass(frozen=True)
class ActivityField:
    """The ID of the activity custom field, with the page and position of its definition."""

    field_id: int
    page_seq: int
    position: int


def parse_custom_fields(tables: Tables) -> DataFrame:
    """Parse custom field records and their choices, which may be a bare array or wrapped in an object."""
    record = col("record")
    raw_choices = coalesce(
        get_variant_field(record["options"], "$.choices", CHOICES_SCHEMA),
        get_variant_field(record["options"], "$", CHOICES_SCHEMA),
    )
    choices = transform(
        raw_choices,
        lambda choice: struct(
            coalesce(
                get_variant_field(choice, "$.id"), get_variant_field(choice, "$.value")
            ).alias("option_key"),
            option_label(choice).alias("label"),
            color_name(get_variant_field(choice, "$.color")).alias("color"),
        ),
    )
    columns = {
        "field_id": record["id"],
        "field_name": record["name"],
        "choices": choices,
    }
    record_schema = "id: bigint, name: string, options: variant"
    return read_records(
        tables["lookup_pages"],
        "customfields",
        record_schema,
        columns,
        {NO_ID: record["id"].isNull()},
    )


def find_activity_field(
    fields_df: DataFrame, settings: Settings
) -> ActivityField | None:
    """Return the first field received with the configured activity field name, ignoring case and surrounding whitespace."""
    matching_df = filter_live_records(fields_df).where(
        normalize_label("field_name") == settings.activity_field_name.strip().lower()
    )
    first_row = (
        matching_df.orderBy("page_seq", "position")
        .select("field_id", "page_seq", "position")
        .first()
    )
    return first_row and ActivityField(*first_row)


def field_options(fields_df: DataFrame) -> DataFrame:
    """Return one row per field and option key, keeping each field's first definition and each key's last choice."""
    definitions_df = filter_live_records(fields_df).select(
        "field_id", "field_name", "choices", "page_seq", "position"
    )
    choices_df = (
        keep_max_per_key(definitions_df, ["field_id"], reverse_arrival_order())
        .select(
            "field_id", "field_name", posexplode("choices").alias("place", "choice")
        )
        .select("field_id", "field_name", "place", "choice.*")
        .where(col("option_key").isNotNull())
    )
    return keep_max_per_key(choices_df, ["field_id", "option_key"], col("place")).drop(
        "place"
    )


def activity_options(
    fields_df: DataFrame, activity_field: ActivityField | None
) -> DataFrame:
    """Return (option_key, label) for the activity field, or no rows if there is no such field."""
    return field_options(
        fields_df.where(_is_activity_field(col("field_id"), activity_field))
    ).select("option_key", "label")


def page_sideloads(tables: Tables) -> DataFrame:
    """Return (page_seq, sideload) per task page. The sideload stays a JSON string because it can be an array or an object."""
    parsed_df = with_payload(
        repartition_small_input(tables["task_pages"]),
        f"included: struct<{SIDELOAD_KEY}: string>",
    )
    return parsed_df.select(
        "page_seq", col(f"payload.included.{SIDELOAD_KEY}").alias("sideload")
    )


def has_sideload(sideloads_df: DataFrame) -> bool:
    """Return whether any readable task page has a sideload. An empty sideload counts, as it means no values are set."""
    return not sideloads_df.where(col("sideload").isNotNull()).isEmpty()


def extract_sideload_activities(
    sideloads_df: DataFrame, fields_df: DataFrame, activity_field: ActivityField | None
) -> DataFrame:
    """Return each task's latest sideloaded activity, even if the latest entry clears the value."""
    sideload = col("sideload")
    entry = col("entry")
    entries = when(
        sideload.startswith("{"),
        map_values(from_json(sideload, f"map<string, {ENTRY_SCHEMA}>")),
    ).when(sideload.startswith("["), from_json(sideload, f"array<{ENTRY_SCHEMA}>"))
    values_df = (
        sideloads_df.select(
            "page_seq", posexplode_outer(entries).alias("position", "entry")
        )
        .where(_is_activity_entry(entry, activity_field))
        .select(
            coalesce(
                entry["taskId"], get_variant_field(entry["task"], "$.id", "bigint")
            ).alias("task_id"),
            "page_seq",
            "position",
            *_value_columns(entry["value"]),
        )
        .where(col("task_id").isNotNull())
    )
    latest_df = keep_max_per_key(
        values_df, ["task_id"], arrival_order(), entry_count=count("*")
    )
    return _with_activity_label(latest_df, fields_df, activity_field).select(
        "task_id", "activity", "entry_count"
    )


def extract_response_activities(
    tables: Tables, fields_df: DataFrame, activity_field: ActivityField | None
) -> DataFrame:
    """Return the first activity entry in each per-task response. The activity is null if the fetch failed."""
    responses_df = with_payload(
        repartition_small_input(tables["task_field_replies"]),
        f"customfieldTasks: array<{ENTRY_SCHEMA}>",
    )
    activity_entries = F.filter(
        "payload.customfieldTasks",
        lambda entry: _is_activity_entry(entry, activity_field),
    )
    values_df = responses_df.select(
        "task_id",
        col("payload").isNull().alias("fetch_failed"),
        get(activity_entries, 0)["value"].alias("value"),
    ).select("task_id", "fetch_failed", *_value_columns(col("value")))
    return _with_activity_label(values_df, fields_df, activity_field).select(
        "task_id", "activity", "fetch_failed"
    )


def empty_activities(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], "task_id bigint, activity string")


def resolve_task_activities(
    tables: Tables,
    sideloads_df: DataFrame,
    fields_df: DataFrame,
    activity_field: ActivityField | None,
) -> tuple[str | None, DataFrame]:
    """Return the activity source and its (task_id, activity) rows. Log a warning if the sideload is not used."""
    if activity_field is None:
        log.warning(
            "no custom field has the activity field's name; tasks get no activity"
        )
        return None, empty_activities(fields_df.sparkSession)
    if has_sideload(sideloads_df):
        return SIDELOAD, extract_sideload_activities(
            sideloads_df, fields_df, activity_field
        )
    log.warning("the task pages have no sideload; using the per-task replies")
    return PER_TASK_REPLIES, extract_response_activities(
        tables, fields_df, activity_field
    )


def custom_field_options(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all custom field options with their labels and colour names, flagging those of the activity field."""
    fields_df = parse_custom_fields(open_tables(spark, source))
    is_activity = _is_activity_field(
        col("field_id"), find_activity_field(fields_df, settings)
    )
    return field_options(fields_df).select(
        "field_id",
        "field_name",
        is_activity.alias("is_activity_field"),
        "option_key",
        "label",
        "color",
    )


def task_activity_sideload(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one activity label per task, merged from the sideloads of all task pages."""
    tables = open_tables(spark, source)
    fields_df = parse_custom_fields(tables)
    return extract_sideload_activities(
        page_sideloads(tables), fields_df, find_activity_field(fields_df, settings)
    )


def task_activity_fallback(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one activity label per task from the per-task responses, flagging failed fetches."""
    tables = open_tables(spark, source)
    fields_df = parse_custom_fields(tables)
    return extract_response_activities(
        tables, fields_df, find_activity_field(fields_df, settings)
    )


def _is_activity_field(
    field_id: Column, activity_field: ActivityField | None
) -> Column:
    return field_id == activity_field.field_id if activity_field else lit(False)


def _is_activity_entry(entry: Column, activity_field: ActivityField | None) -> Column:
    return _is_activity_field(
        coalesce(
            get_variant_field(entry["customfield"], "$.id", "bigint"),
            entry["customfieldId"],
        ),
        activity_field,
    )


def _value_columns(value: Column) -> list[Column]:
    """Extract the inline label from an object value, or a candidate option key from any other value."""
    return [
        option_label(value).alias("own_label"),
        when(json_type(value) != "object", get_variant_field(value, "$")).alias(
            "option_key"
        ),
    ]


def _with_activity_label(
    values_df: DataFrame, fields_df: DataFrame, activity_field: ActivityField | None
) -> DataFrame:
    options_df = activity_options(fields_df, activity_field).withColumn(
        "is_option", lit(True)
    )
    label = when(col("is_option"), col("label")).otherwise(
        coalesce("own_label", "option_key")
    )
    return lookup(values_df, options_df, "option_key").withColumn("activity", label)
