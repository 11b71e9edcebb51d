"""Parse loosely typed source JSON fields into typed values. Invalid values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    lower,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
)

from worklens.functions.text import first_non_empty, trimmed
from worklens.schemas import COLOR_NAMES

# The source system uses year 1 as a sentinel for unset dates, so years before 1900 are rejected.
_ISO_DATE_PATTERN = r"^(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_UTC_OFFSET_PATTERN = r"[T ].*[+-][0-9]{2}(:?[0-9]{2})?$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def coalesce_ids(*ids: Column) -> Column:
    """Return the first non-null, non-zero ID. The source system uses both 0 and null for a missing ID."""
    return coalesce(*[when(value != 0, value) for value in ids])


def iso_date(text: Column) -> Column:
    """Parse the first ten characters as an ISO 8601 date."""
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    utc_suffix = (
        when(text.endswith("Z") | text.rlike(_UTC_OFFSET_PATTERN), "")
        .when(length(text) == 10, "T00:00:00Z")
        .otherwise("Z")
    )
    return when(
        text.rlike(_ISO_DATE_PATTERN), concat(text, utc_suffix).try_cast("timestamp")
    )


def ids_or_empty(ids: Column) -> Column:
    """Replace a null ID array with an empty array."""
    return coalesce(ids, array().cast("array<bigint>"))


def json_type(variant: Column | str) -> Column:
    """Return a variant's JSON type: 'array', 'boolean', 'number', 'object' or 'string'; null for JSON null."""
    type_prefix = substring(schema_of_variant(variant), 1, 4)
    return (
        when(type_prefix == "STRI", "string")
        .when(type_prefix == "OBJE", "object")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "BOOL", "boolean")
        .when(type_prefix != "VOID", "number")
    )


def get_variant_field(
    variant: Column | str, path: str, data_type: str = "string"
) -> Column:
    """Extract a field from a variant, returning null if the path is missing or the cast fails."""
    return try_variant_get(variant, path, data_type)


def cents_to_dollars(cents: Column) -> Column:
    """Convert a variant holding cents, as a number or numeric string, to dollars."""
    text = trimmed(get_variant_field(cents, "$"))
    amount = when(
        json_type(cents) == "number", get_variant_field(cents, "$", "double")
    ).when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return amount / 100


def is_invalid_amount(cents: Column) -> Column:
    """Check whether the value is present but cannot be parsed as a number."""
    return json_type(cents).isNotNull() & cents_to_dollars(cents).isNull()


def option_label(option: Column | str) -> Column:
    """Extract the display label from a variant holding a custom field option."""
    return first_non_empty(
        *[get_variant_field(option, path) for path in ("$.label", "$.name", "$.value")]
    )


def color_name(code: Column) -> Column:
    """Map a #rrggbb code to its palette name, ignoring case. Unknown non-empty codes are returned unchanged."""
    palette = create_map(*[lit(text) for pair in COLOR_NAMES.items() for text in pair])
    return coalesce(try_element_at(palette, lower(code)), first_non_empty(code))
