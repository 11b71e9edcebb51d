"""String normalization and missing-value checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    btrim,
    coalesce,
    isnotnull,
    lit,
    lower,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

# Code points with Unicode's White_Space property. Spark's default trim removes only the space character.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a user-entered label."""
    return lower(trimmed(text))


def first_non_empty(*columns: Column) -> Column:
    """Return the first string that is neither null nor empty."""
    return coalesce(*[when(text != "", text) for text in columns])


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true, in argument order."""
    return array_remove(
        array(
            *[
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            ]
        ),
        "",
    )


def is_populated(field: StructField, table_alias: str = "") -> Column:
    """Check whether a column has a value. Nulls, blank strings and empty arrays are missing; 0 and false are not."""
    column_name = f"{table_alias}.{field.name}" if table_alias else field.name
    if isinstance(field.dataType, StringType):
        return is_true(trimmed(column_name) != "")
    if isinstance(field.dataType, ArrayType):
        return is_true(array_size(column_name) > 0)
    return isnotnull(column_name)
