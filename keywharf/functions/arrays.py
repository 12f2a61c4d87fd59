"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    get,
    lit,
    split,
)

LABEL_SEPARATOR = ", "


def first_or_null(array_col: Column) -> Column:
    """Return the first element, or null if the array is empty or null."""
    return get(array_col, 0)


def length_or_zero(array_col: Column) -> Column:
    """Return the array size, or 0 if the array is null."""
    return coalesce(array_size(array_col), lit(0))


def pluck_array_field(array_col: Column, field: str) -> Column:
    """Extract a field from each element, preserving order, duplicates and nulls. Null input yields an empty array."""
    return coalesce(array_col.getField(field), array())


def join_labels(labels: Column) -> Column:
    """Concatenate non-null labels in order, keeping duplicates. Return an empty string if there are none."""
    return concat_ws(LABEL_SEPARATOR, labels)


def split_labels(text: Column) -> Column:
    """Split a delimited string into distinct, non-empty labels. Null input yields an empty array."""
    return array_remove(
        array_distinct(split(coalesce(text, lit("")), LABEL_SEPARATOR)), ""
    )
