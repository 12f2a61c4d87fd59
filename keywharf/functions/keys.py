"""Helpers for building and comparing keys."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, concat, lit, when


def quoted(*parts: str) -> str:
    """Backtick-quote each part of a column, field or table identifier so that it is not parsed as SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def key_to_string(number: Column) -> Column:
    """Cast a numeric id to a plain decimal string to match a string join key. ``72.0`` becomes ``72``."""
    as_bigint = number.try_cast("bigint")
    return when(as_bigint == number, as_bigint.cast("string")).otherwise(
        number.cast("string")
    )


def compose_lookup_key(city: Column, country: Column) -> Column:
    """Build the geocoder's ``"city, country"`` lookup key, or null if either part is null."""
    return concat(city, lit(", "), country)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return a true literal if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. Unlike ``na.drop``, this allows predicate pushdown to file scans."""
    return all_of(col(name).isNotNull() for name in columns)


def changed_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    return array_compact(
        array(*[when(~old[name].eqNullSafe(new[name]), name) for name in fields])
    )


def nulls_last(*columns: str) -> list[Column]:
    """Build struct fields that sort by the columns ascending with nulls last. By default, structs sort nulls first."""
    return [
        sort_key for name in columns for sort_key in (col(name).isNull(), col(name))
    ]
