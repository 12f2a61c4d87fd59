"""Grouped counts, key validation and observation-based row counts."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, struct, when

from keywharf.functions.keys import all_not_null
from keywharf.operators.dedupe import count_distinct_rows
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.joins import lookup_join

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


class InvalidRowsError(ValueError):
    """Raised when an increment has rows that violate the target's types or key constraints."""


def group_count(
    rows: DataFrame, keys: Sequence[str], count_col: str, keep_null_keys: bool = False
) -> DataFrame:
    """Count rows grouped by ``keys``. Rows with a null key are excluded unless ``keep_null_keys`` is set."""
    filtered_df = rows if keep_null_keys else drop_null_keys(rows, keys)
    return filtered_df.groupBy(*keys).agg(count("*").alias(count_col))


def find_key_violations(
    rows: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that violate a primary key constraint, with their ``violation`` and ``row_count``.

    Keys are checked separately for each combination of the ``within`` columns.
    """
    violation = when(~all_not_null(keys), NULL_KEY).when(
        col("row_count") > 1, DUPLICATE_KEY
    )
    return (
        group_count(rows, [*within, *keys], "row_count", keep_null_keys=True)
        .select(*within, *keys, violation.alias("violation"), "row_count")
        .where(col("violation").isNotNull())
    )


def find_conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys with conflicting rows, with the number of ``versions`` and the ``differing_columns``.

    Conflicts are detected from row fingerprints, so only the affected rows are compared column by column.
    """
    conflicts_df = (
        rows.groupBy(*keys)
        .agg(count_distinct_rows(rows).alias("versions"))
        .where(col("versions") > 1)
    )
    # Wrap each column in a struct so that nulls are compared like any other value.
    values = {name: struct(name) for name in rows.columns if name not in keys}
    differing_cols = array(
        *[when(F.min(value) != F.max(value), name) for name, value in values.items()]
    )
    return (
        lookup_join(rows, conflicts_df, keys)
        .groupBy(*keys, "versions")
        .agg(array_compact(differing_cols).alias("differing_columns"))
    )


class RowCount:
    """Counts the rows processed by an action, without a second scan.

    Run one action on ``rows``, or on a DataFrame derived from it, then read ``value``. Use the count for reporting
    only: if the input of a downstream shuffle is recomputed, those rows are counted again.
    """

    def __init__(self, rows: DataFrame):
        self._source = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, count("*").alias("rows"))

    @property
    def value(self) -> int:
        """The observed count. Falls back to ``count()`` if Spark pruned the observation with an empty plan branch."""
        try:
            return self._observation.get["rows"]
        except (KeyError, Py4JJavaError):
            return self._source.count()
