"""Upserts and key-based comparison of DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, size, struct, when

from keywharf.functions.keys import changed_fields
from keywharf.operators.dedupe import latest_by_key


def upsert(target: DataFrame, increment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``increment`` into ``target`` by key. Matched rows are replaced in full, including with nulls.

    Keys must be unique and non-null on both sides. The operation is idempotent. Only the increment's keys are
    joined, so a small increment avoids shuffling the target.
    """
    unmatched_df = target.join(increment.select(*keys), list(keys), "left_anti")
    return unmatched_df.select(*target.columns).unionByName(
        increment.select(*target.columns)
    )


def upsert_newer(
    target: DataFrame, increment: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Like :func:`upsert`, but keep the row with the highest ``sequence`` for each key; null counts as oldest.

    The result is therefore independent of the order in which increments are applied.
    """
    increment_keys = increment.select(*keys)
    unmatched_df = target.join(increment_keys, list(keys), "left_anti").select(
        *target.columns
    )
    candidates_df = target.join(increment_keys, list(keys), "left_semi").unionByName(
        increment.select(*target.columns)
    )
    return unmatched_df.unionByName(latest_by_key(candidates_df, keys, sequence))


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Diff two DataFrames, returning one row for each key found on either side.

    The ``old`` and ``new`` columns hold each side's non-key columns as a struct, or null if that side lacks the key.
    ``changed`` lists the ``value_cols`` that differ and is empty unless both sides have the key.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys, struct(*[c for c in df.columns if c not in keys]).alias(name)
        )

    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )
    is_matched = col("old").isNotNull() & col("new").isNotNull()
    changed = when(
        is_matched, changed_fields(col("old"), col("new"), value_cols)
    ).otherwise(array())
    return joined_df.withColumn("changed", changed)


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``new_df`` that were inserted or updated relative to ``old_df``."""
    diff_df = compare_by_key(
        old_df, new_df, keys, [name for name in new_df.columns if name not in keys]
    )
    return (
        diff_df.where(col("old").isNull() | (size("changed") > 0))
        .select(*keys, "new.*")
        .select(*new_df.columns)
    )
