"""Deduplication and top-N selection per key.

Each operator reduces its input map-side, so even a hot key with a third of all rows shuffles only a few rows
per task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
)
from pyspark.sql.types import AtomicType

from keywharf.functions.keys import quoted

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Return two 64-bit hashes of the whole row, so that deduplication need not shuffle unused columns.

    Across a trillion rows, the probability of any collision on both hashes is about 1e-15.
    """
    hash_inputs = []
    for field in df.schema:
        # xxhash64 skips nulls, so (null, 1) would collide with (1, null), including inside arrays and structs.
        name = quoted(field.name)
        hash_inputs += [
            f"{name} IS NULL",
            name if isinstance(field.dataType, AtomicType) else f"to_json({name})",
        ]
    hash_specs = zip(
        FINGERPRINT_COLUMNS, (hash_inputs, reversed(hash_inputs)), strict=True
    )
    return [
        expr(f"xxhash64({', '.join(inputs)})").alias(hash_col)
        for hash_col, inputs in hash_specs
    ]


def distinct_rows(
    df: DataFrame, keep: Sequence[str | Column] | None = None
) -> DataFrame:
    """Remove exact duplicates, comparing all columns and treating nulls as equal.

    Do not drop columns beforehand, or distinct rows will look like duplicates. List the required columns in
    ``keep`` instead: only those are shuffled and returned.
    """
    if keep is None:
        return df.distinct()
    return df.select(*keep, *row_fingerprint(df)).distinct().drop(*FINGERPRINT_COLUMNS)


def count_distinct_rows(df: DataFrame) -> Column:
    """Return an aggregate expression that counts the distinct rows of ``df``."""
    return count_distinct(*row_fingerprint(df))


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Keep the first or last row for each key, ordered by ``order_by`` ascending with nulls first."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    agg_func = {"first": min_by, "last": max_by}[keep]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduped_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Return the row with the highest ``sequence`` for each key."""
    return dedupe_by_key(df, keys, [sequence], keep="last")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Filtering directly on the row number lets Spark keep ``n`` rows per key in every task before the shuffle,
    for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)
