"""Lookup joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from keywharf.functions.keys import all_of
from keywharf.operators.columns import with_column_no_inline
from keywharf.operators.filters import drop_null_keys

JoinKeys = Sequence[str] | Mapping[str, Column]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` and drop the lookup's join keys. Null keys never match.

    ``on`` lists columns common to both sides, or maps each lookup column to an expression over ``df``.

    No broadcast hint is used: Spark broadcasts a side that it finds to be under its size threshold and shuffles
    otherwise. Skew join optimization only splits a hot key if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain ``=`` next to an aggregation on the same keys
    breaks both conditions; a null-safe comparison is partitioned differently and so always meets them.
    """
    key_exprs = on if isinstance(on, Mapping) else {name: col(name) for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in key_exprs}
    right_df = drop_null_keys(lookup_df, list(key_exprs)).withColumnsRenamed(
        key_aliases
    )
    join_condition = all_of(
        expr.eqNullSafe(col(key_aliases[name])) for name, expr in key_exprs.items()
    )
    return df.join(right_df, join_condition, how).drop(*key_aliases.values())


def enrich_left_join(
    fact_df: DataFrame, dimension_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Left-join a dimension that has one row per key. Unmatched facts get nulls in the dimension's columns."""
    return lookup_join(fact_df, dimension_df, on, "left")


def semi_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``lookup_df``. Duplicate lookup keys have no effect.

    The key is computed in a step that blocks pushdown. Otherwise the optimizer would push the join below any
    upstream parsing and shuffle the raw text.
    """
    keyed_df = with_column_no_inline(df, "_key", struct(*on))
    key_exprs = {name: col("_key")[name] for name in on}
    return lookup_join(
        keyed_df, lookup_df.select(*on).distinct(), key_exprs, "left_semi"
    ).drop("_key")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*on).distinct(), on, "left_anti")
