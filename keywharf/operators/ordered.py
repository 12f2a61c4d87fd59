"""Skew-resistant window functions that spread hot keys across tasks.

A window partitioned by a key sorts all of that key's rows in one task. This module uses sampling to find keys that
exceed a fraction of the average shuffle partition size and splits them into evenly sized slices, regardless of how
their rows are distributed over time. Each slice has its own window, and a one-row summary per slice propagates
results across slice boundaries, so the output is exact. If there are no hot keys, Spark prunes the summaries from
the plan at runtime.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from keywharf.operators.filters import drop_null_keys

MIN_SLICE_ROWS = 4_000

# Caps the number of slice boundaries, so the boundaries and slice summaries are safe to broadcast.
MAX_SPLIT_POINTS = 2**14 - 1

_SLICES_PER_PARTITION = 4

# Using only every Nth sampled row as a boundary balances slice sizes and avoids splitting small keys.
_SAMPLES_PER_SPLIT_POINT = 16


class WindowColumn(NamedTuple):
    """A window function that can be computed per slice and merged across slices.

    ``over`` applies it both to the rows of a slice and to a key's slice summaries, ``summarise`` aggregates a slice
    into its summary, and ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_row(*columns: str | Column) -> WindowColumn:
    """Return the previous row's ``columns`` as a struct; null for a key's first row."""
    return WindowColumn(
        struct(*columns),
        over=lambda value, window: lag(value).over(window),
        summarise=lambda value: max_by(value, "_order"),
        combine=coalesce,
    )


def sum_preceding(value: Column) -> WindowColumn:
    """Sum ``value`` over all preceding rows; 0 for a key's first row."""
    return WindowColumn(
        value,
        over=lambda value, window: F.sum(value).over(_preceding_frame(window)),
        summarise=F.sum,
        combine=lambda slice_sum, preceding_sum: zeroifnull(slice_sum)
        + zeroifnull(preceding_sum),
    )


def max_preceding(value: Column) -> WindowColumn:
    """Return the maximum of ``value`` over all preceding rows; null for a key's first row."""
    return WindowColumn(
        value,
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarise=F.max,
        combine=greatest,
    )


def sum_over_key(value: Column) -> WindowColumn:
    """Sum ``value`` over all rows with the same key."""
    return WindowColumn(
        value,
        over=lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        summarise=F.sum,
        combine=lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


def compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Return each hot key with ``_cuts``, the ascending ``order_by`` values at which a new slice begins.

    Sampling is hash-based, so a retried stage computes the same boundaries.
    """
    num_slices = _estimate_max_boundaries(df) // 2
    rows_per_slice = greatest(
        df.agg(count("*")).scalar() / num_slices, lit(min_slice_rows)
    )
    sample_hash = xxhash64(*keys, "_order") / 2.0**64 + 0.5
    boundary_expr = f"filter(sort_array(collect_list(_order)), (drawn, i) -> (i + 1) % {_SAMPLES_PER_SPLIT_POINT} = 0)"
    return (
        df.select(*keys, struct(*order_by).alias("_order"))
        .where(sample_hash <= _SAMPLES_PER_SPLIT_POINT / rows_per_slice)
        .orderBy(sample_hash, *keys, "_order")
        .limit(_estimate_max_boundaries(df) * _SAMPLES_PER_SPLIT_POINT)
        .groupBy(*keys)
        .agg(expr(boundary_expr).alias("_cuts"))
        .where(size("_cuts") > 0)
    )


def _estimate_max_boundaries(df: DataFrame) -> int:
    """Return twice the boundary count expected if all rows share one key, capped at ``MAX_SPLIT_POINTS``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(2 * _SLICES_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS)


def _with_slice_index(df: DataFrame, cuts: DataFrame, how: str) -> DataFrame:
    """Add ``_slice``, the number of the key's slice boundaries at or before each row.

    The binary search is unrolled into one column per step. A higher-order function would fall back from codegen
    and copy the key's boundary array into every row.
    """
    step_exprs, index_expr = [], "0"
    for bit in reversed(range(_estimate_max_boundaries(df).bit_length())):
        stride = 2**bit
        step_exprs.append(
            f"{index_expr} + IF(get(_cuts, {index_expr} + {stride - 1}) <= _order, {stride}, 0) AS _step_{bit}"
        )
        index_expr = f"_step_{bit}"
    indexed = df.join(broadcast(cuts), cuts.drop("_cuts").columns, how).selectExpr(
        "*", *step_exprs
    )
    return indexed.select(*df.columns, col(index_expr).alias("_slice"))


def sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Mapping[str, WindowColumn],
    min_slice_rows: int = MIN_SLICE_ROWS,
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted by ``order_by`` ascending with nulls first.

    Rows with a null key are dropped, and ``order_by`` must be unique within a key. The input is counted and sampled
    before the shuffle unless ``cuts`` is provided. Use :func:`compute_slice_boundaries` to precompute ``cuts`` from
    a cheaper DataFrame, or on a subset of the keys so that several windows can share them. This affects only how
    balanced the slices are.
    """
    if cuts is None:
        cuts = compute_slice_boundaries(df, keys, order_by, min_slice_rows)
    with_sort_key = drop_null_keys(df, keys).withColumn("_order", struct(*order_by))

    summaries = (
        _with_slice_index(with_sort_key, cuts, "inner")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                column.summarise(column.value).alias(name)
                for name, column in columns.items()
            ]
        )
    )
    across_slices = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_cols = [
        column.over(col(name), across_slices).alias(name)
        for name, column in columns.items()
    ]
    cross_slice_results = summaries.select(
        *keys, "_slice", struct(*cross_slice_cols).alias("_carried")
    )

    within_slice = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    combined = [
        column.combine(col(name), col("_carried")[name]).alias(name)
        for name, column in columns.items()
    ]
    return (
        _with_slice_index(with_sort_key, cuts, "left")
        .withColumns(
            {
                name: column.over(column.value, within_slice)
                for name, column in columns.items()
            }
        )
        .join(broadcast(cross_slice_results), [*keys, "_slice"], "left")
        .select(*df.columns, *combined)
    )
