"""Exact grouped and rolling time-window medians, computed without holding a whole group in memory."""

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, sequence, when
from pyspark.sql.types import LongType, StructField, StructType

from keywharf.functions.dates import epoch_micros, floor_divide, to_microseconds
from keywharf.operators.joins import lookup_join
from keywharf.operators.ordered import (
    MIN_SLICE_ROWS,
    compute_slice_boundaries,
    sum_over_key,
    sliced_window,
    sum_preceding,
)
from keywharf.shipping import register_module_by_value

register_module_by_value(__name__)

# A block plus its two margins spans three radii. Spacing blocks this far apart on a shared time axis keeps windows
# from reaching into another block.
_BLOCK_WIDTH_RADII = 5


def count_and_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    count: Column | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Compute each non-null key's ``row_count`` and the exact ``median`` of its non-null values, as a double.

    Pass a ``count`` aggregate if not every row should be counted. Spark's ``median`` would collect every distinct
    value of a key in one task; this counts each value, ranks the values slice by slice and averages the one or
    two in the middle.
    """
    value_counts = df.groupBy(*keys, column).agg(
        (F.count("*") if count is None else count).alias("_rows")
    )
    weight = when(col(column).isNull(), 0).otherwise(col("_rows"))
    sums = {
        "_below": sum_preceding(weight),
        "_values": sum_over_key(weight),
        "row_count": sum_over_key(col("_rows")),
    }
    return (
        sliced_window(
            value_counts,
            keys,
            [column],
            sums,
            cuts=compute_slice_boundaries(df, keys, [column], min_slice_rows),
        )
        .where(col("_values").between(2 * col("_below"), 2 * (col("_below") + weight)))
        .groupBy(*keys, "row_count")
        .agg(avg(column).alias("median"))
    )


def kth_smallest(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the ``k``-th smallest (zero-based) of ``values[start:end]``, vectorised over many ranges.

    This traverses a wavelet matrix: values are stably partitioned on each bit of their rank, and each range
    follows the side that contains its answer. The cost is independent of the range lengths.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    k = k.astype(np.int32)
    for bit in reversed(range(int(len(distinct) - 1).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_prefix_counts = np.concatenate(([0], np.cumsum(is_low)), dtype=np.int32)
        low_start = low_prefix_counts.take(start)
        low_end = low_prefix_counts.take(end)
        is_high = k >= low_end - low_start
        k = k - is_high * (low_end - low_start)
        start = low_start + is_high * (low_prefix_counts[-1] + start - 2 * low_start)
        end = low_end + is_high * (low_prefix_counts[-1] + end - 2 * low_end)
        ranks = np.concatenate((ranks[is_low], ranks[~is_low]))
    return distinct[ranks[np.broadcast_to(start, k.shape)]]


def _group_numbers(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based group id. The input must be sorted by ``keys``."""
    is_group_start = np.zeros(len(table), dtype=bool)
    for name in keys:
        is_group_start[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.cumsum(is_group_start)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := int(np.argmax(_group_numbers(batch, keys))):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _summarise_neighbours(
    table: pa.Table, group_ids: np.ndarray, value: str, radius: int
) -> pa.Table:
    """Add the neighbour count and the two middle neighbour values to complete, sorted blocks."""
    time_axis = group_ids * radius * _BLOCK_WIDTH_RADII + table["_offset"].to_numpy()
    values = table[value].to_numpy()
    start = np.searchsorted(time_axis, time_axis - radius, side="left")
    end = np.searchsorted(time_axis, time_axis + radius, side="right")
    output_mask = table["_is_own"].to_numpy() & (end - start > 1)
    start = start[output_mask]
    end = end[output_mask]
    row_values = values[output_mask]
    count = end - start - 1

    # Excluding a row from its own window shifts the values at or above it down by one rank.
    middle_ranks = np.stack(((count - 1) // 2, count // 2))
    middle_values, next_values = kth_smallest(
        values, start, end, np.stack((middle_ranks, middle_ranks + 1))
    )
    lower, upper = np.where(middle_values < row_values, middle_values, next_values)

    result = table.filter(pa.array(output_mask)).drop_columns(
        ["_block", "_offset", "_is_own"]
    )
    for name, column_values in (
        ("neighbours", count),
        ("lower_middle", lower),
        ("upper_middle", upper),
    ):
        result = result.append_column(name, pa.array(column_values, pa.int64()))
    return result


def _find_high_spread_blocks(
    df: DataFrame, keys: Sequence[str], value: str, quiet_span: int
) -> DataFrame:
    """Find each ``_block`` whose value range, including margins, exceeds ``quiet_span``.

    Returns one row for each ``_home`` block that it reads rows from.
    """
    block_bounds = df.groupBy(*keys, "_home").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    grouped = block_bounds.withColumn(
        "_block", _explode_adjacent_blocks("_home")
    ).groupBy(*keys, "_block")
    high_spread_df = grouped.agg((F.max("high") - F.min("low")).alias("span")).where(
        col("span") > quiet_span
    )
    return high_spread_df.select(
        *keys, "_block", _explode_adjacent_blocks("_block").alias("_home")
    )


def _explode_adjacent_blocks(block_col: str) -> Column:
    return explode(sequence(col(block_col) - 1, col(block_col) + 1))


def with_neighbour_median_bounds(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    radius: dt.timedelta,
    quiet_span: int = -1,
) -> DataFrame:
    """Summarise each row's neighbours: the other rows with the same key within ``radius`` before or after it.

    Adds their count as ``neighbours`` and their two middle values as ``lower_middle`` and ``upper_middle``,
    whose mean is the exact median. ``value`` must be an integer column. The key, time and value columns must be
    non-null. Rows without neighbours are dropped.

    A sliding window frame would recompute the median for every row, which is quadratic for high-frequency keys.
    Instead, each key is split into blocks one radius wide, padded with the two adjacent blocks as margins and
    sorted. Each task evaluates all windows of a batch together, holding one batch and one block at a time.

    Set ``quiet_span`` to speed up outlier detection. If a block's value range, including margins, is at most
    ``quiet_span``, no row can deviate from its median by more, so the block is pruned before it reaches Python.
    """
    radius_micros = to_microseconds(radius)
    if radius_micros <= 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    block_keys = [*keys, "_block"]

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, block_keys):
            yield from _summarise_neighbours(
                table, _group_numbers(table, block_keys), value, radius_micros
            ).to_batches()

    time_micros = epoch_micros(col(time_col))
    binned_df = df.withColumn("_home", floor_divide(time_micros, radius_micros))
    offset = time_micros - col("_block") * radius_micros
    summary_fields = [
        StructField(name, LongType())
        for name in ("neighbours", "lower_middle", "upper_middle")
    ]
    return (
        lookup_join(
            binned_df,
            _find_high_spread_blocks(binned_df, keys, value, quiet_span),
            [*keys, "_home"],
        )
        .select(
            *df.columns,
            "_block",
            offset.alias("_offset"),
            (col("_home") == col("_block")).alias("_is_own"),
        )
        .repartition(*block_keys)
        .sortWithinPartitions(*block_keys, "_offset")
        .mapInArrow(summarise_partition, StructType([*df.schema, *summary_fields]))
    )
