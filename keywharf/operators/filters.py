"""Row filters that support predicate pushdown to the file scan."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from keywharf.functions.dates import month_bounds, to_day
from keywharf.functions.keys import all_not_null


def _filter_range(
    df: DataFrame, column: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Filter to ``[start, end)`` on the raw column, since truncating it would prevent file and row group skipping."""
    data_type = df.schema[column].dataType
    lower_bound, upper_bound = (
        lit(day.isoformat()).cast(data_type) for day in (start, end)
    )
    return df.where((col(column) >= lower_bound) & (col(column) < upper_bound))


def filter_month(df: DataFrame, column: str, month: dt.date) -> DataFrame:
    """Keep rows whose date or timestamp falls in the given calendar month."""
    return _filter_range(df, column, *month_bounds(month))


def filter_days(df: DataFrame, column: str, days: Collection[dt.date]) -> DataFrame:
    """Keep rows whose date or timestamp falls on one of the given days."""
    if not days:
        return df.where(lit(False))
    in_range_df = _filter_range(df, column, min(days), max(days) + dt.timedelta(days=1))
    return in_range_df.where(to_day(col(column)).isin(*days))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are not treated as null."""
    return df.where(all_not_null(keys))
