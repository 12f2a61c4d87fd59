"""Trip deduplication and counting. The source has no primary key, so only fully identical rows are duplicates."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, weekday, zeroifnull

from keywharf.functions.dates import truncate_date, to_day, timestamp_ntz_literal
from keywharf.functions.keys import all_not_null
from keywharf.operators.dedupe import count_distinct_rows
from keywharf.sinks.datasets import publish_replace

log = logging.getLogger(__name__)

DEPARTURE_COLUMNS = ("starttime", "start_station_id")
ROUTE_KEY = ("start_station_id", "end_station_id")
SUBSCRIBER = "Subscriber"
CUSTOMER = "Customer"


def count_trips(
    trips: DataFrame, *group_cols: str | Column, **aggregates: Column
) -> DataFrame:
    """Count distinct trips per group as ``trip_count``. Extra ``aggregates`` are computed without deduplication."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return trips.groupBy(*group_cols).agg(
        count_distinct_rows(trips).alias("trip_count"), *agg_exprs
    )


def trip_date() -> Column:
    """Return the trip's start date."""
    return to_day(col("starttime")).alias("trip_date")


def trip_month() -> Column:
    """Return the first day of the month in which the trip starts."""
    return truncate_date(col("starttime"), "month").alias("trip_month")


def starts_before(day: dt.date) -> Column:
    """Return a predicate that matches trips starting before 00:00 on ``day``."""
    return col("starttime") < timestamp_ntz_literal(day)


def is_weekend(column: str) -> Column:
    """Return a predicate that matches dates or timestamps on a Saturday or Sunday."""
    return (weekday(to_day(col(column))) >= 5).alias("is_weekend")


class CleaningResult(NamedTuple):
    """The cleaned table and its row counts. The three counts sum to the source row count."""

    rows: DataFrame
    kept: int
    dropped_as_copies: int
    dropped_for_null_key: int


def write_clean_trips(
    trips: DataFrame,
    folder: str,
    name: str = "clean_trips",
    required: Sequence[str] = ("start_station_id",),
) -> CleaningResult:
    """Deduplicate trips, drop rows with nulls in required columns and publish the result in a single pass."""
    is_complete = all_not_null(required)
    observation = Observation()
    clean_trips = (
        trips.groupBy(*trips.columns)
        .agg(count("*").alias("_rows"))
        .observe(
            observation,
            count_if(is_complete).alias("kept"),
            zeroifnull(F.sum(col("_rows") - 1)).alias("dropped_as_copies"),
            count_if(~is_complete).alias("dropped_for_null_key"),
        )
        .where(is_complete)
        .drop("_rows")
    )
    path = publish_replace(clean_trips, folder, name)
    log.info("wrote %s: %s", path, observation.get)
    return CleaningResult(
        trips.sparkSession.read.schema(clean_trips.schema).parquet(path),
        **observation.get
    )
