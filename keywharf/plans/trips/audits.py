"""Audits for the daily report: dropped, late and duplicate rows, missing rental methods and station name changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    min_by,
    struct,
    when,
)

from keywharf.functions.dates import epoch_micros
from keywharf.functions.keys import all_not_null
from keywharf.operators.counting import find_conflicting_keys
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.joins import lookup_join
from keywharf.plans.trips.cleaning import count_trips, trip_date, trip_month
from keywharf.plans.trips.report import REQUIRED_COLUMNS
from keywharf.plans.trips.stations import deduplicate_stations, with_station


def _with_is_listed(df: DataFrame, stations: DataFrame) -> DataFrame:
    station_lookup = deduplicate_stations(stations, "rental_methods").withColumn(
        "is_listed", lit(True)
    )
    return with_station(df, station_lookup).fillna({"is_listed": False})


def _count_trips_where(condition: Column) -> Column:
    return F.sum(when(condition, col("trip_count")).otherwise(0))


def compute_monthly_row_counts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Break down each month's source row count into duplicates, unreportable trips and reported trips."""
    is_reported = all_not_null(REQUIRED_COLUMNS).alias("is_reported")
    station_counts = count_trips(
        trips, trip_month(), "start_station_id", is_reported, rows=count("*")
    )
    return (
        _with_is_listed(station_counts, stations)
        .groupBy("trip_month")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.sum(col("rows") - col("trip_count")).alias("copies_removed"),
            _count_trips_where(~col("is_reported")).alias("null_group_dropped"),
            _count_trips_where(col("is_reported")).alias("trips_reported"),
            _count_trips_where(col("is_reported") & ~col("is_listed")).alias(
                "trips_unmatched"
            ),
        )
    )


def find_undefined_rental_methods(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find start stations with no rental methods, with the reason and the number of affected trips."""
    station_counts = count_trips(
        trips,
        "start_station_id",
        first_trip=F.min("starttime"),
        last_trip=F.max("starttime"),
    )
    reason = (
        when(col("start_station_id").isNull(), "no_id")
        .when(col("is_listed"), "null_value")
        .otherwise("unknown_station")
    )
    return (
        _with_is_listed(station_counts, stations)
        .where(col("rental_methods").isNull())
        .select(
            "start_station_id",
            reason.alias("reason"),
            "trip_count",
            "first_trip",
            "last_trip",
        )
    )


def build_name_history(trips: DataFrame) -> DataFrame:
    """List every name recorded for each start station, with usage statistics and a flag for the main name."""
    key_cols = ("start_station_id", "start_station_name")
    valid_trips = drop_null_keys(trips, ["starttime", *key_cols])
    name_stats = count_trips(
        valid_trips,
        *key_cols,
        first_seen=F.min("starttime"),
        last_seen=F.max("starttime")
    )
    sort_key = struct(
        -col("trip_count"), -epoch_micros(col("last_seen")), "start_station_name"
    )
    # Select the full main row so that both branches of the plan need the same columns and can reuse one shuffle.
    per_id = name_stats.groupBy("start_station_id").agg(
        min_by(struct("*"), sort_key).alias("main"), count("*").alias("names_of_id")
    )
    per_name = valid_trips.groupBy("start_station_name").agg(
        count_distinct("start_station_id").alias("ids_of_name")
    )
    enriched = lookup_join(
        lookup_join(name_stats, per_id, ["start_station_id"]),
        per_name,
        ["start_station_name"],
    )
    is_main = col("start_station_name") == col("main.start_station_name")
    return enriched.select(
        *name_stats.columns, is_main.alias("is_main"), "names_of_id", "ids_of_name"
    )


def compute_arrival_lag(trips: DataFrame) -> DataFrame:
    """Count trips per month and ``lag_days`` (trip date to load date), with the cumulative share loaded."""
    lag_days = datediff("load_date", trip_date()).alias("lag_days")
    counts = count_trips(
        drop_null_keys(trips, ["starttime", "load_date"]), trip_month(), lag_days
    )
    month_window = Window.partitionBy("trip_month")
    running_total, month_total = (
        F.sum("trip_count").over(window)
        for window in (month_window.orderBy("lag_days"), month_window)
    )
    return counts.withColumn("share_loaded", running_total / month_total)


def find_near_duplicates(trips: DataFrame) -> DataFrame:
    """Find bike and start time pairs with conflicting rows, each of which the report counts as a separate trip."""
    return find_conflicting_keys(trips, ["bikeid", "starttime"])
