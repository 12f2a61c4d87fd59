"""Station demand aggregated by day, hour and user type.

Window functions run over daily or hourly counts, so partition size is bounded by the date range, not trip volume.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lag,
    lead,
    posexplode,
    sequence,
    when,
)

from keywharf.functions.dates import to_day, window_start
from keywharf.operators.counting import group_count
from keywharf.operators.dedupe import distinct_rows, top_n_per_group
from keywharf.operators.filters import drop_null_keys
from keywharf.plans.trips.cleaning import (
    DEPARTURE_COLUMNS,
    ROUTE_KEY,
    count_trips,
    trip_date,
    trip_month,
)
from keywharf.plans.trips.report import REQUIRED_COLUMNS
from keywharf.plans.trips.stations import with_rental_methods


def count_daily_departures(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` per ``start_station_id`` and ``trip_date``, omitting days without trips."""
    return count_trips(
        drop_null_keys(trips, DEPARTURE_COLUMNS), "start_station_id", trip_date()
    )


def get_top_stations(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` station names by trip count per day and user type, with their share of the group total."""
    group_columns = ["trip_date", "usertype"]
    counts = count_trips(
        drop_null_keys(trips, REQUIRED_COLUMNS),
        trip_date(),
        "usertype",
        "start_station_name",
    )
    totals = counts.groupBy(*group_columns).agg(F.sum("trip_count").alias("all_trips"))
    top_stations = top_n_per_group(
        counts,
        group_columns,
        [desc("trip_count"), "start_station_name"],
        n,
        "station_rank",
    )
    share = (col("trip_count") / col("all_trips")).alias("share")
    return top_stations.join(totals, group_columns).select(
        *group_columns, "station_rank", "start_station_name", "trip_count", share
    )


def compute_subtotals(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count trips and distinct bikes over a cube of month, user type and rental methods; null marks a subtotal.

    Trips are pre-aggregated by bike and cube dimensions because the cube expands each input row eightfold.
    """
    dimensions = ("trip_month", "usertype", "rental_methods")
    input_columns = (trip_month(), "usertype", "start_station_id", "bikeid")
    enriched_trips = with_rental_methods(
        distinct_rows(drop_null_keys(trips, REQUIRED_COLUMNS), keep=input_columns),
        stations,
    )
    counts_per_bike = group_count(
        enriched_trips, [*dimensions, "bikeid"], "trip_count", keep_null_keys=True
    )
    return counts_per_bike.cube(*dimensions).agg(
        F.sum("trip_count").alias("trip_count"),
        count_distinct("bikeid").alias("bike_count"),
    )


def compute_rolling_demand(trips: DataFrame) -> DataFrame:
    """Return daily departures per station with a 7-day rolling sum and week-over-week change.

    Missing days between a station's first and last trip are filled with zero.
    """
    station_window = Window.partitionBy("start_station_id").orderBy("trip_date")
    gap_end_date = coalesce(
        date_sub(lead("trip_date").over(station_window), 1), "trip_date"
    )
    gap_filled = (
        count_daily_departures(trips)
        .withColumn("days", sequence("trip_date", gap_end_date))
        .select(
            "start_station_id",
            "trip_count",
            posexplode("days").alias("days_after", "trip_date"),
        )
        .withColumn(
            "trip_count", when(col("days_after") == 0, col("trip_count")).otherwise(0)
        )
    )
    return gap_filled.select(
        "start_station_id",
        "trip_date",
        "trip_count",
        F.sum("trip_count").over(station_window.rowsBetween(-6, 0)).alias("trips_7d"),
        (col("trip_count") - lag("trip_count", 7).over(station_window)).alias(
            "week_change"
        ),
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return departures, arrivals and cumulative daily net flow for each station and hour with activity."""
    events = distinct_rows(
        trips, keep=[*ROUTE_KEY, "starttime", "stoptime"]
    ).selectExpr(
        "stack(2, start_station_id, starttime, true, end_station_id, stoptime, false) AS (station_id, at, leaves)"
    )
    hourly = (
        drop_null_keys(events, ["station_id", "at"])
        .groupBy(
            "station_id",
            window_start(col("at"), dt.timedelta(hours=1)).alias("hour_start"),
        )
        .agg(
            count_if("leaves").alias("departures"),
            count_if(~col("leaves")).alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
    )
    station_day_window = Window.partitionBy(
        "station_id", to_day(col("hour_start"))
    ).orderBy("hour_start")
    return hourly.withColumn("day_balance", F.sum("net_flow").over(station_day_window))
