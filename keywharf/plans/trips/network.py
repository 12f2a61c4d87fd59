"""Station network analysis: routes, bike relocations, overlapping rides and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from keywharf.functions.geo import great_circle_km
from keywharf.functions.keys import nulls_last
from keywharf.operators.dedupe import count_distinct_rows
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.graphs import page_rank
from keywharf.operators.medians import count_and_median
from keywharf.operators.ordered import (
    WindowColumn,
    compute_slice_boundaries,
    max_preceding,
    previous_row,
    sliced_window,
    sum_preceding,
)
from keywharf.plans.trips.cleaning import ROUTE_KEY, count_trips
from keywharf.plans.trips.stations import get_station_points, with_station


def with_distance(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``distance_km`` between each row's start and end station; null if either lacks valid coordinates."""
    points = get_station_points(stations)
    routes_with_points = with_station(
        routes, points.withColumnRenamed("point", "origin"), "start_station_id"
    )
    routes_with_points = with_station(
        routes_with_points,
        points.withColumnRenamed("point", "destination"),
        "end_station_id",
    )
    distance = great_circle_km(col("origin"), col("destination"))
    return routes_with_points.select(*routes.columns, distance.alias("distance_km"))


def build_route_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the trip count, median positive duration and distance for each origin-destination pair."""
    seconds = when(col("tripduration") > 0, col("tripduration"))
    valid_trips = drop_null_keys(trips, ROUTE_KEY).withColumn("seconds", seconds)
    routes = count_and_median(
        valid_trips, ROUTE_KEY, "seconds", count=count_distinct_rows(trips)
    )
    return with_distance(
        routes.toDF(*ROUTE_KEY, "trip_count", "median_seconds"), stations
    )


def _sequence_rides(trips: DataFrame, **extra_columns: WindowColumn) -> DataFrame:
    """Return each bike's deduplicated rides with their ``ride_number`` and the given window columns."""
    rides = drop_null_keys(trips, ["bikeid", "starttime"]).select(
        "bikeid", "starttime", "stoptime", *ROUTE_KEY
    )
    order_by = ["starttime", *nulls_last("stoptime", *ROUTE_KEY)]
    window_columns = {"earlier_rides": sum_preceding(lit(1)), **extra_columns}
    windowed_rides = sliced_window(
        rides.distinct(),
        ["bikeid"],
        order_by,
        window_columns,
        cuts=compute_slice_boundaries(rides, ["bikeid"], order_by),
    )
    return windowed_rides.withColumn("ride_number", col("earlier_rides") + 1)


def find_relocations(trips: DataFrame) -> DataFrame:
    """Find rides whose start station differs from the end station of the same bike's previous ride."""
    rides = _sequence_rides(trips, last_ride=previous_row("end_station_id", "stoptime"))
    return rides.where(
        col("last_ride.end_station_id") != col("start_station_id")
    ).select(
        "bikeid",
        "ride_number",
        col("last_ride.end_station_id").alias("from_station_id"),
        col("start_station_id").alias("to_station_id"),
        col("last_ride.stoptime").alias("left_at"),
        col("starttime").alias("found_at"),
    )


def find_overlapping_rides(trips: DataFrame) -> DataFrame:
    """Find rides that start before ``busy_until``, the latest stop time of the same bike's earlier rides."""
    rides = _sequence_rides(trips, busy_until=max_preceding(col("stoptime")))
    return rides.where(col("starttime") < col("busy_until")).select(
        "bikeid", "ride_number", "starttime", "stoptime", "busy_until"
    )


def compute_station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each station's PageRank in the route graph, with edges weighted by trip count."""
    edges = count_trips(drop_null_keys(trips, ROUTE_KEY), *ROUTE_KEY).toDF(
        "source", "target", "weight"
    )
    return page_rank(edges, damping).withColumnRenamed("node", "station_id")
