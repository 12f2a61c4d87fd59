"""Enrich trips with the weather at their start time and location."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keywharf.functions.geo import point
from keywharf.operators.dedupe import distinct_rows
from keywharf.operators.joins import semi_join
from keywharf.operators.proximity import as_of_join, find_nearest_within_radius
from keywharf.plans.trips.stations import get_station_points, with_station
from keywharf.schemas import LOCATION_KEY
from keywharf.workspace import materialize


def with_weather(
    trips: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    radius_km: float = 25.0,
    max_age: dt.timedelta = dt.timedelta(hours=3),
) -> DataFrame:
    """As-of join each trip to the latest observation from the weather location nearest to its start station.

    The nearest location is resolved per station, not per trip, and observations are filtered to those locations
    before the join. If it has no observation within ``max_age``, the weather columns are null; there is no
    fallback to another location.
    """
    weather_columns = ("weather_desc", "temp", "wind_speed")
    locations = (
        weather.select(*LOCATION_KEY)
        .distinct()
        .withColumn("point", point(col("lat"), col("lon")))
    )
    nearest = materialize(
        find_nearest_within_radius(
            get_station_points(stations),
            ["station_id"],
            locations,
            LOCATION_KEY,
            radius_km,
        ),
        "station-places",
    )
    observations = semi_join(weather, nearest, LOCATION_KEY).select(
        *LOCATION_KEY, col("dt").alias("observed_at"), *weather_columns
    )
    departures = distinct_rows(
        trips, keep=["starttime", "bikeid", "start_station_id", "usertype"]
    )
    trips_with_location = with_station(departures, nearest)
    return as_of_join(
        trips_with_location,
        "starttime",
        observations,
        "observed_at",
        LOCATION_KEY,
        max_age,
    ).drop(*LOCATION_KEY)
