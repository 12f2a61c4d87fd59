"""Join trips to the station lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keywharf.functions.geo import point
from keywharf.functions.keys import key_to_string
from keywharf.operators.columns import fill_default
from keywharf.operators.dedupe import dedupe_by_key
from keywharf.operators.joins import enrich_left_join

UNDEFINED_RENTAL_METHODS = "not_defined"


def deduplicate_stations(stations: DataFrame, *columns: str) -> DataFrame:
    """Return ``station_id`` and the given columns from each station's first row in scan order."""
    return dedupe_by_key(
        stations.select("station_id", "seq", *columns), ["station_id"], ["seq"]
    ).drop("seq")


def get_station_points(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``point`` for stations whose first row has valid coordinates."""
    station_points = deduplicate_stations(stations, "latitude", "longitude").select(
        "station_id", point(col("latitude"), col("longitude")).alias("point")
    )
    return station_points.where(col("point").isNotNull())


def with_station(
    df: DataFrame, station_lookup: DataFrame, id_column: str = "start_station_id"
) -> DataFrame:
    """Left join ``station_lookup`` on the numeric id cast to a string, so ``0172`` does not match station 172."""
    return enrich_left_join(
        df, station_lookup, {"station_id": key_to_string(col(id_column))}
    )


def with_rental_methods(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the start station's ``rental_methods``, defaulting to ``not_defined`` if it is unmatched or has none."""
    enriched = with_station(df, deduplicate_stations(stations, "rental_methods"))
    return fill_default(enriched, {"rental_methods": UNDEFINED_RENTAL_METHODS})
