"""Resolve requested cities to the coordinates used for weather requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size

from keywharf.functions.arrays import first_or_null
from keywharf.functions.geo import great_circle_km, point
from keywharf.functions.keys import compose_lookup_key
from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.joins import enrich_left_join, semi_join
from keywharf.operators.nested import flatten_structs
from keywharf.operators.ordered import previous_row, sliced_window
from keywharf.schemas import GEOCODE_BODY_SCHEMA
from keywharf.sources.responses import parse_usable_responses
from keywharf.workspace import materialize

REQUESTED_POINT_COLUMNS = ("requested_lat", "requested_lon")


def with_lookup_key(cities: DataFrame) -> DataFrame:
    """Add the ``lookup_key`` column that identifies a city in geocoding requests."""
    return cities.withColumn(
        "lookup_key", compose_lookup_key(col("city"), col("country"))
    )


def _get_latest_candidates(responses: DataFrame) -> DataFrame:
    """Return the first candidate from each key's latest usable response.

    An empty result does not fall back to an older response.
    """
    candidates = parse_usable_responses(responses, GEOCODE_BODY_SCHEMA).select(
        "lookup_key",
        "response_id",
        (size("answer") > 0).alias("matched"),
        first_or_null(col("answer")).alias("best"),
    )
    return latest_by_key(candidates, ["lookup_key"], "response_id")


def resolve_cities(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each distinct city and country to its best geocoding candidate, keeping unmatched cities."""
    requests = with_lookup_key(cities.select("city", "country").distinct())
    return enrich_left_join(
        requests, _get_latest_candidates(responses), ["lookup_key"]
    ).select(
        *requests.columns,
        coalesce("matched", lit(False)).alias("matched"),
        "best.name",
        col("best.country").alias("found_country"),
        "best.state",
        "best.lat",
        "best.lon",
    )


def get_city_points(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``requested_lat`` and ``requested_lon`` for the listed cities. Several cities may share a point."""
    city_candidates = semi_join(
        _get_latest_candidates(responses), with_lookup_key(cities), ["lookup_key"]
    )
    return city_candidates.select("best.lat", "best.lon").toDF(*REQUESTED_POINT_COLUMNS)


def filter_to_listed_cities(
    cities: DataFrame, geocodes: DataFrame, df: DataFrame
) -> DataFrame:
    """Keep rows whose request coordinates match a listed city.

    The request coordinates are the join key because those in the response body differ slightly.
    """
    return semi_join(df, get_city_points(cities, geocodes), REQUESTED_POINT_COLUMNS)


def detect_point_drift(responses: DataFrame) -> DataFrame:
    """Find responses where a key's first candidate changed coordinates, ignoring those without a valid point."""
    best_candidate = first_or_null(col("answer"))
    geocoded = parse_usable_responses(responses, GEOCODE_BODY_SCHEMA).select(
        "response_id",
        "lookup_key",
        "run_at",
        point(best_candidate["lat"], best_candidate["lon"]).alias("new"),
    )
    points = materialize(
        drop_null_keys(geocoded, ["lookup_key", "new"]), "geocoded-points"
    )
    old, new = col("before.new"), col("new")
    drifted = sliced_window(
        points, ["lookup_key"], ["response_id"], {"before": previous_row("new")}
    ).where(old != new)
    moved_km = great_circle_km(old, new).alias("moved_km")
    return flatten_structs(
        drifted.select(
            "response_id", "lookup_key", "run_at", old.alias("old"), new, moved_km
        )
    )
