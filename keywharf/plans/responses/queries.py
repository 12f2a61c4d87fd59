"""Response log checks that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from keywharf.plans.responses import health
from keywharf.sources.tables import Source, read_tables


def response_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise response health per service and run."""
    table_names = (
        "search_responses",
        "album_responses",
        "geocode_responses",
        "weather_responses",
    )
    return health.summarise_health_by_run(*read_tables(spark, source, *table_names))


def requests_to_refetch(spark: SparkSession, source: Source) -> DataFrame:
    """List the requests that were never made or whose last attempt failed."""
    table_names = (
        "search_requests",
        "search_responses",
        "album_responses",
        "city_requests",
        "geocode_responses",
    )
    return health.find_requests_to_refetch(*read_tables(spark, source, *table_names))


def top_n_per_request(
    spark: SparkSession, source: Source, per_search: int = 2, per_geocode: int = 5
) -> DataFrame:
    """Return the top ``per_search`` hits per search and the top ``per_geocode`` candidates per geocoding call."""
    searches, geocodes = read_tables(
        spark, source, "search_responses", "geocode_responses"
    )
    return health.get_top_candidates(searches, geocodes, per_search, per_geocode)
