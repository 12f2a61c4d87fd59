"""Health metrics for service calls, and detection of requests that need to be refetched."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from keywharf.functions.arrays import length_or_zero
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.nested import top_n_per_request, union_all
from keywharf.plans.music.search import (
    is_artist_search,
    filter_requested_artists,
    parse_artist_searches,
    with_hits,
)
from keywharf.plans.weather.geocoding import with_lookup_key
from keywharf.schemas import GEOCODE_BODY_SCHEMA
from keywharf.sources.responses import (
    FAILED_CALL,
    MALFORMED_BODY,
    unusable_reason,
    parse_usable_responses,
    with_parsed_body,
)
from keywharf.workspace import materialize

# Minimal body schemas. Omitted fields are checked for syntax but not deserialized, which is much faster.
_MINIMAL_ALBUM_SCHEMA = "struct<items: array<struct<>>>"
_MINIMAL_GEOCODE_SCHEMA = "array<struct<>>"
_MINIMAL_WEATHER_SCHEMA = "struct<>"


def _union_by_service(dfs_by_service: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(lit(service).alias("service"), "*")
            for service, df in dfs_by_service.items()
        ]
    )


def summarise_health_by_run(
    searches: DataFrame, albums: DataFrame, geocodes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count failed, malformed, empty and non-empty responses per service and run."""

    def classify_responses(parsed: DataFrame, record_count: Column) -> DataFrame:
        count_if_parsed = when(col("answer").isNotNull(), record_count)
        return parsed.select(
            "run_at",
            unusable_reason().alias("reason"),
            count_if_parsed.alias("records"),
        )

    responses = _union_by_service(
        {
            "search": classify_responses(
                with_hits(searches), length_or_zero(col("hits"))
            ),
            "album": classify_responses(
                with_parsed_body(albums, _MINIMAL_ALBUM_SCHEMA),
                length_or_zero(col("answer.items")),
            ),
            "geocode": classify_responses(
                with_parsed_body(geocodes, _MINIMAL_GEOCODE_SCHEMA),
                length_or_zero(col("answer")),
            ),
            "weather": classify_responses(
                with_parsed_body(weather, _MINIMAL_WEATHER_SCHEMA), lit(1)
            ),
        }
    )
    return responses.groupBy("service", "run_at").agg(
        count("*").alias("responses"),
        count_if(col("reason") == FAILED_CALL).alias("failed"),
        count_if(col("reason") == MALFORMED_BODY).alias("malformed"),
        count_if(col("records") == 0).alias("without_records"),
        count_if(col("records") > 0).alias("with_records"),
        zeroifnull(F.sum("records")).alias("records"),
    )


def find_requests_to_refetch(
    search_requests: DataFrame,
    searches: DataFrame,
    albums: DataFrame,
    cities: DataFrame,
    geocodes: DataFrame,
) -> DataFrame:
    """Find expected artist search, album and geocoding requests that were never made or whose last attempt failed."""

    def select_attempts(parsed: DataFrame, key_col: str) -> DataFrame:
        return parsed.select(
            col(key_col).alias("request_key"),
            "response_id",
            "fetched_at",
            "error",
            unusable_reason().alias("reason"),
        )

    artist_searches = materialize(
        filter_requested_artists(
            parse_artist_searches(searches), search_requests
        ).select(
            col("search_term").alias("request_key"),
            "response_id",
            "fetched_at",
            "error",
            "reason",
            "id",
        ),
        "artist-searches",
    )
    expected_requests = _union_by_service(
        {
            "search": search_requests.where(is_artist_search()).selectExpr(
                "search_term AS request_key"
            ),
            "album": artist_searches.selectExpr("id AS request_key"),
            "geocode": with_lookup_key(cities).selectExpr("lookup_key AS request_key"),
        }
    )
    attempts = _union_by_service(
        {
            "search": artist_searches.drop("id"),
            "album": select_attempts(
                with_parsed_body(albums, _MINIMAL_ALBUM_SCHEMA), "requested_artist_id"
            ),
            "geocode": select_attempts(
                with_parsed_body(geocodes, _MINIMAL_GEOCODE_SCHEMA), "lookup_key"
            ),
        }
    )
    join_keys = ["service", "request_key"]
    attempt_stats = attempts.groupBy(*join_keys).agg(
        count("*").alias("attempts"),
        max_by(struct("error", "reason"), "response_id").alias("last"),
        F.max(when(col("reason").isNull(), col("fetched_at"))).alias("last_usable_at"),
    )
    return (
        drop_null_keys(expected_requests, join_keys)
        .distinct()
        .join(attempt_stats, join_keys, "left")
        .where(col("last").isNull() | col("last.reason").isNotNull())
        .select(
            *join_keys,
            zeroifnull("attempts").alias("attempts"),
            col("last.error").alias("last_error"),
            "last_usable_at",
        )
    )


def get_top_candidates(
    searches: DataFrame, geocodes: DataFrame, per_search: int = 2, per_geocode: int = 5
) -> DataFrame:
    """Return the top-ranked candidates from each usable search and geocoding response."""
    hits = top_n_per_request(
        with_hits(searches), col("hits"), per_search, ["response_id"]
    )
    places = top_n_per_request(
        parse_usable_responses(geocodes, GEOCODE_BODY_SCHEMA),
        col("answer"),
        per_geocode,
        ["response_id"],
    )
    return _union_by_service(
        {
            "search": hits.select(
                "response_id", "hit_rank", "candidate.name", "candidate.id"
            ),
            "geocode": places.select(
                "response_id",
                "hit_rank",
                "candidate.name",
                "candidate.lat",
                "candidate.lon",
            ),
        }
    )
