"""Search response parsing. The service ranks the hits, and each request resolves to the first one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, try_element_at, when

from keywharf.functions.arrays import first_or_null, length_or_zero
from keywharf.operators.columns import with_column_no_inline
from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.joins import semi_join
from keywharf.schemas import ARTIST_SEARCH_BODY_SCHEMA, SEARCH_RESULT_SCHEMA
from keywharf.sources.responses import unusable_reason, with_parsed_body

# Item types supported by the search service.
ITEM_TYPES = ("album", "artist", "playlist", "track", "show", "episode", "audiobook")

REQUEST_KEY = ("search_term", "item_type")


def with_hits(responses: DataFrame) -> DataFrame:
    """Add ``answer`` (the parsed body) and ``hits`` (the ranked items under the JSON key for the item type)."""
    result_json = try_element_at("answer", concat("item_type", lit("s")))
    hits = from_json(result_json, SEARCH_RESULT_SCHEMA)["items"]
    return with_column_no_inline(
        with_parsed_body(responses, "map<string, string>"), "hits", hits
    )


def resolve_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each distinct request with the first hit of its latest usable response, or the reason it has none."""
    is_valid_type = col("item_type").isin(*ITEM_TYPES)
    usable_responses = (
        with_hits(responses.where(is_valid_type & col("error").isNull()))
        .where(col("answer").isNotNull())
        .select(
            *REQUEST_KEY,
            "response_id",
            (length_or_zero(col("hits")) > 0).alias("has_hit"),
            first_or_null(col("hits")).alias("hit"),
        )
    )
    status = (
        when(col("has_hit"), "matched")
        .when(col("response_id").isNotNull(), "no_hit")
        .when(is_valid_type, "no_response")
        .otherwise("invalid_type")
    )
    return (
        requests.select(*REQUEST_KEY)
        .distinct()
        .join(
            latest_by_key(usable_responses, REQUEST_KEY, "response_id"),
            list(REQUEST_KEY),
            "left",
        )
        .select(
            *REQUEST_KEY,
            status.alias("status"),
            "response_id",
            col("hit.id").alias("hit_id"),
            col("hit.name").alias("hit_name"),
        )
    )


def is_artist_search() -> Column:
    """Return a predicate that matches artist search requests or responses."""
    return col("item_type") == "artist"


def filter_requested_artists(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to rows whose ``search_term`` matches an artist search in ``requests``."""
    return semi_join(df, requests.where(is_artist_search()), ["search_term"])


def parse_artist_searches(responses: DataFrame) -> DataFrame:
    """Parse artist searches, adding the first hit's fields, ``has_hit`` and a ``reason`` for unusable responses."""
    hits = col("answer.artists.items")
    first_hit = first_or_null(hits)
    return with_parsed_body(
        responses.where(is_artist_search()), ARTIST_SEARCH_BODY_SCHEMA
    ).select(
        *responses.columns,
        unusable_reason().alias("reason"),
        (length_or_zero(hits) > 0).alias("has_hit"),
        first_hit["id"].alias("id"),
        first_hit["name"].alias("name"),
        first_hit["genres"].alias("genre_list"),
        first_hit["followers"]["total"].alias("followers_total"),
        first_hit["popularity"].alias("popularity"),
    )


def get_matched_artists(responses: DataFrame) -> DataFrame:
    """Return the usable artist searches whose first hit has a non-null id."""
    return parse_artist_searches(responses.where(col("error").isNull())).where(
        col("id").isNotNull()
    )


def get_latest_artists(responses: DataFrame) -> DataFrame:
    """Return the latest record for each matched artist."""
    artists = get_matched_artists(responses).select(
        "id",
        "response_id",
        "run_at",
        "name",
        "genre_list",
        "followers_total",
        "popularity",
    )
    return latest_by_key(artists, ["id"], "response_id")
