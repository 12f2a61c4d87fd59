"""Music load and analysis queries that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from keywharf.plans.music import (
    albums,
    catalogue,
    changes,
    collaborations,
    search,
    suggestions,
)
from keywharf.schemas import ALBUMS, ARTISTS
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sources.responses import land_as_json, read_landed_json
from keywharf.sources.tables import Source, read_table, read_tables
from keywharf.workspace import materialize, make_unique_path


def load_albums(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the matched artists' albums with repaired release dates and return the target table."""
    stored_albums, *inputs = read_tables(
        spark,
        source,
        "stored_albums",
        "search_requests",
        "search_responses",
        "album_responses",
    )
    target = KeyedTable(
        spark, make_unique_path(spark, "albums"), ALBUMS, initial=stored_albums
    )
    albums.load_albums(*inputs, target)
    return target.read()


def search_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each search request to its first hit, or a status explaining why there is none."""
    return search.resolve_requests(
        *read_tables(spark, source, "search_requests", "search_responses")
    )


def scan_json_records(spark: SparkSession, source: Source) -> DataFrame:
    """Land the album responses as JSON files and read their items back as rows, flagging corrupt bodies."""
    responses = read_table(spark, source, "album_responses")
    base_dir = make_unique_path(spark, "album-items")
    land_as_json(responses, f"{base_dir}/landed")
    landed = read_landed_json(spark, f"{base_dir}/landed", responses.schema)
    return albums.write_item_records(landed, f"{base_dir}/records")


def release_date_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise how each raw release date is repaired."""
    return albums.summarise_release_date_repairs(
        read_table(spark, source, "album_responses")
    )


def album_page_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find album listings with missing pages and the offset to resume from."""
    return albums.find_page_gaps(read_table(spark, source, "album_responses"))


def album_row_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored albums whose rows have conflicting names, track counts or release dates."""
    return albums.find_row_conflicts(read_table(spark, source, "stored_albums"))


def artist_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that the latest responses would insert or update in the artists table."""
    return changes.build_change_feed(
        *read_tables(spark, source, "search_responses", "stored_artists")
    )


def artist_history(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize and return each artist's version history with validity intervals."""
    return materialize(
        changes.build_version_history(read_table(spark, source, "search_responses")),
        "artist-history",
    )


def stale_artist_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored rows for genres that the artist no longer has."""
    return changes.find_stale_genres(
        *read_tables(spark, source, "search_responses", "stored_artists")
    )


def search_term_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect when a search term started resolving to a different artist."""
    return changes.detect_search_term_drift(
        read_table(spark, source, "search_responses")
    )


def genre_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count artists per genre and summarise their followers and popularity."""
    return catalogue.summarise_genres(read_table(spark, source, "stored_artists"))


def top_artists_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the ten most popular artists in each genre."""
    return catalogue.get_top_artists(read_table(spark, source, "stored_artists"))


def artist_discography(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the discography of every stored or credited artist."""
    return catalogue.summarise_discographies(
        *read_tables(spark, source, "stored_artists", "stored_albums")
    )


def genre_releases_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count albums, artists and debuts per genre and year."""
    return catalogue.count_releases_by_year(
        *read_tables(spark, source, "stored_artists", "stored_albums")
    )


def artist_collaborations(spark: SparkSession, source: Source) -> DataFrame:
    """List pairs of collaborating artists with their shared albums and genres."""
    return collaborations.find_collaborating_pairs(
        *read_tables(spark, source, "stored_albums", "stored_artists")
    )


def artist_collaboration_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of artists linked by shared albums."""
    return collaborations.find_collaboration_groups(
        read_table(spark, source, "stored_albums")
    )


def artist_discovery_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each artist's distance, in shared-album hops, from the artists already searched for."""
    return collaborations.compute_discovery_hops(
        *read_tables(spark, source, "search_responses", "stored_albums")
    )


def suggest_missing_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest three genres for each matched artist that has none, based on its collaborators."""
    tables = read_tables(
        spark, source, "search_responses", "stored_artists", "stored_albums"
    )
    return suggestions.suggest_for_found_artists(*tables)
