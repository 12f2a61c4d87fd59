"""Change tracking for data that the artists upsert silently modifies, overwrites or leaves stale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    lag,
    lead,
    size,
    struct,
    when,
)

from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.joins import lookup_join
from keywharf.operators.merge import compare_by_key
from keywharf.operators.ordered import previous_row, sliced_window
from keywharf.plans.music.artists import current_artist_rows
from keywharf.plans.music.search import get_latest_artists, get_matched_artists
from keywharf.schemas import ARTISTS
from keywharf.workspace import materialize


def build_change_feed(responses: DataFrame, stored_artists: DataFrame) -> DataFrame:
    """Return the inserts and updates the latest responses would apply, with old values. No-op updates are excluded."""
    is_insert = col("old").isNull()
    return (
        compare_by_key(
            stored_artists, current_artist_rows(responses), ARTISTS.keys, ARTISTS.values
        )
        .where(col("new").isNotNull() & (is_insert | (size("changed") > 0)))
        .select(
            *ARTISTS.keys,
            when(is_insert, "insert").otherwise("update").alias("change_type"),
            "new.*",
            *[col(f"old.{name}").alias(f"old_{name}") for name in ARTISTS.values],
        )
    )


def build_version_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's name and metrics.

    A version is valid from the run that observed it until the next version. Responses are first deduplicated to one
    state per artist and run, so the window size is bounded by the number of runs.
    """
    state = struct(*ARTISTS.values).alias("state")
    snapshots = get_matched_artists(responses).select(
        "id", "run_at", "response_id", state
    )
    window = Window.partitionBy("id").orderBy("run_at")
    return (
        latest_by_key(snapshots, ["id", "run_at"], "response_id")
        .withColumn("is_new", ~col("state").eqNullSafe(lag("state").over(window)))
        .where("is_new")
        .select(
            "id",
            col("run_at").alias("valid_from"),
            lead("run_at").over(window).alias("valid_to"),
            "state.*",
        )
    )


def find_stale_genres(responses: DataFrame, stored_artists: DataFrame) -> DataFrame:
    """Return stored rows whose genre is missing from the artist's latest response. Null genre lists are ignored."""
    latest_artists = get_latest_artists(responses).select(
        "id",
        array_compact("genre_list").alias("genre_list"),
        col("followers_total").alias("current_followers"),
        col("run_at").alias("checked_at"),
    )
    stored_genres = stored_artists.select(
        "id", "genres", col("followers_total").alias("stored_followers")
    )
    return (
        lookup_join(stored_genres, latest_artists, ["id"])
        .where(~array_contains("genre_list", col("genres")))
        .drop("genre_list")
    )


def detect_search_term_drift(responses: DataFrame) -> DataFrame:
    """Return the responses in which a search term's top hit changed to a different artist."""
    hits = get_matched_artists(responses.where(col("search_term").isNotNull()))
    top_hits = materialize(
        hits.select("response_id", "search_term", "run_at", "id", "name"), "first-hits"
    )
    return (
        sliced_window(
            top_hits,
            ["search_term"],
            ["response_id"],
            {"before": previous_row("id", "name")},
        )
        .where(col("before.id") != col("id"))
        .select(
            "response_id",
            "search_term",
            "run_at",
            col("before.id").alias("old_id"),
            col("before.name").alias("old_name"),
            col("id").alias("new_id"),
            col("name").alias("new_name"),
        )
    )
