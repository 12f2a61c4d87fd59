"""Analyses of the artist collaboration graph formed by shared album credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from keywharf.operators.counting import group_count
from keywharf.operators.graphs import connected_members, breadth_first_search
from keywharf.operators.joins import enrich_left_join, lookup_join
from keywharf.plans.music.search import get_matched_artists

# An album's credits are hashed into blocks of about this size, with one join key per pair of blocks.
CREDITS_PER_BLOCK = 256

PAIR_KEY = ("artist_a", "artist_b")


def _get_memberships(albums: DataFrame) -> DataFrame:
    return albums.select(col("id").alias("group"), col("artist_id").alias("member"))


def _generate_credit_pairs(credits: DataFrame, block_credits: int) -> DataFrame:
    """Return each unique pair of an album's ``credits`` as structs ``a`` and ``b``, where ``a`` has the lower artist id.

    The quadratic output is unavoidable because every pair is required. To limit skew, each pair of blocks has its
    own join key, so no single task generates all the pairs for a large album.
    """
    num_blocks = ceil(col("credits") / block_credits)
    salted = credits.select(
        "id",
        struct("artist_id", "release_date", "genre_count").alias("credit"),
        pmod(xxhash64("artist_id"), num_blocks).alias("own_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    left = salted.toDF("id", "a", "block_a", "block_b")
    right = salted.toDF("id", "b", "block_b", "block_a")
    # Force a sort-merge join to spread the work; a broadcast join would build all of an album's pairs in its scan task.
    pairs = left.join(right.hint("merge"), ["id", "block_a", "block_b"])
    return pairs.where(col("a.artist_id") < col("b.artist_id"))


def find_collaborating_pairs(
    albums: DataFrame, artists: DataFrame, block_credits: int = CREDITS_PER_BLOCK
) -> DataFrame:
    """Return pairs of artists who share albums, with their first joint release date and shared genre count.

    Shared genres are found by taking the artist with fewer genres and looking each one up for the other artist.
    """
    artist_genres = artists.select(col("id").alias("artist_id"), "genres")
    genre_counts = group_count(artist_genres, ["artist_id"], "genre_count")
    shared_credits = lookup_join(
        albums, group_count(albums, ["id"], "credits").where(col("credits") > 1), ["id"]
    )
    credits = enrich_left_join(shared_credits, genre_counts, ["artist_id"]).fillna(
        {"genre_count": 0}
    )
    pairs = (
        _generate_credit_pairs(credits, block_credits)
        .groupBy(
            col("a.artist_id").alias("artist_a"), col("b.artist_id").alias("artist_b")
        )
        .agg(
            count("*").alias("shared_albums"),
            F.min(least("a.release_date", "b.release_date")).alias("first_release"),
            bool_and(col("a.genre_count") <= col("b.genre_count")).alias("a_has_fewer"),
        )
    )
    probe_artist = expr("if(a_has_fewer, artist_a, artist_b)")
    other_artist = expr("if(a_has_fewer, artist_b, artist_a)")
    candidate_genres = lookup_join(
        pairs, artist_genres, {"artist_id": probe_artist}, "left"
    )
    genre_lookup = artist_genres.withColumn("is_shared", lit(True))
    return (
        enrich_left_join(
            candidate_genres,
            genre_lookup,
            {"artist_id": other_artist, "genres": col("genres")},
        )
        .groupBy(*PAIR_KEY, "shared_albums", "first_release")
        .agg(count("is_shared").alias("shared_genres"))
    )


def find_collaboration_groups(albums: DataFrame) -> DataFrame:
    """Return each credited artist with the lowest artist id and the size of its connected component."""
    artist_components = connected_members(_get_memberships(albums))
    groups = artist_components.groupBy("component").agg(
        F.min("member").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(artist_components, groups, ["component"]).select(
        col("member").alias("artist_id"), "group_id", "group_size"
    )


def compute_discovery_hops(responses: DataFrame, albums: DataFrame) -> DataFrame:
    """Return each artist's distance in shared-album hops from the nearest searched artist; null if unreachable."""
    memberships = _get_memberships(albums)
    reachable = breadth_first_search(
        get_matched_artists(responses).select(col("id").alias("member")), memberships
    )
    all_artists = reachable.join(
        memberships.select("member").distinct(), "member", "full"
    )
    return all_artists.select(
        col("member").alias("artist_id"),
        "hops",
        col("origin").alias("nearest_start_id"),
    )
