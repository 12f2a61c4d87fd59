"""Genre suggestions for artists that the load rejects because they have no genres.

Genres are scored with a two-hop random walk, where each hop goes from an artist to a shared album to one of its
artists. A genre's score is the probability that the walk ends at an artist of that genre, given that it ends at
one with known genres. The second hop reaches beyond collaborators whose genres are unknown or atypical of their
neighbours. Weights are aggregated per album, which avoids generating artist pairs. Artists whose only shared album
is the same have identical walks and share one ``walker`` key, so a large album's genres are not duplicated per artist.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from keywharf.operators.counting import group_count
from keywharf.operators.dedupe import top_n_per_group
from keywharf.operators.joins import anti_join, semi_join, lookup_join
from keywharf.plans.music.search import get_latest_artists
from keywharf.workspace import ScratchSpace, materialize

# Round scores so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 9


def _get_shared_credits(albums: DataFrame) -> DataFrame:
    """Return multi-artist album credits with their ``walker`` key and the degrees of the album and the artist."""
    artist_counts = group_count(albums, ["id"], "artists_of_album").where(
        col("artists_of_album") > 1
    )
    shared_credits = lookup_join(
        albums.select("id", "artist_id"), artist_counts, ["id"]
    )
    with_degrees = lookup_join(
        shared_credits,
        group_count(shared_credits, ["artist_id"], "albums_of_artist"),
        ["artist_id"],
    )
    has_one_album = col("albums_of_artist") == 1
    walker_id = when(has_one_album, col("id")).otherwise(col("artist_id"))
    return with_degrees.withColumn(
        "walker", struct(has_one_album.alias("is_album"), walker_id.alias("name"))
    )


def _compute_album_genre_weights(
    edges: DataFrame, weights: DataFrame, join_key: str
) -> DataFrame:
    """Compute the mean artist ``weight`` per album and genre. Each edge represents ``heads`` artists."""
    contribution = col("weight") * col("heads") / col("artists_of_album")
    return (
        lookup_join(edges, weights, [join_key])
        .groupBy("id", "genres")
        .agg(F.sum(contribution).alias("weight"))
    )


def _compute_walker_genre_weights(
    edges: DataFrame, album_weights: DataFrame
) -> DataFrame:
    """Compute the mean album ``weight`` per walker and genre."""
    contribution = col("weight") / col("albums_of_artist")
    return (
        lookup_join(edges, album_weights, ["id"])
        .groupBy("walker", "genres")
        .agg(F.sum(contribution).alias("weight"))
    )


def _compute_random_walk_scores(
    walkers: DataFrame,
    artist_genres: DataFrame,
    credits: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``walker``, ``genres`` and ``score`` for walkers that can reach an artist with known genres."""
    # Add a null sentinel genre to every artist with known genres. Its weight is the probability of reaching any of them.
    labels = artist_genres.unionByName(
        artist_genres.select("artist_id").distinct(), allowMissingColumns=True
    )
    edges = group_count(
        credits, ["id", "walker", "artists_of_album", "albums_of_artist"], "heads"
    )
    start_edges = semi_join(edges, walkers, ["walker"])
    first_hop_edges = scratch.keep(semi_join(edges, start_edges, ["id"])).rows
    second_hop_edges = semi_join(edges, first_hop_edges, ["walker"])

    end_edges = semi_join(credits, second_hop_edges, ["id"]).withColumn("heads", lit(1))
    neighbour_weights = _compute_walker_genre_weights(
        second_hop_edges,
        _compute_album_genre_weights(
            end_edges, labels.withColumn("weight", lit(1.0)), "artist_id"
        ),
    )
    walk_weights = scratch.keep(
        _compute_walker_genre_weights(
            start_edges,
            _compute_album_genre_weights(first_hop_edges, neighbour_weights, "walker"),
        )
    ).rows
    total_weights = walk_weights.where(col("genres").isNull()).select(
        "walker", col("weight").alias("known")
    )
    score = F.round(col("weight") / col("known"), _SCORE_DECIMALS).alias("score")
    with_totals = lookup_join(
        walk_weights.where(col("genres").isNotNull()), total_weights, ["walker"]
    )
    return with_totals.select("walker", "genres", score)


def _prune_candidate_genres(
    artist_genres: DataFrame, genre_counts: DataFrame, n: int
) -> DataFrame:
    """Drop genres that cannot rank in any artist's top ``n``.

    Genres unique to one artist always tie, and ties are broken by name, so only the first ``n`` can qualify.
    """
    with_counts = lookup_join(artist_genres, genre_counts, ["genres"])
    single_artist_genres = top_n_per_group(
        with_counts.where(col("artists") == 1), ["artist_id"], ["genres"], n, "position"
    )
    return (
        with_counts.where(col("artists") > 1)
        .select(artist_genres.columns)
        .union(single_artist_genres.select(artist_genres.columns))
    )


def _most_common_genres(
    artist_genres: DataFrame, genre_counts: DataFrame, n: int
) -> Column:
    """Return an array of the top ``n`` genres, most common first, with their share of artists as ``score``."""
    artist_share = (
        col("artists") / artist_genres.agg(count_distinct("artist_id")).scalar()
    )
    top_genres = genre_counts.orderBy(desc("artists"), "genres").limit(n)
    genre_struct = struct(
        -col("artists"), "genres", F.round(artist_share, _SCORE_DECIMALS).alias("score")
    )
    return (
        top_genres.select(genre_struct.alias("genre"))
        .agg(sort_array(collect_list("genre")))
        .scalar()
    )


def suggest_genres(
    wanted: DataFrame, known_genres: DataFrame, albums: DataFrame, n: int = 3
) -> DataFrame:
    """Return each row of ``wanted`` with the top ``n`` genres for its ``artist_id``; more common genres win ties.

    ``known_genres`` must contain distinct ``id`` and ``genres`` pairs. ``basis`` is ``partners``, or ``catalogue``
    when the walk reaches no artist with known genres and the most common genres are used as a fallback.
    """
    artist_genres = known_genres.select(col("id").alias("artist_id"), "genres")
    genre_counts = materialize(
        group_count(artist_genres, ["genres"], "artists"), "genre-usage"
    )
    with ScratchSpace(wanted.sparkSession, "genre-walk") as scratch:
        credits = scratch.keep(_get_shared_credits(albums)).rows
        walkers = (
            semi_join(credits, wanted, ["artist_id"])
            .select("artist_id", "walker")
            .distinct()
        )
        scores = lookup_join(
            _compute_random_walk_scores(
                walkers,
                _prune_candidate_genres(artist_genres, genre_counts, n),
                credits,
                scratch,
            ),
            genre_counts,
            ["genres"],
        )
        top_genres = top_n_per_group(
            scores,
            ["walker"],
            [desc("score"), desc("artists"), "genres"],
            n,
            "genre_rank",
        )
        ranked = materialize(
            lookup_join(walkers, top_genres, ["walker"]).drop("walker", "artists"),
            "genre-ranks",
        )
    walk_suggestions = ranked.join(wanted, "artist_id").withColumn(
        "basis", lit("partners")
    )
    fallback_suggestions = (
        anti_join(wanted, ranked, ["artist_id"])
        .withColumn("common", _most_common_genres(artist_genres, genre_counts, n))
        .select(*wanted.columns, posexplode("common").alias("position", "guess"))
        .select(
            *wanted.columns,
            (col("position") + 1).alias("genre_rank"),
            "guess.genres",
            "guess.score"
        )
        .withColumn("basis", lit("catalogue"))
    )
    return fallback_suggestions.unionByName(walk_suggestions)


def suggest_for_found_artists(
    responses: DataFrame, stored_artists: DataFrame, albums: DataFrame, n: int = 3
) -> DataFrame:
    """Suggest genres for matched artists that have none in either their latest response or the stored table."""
    latest_artists = materialize(
        get_latest_artists(responses).select("id", "name", "genre_list"),
        "found-artists",
    )
    latest_genres = latest_artists.select(
        "id", explode(array_compact("genre_list")).alias("genres")
    )
    known_genres = materialize(
        stored_artists.select("id", "genres").unionByName(latest_genres).distinct(),
        "known-genres",
    )
    target_artists = anti_join(latest_artists, known_genres, ["id"]).select(
        col("id").alias("artist_id"), "name"
    )
    return suggest_genres(
        materialize(target_artists, "artists-without-genres"), known_genres, albums, n
    )
