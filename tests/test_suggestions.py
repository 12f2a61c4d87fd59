"""Tests for genre suggestions, using a hand-computed case and held-out genres."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from keywharf.concurrency import run_in_parallel
from keywharf.plans.music import suggestions
from keywharf.sources.tables import read_tables
from tests.builders import (
    make_artist,
    make_artist_search,
    make_album_credit,
    make_df,
    make_search_hit,
    table,
)
from tests.support import collect_sorted_rows


def test_suggests_collaborator_genres_with_catalogue_fallback(spark):
    search_hits = [
        make_search_hit("near", []),
        make_search_hit("far", None),
        make_search_hit("lonely", [None]),
        make_search_hit("known", None),
        make_search_hit("styled", ["pop"]),
    ]
    responses_df = table(
        spark,
        "search_responses",
        [make_artist_search(n, "term", hit) for n, hit in enumerate(search_hits)],
    )
    artist_genres = [
        ("known", "rock"),
        ("known", "pop"),
        ("other", "jazz"),
        ("another", "pop"),
    ]
    artists_df = table(
        spark,
        "stored_artists",
        [make_artist(*artist_genre) for artist_genre in artist_genres],
    )
    artists_by_album = {
        "b1": ["near", "known", "styled"],
        "b2": ["far", "guest"],
        "b3": ["guest", "other"],
        "b4": ["lonely"],
    }
    albums_df = table(
        spark,
        "stored_albums",
        [
            make_album_credit(album_id, artist_id)
            for album_id, artist_ids in artists_by_album.items()
            for artist_id in artist_ids
        ],
    )

    suggestions_df = suggestions.suggest_for_found_artists(
        responses_df, artists_df, albums_df, n=2
    )
    assert collect_sorted_rows(
        suggestions_df, "artist_id", "genre_rank", "genres", "score", "basis"
    ) == [
        ("far", 1, "jazz", 1.0, "partners"),
        ("lonely", 1, "pop", 0.75, "catalogue"),
        ("lonely", 2, "jazz", 0.25, "catalogue"),
        ("near", 1, "pop", 1.0, "partners"),
        ("near", 2, "rock", 0.5, "partners"),
    ]


def test_collaborator_with_many_genres_yields_shared_genre_first_then_alphabetical(
    spark,
):
    artist_rows = [
        *[make_artist("eclectic", f"genre {n:03d}") for n in range(500)],
        make_artist("stranger", "genre 499"),
    ]
    albums_df = table(
        spark,
        "stored_albums",
        [make_album_credit("b1", "new"), make_album_credit("b1", "eclectic")],
    )
    targets_df = make_df(spark, "artist_id string", [("new",)])
    suggestions_df = suggestions.suggest_genres(
        targets_df, table(spark, "stored_artists", artist_rows), albums_df
    )
    assert collect_sorted_rows(suggestions_df, "genre_rank", "genres") == [
        (1, "genre 499"),
        (2, "genre 000"),
        (3, "genre 001"),
    ]


def test_album_with_many_artists_avoids_genre_fan_out(spark):
    """A naive per-artist join would produce 10,000 weights per artist, 400 million in total."""
    num_artists = 20_000
    labeled_df = spark.range(num_artists).selectExpr(
        "concat('known', id) AS id", "format_string('genre %05d', id DIV 2) AS genres"
    )
    targets_df = spark.range(num_artists).selectExpr("concat('new', id) AS artist_id")
    albums_df = targets_df.union(labeled_df.select("id")).withColumn("id", lit("crowd"))
    assert collect_sorted_rows(
        suggestions.suggest_genres(targets_df, labeled_df, albums_df, n=2)
        .groupBy("genres", "score")
        .count()
    ) == [
        ("genre 00000", 2 / num_artists, num_artists),
        ("genre 00001", 2 / num_artists, num_artists),
    ]


def test_suggestions_outperform_most_common_genre_baseline_on_holdout(spark, data_root):
    artists_df, albums_df = read_tables(
        spark, str(data_root / "sf0.1"), "stored_artists", "stored_albums"
    )

    def count_correct_predictions(fold: int) -> tuple[int, int]:
        is_holdout = pmod(xxhash64("id"), lit(5)) == fold
        holdout_df = artists_df.where(is_holdout).select(
            col("id").alias("artist_id"), "genres"
        )
        predictions_df = suggestions.suggest_genres(
            holdout_df.select("artist_id").distinct(),
            artists_df.where(~is_holdout),
            albums_df,
            n=1,
        )
        top_genre_count = (
            holdout_df.groupBy("genres").count().agg(F.max("count")).first()[0]
        )
        return (
            predictions_df.join(holdout_df, ["artist_id", "genres"]).count(),
            top_genre_count,
        )

    suggestion_hits, baseline_hits = np.array(
        run_in_parallel(spark, count_correct_predictions, range(5))
    ).T
    assert (suggestion_hits > baseline_hits).all()
    assert suggestion_hits.sum() >= 1.2 * baseline_hits.sum()
