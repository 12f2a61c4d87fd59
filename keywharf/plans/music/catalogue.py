"""Summaries of the stored catalogue by genre and by artist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    lit,
    min_by,
    sort_array,
    struct,
    year,
    zeroifnull,
)

from keywharf.operators.counting import group_count
from keywharf.operators.dedupe import top_n_per_group
from keywharf.operators.joins import lookup_join
from keywharf.operators.medians import count_and_median
from keywharf.operators.nested import union_all
from keywharf.workspace import materialize

# An album's rows may have conflicting release dates, in which case it is counted in each of those years.
_RELEASE_KEY = ("album_id", "release_year")


def summarise_genres(artists: DataFrame) -> DataFrame:
    """Aggregate artist counts, followers and popularity by genre. An artist counts fully in each of its genres."""
    totals = (
        lookup_join(artists, group_count(artists, ["id"], "genres_of_artist"), ["id"])
        .groupBy("genres")
        .agg(
            count("*").alias("artist_count"),
            count_if(col("genres_of_artist") == 1).alias("sole_genre_artists"),
            F.sum("followers_total").alias("followers_sum"),
            avg("popularity").alias("mean_popularity"),
        )
    )
    medians = count_and_median(
        artists, ["genres"], "followers_total"
    ).withColumnRenamed("median", "median_followers")
    return totals.join(medians, "genres", "left").select(
        "genres",
        "artist_count",
        "sole_genre_artists",
        "followers_sum",
        "median_followers",
        "mean_popularity",
    )


def get_top_artists(artists: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most popular artists per genre, breaking ties by most followers, then lowest id."""
    order_by = [desc_nulls_last("popularity"), desc_nulls_last("followers_total"), "id"]
    ranked = top_n_per_group(artists, ["genres"], order_by, n, "artist_rank")
    return ranked.select(
        "genres", "artist_rank", "id", "name", "popularity", "followers_total"
    )


def summarise_discographies(artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Build one profile per stored or credited artist. Both tables are aggregated first to avoid join fan-out."""
    followers_desc = struct(
        col("followers_total").isNull(), bitwise_not("followers_total"), "genres"
    )
    artist_profiles = artists.groupBy(col("id").alias("artist_id")).agg(
        min_by(struct("name", "followers_total"), followers_desc).alias("best"),
        sort_array(collect_list("genres")).alias("genre_list"),
    )
    album_stats = albums.groupBy("artist_id").agg(
        count("*").alias("album_count"),
        F.sum("total_tracks").alias("track_sum"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    return artist_profiles.join(album_stats, "artist_id", "full").select(
        "artist_id",
        col("genre_list").isNotNull().alias("is_stored"),
        "best.*",
        coalesce("genre_list", array()).alias("genre_list"),
        zeroifnull("album_count").alias("album_count"),
        "track_sum",
        "first_release",
        "last_release",
    )


def _get_dated_credits(albums: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Return stored artists' dated credits, each with its release's ``lead``: the artist with the most genres."""
    dated_credits = albums.where(col("release_date").isNotNull()).select(
        col("id").alias("album_id"),
        "artist_id",
        year("release_date").alias("release_year"),
    )
    credits = lookup_join(
        dated_credits,
        group_count(artist_genres, ["artist_id"], "genre_count"),
        ["artist_id"],
    )
    leads = credits.groupBy(*_RELEASE_KEY).agg(
        F.max(struct("genre_count", "artist_id"))["artist_id"].alias("lead")
    )
    return lookup_join(credits, leads, _RELEASE_KEY).drop("genre_count")


def count_releases_by_year(artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Count albums, releasing artists and debuts per genre and year. A shared album counts once in each genre.

    Albums are aggregated by lead artist and year before joining to that artist's genres, which avoids an
    album-by-genre fan-out. Only the additional genres contributed by guest artists are expanded per album.
    """
    artist_genres = artists.select(col("id").alias("artist_id"), "genres")
    credits = materialize(_get_dated_credits(albums, artist_genres), "dated-credits")
    is_lead = col("artist_id") == col("lead")
    artist_years = (
        credits.groupBy("artist_id", "release_year")
        .agg(count_if(is_lead).alias("albums"))
        .withColumn(
            "is_debut",
            col("release_year")
            == F.min("release_year").over(Window.partitionBy("artist_id")),
        )
    )
    guest_genres = lookup_join(credits.where(~is_lead), artist_genres, ["artist_id"])
    guest_only_genres = (
        lookup_join(
            guest_genres,
            artist_genres,
            {"artist_id": col("lead"), "genres": col("genres")},
            "left_anti",
        )
        .select(*_RELEASE_KEY, "genres", lit(1).alias("albums"))
        .distinct()
    )
    return (
        union_all(
            [lookup_join(artist_genres, artist_years, ["artist_id"]), guest_only_genres]
        )
        .groupBy("genres", "release_year")
        .agg(
            F.sum("albums").alias("album_count"),
            count("artist_id").alias("artist_count"),
            count_if("is_debut").alias("debut_artists"),
        )
    )
