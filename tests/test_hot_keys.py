"""Tests that operators which split a hot key across tasks match their naive equivalents."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, zeroifnull

from keywharf.functions.geo import EARTH_RADIUS_KM, point
from keywharf.operators import medians, ordered, proximity
from keywharf.plans.music.catalogue import count_releases_by_year
from keywharf.plans.music.collaborations import find_collaborating_pairs
from keywharf.session import changed_settings
from tests.builders import make_artist, at, make_album_credit, make_df, table
from tests.support import collect_sorted_rows


def sample_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.5 else rng.randrange(40)


@pytest.mark.parametrize("slice_rows", [1, 7, 10**9])
def test_sliced_window_matches_native_window(spark, slice_rows):
    rng = random.Random(1)
    amounts = [None, *range(-50, 50)]
    rows = [
        (sample_skewed_key(rng), rng.choice([None, 1, 2]), n, rng.choice(amounts))
        for n in range(600)
    ]
    df = make_df(spark, "key int, major int, minor int, value int", rows)
    window_functions = {
        "before": ordered.previous_row("value"),
        "total": ordered.sum_preceding(col("value")),
        "greatest": ordered.max_preceding(col("value")),
        "overall": ordered.sum_over_key(col("value")),
    }
    key_window = Window.partitionBy("key").orderBy("major", "minor")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag(struct("value")).over(key_window),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert collect_sorted_rows(
        ordered.sliced_window(
            df, ["key"], ["major", "minor"], window_functions, slice_rows
        )
    ) == collect_sorted_rows(expected_df)


def test_row_positions_are_exact_when_candidate_split_points_exceed_limit(spark):
    df = spark.range(2 * ordered.MAX_SPLIT_POINTS).withColumn("key", col("id") < 0)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 100_000}):
        numbered_df = ordered.sliced_window(
            df, ["key"], ["id"], {"position": ordered.sum_preceding(lit(1))}, 1
        )
    assert numbered_df.where("position = id").count() == 2 * ordered.MAX_SPLIT_POINTS


def test_only_hot_key_is_split_and_slices_stay_below_average_partition_size(spark):
    df = spark.range(90_000).selectExpr("if(id < 30000, -1, id % 600) AS key", "id")
    [(key, boundaries)] = ordered.compute_slice_boundaries(
        df, ["key"], ["id"]
    ).collect()
    assert key == -1
    assert (
        max(np.diff([0, *[boundary.id for boundary in boundaries], 30_000]))
        < 90_000 / 8
    )


@pytest.mark.parametrize("slice_rows", [3, 10**9])
def test_medians_are_exact(spark, slice_rows):
    rng = random.Random(2)
    rows = [
        (sample_skewed_key(rng), rng.choice([None, 5, 2**40, rng.randrange(-99, 99)]))
        for _ in range(500)
    ]
    df = make_df(spark, "key int, value bigint", [*rows, (99, None)])
    groups = {
        key: [v for k, v in rows if k == key and v is not None] for key, _ in rows
    }
    counts = Counter(key for key, _ in rows)
    expected = sorted(
        (key, counts[key], statistics.median(group) if group else None)
        for key, group in groups.items()
    )
    medians_df = medians.count_and_median(
        df, ["key"], "value", min_slice_rows=slice_rows
    )
    assert collect_sorted_rows(medians_df) == [*expected, (99, 1, None)]


@examples(max_examples=100)
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=12))
def test_kth_smallest_matches_sorting_for_every_range(values):
    queries = [
        (s, e, k)
        for s in range(len(values))
        for e in range(s + 1, len(values) + 1)
        for k in range(e - s)
    ]
    actual = medians.kth_smallest(np.array(values), *np.array(queries).T)
    assert list(actual) == [sorted(values[start:end])[k] for start, end, k in queries]


@pytest.mark.parametrize("batch_rows", [13, 10_000])
def test_moving_medians_exclude_current_row(spark, batch_rows):
    rng = random.Random(3)
    radius = dt.timedelta(minutes=5)
    readings = {
        (
            sample_skewed_key(rng),
            at("1970-01-01") + dt.timedelta(minutes=rng.randrange(-150, 150)),
        ): rng.randrange(-3, 9)
        for _ in range(800)
    }
    expected = []
    for (key, time), value in readings.items():
        neighbours = sorted(
            v
            for (k, t), v in readings.items()
            if k == key and t != time and abs(t - time) <= radius
        )
        if neighbours:
            expected.append(
                (
                    key,
                    time,
                    value,
                    len(neighbours),
                    neighbours[(len(neighbours) - 1) // 2],
                    neighbours[len(neighbours) // 2],
                )
            )
    df = make_df(
        spark,
        "key int, time timestamp_ntz, value bigint",
        [(*key_time, value) for key_time, value in readings.items()],
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert collect_sorted_rows(
            medians.with_neighbour_median_bounds(df, ["key"], "time", "value", radius)
        ) == sorted(expected)


def test_only_blocks_around_hot_key_spike_are_evaluated(spark):
    readings_df = spark.range(90 * 1440).selectExpr(
        "0 AS key",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2016-07-01') AS time",
        "if(id = 50000, 300, id % 10) AS value",
    )
    bounds_df = medians.with_neighbour_median_bounds(
        readings_df, ["key"], "time", "value", dt.timedelta(days=1), quiet_span=15
    )
    assert collect_sorted_rows(
        bounds_df.groupBy(col("value") == 300, "neighbours").count()
    ) == [
        (False, 2 * 1440, 3 * 1440 - 1),
        (True, 2 * 1440, 1),
    ]


def test_as_of_join_matches_latest_reading_within_max_age(spark):
    rng = random.Random(4)
    max_age = dt.timedelta(minutes=25)

    def sample_key_time() -> tuple[int, dt.datetime]:
        return sample_skewed_key(rng), at("1970-01-01") + dt.timedelta(
            minutes=rng.randrange(-100, 100)
        )

    readings = {sample_key_time() for _ in range(200)}
    events = [sample_key_time() for _ in range(400)]
    expected = [
        (
            key,
            time,
            max(
                (t for k, t in readings if k == key and time - max_age <= t <= time),
                default=None,
            ),
        )
        for key, time in sorted(events)
    ]
    joined_df = proximity.as_of_join(
        make_df(spark, "key int, time timestamp_ntz", [*events, (None, None)]),
        "time",
        make_df(spark, "key int, read_at timestamp_ntz", list(readings)),
        "read_at",
        ["key"],
        max_age,
    )
    assert collect_sorted_rows(joined_df) == [(None, None, None), *expected]


def test_nearest_site_is_found_at_the_poles_and_across_the_date_line(spark):
    rng = random.Random(5)

    def sample_locations() -> list[tuple[int, float, float]]:
        coords = [(90 - rng.random(), rng.uniform(-180, 180)) for _ in range(30)]
        coords += [
            (rng.uniform(-1, 1), (rng.uniform(-1, 1) % 360) - 180) for _ in range(30)
        ]
        return [(n, *coord) for n, coord in enumerate(coords)]

    def distance_km(a: tuple, b: tuple) -> float:
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a[1:]), map(
            math.radians, b[1:]
        )
        cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
            lat_b
        ) * math.cos(lon_a - lon_b)
        return EARTH_RADIUS_KM * math.acos(cosine)

    def make_points_df(id_col: str, locations: list[tuple]):
        df = make_df(spark, f"{id_col} int, lat double, lon double", locations)
        return df.select(id_col, point(col("lat"), col("lon")).alias("point"))

    origins = sample_locations()
    sites = sample_locations()
    closest = [
        (origin[0], *min((distance_km(origin, site), site[0]) for site in sites))
        for origin in origins
    ]
    nearest_df = proximity.find_nearest_within_radius(
        make_points_df("origin", origins),
        ["origin"],
        make_points_df("site", sites),
        ["site"],
        25,
    )
    assert collect_sorted_rows(nearest_df) == [
        (origin, site) for origin, distance, site in closest if distance <= 25
    ]
    assert 0 < nearest_df.count() < len(origins)


def test_large_album_yields_each_artist_pair_once(spark):
    albums_df = table(
        spark,
        "stored_albums",
        [make_album_credit("big", f"a{n:02d}") for n in range(30)],
    )
    artists_df = table(
        spark,
        "stored_artists",
        [
            make_artist("a00", "rock"),
            make_artist("a00", "ska"),
            make_artist("a01", "ska"),
        ],
    )
    pairs_df = find_collaborating_pairs(albums_df, artists_df, block_credits=4)
    expected = [
        (f"a{a:02d}", f"a{b:02d}", 1, None, int(b == 1))
        for a in range(30)
        for b in range(a + 1, 30)
    ]
    assert collect_sorted_rows(pairs_df) == expected


def test_release_counts_avoid_cartesian_product_of_albums_and_genres(spark):
    size = 60_000
    artist_genres = [make_artist("busy", f"genre {n}") for n in range(size)] + [
        make_artist("guest", g) for g in ("genre 0", "ska")
    ]
    credits = [make_album_credit(f"b{n}", "busy", "2001-01-01") for n in range(size)]
    credits += [
        make_album_credit("b0", "guest", "2001-06-01"),
        make_album_credit("b1", "guest", "1999-01-01"),
    ]
    counts_df = count_releases_by_year(
        table(spark, "stored_artists", artist_genres),
        table(spark, "stored_albums", credits),
    )
    assert collect_sorted_rows(
        counts_df.where("genres IN ('genre 0', 'genre 1', 'ska')")
    ) == [
        ("genre 0", 1999, 1, 1, 1),
        ("genre 0", 2001, size, 2, 1),
        ("genre 1", 2001, size, 1, 1),
        ("ska", 1999, 1, 1, 1),
        ("ska", 2001, 1, 1, 0),
    ]
