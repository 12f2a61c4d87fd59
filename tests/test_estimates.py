"""Tests that sketch-based estimates stay within their error bounds."""

import math
import random
from collections import defaultdict

from keywharf.plans.trips import estimates
from keywharf.sources.tables import read_table
from tests.builders import table, make_trip
from tests.support import collect_sorted_rows, run_sql

EXACT_BIKE_COUNTS_SQL = """
    SELECT start_station_id, date_trunc('month', starttime)::DATE AS trip_month, count(DISTINCT bikeid) AS bikes
    FROM bike_trips
    WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND bikeid IS NOT NULL
    GROUP BY start_station_id, ROLLUP (trip_month)
"""


def test_bike_counts_are_within_five_percent(spark, data_root):
    folder = data_root / "sf0.1"
    exact_rows = run_sql(EXACT_BIKE_COUNTS_SQL, folder).to_pylist()
    exact = {
        (row["start_station_id"], row["trip_month"]): row["bikes"] for row in exact_rows
    }
    estimates_df = estimates.estimate_bikes_per_station(
        read_table(spark, str(folder), "bike_trips")
    )
    approx = {row[:2]: row[2] for row in estimates_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(
        approx[key] >= 1 and abs(approx[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_bike_seen_in_two_months_counts_once_in_rollup(spark):
    trips = [
        make_trip("2016-07-31"),
        make_trip("2016-08-01"),
        make_trip("2016-09-01", bikeid=None),
        make_trip(None, bikeid=2),
        {},
    ]
    estimates_df = estimates.estimate_bikes_per_station(
        table(spark, "bike_trips", trips)
    )
    assert collect_sorted_rows(
        estimates_df.selectExpr("month(trip_month)", "approx_bikes")
    ) == [(None, 1), (7, 1), (8, 1)]


def test_quantiles_are_observed_durations_within_rank_error(spark):
    rng = random.Random(8)
    durations = defaultdict(list)
    for station, size in enumerate([1, 2, 10, 101, 60_000]):
        durations[station] = sorted(
            rng.choice([rng.randrange(1, 10**6), 2**60 + rng.randrange(99)])
            for _ in range(size)
        )
    trips = [
        make_trip(
            "2016-08-01", start_station_id=station, bikeid=bike, tripduration=seconds
        )
        for station, station_durations in durations.items()
        for bike, seconds in enumerate([*station_durations, 0, -1, None])
    ]
    noise = [*trips[:50], make_trip(None, usertype=None)]
    result_rows = estimates.estimate_duration_quantiles(
        table(spark, "bike_trips", trips + noise)
    ).collect()

    assert len(result_rows) == len(durations)
    for station, _, count, *quantiles in result_rows:
        assert count == len(durations[station]) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((q - 0.005) * count))
            max_rank = math.ceil((q + 0.005) * count)
            assert estimate in durations[station][min_rank - 1 : max_rank]
