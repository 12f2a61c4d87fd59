"""Tests for the loads, the keyed table they write to and the job that runs them."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from keywharf import files
from keywharf.operators.merge import upsert
from keywharf.plans.music.albums import load_albums, write_item_records
from keywharf.plans.music.changes import build_change_feed
from keywharf.plans.weather.load import load_weather, load_valid_runs
from keywharf.plans.weather.observations import (
    weather_increment,
    write_rejected_responses,
)
from keywharf.plans.workflows.jobs import LoadJob
from keywharf.schemas import ALBUMS, ARTISTS, SOURCE_TABLES, WEATHER
from keywharf.sinks.catalog import create_table
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sinks.topics import FolderDestination
from tests.builders import (
    make_album_item,
    album_page,
    make_artist,
    make_artist_search,
    at,
    make_search_hit,
    make_observation,
    make_response,
    table,
    make_weather_response,
)
from tests.support import fail_on_call, collect_sorted_rows

# The truncated response bodies are intentionally malformed.
SOURCE_ROWS = {
    "search_requests": [
        {"search_term": term, "item_type": "artist"}
        for term in ("echo", "echo", "quiet", "nobody")
    ],
    "search_responses": [
        make_artist_search(
            1,
            "echo",
            make_search_hit("a1", ["rock", "folk"], 80),
            make_search_hit("a9", ["pop"]),
        ),
        make_artist_search(2, "quiet", make_search_hit("a2", [])),
        make_artist_search(3, "nobody"),
        make_artist_search(4, "echo", make_search_hit("a3", ["jazz"], None), run=2),
        make_artist_search(5, "echo", run=2, body='{"artists": {"ite'),
        make_artist_search(
            6, "echo", make_search_hit("a4", ["ska"]), run=2, error="HTTP 500"
        ),
    ],
    "album_responses": [
        album_page(
            1,
            "a1",
            [
                make_album_item("b1", "1994", "a1", "a7"),
                make_album_item("b2", "2021-02-30", "a1"),
            ],
        ),
        album_page(
            2,
            "a2",
            [
                make_album_item("b1", "1994-01-01", "a1", "a7"),
                make_album_item("b3", "2001-07"),
            ],
        ),
        make_response(3, '{"items": [{"id": "b4"}', requested_artist_id="a1"),
    ],
    "city_requests": [{"city": "Northtown", "country": "DE"}],
    "geocode_responses": [
        make_response(1, [{"lat": 52.5, "lon": 13.4}], lookup_key="Northtown, DE")
    ],
    "weather_responses": [
        make_weather_response(1),
        make_weather_response(2, run=2, dt=1, wind={"speed": 99.995}),
        make_weather_response(3, run=2, dt=2),
        make_weather_response(4, run=2, dt=2, coord={"lon": 13.41012, "lat": 52.52}),
        make_weather_response(5, run=2, dt=3),
    ],
    "stored_artists": [
        make_artist("a1", "rock", 70),
        make_artist("a1", "punk", 70),
        make_artist("a3", "jazz", 50),
    ],
    "stored_weather": [make_observation("2016-07-01"), make_observation("2016-08-01")],
}

EXPECTED_ARTISTS = [
    ("a1", "folk", 80),
    ("a1", "punk", 70),
    ("a1", "rock", 80),
    ("a3", "jazz", None),
]
EXPECTED_LOAD_SUMMARY = [
    ("albums", 0, 1, 3, 0, 3),
    ("artists", 3, 1, 1, 2, 4),
    ("weather", 2, 3, 2, 0, 4),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: table(spark, name, SOURCE_ROWS.get(name, [])) for name in SOURCE_TABLES
    }


@pytest.fixture
def searches(tables):
    return tables["search_requests"], tables["search_responses"]


@pytest.fixture
def weather_inputs(tables):
    return (
        tables["city_requests"],
        tables["geocode_responses"],
        tables["weather_responses"],
    )


@pytest.fixture
def artists(spark, tables, tmp_path):
    return KeyedTable(spark, str(tmp_path), ARTISTS, tables["stored_artists"])


@pytest.fixture
def weather(spark, tables, tmp_path):
    return KeyedTable(spark, str(tmp_path), WEATHER, tables["stored_weather"])


def test_merge_writes_one_file_per_weekly_partition(spark, tmp_path):
    observations = [
        make_observation(at("2016-07-04") + dt.timedelta(hours=hour))
        for hour in range(14 * 7 * 24)
    ]
    KeyedTable(spark, str(tmp_path), WEATHER).merge(
        table(spark, "stored_weather", observations).repartition(32)
    )
    assert len(list(tmp_path.glob("data/*/period=*/*.parquet"))) == 14


def test_change_feed_is_empty_after_merge(tables, artists):
    artists.merge(
        build_change_feed(tables["search_responses"], tables["stored_artists"])
    )
    assert build_change_feed(tables["search_responses"], artists.read()).isEmpty()


def test_albums_are_loaded_into_a_new_table(spark, tables, searches, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ALBUMS)
    assert load_albums(*searches, tables["album_responses"], target)[:3] == (1, 1, 3)
    assert collect_sorted_rows(target.read(), "id", "artist_id", "release_date") == [
        ("b1", "a1", dt.date(1994, 1, 1)),
        ("b1", "a7", dt.date(1994, 1, 1)),
        ("b2", "a1", None),
    ]


def test_invalid_responses_are_quarantined_with_raw_bodies(spark, tables, tmp_path):
    write_item_records(tables["album_responses"], f"{tmp_path}/items")
    corrupt_df = spark.read.parquet(f"{tmp_path}/items/corrupt=true")
    assert collect_sorted_rows(corrupt_df, "raw_body") == [
        (SOURCE_ROWS["album_responses"][2]["body"],)
    ]
    rejected_df = write_rejected_responses(
        tables["weather_responses"], f"{tmp_path}/weather"
    )
    assert collect_sorted_rows(rejected_df, "response_id", "body") == [
        (row["response_id"], row["body"])
        for row in SOURCE_ROWS["weather_responses"][1:4]
    ]


def test_weather_is_rounded_half_away_from_zero(weather_inputs, weather):
    assert load_weather(*weather_inputs, weather)[:3] == (0, 3, 2)
    location_and_time = (
        "Northtown",
        "DE",
        Decimal("13.4101"),
        Decimal("52.52"),
        at("2023-11-14 22:13:20"),
    )
    readings = (*map(Decimal, ["2.68", "-2.68", "1.01", "4"]), 81, Decimal("3.6"))
    assert collect_sorted_rows(weather.read())[-1] == (
        *location_and_time,
        "Rain, Mist",
        *readings,
    )


def test_numbers_round_from_exact_decimals_and_out_of_range_values_overflow(spark):
    response = make_weather_response(1)
    responses = [
        response
        | {
            "body": response["body"].replace(
                '"temp": 2.675', '"temp": 2.67499999999999999999'
            )
        },
        response
        | {
            "response_id": 2,
            "body": response["body"].replace('"temp": 2.675', '"temp": 1e400'),
        },
        make_weather_response(3, dt=2**62),
        make_weather_response(4, main={"humidity": 2**31}),
    ]
    actual = collect_sorted_rows(
        weather_increment(table(spark, "weather_responses", responses)),
        "response_id",
        "reason",
        "temp",
    )
    assert actual == [
        (1, None, Decimal("2.67")),
        (2, "overflow", None),
        (3, "overflow", Decimal("2.68")),
        (4, "overflow", None),
    ]


def test_run_with_invalid_row_leaves_table_unchanged(weather_inputs, weather):
    assert [
        row[1:]
        for row in collect_sorted_rows(load_valid_runs(*weather_inputs, weather).rows)
    ] == [
        (1, 0, True, 1, 0, 3, None),
        (4, 3, False, 0, 0, 3, ["overflow", "repeated_key"]),
    ]
    assert collect_sorted_rows(weather.read().selectExpr("year(dt)")) == [
        (2016,),
        (2016,),
        (2023,),
    ]


def test_merge_rewrites_only_affected_partitions_and_retains_old_versions(
    spark, weather
):
    weather.merge(table(spark, "stored_weather", []))
    initial_folders = weather.folders()
    weather.merge(
        table(
            spark,
            "stored_weather",
            [make_observation("2016-08-01", "11"), make_observation("2016-08-02")],
        )
    )

    assert weather.folders()["2016-06-27"] == initial_folders["2016-06-27"]
    assert weather.superseded_folders() == [initial_folders["2016-08-01"]]
    assert (weather.read(version=1).count(), weather.read().count()) == (2, 3)


def test_upsert_does_not_rewrite_unchanged_partitions(spark, weather):
    unchanged = make_observation("2016-07-01") | {"humidity": None}
    updated = make_observation("2016-08-01") | {"temp": None}
    weeks = ["2016-06-27", "2016-08-01", "2016-09-05"]
    weather.upsert_changes(table(spark, "stored_weather", [unchanged]), weeks)
    initial_folders = weather.folders()
    weather.upsert_changes(
        table(
            spark,
            "stored_weather",
            [unchanged, updated, make_observation("2016-09-05")],
        ),
        weeks,
    )

    assert weather.superseded_folders() == [initial_folders["2016-08-01"]]
    expected = [
        (at("2016-07-01"), 10),
        (at("2016-08-01"), None),
        (at("2016-09-05"), 10),
    ]
    assert collect_sorted_rows(weather.read(), "dt", "temp") == expected


def test_first_merge_copies_unaffected_partitions_without_joining_them(spark, weather):
    joined_rows = []

    def upsert_spy(target_df, increment_df, keys):
        joined_rows.extend(collect_sorted_rows(target_df, "dt"))
        return upsert(target_df, increment_df, keys)

    weather.merge(
        table(spark, "stored_weather", [make_observation("2016-08-01", "11")]),
        upsert_spy,
    )
    assert joined_rows == [(at("2016-08-01"),)]
    assert collect_sorted_rows(weather.read(), "dt", "temp") == [
        (at("2016-07-01"), 10),
        (at("2016-08-01"), 11),
    ]


def test_table_rejects_mismatched_definition_and_concurrent_write(
    spark, tables, artists
):
    artists.create_if_absent()
    with pytest.raises(ValueError, match="holds"):
        KeyedTable(spark, artists.path, ALBUMS).create_if_absent()

    def simulate_concurrent_write(target_df, _increment_df, _keys):
        artists.merge(tables["stored_artists"])
        return target_df

    with pytest.raises(FileExistsError, match="another job"):
        artists.merge(tables["stored_artists"], simulate_concurrent_write)


def test_catalog_table_is_created_once_and_enforces_char_length(spark, tmp_path):
    def insert(country: str) -> str:
        name = create_table(spark, ["observed"], WEATHER, f"{tmp_path}/it's here")
        table(
            spark,
            "stored_weather",
            [make_observation("2016-08-01", place=(country, "0", "0"))],
        ).write.insertInto(name)
        return name

    insert("D")
    assert collect_sorted_rows(spark.table(insert("JP")), "country_code") == [
        ("D ",),
        ("JP",),
    ]
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        insert("DEU")


def test_job_retries_twice_and_resumes_on_restart(spark, tables, tmp_path):
    job = LoadJob(spark, tables, str(tmp_path), "today")
    with fail_on_call(KeyedTable, "merge", 1, 3, 4, 5) as merge_calls, pytest.raises(
        OSError, match="stopped"
    ):
        job.run()
    assert len(merge_calls) == 5
    assert job.progress.is_done("artists") and not Path(tmp_path, "weather").exists()

    job.run()
    assert job.target("artists").version == 1
    assert collect_sorted_rows(job.account()) == EXPECTED_LOAD_SUMMARY


def test_load_summary_is_correct_after_failure_between_merge_and_marker(
    spark, tables, searches, tmp_path
):
    job = LoadJob(spark, tables, str(tmp_path), "today", retries=0)
    with fail_on_call(files, "write_marker", 4), pytest.raises(
        OSError, match="stopped"
    ):
        job.run(["artists"])
    assert job.target("artists").version == 1 and not job.progress.is_done("artists")
    job.run(["artists"])
    assert collect_sorted_rows(job.account(["artists"])) == [EXPECTED_LOAD_SUMMARY[1]]


def test_publish_waits_for_load_and_retries_without_reloading(spark, tables, tmp_path):
    job = LoadJob(spark, tables, str(tmp_path), "today")
    topic = FolderDestination(f"{tmp_path}/topic")
    with pytest.raises(TimeoutError):
        job.publish_artists(topic, wait_seconds=0.1)
    assert not Path(topic.path).exists()

    job.run(["artists"])
    with fail_on_call(FolderDestination, "send", 1, 2):
        assert job.publish_artists(topic) == (4, 4, 0)
    assert (topic.read(spark).count(), job.target("artists").version) == (4, 1)


def test_job_id_with_path_traversal_is_rejected(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="path segment"):
        LoadJob(spark, tables, str(tmp_path), "../elsewhere").run()
    assert not list(tmp_path.iterdir())
