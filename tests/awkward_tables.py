"""A small synthetic dataset covering all source tables, in which nearly every row is an edge case.

The malformed response bodies and payloads are intentional.
"""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from keywharf.schemas import SOURCE_TABLES
from tests.builders import (
    make_album_item,
    album_page,
    make_arrow_table,
    make_artist,
    make_artist_search,
    at,
    make_album_credit,
    make_search_hit,
    make_message,
    make_observation,
    make_response,
    make_station,
    make_trip,
    make_weather_response,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "#hash",
    "É",
    "😀",
    "～",
]

MALFORMED_BODIES = [
    None,
    "",
    "  ",
    "<html>Back soon</html>",
    "null",
    "7",
    '{"items": [{"id": "b9"}',
    "{} {}",
    "{}, {}",
    "{'a': 1}",
]

RELEASE_DATES = [
    "1987",
    "1987-06",
    "2020-02-29",
    "\t 1987\n",
    " 1987-06 ",
    "2021-02-30",
    "1987-13",
    "0000",
    "0001",
    "1582-10-10",
    "9999-12-31",
    "1987-6-3",
    "1987-06-03T10",
    "١٩٨٧",
    "19 87",
    "",
    None,
]

DATE_LINE_LOCATION = ("FJ", "-179.99", "-16.5")
HOME_LOCATION = ("DE", "13.4101", "52.52")


def _trips() -> list[dict]:
    late_load = {"load_date": dt.date(2016, 9, 1)}
    return [
        *[make_trip("2016-08-01 00:00")] * 3,
        make_trip("2016-08-01 00:00", birth_year=1980),
        make_trip("2016-08-01 00:00", **late_load),
        make_trip(
            "2016-08-01 00:00",
            stoptime=at("2016-08-01 00:10"),
            end_station_id=None,
            tripduration=0,
        ),
        make_trip("2016-08-01 03:00", load_date=dt.date(2016, 8, 31), tripduration=601),
        make_trip(
            "2016-08-01 03:00:00.000001",
            stoptime=at("2016-07-31 23:00"),
            tripduration=-3,
        ),
        make_trip(
            "2016-08-31 23:59:59.999999",
            start_station_id=99,
            start_station_name="Dock C",
            **late_load,
        ),
        make_trip(
            "2016-09-01 00:00",
            start_station_id=79,
            end_station_id=79,
            tripduration=2**53 + 1,
        ),
        make_trip("2016-07-31 23:59:59", start_station_id=172, bikeid=None),
        make_trip(
            "2016-08-02 10:00",
            start_station_id=None,
            start_station_name="Dock D",
            bikeid=2,
        ),
        make_trip("2016-08-02 11:00", usertype=None, bikeid=2, **late_load),
        make_trip(
            "2016-08-01 01:00",
            start_station_id=5_000_000_001,
            end_station_id=80,
            bikeid=3,
        ),
        make_trip(
            "2016-08-01 01:00",
            start_station_id=80,
            end_station_id=81,
            bikeid=3,
            tripduration=None,
        ),
        make_trip("2016-08-01 01:00", start_station_id=82, bikeid=4),
        make_trip("2016-03-13 02:30", stoptime=at("2016-11-06 01:30"), bikeid=4),
        make_trip("1969-12-31 23:59:59.5", start_station_id=82, bikeid=4),
        make_trip(None, bikeid=5),
        {},
        {},
        *[
            make_trip(
                "2016-08-03 12:00", start_station_name=text, usertype=text, bikeid=6
            )
            for text in EDGE_CASE_STRINGS
        ],
        *[
            make_trip(
                "2016-08-04 12:00",
                start_station_id=81,
                start_station_name=text,
                bikeid=7,
            )
            for text in EDGE_CASE_STRINGS
        ],
    ]


def _stations() -> list[dict]:
    return [
        make_station(2, "72", "KEY"),
        make_station(1, "72", "KEY, CARD", latitude=52.5, longitude=13.4),
        make_station(3, "79", None, latitude=52.6, longitude=13.3),
        make_station(4, "79", "CARD"),
        make_station(5, None),
        make_station(6, "ab-12"),
        make_station(7, "0172"),
        make_station(8, "172.0"),
        make_station(9, "5000000001", "", latitude=-16.5, longitude=179.99),
        make_station(10, "80", "not_defined", latitude=91.0, longitude=13.4),
        make_station(11, "81", latitude=float("nan"), longitude=13.4),
        make_station(12, "82", latitude=0.0, longitude=0.0),
    ]


def _searches() -> list[dict]:
    track_body = {
        "took": 3,
        "tracks": {"items": [{"id": "t1"}, {"id": "t2", "name": "B"}, {"id": "t3"}]},
    }
    return [
        make_artist_search(
            1,
            "echo",
            make_search_hit(
                "a1", ["rock", "folk", "rock"], 80, followers={"total": 3_000_000_000}
            ),
            make_search_hit("a9", ["pop"]),
        ),
        make_artist_search(2, "quiet", make_search_hit("a2", [])),
        make_artist_search(3, "nobody"),
        make_artist_search(4, "Echo", make_search_hit("a1", ["rock", None], 81)),
        make_artist_search(
            5,
            "echo",
            make_search_hit("a1", ["rock"], None, name=None, followers=None),
            run=2,
        ),
        make_artist_search(6, "echo", make_search_hit("a3", None), run=3),
        make_artist_search(7, "echo", make_search_hit("a1", ["rock "], 80), run=4),
        make_artist_search(
            8, "echo", make_search_hit("a4", ["ska"]), run=4, error="HTTP 500"
        ),
        make_artist_search(9, "unlisted", make_search_hit("a5", ["ska"])),
        make_artist_search(10, None, make_search_hit("a6", ["ska"])),
        make_artist_search(11, "quiet", make_search_hit(None, ["ska"]), run=2),
        make_artist_search(12, "quiet", run=3),
        make_response(13, track_body, search_term="echo", item_type="track"),
        make_response(
            14,
            {"podcasts": {"items": [{"id": "p1"}]}},
            search_term="echo",
            item_type="podcast",
        ),
        make_response(15, track_body, search_term="echo", item_type="album"),
        make_response(16, track_body, search_term="echo"),
        make_response(17, {"artists": None}, search_term="nobody", item_type="artist"),
        make_response(18, {}, search_term="nobody", item_type="artist"),
        *[
            make_artist_search(20 + n, "broken", body=body)
            for n, body in enumerate([*MALFORMED_BODIES, "[]"])
        ],
    ]


def _album_pages() -> list[dict]:
    filler_items = [make_album_item("b0", "2000", "a1", album_group="single")]
    return [
        album_page(
            1,
            "a1",
            [
                make_album_item("b1", "1994", "a1", "a7"),
                make_album_item("b2", "2021-02-30", "a1", total_tracks=None),
            ],
        ),
        album_page(
            2,
            "a2",
            [
                make_album_item("b1", "1994-01-01", "a1", "a7", "a7"),
                make_album_item("b3", "2001-07"),
            ],
        ),
        album_page(
            3,
            "a1",
            [
                make_album_item("b4", "2001", "a1"),
                make_album_item("b4", "2001", "a1", name="Other"),
            ],
        ),
        album_page(
            4,
            "a1",
            [
                make_album_item("b5", "2001", "a1", markets=["us", None]),
                make_album_item("b6", "2001", "a1", markets=None),
            ],
        ),
        album_page(
            5,
            "a1",
            [
                make_album_item(None, "2001", "a1"),
                make_album_item("b7", None, None, "a1"),
                {},
            ],
            run=2,
        ),
        album_page(6, "a1", [make_album_item("b8", "2001", "a1")], run=3),
        album_page(
            7,
            "a5",
            [
                make_album_item(f"d{n}", date, "a5")
                for n, date in enumerate(RELEASE_DATES)
            ],
        ),
        album_page(8, None, filler_items, total=9),
        album_page(9, "holes", filler_items * 3, total=12),
        album_page(10, "holes", filler_items * 3, offset=2, total=11),
        album_page(11, "holes", filler_items * 5, offset=9),
        album_page(12, "holes", [], offset=7),
        album_page(13, "holes", filler_items * 4, run=2, offset=5, total=12),
        album_page(14, "early", filler_items * 3, offset=-2, total=2),
        album_page(15, "none", None, total=1),
        album_page(16, "whole", filler_items * 2, offset=None, total=2),
        *[
            make_response(20 + n, body, requested_artist_id="a2")
            for n, body in enumerate(MALFORMED_BODIES)
        ],
    ]


def _geocodes() -> list[dict]:
    northtown = {"name": "Northtown", "country": "DE", "lat": 52.5, "lon": 13.4}
    return [
        make_response(1, [northtown | {"lat": 1.0}], lookup_key="Northtown, DE"),
        make_response(
            2,
            [northtown, *[northtown | {"state": "S", "lat": n} for n in range(6)]],
            lookup_key="Northtown, DE",
        ),
        make_response(3, [], lookup_key="Northtown, DE", error="timeout"),
        make_response(4, northtown, lookup_key="Northtown, DE"),
        make_response(5, [northtown], lookup_key="North, town, DE"),
        make_response(6, [northtown | {"lat": 1.0}], lookup_key="Gone, DE"),
        make_response(7, [], lookup_key="Gone, DE"),
        make_response(8, [{}], lookup_key="Blank, DE"),
        make_response(9, [northtown | {"lat": 1.0}]),
        *[
            make_response(20 + n, body, lookup_key="Blank, DE")
            for n, body in enumerate(MALFORMED_BODIES)
        ],
    ]


def _weather_calls() -> list[dict]:
    stored_timestamp = 1_470_009_600
    return [
        make_weather_response(1),
        make_weather_response(2, dt=0, weather=None, wind=None, sys={"country": "J"}),
        make_weather_response(
            3,
            dt=stored_timestamp,
            weather=[{"main": None}, None, {"main": ""}, {"main": "Fog"}],
            wind={"speed": 99.994},
        ),
        make_weather_response(
            4, run=2, dt=1, wind={"speed": 99.995}, sys={"country": "DEU"}
        ),
        make_weather_response(5, run=2, dt=2, sys={"country": "DE "}),
        make_weather_response(6, run=2, dt=None),
        make_weather_response(7, run=2, dt=3),
        make_weather_response(8, run=2, dt=3, coord={"lon": 13.41012, "lat": 52.52}),
        make_weather_response(9, run=2, dt=4, main={"temp": 1e30}),
        make_weather_response(10, run=2, dt=4, main={"temp": None, "humidity": None}),
        make_weather_response(
            11, run=3, dt=1_457_836_200, sys={"country": ""}, weather=[]
        ),
        make_weather_response(12, run=3, dt=4, name=None),
        make_weather_response(13, run=4, point=(1.0, 13.4), dt=-5),
        make_weather_response(14, run=4, point=(None, None), dt=6),
        make_weather_response(15, run=5, dt=7) | {"error": "HTTP 429"},
        make_weather_response(16, run=6, name="Later run, lower id"),
        make_weather_response(17, run=5, name="Earlier run, higher id"),
        make_weather_response(18, run=7) | {"body": "{}"},
        *[
            make_weather_response(20 + n) | {"body": body}
            for n, body in enumerate(MALFORMED_BODIES)
        ],
    ]


def _stored_weather() -> list[dict]:
    descriptions = [
        "Rain",
        "Rain, Mist, Rain",
        "Mist",
        "",
        None,
        "Rain,Mist",
        ", Rain",
        "Rain",
        "rain",
        "Rain",
    ]
    temps = ["10", "10.01", "25.01", "283.15", None, "-5.01", "10", "25", "10", "10"]
    start = at("2016-08-01 00:00")
    return [
        *[
            make_observation(
                start + dt.timedelta(hours=6 * n),
                temp,
                weather_desc=description,
                wind_speed=Decimal(n),
            )
            for n, (temp, description) in enumerate(
                zip(temps, descriptions, strict=True)
            )
        ],
        make_observation(
            "2016-08-03 12:00:00.000001", weather_desc="Rain", city_name='"Q" \\ é\n'
        ),
        make_observation("2016-03-12 20:30", "-0.01"),
        make_observation("2016-03-13 02:30", "-0.02"),
        make_observation("2016-03-13 03:00", "-0.01"),
        make_observation("2016-08-01 00:30", "30", DATE_LINE_LOCATION),
        make_observation("2016-08-02 12:00:00.000001", None, DATE_LINE_LOCATION),
        make_observation("1969-12-31 21:00", "1", ("ZZ", "-0.1", "0")),
        make_observation("2016-08-01 00:00", "2", ("ZZ", "0.1", "0")),
        make_observation("2016-08-02 12:00", "3", ("ZZ", "373.4", "52.5")),
    ]


def _messages() -> list[dict]:
    rock_artist = make_artist("a1", "rock", 70)
    jazz_artist = make_artist("a3", "jazz")
    return [
        *[make_message(1, rock_artist)] * 2,
        *[make_message(2, rock_artist | {"popularity": 1}, "queue full")] * 2,
        make_message(3, rock_artist | {"popularity": 2}, ""),
        make_message(4, jazz_artist, "queue full"),
        make_message(5, {"id": "a3", "genres": "jazz"}, message_key=None),
        make_message(
            6, make_artist("a8", "ska"), sent_at=at("2016-03-13 02:34:59.999999")
        ),
        make_message(7, make_artist("a8", "ska", 9), sent_at=at("2016-03-13 02:35")),
        make_message(8, jazz_artist, topic="Music_data"),
        make_message(9, {"id": "a1"}),
        make_message(10, json.dumps([rock_artist])),
        *[
            make_message(20 + n, body, None if n % 2 else "timeout")
            for n, body in enumerate(MALFORMED_BODIES)
        ],
    ]


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Build the edge-case rows for every source table, keyed by table name."""
    artist_terms = [
        "echo",
        "echo",
        "Echo",
        "quiet",
        "nobody",
        "broken",
        "never asked",
        None,
    ]
    other_types = ["track", "album", "podcast", "Artist", None]
    cities = [
        "Northtown",
        "Northtown",
        "North, town",
        "Gone",
        "Blank",
        " Unknown",
        "😀",
        None,
    ]
    return {
        "bike_trips": _trips(),
        "bike_stations": _stations(),
        "search_requests": [
            *[{"search_term": term, "item_type": "artist"} for term in artist_terms],
            *[
                {"search_term": "echo", "item_type": item_type}
                for item_type in other_types
            ],
        ],
        "city_requests": [
            *[{"city": city, "country": "DE"} for city in cities],
            {"city": "North", "country": "town, DE"},
            {},
        ],
        "search_responses": _searches(),
        "album_responses": _album_pages(),
        "geocode_responses": _geocodes(),
        "weather_responses": _weather_calls(),
        "stored_artists": [
            make_artist("a1", "rock", 70),
            make_artist("a1", "punk", None, followers_total=None),
            make_artist("a2", "rock", 70, followers_total=2**40),
            make_artist("a3", "jazz"),
            make_artist("A3", "Jazz, Free", name=None),
            *[make_artist("a7", text, name=text) for text in EDGE_CASE_STRINGS],
            *[make_artist(text, "rock", 70) for text in EDGE_CASE_STRINGS],
        ],
        "stored_albums": [
            make_album_credit(
                "b1", "a1", "1990-01-01", name="Old", total_tracks=2**31 - 1
            ),
            make_album_credit("b1", "a2", "1650-01-01"),
            make_album_credit("b1", "guest"),
            make_album_credit("b4", "a1", "1990-12-31", total_tracks=2**31 - 1),
            make_album_credit("b4", "a2", "1990-06-01"),
            make_album_credit("B4", "a3"),
            *[
                make_album_credit("b9", text, "2001-01-01", name=text)
                for text in EDGE_CASE_STRINGS
            ],
        ],
        "stored_weather": _stored_weather(),
        "sent_messages": _messages(),
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write every source table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table_name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return folder
