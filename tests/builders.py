"""Test data builders for the source tables. All names and values are synthetic."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keywharf.schemas import SOURCE_TABLES


def at(timestamp: str | None) -> dt.datetime | None:
    """Parse an ISO timestamp into a naive datetime."""
    return timestamp and dt.datetime.fromisoformat(timestamp)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Columns omitted from a row are null."""
    declared_schema = SOURCE_TABLES[table_name]
    schema = (
        StructType.fromDDL(declared_schema)
        if isinstance(declared_schema, str)
        else declared_schema
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a source table's schema and the given rows."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_TABLES[table_name]
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_trip(starttime: str | None, **overrides) -> dict:
    """Build a trip row, by default a subscriber's ride from station 72 to station 79."""
    return {
        "starttime": at(starttime),
        "tripduration": 600,
        "start_station_id": 72,
        "start_station_name": "Dock A",
        "end_station_id": 79,
        "bikeid": 1,
        "usertype": "Subscriber",
        **overrides,
    }


def make_station(
    seq: int, station_id: str | None, rental_methods: str | None = "KEY", **overrides
) -> dict:
    """Build a bike station row."""
    return {
        "seq": seq,
        "station_id": station_id,
        "rental_methods": rental_methods,
        **overrides,
    }


def make_response(response_id: int, body: object, run: int = 1, **overrides) -> dict:
    """Build an API response row for the run on October ``run``. JSON-encode ``body`` unless it is a string or null."""
    run_at = dt.datetime(2016, 10, run)
    return {
        "response_id": response_id,
        "run_at": run_at,
        "fetched_at": run_at + dt.timedelta(seconds=response_id),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_search_hit(
    artist_id: str | None, genres: list | None, popularity: int | None = 50, **overrides
) -> dict:
    """Build an artist item for a search response."""
    return {
        "id": artist_id,
        "name": "Echo",
        "genres": genres,
        "followers": {"total": 7},
        "popularity": popularity,
        **overrides,
    }


def make_artist_search(
    response_id: int, term: str | None, *hits: dict | None, run: int = 1, **overrides
) -> dict:
    """Build an artist search response row."""
    body = {"artists": {"items": list(hits)}}
    return (
        make_response(response_id, body, run, search_term=term, item_type="artist")
        | overrides
    )


def make_album_item(
    album_id: str | None, release_date: str | None, *artist_ids: str | None, **overrides
) -> dict:
    """Build an album item, by default a full album available in the target market."""
    return {
        "id": album_id,
        "name": "Duet",
        "total_tracks": 10,
        "release_date": release_date,
        "album_group": "album",
        "markets": ["DE", "US"],
        "artists": [{"id": artist_id} for artist_id in artist_ids],
        **overrides,
    }


def album_page(
    response_id: int,
    artist_id: str | None,
    items: list | None,
    run: int = 1,
    **pagination,
) -> dict:
    """Build a response row for one page of an artist's albums."""
    return make_response(
        response_id, {"items": items, **pagination}, run, requested_artist_id=artist_id
    )


def make_weather_response(
    response_id: int, run: int = 1, point: tuple = (52.5, 13.4), **body_overrides
) -> dict:
    """Build a weather response row for a (lat, lon) point. ``body_overrides`` replace top-level body fields."""
    body = {
        "name": "Northtown",
        "sys": {"country": "DE"},
        "coord": {"lon": 13.41005, "lat": 52.52},
        "dt": 1_700_000_000,
        "weather": [{"main": "Rain"}, {"main": "Mist"}],
        "main": {
            "temp": 2.675,
            "feels_like": -2.675,
            "temp_min": 1.005,
            "temp_max": 4,
            "humidity": 81,
        },
        "wind": {"speed": 3.6},
        **body_overrides,
    }
    return make_response(
        response_id, body, run, requested_lat=point[0], requested_lon=point[1]
    )


def make_artist(
    artist_id: str, genre: str, popularity: int | None = 50, **overrides
) -> dict:
    """Build a stored artist row."""
    return {
        "id": artist_id,
        "name": "Echo",
        "genres": genre,
        "followers_total": 7,
        "popularity": popularity,
        **overrides,
    }


def make_album_credit(
    album_id: str, artist_id: str, release_date_iso: str | None = None, **overrides
) -> dict:
    """Build a stored album row."""
    release_date = release_date_iso and dt.date.fromisoformat(release_date_iso)
    return {
        "id": album_id,
        "artist_id": artist_id,
        "release_date": release_date,
        **overrides,
    }


def make_observation(
    timestamp: str | dt.datetime,
    temp: str | None = "10",
    place: tuple = ("DE", "13.4101", "52.52"),
    **overrides,
) -> dict:
    """Build a stored weather row."""
    return {
        "country_code": place[0],
        "lon": Decimal(place[1]),
        "lat": Decimal(place[2]),
        "dt": at(timestamp) if isinstance(timestamp, str) else timestamp,
        "temp": temp and Decimal(temp),
        **overrides,
    }


def make_message(
    message_id: int, payload: dict | str | None, error: str | None = None, **overrides
) -> dict:
    """Build a producer log row."""
    return {
        "message_id": message_id,
        "topic": "music_data",
        "message_key": payload.get("id") if isinstance(payload, dict) else "a1",
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "sent_at": dt.datetime(2016, 9, 26) + dt.timedelta(minutes=message_id),
        "error": error,
        **overrides,
    }
