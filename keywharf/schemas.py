"""Schemas for the source tables, response bodies and keyed target tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Self

from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class TimePartitioning(NamedTuple):
    """Time-based partitioning, with one directory per ``unit`` of ``column``."""

    column: str
    unit: Literal["day", "week", "month"]


@dataclass(frozen=True)
class TableSpec:
    """A table's column types, primary key and optional time partitioning.

    The partition column must be part of the key, so that rows never move between partitions.
    """

    name: str
    types: Mapping[str, DataType]
    keys: tuple[str, ...]
    period: TimePartitioning | None = None

    def __post_init__(self) -> None:
        if not self.keys or not set(self.keys) <= set(self.types):
            raise ValueError(
                f"the key of {self.name} must be made of its columns, not {self.keys}"
            )
        if self.period and self.period.column not in self.keys:
            raise ValueError(
                f"{self.name} cannot be divided by {self.period.column}: it is not in the key"
            )

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.types if name not in self.keys]

    @property
    def schema(self) -> StructType:
        """The storage schema, with ``CharType`` columns mapped to ``StringType``."""
        return StructType(
            [
                StructField(
                    name, StringType() if isinstance(data_type, CharType) else data_type
                )
                for name, data_type in self.types.items()
            ]
        )

    def with_column(self, name: str, data_type: DataType) -> Self:
        """Return a copy of this spec with the given column added."""
        return replace(self, types={**self.types, name: data_type})


ARTISTS = TableSpec(
    "artists",
    {
        "id": StringType(),
        "name": StringType(),
        "genres": StringType(),
        "followers_total": LongType(),
        "popularity": IntegerType(),
    },
    keys=("id", "genres"),
)

ALBUMS = TableSpec(
    "albums",
    {
        "id": StringType(),
        "name": StringType(),
        "total_tracks": IntegerType(),
        "release_date": DateType(),
        "artist_id": StringType(),
    },
    keys=("id", "artist_id"),
)

LOCATION_KEY = ("country_code", "lon", "lat")

WEATHER = TableSpec(
    "weather",
    {
        "city_name": StringType(),
        "country_code": CharType(2),
        "lon": DecimalType(8, 4),
        "lat": DecimalType(8, 4),
        "dt": TimestampNTZType(),
        "weather_desc": StringType(),
        "temp": DecimalType(5, 2),
        "temp_feels_like": DecimalType(5, 2),
        "temp_min": DecimalType(5, 2),
        "temp_max": DecimalType(5, 2),
        "humidity": IntegerType(),
        "wind_speed": DecimalType(4, 2),
    },
    keys=(*LOCATION_KEY, "dt"),
    period=TimePartitioning("dt", "week"),
)

# Target table specs, keyed by the names that jobs use to read them.
STORED_TABLES = {f"stored_{spec.name}": spec for spec in (ARTISTS, ALBUMS, WEATHER)}

ARTIST_SEARCH_BODY_SCHEMA = """struct<artists: struct<items: array<struct<
    id: string, name: string, genres: array<string>, followers: struct<total: bigint>, popularity: int>>>>"""

SEARCH_RESULT_SCHEMA = "struct<items: array<struct<id: string, name: string>>>"

ALBUM_PAGE_BODY_SCHEMA = """struct<
    items: array<struct<
        id: string, name: string, total_tracks: int, release_date: string, album_group: string,
        markets: array<string>, artists: array<struct<id: string>>>>,
    limit: int, offset: int, total: int>"""

GEOCODE_BODY_SCHEMA = "array<struct<name: string, country: string, state: string, lat: double, lon: double>>"

_WEATHER_BODY_SCHEMA_TEMPLATE = """struct<
    name: string,
    sys: struct<country: string>,
    coord: struct<lon: {number}, lat: {number}>,
    dt: bigint,
    weather: array<struct<main: string, description: string>>,
    main: struct<temp: {number}, feels_like: {number}, temp_min: {number}, temp_max: {number},
                 humidity: {whole}>,
    wind: struct<speed: {number}, deg: {whole}>>"""

WEATHER_BODY_SCHEMA = _WEATHER_BODY_SCHEMA_TEMPLATE.format(number="double", whole="int")

# Variant preserves the original digits, so casting to decimal avoids a lossy conversion through double.
EXACT_WEATHER_BODY_SCHEMA = _WEATHER_BODY_SCHEMA_TEMPLATE.format(
    number="variant", whole="bigint"
)


def _build_response_log_schema(request_columns: str) -> str:
    return (
        "response_id bigint, run_at timestamp_ntz, fetched_at timestamp_ntz, "
        f"{request_columns}, body string, error string"
    )


SOURCE_TABLES: Mapping[str, StructType | str] = {
    "bike_trips": """
        starttime timestamp_ntz, stoptime timestamp_ntz, tripduration bigint,
        start_station_id bigint, start_station_name string, end_station_id bigint, end_station_name string,
        bikeid bigint, usertype string, birth_year int, load_date date""",
    "bike_stations": """
        seq bigint, station_id string, name string, latitude double, longitude double,
        rental_methods string, capacity int""",
    "search_requests": "search_term string, item_type string",
    "city_requests": "city string, country string",
    "search_responses": _build_response_log_schema(
        "search_term string, item_type string"
    ),
    "album_responses": _build_response_log_schema("requested_artist_id string"),
    "geocode_responses": _build_response_log_schema("lookup_key string"),
    "weather_responses": _build_response_log_schema(
        "requested_lat double, requested_lon double"
    ),
    **{name: spec.schema for name, spec in STORED_TABLES.items()},
    "sent_messages": """
        message_id bigint, topic string, message_key string, payload string,
        sent_at timestamp_ntz, acked_at timestamp_ntz, error string""",
}
