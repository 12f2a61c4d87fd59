"""Steps of the trips report, load and publish jobs, each run in isolation against a directory of tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from keywharf.functions import arrays, dates, keys
from keywharf.operators import (
    columns,
    counting,
    dedupe,
    filters,
    joins,
    merge,
    messages,
    nested,
)
from keywharf.plans.messages.publish import ARTISTS_TOPIC
from keywharf.plans.music import albums, search
from keywharf.plans.trips import report, stations
from keywharf.plans.trips.queries import REPORT_MONTH
from keywharf.plans.weather import geocoding, observations
from keywharf.plans.weather.queries import LOAD_INPUTS
from keywharf.schemas import ALBUMS, ARTIST_SEARCH_BODY_SCHEMA, ARTISTS, WEATHER
from keywharf.sinks import catalog, datasets
from keywharf.sinks.topics import FolderDestination
from keywharf.sources import tables
from keywharf.sources.responses import parse_usable_responses
from keywharf.sources.tables import Source, read_table, read_tables
from keywharf.workspace import make_unique_path


def _read_album_items(spark: SparkSession, source: Source) -> DataFrame:
    return albums.extract_album_items(read_table(spark, source, "album_responses"))


def _read_first_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``response_id`` and the nested first ``hit`` for each artist search that has one."""
    searches = read_table(spark, source, "search_responses").where(
        search.is_artist_search()
    )
    hit = arrays.first_or_null(col("answer.artists.items")).alias("hit")
    return (
        parse_usable_responses(searches, ARTIST_SEARCH_BODY_SCHEMA)
        .select("response_id", hit)
        .where(col("hit").isNotNull())
    )


def _read_flattened_weather(spark: SparkSession, source: Source) -> DataFrame:
    return observations.flatten_responses(
        read_table(spark, source, "weather_responses")
    )


def scan_table(spark: SparkSession, source: Source) -> DataFrame:
    """Scan the full trips table using a config-style table reference."""
    return tables.scan_table(
        spark, {"format": "parquet", "path": tables.table_ref(source, "bike_trips")}
    )


def filter_month(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to trips that start in the report month."""
    return filters.filter_month(
        read_table(spark, source, "bike_trips"), "starttime", REPORT_MONTH
    )


def distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Drop exact duplicate trips."""
    return dedupe.distinct_rows(read_table(spark, source, "bike_trips"))


def dedupe_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate stored albums by id, keeping the row with the lowest artist id."""
    return dedupe.dedupe_by_key(
        read_table(spark, source, "stored_albums"), ["id"], ["artist_id"]
    )


def to_day(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each trip's date from its start time."""
    trips = read_table(spark, source, "bike_trips")
    return trips.select(
        "bikeid", "starttime", dates.to_day(col("starttime")).alias("trip_date")
    )


def key_to_string(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each trip's start station id to the string join key used by the stations table."""
    station_id = keys.key_to_string(col("start_station_id")).alias("station_id")
    return read_table(spark, source, "bike_trips").select(
        "bikeid", "starttime", "start_station_id", station_id
    )


def enrich_left_join(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each trip with its start station's rental methods and capacity, keeping unmatched trips."""
    trips, bike_stations = read_tables(spark, source, "bike_trips", "bike_stations")
    departures = trips.select("bikeid", "starttime", "start_station_id")
    return stations.with_station(
        departures,
        stations.deduplicate_stations(bike_stations, "rental_methods", "capacity"),
    )


def fill_default(spark: SparkSession, source: Source) -> DataFrame:
    """Default rental methods to ``not_defined`` for trips whose station is unknown or has none."""
    return columns.fill_default(
        enrich_left_join(spark, source),
        {"rental_methods": stations.UNDEFINED_RENTAL_METHODS},
    )


def group_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw trip rows per start station name and user type, excluding rows where either is null."""
    trips = read_table(spark, source, "bike_trips")
    return counting.group_count(trips, ["start_station_name", "usertype"], "trip_count")


def sort_by_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Sort the daily report for all months in export order."""
    daily_report = report.build_daily_report(
        *read_tables(spark, source, "bike_trips", "bike_stations")
    )
    return datasets.sort_by_keys(daily_report, report.REPORT_SPEC.keys)


def export_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Export the albums table as sorted CSV and read it back."""
    stored_albums = read_table(spark, source, "stored_albums")
    path = datasets.export_csv(
        stored_albums,
        make_unique_path(spark, "exports"),
        "albums",
        order_by=ALBUMS.keys,
    )
    return datasets.read_csv(spark, [path], ALBUMS.schema)


def row_count(spark: SparkSession, source: Source) -> DataFrame:
    """Write the report month's trips and return the number of rows written, without a second scan."""
    counter = counting.RowCount(filter_month(spark, source))
    datasets.publish_replace(counter.rows, make_unique_path(spark, "extract"), "trips")
    return spark.sql(
        "SELECT 'bike_trips' AS table_name, CAST(:moved AS BIGINT) AS rows_moved",
        {"moved": counter.value},
    )


def extract_nested_field(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the nested follower total from each first hit."""
    followers = col("hit.followers.total").alias("followers_total")
    return _read_first_hits(spark, source).select("response_id", "hit.id", followers)


def flatten_structs(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each first hit into ``hit_*`` columns, keeping genres as an array."""
    return nested.flatten_structs(_read_first_hits(spark, source))


def explode_keep_empty(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each first hit into one row per genre, or a single row with a null genre if it has none."""
    exploded = nested.explode_keep_empty(
        _read_first_hits(spark, source), "genres", col("hit.genres")
    )
    return exploded.select("response_id", "hit.id", "genres")


def children_by_parent(spark: SparkSession, source: Source) -> DataFrame:
    """List the album items for the artists matched in each run."""
    listings = albums.get_expected_listings(
        *read_tables(spark, source, "search_requests", "search_responses")
    )
    items = joins.semi_join(
        _read_album_items(spark, source), listings, albums.LISTING_KEY
    )
    return items.select("response_id", *albums.LISTING_KEY, "id", "name")


def concat_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the items from all album pages into one table, keeping duplicates."""
    return _read_album_items(spark, source).select(
        "response_id", "id", "name", "total_tracks", "album_group"
    )


def filter_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to full albums that are available in the target market."""
    in_catalog = albums.is_in_catalog(struct("album_group", "markets"))
    return (
        _read_album_items(spark, source)
        .where(in_catalog)
        .select("response_id", "id", "name")
    )


def select_lenient(spark: SparkSession, source: Source) -> DataFrame:
    """Select the albums schema's columns from the raw items, filling the missing column with null."""
    return columns.select_lenient(_read_album_items(spark, source), ALBUMS.schema)


def pluck_array_field(spark: SparkSession, source: Source) -> DataFrame:
    """Extract an array of artist ids from each item's credits."""
    artist_ids = arrays.pluck_array_field(col("artists"), "id").alias("artist_ids")
    return _read_album_items(spark, source).select("response_id", "id", artist_ids)


def complete_partial_date(spark: SparkSession, source: Source) -> DataFrame:
    """Pad year-only and year-month release dates to full dates."""
    completed = dates.complete_partial_date(col("release_date")).alias("completed_date")
    return _read_album_items(spark, source).select(
        "response_id", "id", col("release_date").alias("raw_date"), completed
    )


def parse_date_or_null(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each item's completed release date, returning null for invalid dates."""
    parsed = dates.parse_date_or_null(col("completed_date"))
    return (
        complete_partial_date(spark, source)
        .withColumn("release_date", parsed)
        .drop("raw_date")
    )


def compose_lookup_key(spark: SparkSession, source: Source) -> DataFrame:
    """Add the geocoding lookup key to each requested city."""
    return geocoding.with_lookup_key(read_table(spark, source, "city_requests"))


def observations_by_point(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weather responses for the requested cities' coordinates."""
    return geocoding.filter_to_listed_cities(
        *read_tables(spark, source, *LOAD_INPUTS)
    ).drop("body")


def join_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each weather response's condition labels into one description."""
    labels = arrays.pluck_array_field(col("weather"), "main")
    return _read_flattened_weather(spark, source).select(
        "response_id", arrays.join_labels(labels).alias("weather_desc")
    )


def epoch_to_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each weather response's epoch seconds to a timezone-naive UTC timestamp."""
    observed_at = dates.epoch_to_timestamp(col("dt")).alias("observed_at")
    return _read_flattened_weather(spark, source).select(
        "response_id", "dt", observed_at
    )


def select_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the location, time and temperature columns from the flattened weather responses."""
    column_names = [
        "response_id",
        "sys_country",
        "coord_lon",
        "coord_lat",
        "dt",
        "main_temp",
    ]
    return columns.select_columns(_read_flattened_weather(spark, source), column_names)


def rename_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the flattened weather columns to match the history table."""
    return columns.rename_columns(
        _read_flattened_weather(spark, source).drop("weather"),
        observations.COLUMN_RENAMES,
    )


def conform_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the location and wind speed columns to the history table's types and flag nonconforming values."""
    target_types = {
        name: WEATHER.types[name]
        for name in ("country_code", "lon", "lat", "wind_speed")
    }
    return columns.conform_types(
        rename_columns(spark, source).select("response_id", *target_types), target_types
    )


def create_table(spark: SparkSession, source: Source) -> DataFrame:
    """Create a namespace with a typed weather table, insert the stored history and read the table."""
    table_name = catalog.create_table(
        spark,
        [f"keywharf_{uuid.uuid4().hex}"],
        WEATHER,
        make_unique_path(spark, "catalog"),
    )
    read_table(spark, source, "stored_weather").write.insertInto(table_name)
    return spark.table(table_name)


def encode_json_message(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each stored artist row as a keyed JSON message."""
    return messages.encode_json_message(
        read_table(spark, source, "stored_artists"), ARTISTS_TOPIC, "id"
    )


def publish_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each stored album row to a directory as a keyed message, then read back and decode the messages."""
    destination = FolderDestination(make_unique_path(spark, "topic"))
    destination.send(
        messages.encode_json_message(
            read_table(spark, source, "stored_albums"), "album_data", "id"
        )
    )
    return messages.decode_messages(destination.read(spark), ALBUMS.schema)
