"""Streaming jobs. Each starts a query that resumes from its checkpoint without losing or duplicating rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from keywharf.functions.dates import window_start
from keywharf.operators.columns import select_lenient
from keywharf.operators.dedupe import FINGERPRINT_COLUMNS, row_fingerprint
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.messages import encode_json_message, with_decoded_record
from keywharf.plans.loading import null_key_reason
from keywharf.plans.messages.delivery import (
    count_outcomes,
    get_delivered_messages,
    select_outcome_columns,
)
from keywharf.plans.messages.publish import ARTISTS_TOPIC
from keywharf.plans.trips.cleaning import trip_date
from keywharf.plans.trips.report import (
    GROUP_BY_COLUMNS,
    REPORT_SPEC,
    REQUIRED_COLUMNS,
    build_report_from_counts,
)
from keywharf.plans.weather.observations import weather_increment
from keywharf.schemas import (
    ARTISTS,
    SOURCE_TABLES,
    WEATHER,
    TimePartitioning,
    TableSpec,
)
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sinks.topics import FolderDestination, KafkaDestination
from keywharf.streaming.arrivals import FileStreamSource
from keywharf.streaming.counts import start_counts_upsert
from keywharf.streaming.upserts import MergeOnReadTable

MALFORMED_PAYLOAD = "malformed_payload"

DELIVERY_WINDOW = dt.timedelta(minutes=5)

LIVE_WEATHER_SPEC = WEATHER.with_column("response_id", LongType())

ARTISTS_REPLICA = ARTISTS.with_column("message_id", LongType())

DELIVERY_COUNTS = TableSpec(
    "delivery_counts",
    {
        "topic": StringType(),
        "window_start": TimestampNTZType(),
        "sent": LongType(),
        "delivered": LongType(),
        "failed": LongType(),
    },
    keys=("topic", "window_start"),
    period=TimePartitioning("window_start", "day"),
)


def publish_new_rows(
    spark: SparkSession,
    arrivals: FileStreamSource,
    destination: FolderDestination | KafkaDestination,
    topic: str = ARTISTS_TOPIC,
    spec: TableSpec = ARTISTS,
    key_column: str = "id",
) -> StreamingQuery:
    """Start a query that publishes one message per new row. A run with no new files sends nothing."""
    messages_df = encode_json_message(
        arrivals.read(spark, spec.schema), topic, key_column
    )
    return arrivals.start(destination.stream(messages_df))


def start_trips_report_stream(
    spark: SparkSession, arrivals: FileStreamSource, stations_df: DataFrame, path: str
) -> StreamingQuery:
    """Start a query that updates the daily trips report at ``path`` as new trips arrive."""
    valid_df = drop_null_keys(
        arrivals.read(spark, SOURCE_TABLES["bike_trips"]), REQUIRED_COLUMNS
    )
    trips_df = valid_df.select(
        trip_date(), *GROUP_BY_COLUMNS, *row_fingerprint(valid_df)
    ).dropDuplicates(list(FINGERPRINT_COLUMNS))
    counts_df = build_report_from_counts(
        trips_df.withColumn("trip_count", lit(1)), stations_df
    )
    return start_counts_upsert(
        counts_df, arrivals, KeyedTable(spark, path, REPORT_SPEC)
    )


def read_trips_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report maintained by :func:`start_trips_report_stream`."""
    return KeyedTable(spark, path, REPORT_SPEC).read()


def keep_delivery_counts(
    spark: SparkSession, arrivals: FileStreamSource, path: str
) -> StreamingQuery:
    """Start a query that aggregates the producer log into delivery counts per topic and five-minute window."""
    outcomes_df = select_outcome_columns(
        arrivals.read(spark, SOURCE_TABLES["sent_messages"])
    ).dropDuplicates(["message_id"])
    counts_df = count_outcomes(
        outcomes_df,
        ["topic", window_start(col("sent_at"), DELIVERY_WINDOW).alias("window_start")],
    )
    return start_counts_upsert(
        counts_df, arrivals, KeyedTable(spark, path, DELIVERY_COUNTS)
    )


def read_delivery_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts maintained by :func:`keep_delivery_counts` and add each window's ``failure_rate``."""
    counts_df = KeyedTable(spark, path, DELIVERY_COUNTS).read()
    return counts_df.withColumn("failure_rate", col("failed") / col("sent"))


def live_weather(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the merge-on-read table written by :func:`keep_weather_history`."""
    return MergeOnReadTable(KeyedTable(spark, path, LIVE_WEATHER_SPEC), "response_id")


def keep_weather_history(
    spark: SparkSession,
    arrivals: FileStreamSource,
    path: str,
    stored: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that upserts incoming weather responses, which take precedence over the ``stored`` seed rows."""
    history = live_weather(spark, path)
    history.table.create_if_absent()
    if stored is not None and history.table.version == 0:
        history.table.merge(select_lenient(stored, LIVE_WEATHER_SPEC.schema))
    increment_df = weather_increment(
        arrivals.read(spark, SOURCE_TABLES["weather_responses"])
    )
    return arrivals.for_each_batch(increment_df, history.add_batch)


def read_weather_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history maintained by :func:`keep_weather_history`."""
    return live_weather(spark, path).read().select(*WEATHER.columns)


def live_artists(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the merge-on-read table written by :func:`keep_artists_copy`."""
    return MergeOnReadTable(KeyedTable(spark, path, ARTISTS_REPLICA), "message_id")


def keep_artists_copy(
    spark: SparkSession,
    arrivals: FileStreamSource,
    path: str,
    topic: str = ARTISTS_TOPIC,
) -> StreamingQuery:
    """Start a query that replicates the artists table from messages delivered to ``topic``, quarantining invalid ones."""
    replica = live_artists(spark, path)
    replica.table.create_if_absent()
    messages_df = get_delivered_messages(
        arrivals.read(spark, SOURCE_TABLES["sent_messages"]), topic
    )
    reject_reason = when(col("record").isNull(), MALFORMED_PAYLOAD).otherwise(
        null_key_reason(ARTISTS)
    )
    rejected_payload = when(reject_reason.isNotNull(), col("payload")).alias("payload")
    decoded_df = with_decoded_record(messages_df, ARTISTS.schema).select(
        "*", "record.*"
    )
    increment_df = decoded_df.select(
        *ARTISTS_REPLICA.columns, reject_reason.alias("reason"), rejected_payload
    )
    return arrivals.for_each_batch(increment_df, replica.add_batch)


def read_artists_copy(spark: SparkSession, path: str) -> DataFrame:
    """Read the replica maintained by :func:`keep_artists_copy`."""
    return live_artists(spark, path).read().select(*ARTISTS.columns)
