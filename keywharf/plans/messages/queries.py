"""Entry points that run the publishing jobs and delivery checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from keywharf.operators.messages import decode_messages
from keywharf.plans.messages import delivery
from keywharf.plans.messages.publish import (
    ARTISTS_TOPIC,
    WEATHER_TOPIC,
    publish_snapshot,
)
from keywharf.sinks.topics import FolderDestination
from keywharf.sources.tables import Source, read_table, read_tables
from keywharf.workspace import make_unique_path


def _publish_to_folder(table: DataFrame, topic: str, key_column: str) -> DataFrame:
    destination = FolderDestination(make_unique_path(table.sparkSession, "topic"))
    publish_snapshot(table, topic, destination, key_column)
    return decode_messages(destination.read(table.sparkSession), table.schema)


def publish_table(
    spark: SparkSession, source: Source, topic: str = ARTISTS_TOPIC
) -> DataFrame:
    """Publish the artists table to a folder and return the delivered messages, decoded."""
    return _publish_to_folder(read_table(spark, source, "stored_artists"), topic, "id")


def publish_weather_table(
    spark: SparkSession,
    source: Source,
    topic: str = WEATHER_TOPIC,
    key_column: str = "country_code",
) -> DataFrame:
    """Publish the weather history, preserving decimals and timestamps, and return the decoded messages."""
    return _publish_to_folder(
        read_table(spark, source, "stored_weather"), topic, key_column
    )


def delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count each topic's sent, delivered and failed messages per day."""
    return delivery.build_daily_report(read_table(spark, source, "sent_messages"))


def messages_to_resend(spark: SparkSession, source: Source) -> DataFrame:
    """List the failed messages that have not been superseded by a newer message for the same record."""
    return delivery.find_pending_resends(read_table(spark, source, "sent_messages"))


def reconcile_table_with_topic(
    spark: SparkSession, source: Source, topic: str = ARTISTS_TOPIC
) -> DataFrame:
    """List every difference between the artists table and the latest messages delivered to its topic."""
    return delivery.reconcile(
        *read_tables(spark, source, "stored_artists", "sent_messages"), topic
    )
