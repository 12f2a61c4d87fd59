"""Publish full table snapshots and resend failed messages."""

import logging

from pyspark.sql import DataFrame

from keywharf.operators.messages import encode_json_message
from keywharf.plans.messages.delivery import find_pending_resends
from keywharf.sinks.topics import DeliveryReport, Destination

log = logging.getLogger(__name__)

ARTISTS_TOPIC = "music_data"
WEATHER_TOPIC = "weather_data"


def publish_snapshot(
    table: DataFrame, topic: str, destination: Destination, key_column: str = "id"
) -> DeliveryReport:
    """Publish one message per row, whether or not it changed. Rows are scanned and sent without a shuffle."""
    report = destination.send(encode_json_message(table, topic, key_column))
    log.info("topic %s: %d sent, %d delivered, %d failed", topic, *report)
    return report


def resend_failed(producer_log: DataFrame, destination: Destination) -> DeliveryReport:
    """Resend failed artist messages from the producer log unchanged, skipping those superseded by a newer message."""
    report = destination.send(
        find_pending_resends(producer_log).select("topic", "message_key", "payload")
    )
    log.info("%d sent again, %d delivered, %d failed", *report)
    return report
