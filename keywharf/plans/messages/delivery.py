"""Queries over the producer log, where a message may be duplicated and a null error means it was delivered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, struct, when

from keywharf.functions.dates import to_day
from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.filters import drop_null_keys
from keywharf.operators.joins import lookup_join
from keywharf.operators.merge import compare_by_key
from keywharf.operators.messages import decode_messages
from keywharf.schemas import ARTISTS, TableSpec


def count_outcomes(outcomes: DataFrame, group_by: Sequence[str | Column]) -> DataFrame:
    """Count ``sent``, ``delivered`` and ``failed`` per group, given one row per message with an ``error`` column."""
    return outcomes.groupBy(*group_by).agg(
        count("*").alias("sent"),
        count_if(col("error").isNull()).alias("delivered"),
        count("error").alias("failed"),
    )


def select_outcome_columns(producer_log: DataFrame) -> DataFrame:
    """Select the columns needed for counting. A message's rows are exact duplicates, so the payload can be pruned."""
    return producer_log.select("message_id", "topic", "sent_at", "error")


def build_daily_report(producer_log: DataFrame) -> DataFrame:
    """Count delivery outcomes per topic and day."""
    return count_outcomes(
        select_outcome_columns(producer_log).distinct(),
        ["topic", to_day(col("sent_at")).alias("send_date")],
    )


def get_delivered_messages(producer_log: DataFrame, topic: str) -> DataFrame:
    """Return the messages successfully delivered to ``topic``."""
    return producer_log.where((col("topic") == topic) & col("error").isNull())


def find_pending_resends(producer_log: DataFrame) -> DataFrame:
    """Return artist records whose latest message failed, with that message and the consecutive failure count.

    An artist has one message per genre under the same key, so a record is identified by topic, key and genre.
    """
    record_key = ("topic", "message_key", "genres")
    messages = drop_null_keys(decode_messages(producer_log, ARTISTS.schema), record_key)
    last_delivery = (
        messages.where(col("error").isNull())
        .groupBy(*record_key)
        .agg(F.max("message_id").alias("last_delivered"))
    )
    failures = (
        messages.where(col("error").isNotNull())
        .select(*record_key, "message_id", "error", "payload")
        .distinct()
    )
    return (
        lookup_join(failures, last_delivery, record_key, "left")
        .where(
            col("last_delivered").isNull() | (col("message_id") > col("last_delivered"))
        )
        .groupBy(*record_key)
        .agg(
            F.max(struct("message_id", "error", "payload")).alias("newest"),
            count("*").alias("failures_in_a_row"),
        )
        .select(*record_key, "newest.*", "failures_in_a_row")
    )


def reconcile(
    table: DataFrame, producer_log: DataFrame, topic: str, spec: TableSpec = ARTISTS
) -> DataFrame:
    """Return the keys whose rows differ between a table and the latest messages delivered to its topic."""
    decoded = decode_messages(
        get_delivered_messages(producer_log, topic), spec.schema
    ).select(*spec.columns, "message_id")
    latest_delivered = latest_by_key(
        drop_null_keys(decoded, spec.keys), spec.keys, "message_id"
    )
    status = (
        when(col("new").isNull(), "not_in_topic")
        .when(col("old").isNull(), "not_in_table")
        .when(size("changed") > 0, "different")
    )
    return (
        compare_by_key(table, latest_delivered, spec.keys, spec.values)
        .select(
            *spec.keys,
            status.alias("status"),
            col("changed").alias("changed_columns"),
            "new.message_id"
        )
        .where(col("status").isNotNull())
    )
