"""Message sinks: a Parquet directory, Spark's Kafka sink, and a producer that logs delivery receipts."""

import datetime as dt
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from keywharf.operators.counting import RowCount
from keywharf.operators.messages import MESSAGE_SCHEMA
from keywharf.schemas import SOURCE_TABLES
from keywharf.shipping import register_module_by_value
from keywharf.sinks.logs import append_to_log

register_module_by_value(__name__)

RECEIPT_SCHEMA = SOURCE_TABLES["sent_messages"]
_OUTCOME_SCHEMA = (
    f"{MESSAGE_SCHEMA}, sent_at timestamp_ntz, acked_at timestamp_ntz, error string"
)
NO_ACK_ERROR = "no answer from the broker"


class DeliveryReport(NamedTuple):
    """Sent, delivered and failed message counts for one publish operation."""

    sent: int
    delivered: int
    failed: int


class Destination(Protocol):
    """A sink for ``(topic, message_key, payload)`` rows."""

    def send(self, messages_df: DataFrame) -> DeliveryReport:
        """Send all messages and return the delivery counts."""


@dataclass(frozen=True)
class FolderDestination:
    """A Parquet directory used in place of a broker. Dedicate each directory to batch writes or to a single stream."""

    path: str

    def send(self, messages_df: DataFrame) -> DeliveryReport:
        """Append the messages to the directory. If the write fails, none of them counts as delivered."""
        counter = RowCount(messages_df)
        counter.rows.write.mode("append").parquet(self.path)
        return DeliveryReport(counter.value, counter.value, 0)

    def stream(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once delivery."""
        return messages_df.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all delivered messages."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaDestination:
    """Spark's Kafka sink. Requires the ``spark-sql-kafka`` package.

    Delivery is at-least-once. A send error fails the job, so a successful write means every message was delivered.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages_df: DataFrame) -> DeliveryReport:
        """Send the messages to their topics."""
        counter = RowCount(self._records(messages_df))
        counter.rows.write.format("kafka").options(**self._options()).mode(
            "append"
        ).save()
        return DeliveryReport(counter.value, counter.value, 0)

    def stream(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends the messages to their topics."""
        return (
            self._records(messages_df)
            .writeStream.format("kafka")
            .options(**self._options())
        )

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    @staticmethod
    def _records(messages_df: DataFrame) -> DataFrame:
        return messages_df.selectExpr("topic", "message_key AS key", "payload AS value")


class Producer(Protocol):
    """The subset of the Kafka producer API used by :class:`ReceiptDestination`."""

    def produce(
        self, topic: str, *, key: str | None, value: str, on_delivery: Callable
    ) -> None:
        """Enqueue a message, or raise ``BufferError`` if the queue is full."""

    def flush(self, timeout: float) -> int:
        """Wait for the queued messages to be acknowledged."""


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def _record_ack(receipt: dict, error: object, _message: object) -> None:
    receipt.update(acked_at=_utc_now(), error=None if error is None else str(error))


def _send_batch(
    producer: Producer, batch: pa.RecordBatch, timeout_seconds: float
) -> pa.RecordBatch:
    receipts = batch.to_pylist()
    for receipt in receipts:
        receipt.update(sent_at=_utc_now(), acked_at=None, error=NO_ACK_ERROR)
        enqueue = partial(
            producer.produce,
            receipt["topic"],
            key=receipt["message_key"],
            value=receipt["payload"],
            on_delivery=partial(_record_ack, receipt),
        )
        try:
            try:
                enqueue()
            except BufferError:
                producer.flush(timeout_seconds)
                enqueue()
        except Exception as exc:
            receipt["error"] = str(exc) or type(exc).__name__
    producer.flush(timeout_seconds)
    receipt_fields = [
        ("sent_at", pa.timestamp("us")),
        ("acked_at", pa.timestamp("us")),
        ("error", pa.string()),
    ]
    return pa.RecordBatch.from_pylist(
        receipts, pa.schema([*batch.schema, *receipt_fields])
    )


@dataclass(frozen=True)
class ReceiptDestination:
    """A sink that uses one producer per task and appends each delivery receipt to the log at ``receipts``.

    The delivery checks read that log as the ``sent_messages`` table. A failed message is logged and does not block
    the others. Delivery is at-least-once: a retried task resends its messages, and only the receipts from the
    successful attempt are kept.
    """

    connect: Callable[[], Producer] = field(repr=False)
    receipts: str
    wait_seconds: float = 60.0

    def send(self, messages_df: DataFrame) -> DeliveryReport:
        """Send the messages and log their delivery receipts."""
        create_producer = self.connect
        timeout_seconds = self.wait_seconds

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            producer = create_producer()
            for batch in batches:
                yield _send_batch(producer, batch, timeout_seconds)

        receipts_df = messages_df.select("topic", "message_key", "payload").mapInArrow(
            send_partition, _OUTCOME_SCHEMA
        )
        result = append_to_log(
            receipts_df,
            self.receipts,
            RECEIPT_SCHEMA,
            "message_id",
            failed=count("error"),
        )
        failed_count = result.figures["failed"]
        return DeliveryReport(
            result.row_count, result.row_count - failed_count, failed_count
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all delivery receipts."""
        return spark.read.schema(RECEIPT_SCHEMA).parquet(self.receipts)
