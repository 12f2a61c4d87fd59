"""Encoding and decoding of rows as keyed JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from keywharf.functions.documents import encode_json
from keywharf.operators.nested import with_parsed_json

MESSAGE_SCHEMA = "topic string, message_key string, payload string"


def encode_json_message(df: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Encode each row of a batch or streaming DataFrame as a JSON message. Keys need not be unique."""
    return df.select(
        lit(topic).alias("topic"),
        col(key_col).cast("string").alias("message_key"),
        encode_json(struct("*")).alias("payload"),
    )


def with_decoded_record(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the decoded payload as ``record``, which is null unless the payload is a single complete JSON object."""
    return with_parsed_json(messages, "record", col("payload"), schema.simpleString())


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode each message's payload and append its fields as top-level columns."""
    return with_decoded_record(messages, schema).select(*messages.columns, "record.*")
