"""Service response logs: one row per call, with the raw ``body`` and an ``error`` if the call failed.

A response is *usable* if the call succeeded and its body is well-formed JSON.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from keywharf.functions.documents import encode_json
from keywharf.operators.nested import with_parsed_json

FAILED_CALL = "failed_call"
MALFORMED_BODY = "malformed_body"
UNUSABLE_REASONS = (FAILED_CALL, MALFORMED_BODY)


def with_parsed_body(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Parse the body into an ``answer`` column of DDL type ``body_schema``. It is null for unusable responses."""
    return with_parsed_json(
        responses_df, "answer", when(col("error").isNull(), col("body")), body_schema
    )


def parse_usable_responses(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Return only the usable responses, with the parsed body in ``answer``."""
    successful_df = responses_df.where(col("error").isNull())
    return with_parsed_json(successful_df, "answer", col("body"), body_schema).where(
        col("answer").isNotNull()
    )


def unusable_reason() -> Column:
    """Return the rejection reason for a response from :func:`with_parsed_body`, or null if it is usable."""
    return when(col("error").isNotNull(), FAILED_CALL).when(
        col("answer").isNull(), MALFORMED_BODY
    )


def land_as_json(responses_df: DataFrame, folder: str) -> None:
    """Append responses as JSON Lines. Bodies are stored as strings, so a malformed body cannot corrupt a record."""
    responses_df.select(encode_json(struct("*"))).write.mode("append").text(folder)


def read_landed_json(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read responses from a JSON Lines directory. Corrupt records fail the read instead of being silently lost."""
    return spark.read.schema(schema).json(folder, mode="FAILFAST")
