"""Append-only Parquet logs of API calls and messages, with monotonically increasing IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from keywharf import files
from keywharf.workspace import WriteResult, write_and_read


def append_to_log(
    df: DataFrame, path: str, schema: str, id_column: str, **metrics: Column
) -> WriteResult:
    """Append rows with IDs above the current maximum and return those rows. Concurrent writers are not supported."""
    spark, max_id = df.sparkSession, 0
    if files.exists(spark, path):
        max_id = (
            spark.read.schema(schema).parquet(path).agg(F.max(id_column)).first()[0]
            or 0
        )
    with_ids_df = df.withColumn(id_column, monotonically_increasing_id() + (max_id + 1))
    result = write_and_read(
        with_ids_df.to(StructType.fromDDL(schema)), path, mode="append", **metrics
    )
    return result._replace(rows=result.rows.where(col(id_column) > max_id))
