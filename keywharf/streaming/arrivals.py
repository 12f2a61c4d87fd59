"""Streaming file source for a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# By default Spark skips files a week older than the newest, and moved or restored files keep their modification time.
# Raising the limit includes them, at the cost of the stream tracking every filename it has processed.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """An append-only landing directory and the checkpoint that tracks its processed files.

    By default a query processes the available files and stops, so a scheduler can rerun it. Set ``every`` to a
    trigger interval such as ``"5 minutes"`` to keep it running. ``max_files_per_batch`` splits a backlog across
    micro-batches.
    """

    folder: str
    checkpoint: str
    file_format: str = "parquet"
    every: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return spark.readStream.load(
            self.folder, self.file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` on each micro-batch. The last batch may be replayed after a restart."""
        return self.start(df.writeStream.foreachBatch(batch_fn))
