"""Maintain a counts table from a streaming aggregation without a watermark.

A watermark would drop late rows, so state is never evicted. It is stored off-heap in RocksDB with changelog
checkpointing, so the cost of a batch depends on its own size rather than on the accumulated state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from keywharf.session import changed_settings
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.streaming.arrivals import FileStreamSource
from keywharf.workspace import ScratchSpace

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_counts_upsert(
    counts_df: DataFrame, source: FileStreamSource, target: KeyedTable
) -> StreamingQuery:
    """Start a query that upserts each batch's updated counts. They are running totals, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchSpace(target.spark, "batch", parent=target.path) as scratch:
            staged = scratch.keep(batch_df, periods=target.periods_where(lit(True)))
            if periods := staged.figures["periods"]:
                target.merge(staged.rows, periods=periods)

    target.create_if_absent()
    with changed_settings(counts_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return source.start(
            counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
