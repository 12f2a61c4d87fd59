"""Streaming upserts that keep the latest record per key, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from keywharf import files
from keywharf.operators.dedupe import latest_by_key
from keywharf.operators.merge import upsert_newer
from keywharf.sinks.datasets import stage_increment
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.workspace import ScratchSpace

_COMPLETE = "_COMPLETE"


class MergeOnReadTable:
    """A keyed base table with numbered delta directories that are merged at read time.

    Each micro-batch only appends a delta, and :meth:`fold` compacts the deltas into the base table on demand. Rows
    are versioned by the ``sequence`` column, so a late or replayed row never overwrites a newer one.
    """

    def __init__(self, table: KeyedTable, sequence: str):
        self.table = table
        self._sequence = sequence
        self._combine = partial(upsert_newer, sequence=sequence)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the latest valid row per key as a delta. Quarantine rows with a ``reason`` in ``rejects/batch=<id>``."""
        spec = self.table.spec
        is_valid = col("reason").isNull()
        with ScratchSpace(self.table.spark, "batch", parent=self.table.path) as scratch:
            staged = scratch.keep(batch_df, rejected=count("reason"))
            if staged.figures["rejected"]:
                stage_increment(
                    staged.rows.where(~is_valid),
                    f"{self.table.path}/rejects",
                    f"batch={batch_id}",
                )
            if staged.row_count > staged.figures["rejected"]:
                latest_df = latest_by_key(
                    staged.rows.where(is_valid).select(*spec.columns),
                    spec.keys,
                    self._sequence,
                )
                delta_path = self._folder(max([*self._numbers(), self._folded()]) + 1)
                latest_df.to(spec.schema).write.parquet(delta_path)
                files.write_marker(
                    self.table.spark, f"{delta_path}/{_COMPLETE}", {"batch": batch_id}
                )

    def read(self) -> DataFrame:
        """Read the base table with pending deltas applied."""
        # List the deltas first, so a concurrent compaction can at worst cause some to be applied twice, which is harmless.
        pending_ids = self._pending()
        base_df = self.table.read()
        return (
            self._combine(base_df, self._changes(pending_ids), self.table.spec.keys)
            if pending_ids
            else base_df
        )

    def fold(self) -> int:
        """Compact pending deltas into the base table and return their count. Safe to call while the stream is running."""
        if pending_ids := self._pending():
            self.table.merge(
                self._changes(pending_ids),
                self._combine,
                notes={"folded": pending_ids[-1]},
            )
        return len(pending_ids)

    def folded_folders(self) -> list[str]:
        """List the delta directories that have been compacted, for cleanup by a retention job."""
        last_compacted_id = self._folded()
        return [
            self._folder(delta_id)
            for delta_id in self._numbers()
            if delta_id <= last_compacted_id
        ]

    def _folder(self, delta_id: int) -> str:
        return f"{self.table.path}/changes/{delta_id:010d}"

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in files.list_names(self.table.spark, f"{self.table.path}/changes")
        ]

    def _folded(self) -> int:
        return self.table.notes().get("folded", 0)

    def _pending(self) -> list[int]:
        last_compacted_id = self._folded()
        newer_ids = [
            delta_id for delta_id in self._numbers() if delta_id > last_compacted_id
        ]
        return [
            delta_id
            for delta_id in newer_ids
            if files.exists(self.table.spark, f"{self._folder(delta_id)}/{_COMPLETE}")
        ]

    def _changes(self, delta_ids: list[int]) -> DataFrame:
        return self.table.spark.read.schema(self.table.spec.schema).parquet(
            *map(self._folder, delta_ids)
        )
