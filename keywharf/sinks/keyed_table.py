"""A versioned, keyed Parquet table with copy-on-write merges.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses the table. A merge therefore
writes the affected time partitions (periods) to a new directory, then commits a numbered manifest that maps each
partition to its directory::

    versions/0000000002.json    {"folders": {"2016-09-01": "4be1/period=2016-09-01", "2016-10-01": "97ac/..."}}
    data/97ac/period=2016-10-01/part-*.parquet

Readers see the previous version until the manifest exists. Concurrent writers are not supported, and files are
never deleted.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when

from keywharf import files
from keywharf.functions.dates import truncate_date
from keywharf.operators.merge import upsert
from keywharf.schemas import TableSpec

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_UNPARTITIONED = "all"


class KeyedTable:
    """A versioned, keyed Parquet table stored at ``path``.

    ``initial`` is optional seed data, such as an export of the table being migrated. Reads return it until the
    first merge copies it into the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._initial = initial

    @property
    def version(self) -> int | None:
        """The current version (number of committed merges), or ``None`` if the table does not exist."""
        fs, pattern = files.get_fs_and_path(self.spark, f"{self.path}/versions/*.json")
        statuses = fs.globStatus(pattern)
        return (
            int(statuses[-1].getPath().getName().removesuffix(".json"))
            if statuses
            else None
        )

    def create_if_absent(self) -> None:
        """Create the table, or validate that the existing one has the same schema, keys and partitioning."""
        if self.version is None:
            self._commit(0, folders={}, notes={})
        elif (
            stored_definition := self._state(self.version)["definition"]
        ) != self._definition():
            raise ValueError(
                f"{self.path} holds {stored_definition}, not {self._definition()}"
            )

    def folders(self, version: int | None = None) -> dict[str, str]:
        """Map each partition to its directory as of ``version`` (default: latest)."""
        manifest = self._state(self.version if version is None else version)
        return {
            period: f"{self.path}/data/{folder}"
            for period, folder in manifest["folders"].items()
        }

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self._scan(self.folders(version))

    def differing_periods(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read both versions, restricted to the partitions added or rewritten between them."""
        old_folders = self.folders(old_version)
        new_folders = self.folders(new_version)
        changed_periods = {
            period
            for period, folder in new_folders.items()
            if old_folders.get(period) != folder
        }
        return self._scan(old_folders, changed_periods), self._scan(
            new_folders, changed_periods
        )

    def notes(self) -> dict:
        """Return the commit metadata of the latest merge."""
        return self._state(self.version)["notes"]

    def periods_where(self, condition: Column) -> Column:
        """Build an aggregate collecting the partition values of matching rows. The date range bounds its size."""
        return collect_set(when(condition, self._period()))

    def merge(
        self,
        increment_df: DataFrame,
        merge_fn: MergeFunction = upsert,
        notes: dict | None = None,
        periods: Sequence[str] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``increment_df`` as ``merge_fn(existing_df, increment_df, keys)``.

        Pass ``periods`` precomputed with :meth:`periods_where` to avoid an extra scan of the increment.
        """
        self.create_if_absent()
        version = self.version
        folders = self._state(version)["folders"]
        if periods is None:
            periods = (
                increment_df.agg(self.periods_where(lit(True))).first()[0]
                if self.spec.period
                else [_UNPARTITIONED]
            )
        existing_df = self._scan(self.folders(version), periods)
        if not folders and self._initial is not None:
            is_affected = self._period().isin(list(periods))
            merged_df = self._typed(
                merge_fn(existing_df.where(is_affected), increment_df, self.spec.keys)
            )
            folders = self._write(merged_df.union(existing_df.where(~is_affected)))
        elif periods:
            folders |= self._write(
                self._typed(merge_fn(existing_df, increment_df, self.spec.keys))
            )
        self._commit(version + 1, folders, notes or {})

    def upsert_changes(self, increment_df: DataFrame, periods: Sequence[str]) -> None:
        """Upsert an increment contained in ``periods``, rewriting only partitions with new or changed rows.

        Change detection takes an extra read of those partitions, which is much cheaper than rewriting them.
        """
        self.create_if_absent()
        if folders := self.folders():
            keys = list(self.spec.keys)
            existing_df = self._scan(folders, periods).join(
                increment_df.select(*keys), keys, "left_semi"
            )
            changed_df = self._typed(increment_df).subtract(self._typed(existing_df))
            periods = changed_df.agg(self.periods_where(lit(True))).first()[0]
            increment_df = increment_df.where(self._period().isin(periods))
        self.merge(increment_df, periods=periods)

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to remove between merges."""
        data_dir = f"{self.path}/data"
        all_folders = [
            f"{data_dir}/{name}" for name in files.list_names(self.spark, data_dir)
        ]
        if self.spec.period:
            all_folders = [
                f"{folder}/{name}"
                for folder in all_folders
                for name in self._period_folders(folder)
            ]
        return sorted(set(all_folders) - set(self.folders().values()))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.columns).to(self.spec.schema)

    def _period(self) -> Column:
        if not self.spec.period:
            return lit(_UNPARTITIONED)
        column, unit = self.spec.period
        return truncate_date(col(column), unit).cast("string")

    def _period_folders(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, folder)
            if name.startswith("period=")
        ]

    def _scan(
        self, folders: dict[str, str], periods: Collection[str] | None = None
    ) -> DataFrame:
        if not folders and self._initial is not None:
            return self._typed(self._initial)
        paths = [
            path
            for period, path in folders.items()
            if periods is None or period in periods
        ]
        df = self.spark.read.schema(self.spec.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        folder = f"{self.path}/data/{write_id}"
        if not self.spec.period:
            df.write.parquet(folder)
            return {_UNPARTITIONED: write_id}
        # Rebalance so that tasks don't each write a file per partition. Spark still splits large partitions across tasks.
        rebalanced_df = df.withColumn("period", self._period()).hint(
            "rebalance", "period"
        )
        rebalanced_df.write.partitionBy("period").parquet(folder)
        return {
            unquote(subdir.removeprefix("period=")): f"{write_id}/{subdir}"
            for subdir in self._period_folders(folder)
        }

    def _definition(self) -> dict:
        return {
            "columns": self.spec.schema.simpleString(),
            "keys": list(self.spec.keys),
            "period": list(self.spec.period or ()),
        }

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _state(self, version: int | None) -> dict:
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return files.read_marker(self.spark, self._version_file(version))

    def _commit(self, version: int, folders: dict[str, str], notes: dict) -> None:
        manifest = {
            "definition": self._definition(),
            "folders": folders,
            "notes": notes,
        }
        files.write_marker(self.spark, self._version_file(version), manifest)
