"""Intermediate results, persisted to the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from keywharf import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may do without it.

    Such a session gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="keywharf-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a path in the shared directory that is unique across runs."""
    return f"{get_shared_dir(spark)}/keywharf-{label}-{uuid.uuid4().hex}"


class WriteResult(NamedTuple):
    """A DataFrame read back from ``path``, with its row count and any metrics observed during the write."""

    rows: DataFrame
    path: str
    row_count: int
    figures: dict


def write_and_read(
    rows: DataFrame, path: str, mode: str = "errorifexists", **metrics: Column
) -> WriteResult:
    """Write ``rows`` to Parquet and read them back. ``metrics`` are aggregates observed without a second pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, count("*").alias("_rows"), *metric_columns).write.mode(
        mode
    ).parquet(path)
    observed_metrics = observation.get
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WriteResult(
        written_df, path, observed_metrics.pop("_rows"), observed_metrics
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet to compute them once and truncate their lineage.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics, so later joins broadcast it
    only when it really is small.
    """
    path = make_unique_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager for temporary tables that are deleted on exit.

    Tables are stored in a new subdirectory of the shared directory, or in a new hidden subdirectory of ``parent``.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self._folder = (
            f"{parent}/_{label}-{uuid.uuid4().hex}"
            if parent
            else make_unique_path(spark, label)
        )

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Materialize ``rows`` in the scratch directory and truncate their lineage."""
        return write_and_read(rows, self.new_path(), **metrics)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
