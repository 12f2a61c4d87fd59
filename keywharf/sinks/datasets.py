"""Named datasets in a directory, such as reports and staging tables, overwritten by name on each write."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from keywharf import files
from keywharf.workspace import ScratchSpace, WriteResult, write_and_read

# Spreadsheet-compatible RFC 4180: header row, doubled quotes, whitespace preserved, and empty strings unquoted.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPLACED_DIR = "_replaced"

_DATASET_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "_PUBLISHED",
    "_draft-",
)


@contextmanager
def _stage_and_replace(
    spark: SparkSession, folder: str, name: str
) -> Iterator[tuple[str, str]]:
    """Yield a staging path and the target path ``folder/name``, then move the staged data into place on success.

    Refuses to replace anything other than a dataset. The previous dataset is moved to ``_replaced``, where it can be
    restored or expired.
    """
    path = f"{folder.rstrip('/')}/{files.plain_name(name)}"
    backup_path = f"{folder}/{REPLACED_DIR}/{name}-{uuid.uuid4().hex}"
    if unexpected_files := [
        entry
        for entry in files.list_names(spark, path)
        if not entry.startswith(_DATASET_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier dataset and will not be replaced: it holds {unexpected_files[0]}"
        )
    with ScratchSpace(spark, "draft", parent=folder) as scratch:
        staging_path = scratch.new_path()
        yield staging_path, path
        if target_existed := files.exists(spark, path):
            files.move(spark, path, backup_path)
        try:
            files.move(spark, staging_path, path)
        except Exception:
            if target_existed:
                files.move(spark, backup_path, path)
            raise


def publish_replace(
    rows: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> str:
    """Write or replace the named dataset and return its path. Other datasets in the directory are unaffected.

    The data is staged next to the target and renamed only once it is complete, so a failed write leaves the
    existing dataset unchanged.
    """
    with _stage_and_replace(rows.sparkSession, folder, name) as (staging_path, path):
        rows.write.save(staging_path, format=file_format, **options)
        files.write_marker(
            rows.sparkSession, f"{staging_path}/_PUBLISHED", {"format": file_format}
        )
    return path


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named dataset has the ``_PUBLISHED`` marker of a completed write."""
    return files.exists(spark, f"{folder}/{name}/_PUBLISHED")


def stage_increment(
    increment_df: DataFrame, folder: str, name: str, **metrics: Column
) -> WriteResult:
    """Overwrite a staging table so that downstream validation and merge steps read identical rows.

    As with :func:`publish_replace`, a failed write leaves the existing table unchanged.
    """
    spark = increment_df.sparkSession
    with _stage_and_replace(spark, folder, name) as (staging_path, path):
        result = write_and_read(increment_df, staging_path, **metrics)
    return result._replace(
        rows=spark.read.schema(increment_df.schema).parquet(path), path=path
    )


def list_replaced_datasets(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of replaced datasets in a directory, for cleanup by a retention job."""
    return [
        f"{folder}/{REPLACED_DIR}/{name}"
        for name in files.list_names(spark, f"{folder}/{REPLACED_DIR}")
    ]


def sort_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by ``keys``, strings by code point. Range partitions sort in parallel, one per output file."""
    return rows.orderBy(*keys)


def export_csv(
    rows: DataFrame, folder: str, name: str, order_by: Sequence[str] = ()
) -> str:
    """Publish rows as CSV with a header in each part file. Read in filename order, the parts follow ``order_by``."""
    output_df = sort_by_keys(rows, order_by) if order_by else rows
    return publish_replace(output_df, folder, name, "csv", **CSV_DIALECT)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read :func:`export_csv` output. Null and empty strings are written identically, so both are read as empty."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .csv(list(paths), multiLine=True, mode="FAILFAST")
    )
    return df.fillna("")
