"""Read file-based and catalog tables, and extract data with caller-supplied SQL."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keywharf.functions.keys import quoted
from keywharf.schemas import SOURCE_TABLES
from keywharf.workspace import WriteResult, write_and_read

log = logging.getLogger(__name__)

# A Parquet path, a multipart catalog identifier, or keyword arguments for ``spark.read.load``.
TableRef = str | Sequence[str] | Mapping[str, object]

# A directory that stores each table as ``<name>.parquet``, or a function that resolves a table name to a reference.
Source = str | Callable[[str], TableRef]


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table_ref(source: Source, name: str) -> TableRef:
    """Resolve ``name`` to a table reference in ``source``."""
    return source(name) if callable(source) else table_path(source, name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table registered in ``SOURCE_TABLES``. Files are read with its declared schema."""
    return scan_table(spark, table_ref(source, name), SOURCE_TABLES[name])


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple registered source tables, in the order given."""
    return [read_table(spark, source, name) for name in names]


def qualified_name(parts: Sequence[str]) -> str:
    """Build a multipart identifier such as ``catalog.schema.table``, quoting each part to prevent SQL injection."""
    if isinstance(parts, str) or not parts or not all(parts):
        raise ValueError(f"a table name is a list of non-empty parts, not {parts!r}")
    return quoted(*parts)


def scan_table(
    spark: SparkSession, table: TableRef, schema: StructType | str | None = None
) -> DataFrame:
    """Read a full table from a config-style reference. Without a ``schema``, files are read with all their columns."""
    if isinstance(table, str):
        return spark.read.load(table, "parquet", schema)
    if isinstance(table, Mapping):
        return spark.read.load(**{"schema": schema, **table})
    return spark.table(qualified_name(table))


@contextmanager
def as_view(rows: DataFrame) -> Iterator[list[str]]:
    """Register ``rows`` as a temporary view, yield its identifier, and drop the view on exit."""
    view_name = f"keywharf_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield [view_name]
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def scan_query(
    spark: SparkSession, text: str, table: Sequence[str], **params: object
) -> DataFrame:
    """Run a parameterized query that references its table as ``IDENTIFIER(:table)`` and its values as ``:name``.

    Parameters are bound after parsing, so they are never interpreted as SQL.
    """
    return spark.sql(text, args={**params, "table": qualified_name(table)})


def extract(
    spark: SparkSession, text: str, table: Sequence[str], output: str, **params: object
) -> WriteResult:
    """Write the result of :func:`scan_query` to a new directory and report its row count."""
    result = write_and_read(scan_query(spark, text, table, **params), output)
    log.info("extracted %d rows from %s", result.row_count, qualified_name(table))
    return result
