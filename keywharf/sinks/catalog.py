"""Create typed tables in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from keywharf.schemas import TableSpec
from keywharf.sources.tables import qualified_name


def _build_location_clause(path: str | None) -> str:
    return (
        ""
        if path is None
        else " LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def create_table(
    spark: SparkSession,
    namespace: Sequence[str],
    spec: TableSpec,
    folder: str | None = None,
) -> str:
    """Create the namespace and Parquet table if they do not exist, and return the quoted table name.

    ``CHAR`` columns are padded and length-checked on insert. Data files are stored under ``folder`` if
    given, and in the catalog's warehouse directory otherwise.
    """
    table_name = qualified_name([*namespace, spec.name])
    columns_ddl = ", ".join(
        f"{qualified_name([column])} {data_type.simpleString()}"
        for column, data_type in spec.types.items()
    )
    table_path = folder and f"{folder}/{spec.name}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {qualified_name(namespace)}{_build_location_clause(folder)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet{_build_location_clause(table_path)}"
    )
    return table_name
