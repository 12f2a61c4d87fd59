"""Operators that parse JSON and flatten arrays and structs."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, inline, posexplode
from pyspark.sql.types import StructType

from keywharf.functions.documents import parse_json_strict
from keywharf.functions.keys import quoted
from keywharf.operators.columns import require_unique_names, with_column_no_inline


def with_parsed_json(
    df: DataFrame, name: str, json_col: Column, schema: str
) -> DataFrame:
    """Add ``json_col`` parsed with the DDL ``schema``; null unless it is complete JSON matching that schema."""
    return with_column_no_inline(df, name, parse_json_strict(json_col, schema))


def explode_keep_empty(df: DataFrame, name: str, array_col: Column) -> DataFrame:
    """Explode an array into the column ``name``. An empty or null array produces one row with a null value."""
    return df.withColumn(name, explode_outer(array_col))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concat_batches(
    batches: Sequence[DataFrame], records_column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each batch's array of records into rows alongside ``keep_columns``, and union the results.

    Duplicates are preserved, and fields missing from a batch are filled with null.
    """
    return union_all(
        [batch.select(*keep_columns, inline(records_column)) for batch in batches]
    )


def top_n_per_request(
    df: DataFrame, candidates: Column, n: int, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode the first ``n`` elements of each row's ranked array into ``hit_rank`` (1-based) and ``candidate``."""
    if n < 0:
        raise ValueError(f"cannot keep {n} candidates")
    ranked = df.select(
        *keep_columns,
        posexplode(F.slice(candidates, 1, n)).alias("hit_rank", "candidate"),
    )
    return ranked.withColumn("hit_rank", col("hit_rank") + 1)


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into ``parent_child`` columns, leaving arrays intact. Raise on name collisions."""
    paths = list(_leaf_paths(df.schema))
    names = [separator.join(path) for path in paths]
    require_unique_names(names)
    return df.select(*[quoted(*path) for path in paths]).toDF(*names)
