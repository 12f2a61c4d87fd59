"""Column selection, renaming, null filling and type casting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    is_variant_null,
    length,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.types import CharType, DataType, StructType, VariantType

from keywharf.functions.keys import all_of

OVERFLOW = "overflow"
TOO_LONG = "too_long"


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    available = df.columns
    if missing := [name for name in names if name not in available]:
        raise ValueError(f"no such columns: {missing}; there are {available}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Raises ``ValueError`` listing any that are missing."""
    _require_columns(df, names)
    return df.select(*names)


def select_lenient(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of ``schema`` in order, filling missing columns with typed nulls."""
    available = set(df.columns)
    return df.select(
        *[
            (
                col(field.name)
                if field.name in available
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, so names can be swapped. Raises ``ValueError`` on unknown or duplicate names."""
    _require_columns(df, list(new_names))
    names = [new_names.get(name, name) for name in df.columns]
    require_unique_names(names)
    return df.toDF(*names)


def require_unique_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    lowercased = [name.lower() for name in names]
    if duplicates := sorted(
        {name for name in lowercased if lowercased.count(name) > 1}
    ):
        raise ValueError(f"column names collide: {duplicates}")


def fill_default(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with each column's default, leaving all other values unchanged."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    The optimizer inlines a regular column's expression into every filter that references it, but it cannot
    inline through a generator.
    """
    return df.withColumn(name, explode(array(value)))


def conform_types(
    df: DataFrame, types: Mapping[str, DataType], error_col: str = "fault"
) -> DataFrame:
    """Cast columns the way a typed database table would, but flag invalid values instead of failing.

    Decimals round half away from zero and ``CharType`` strings are padded with spaces. The added ``error_col``
    column is ``"overflow"`` if a value cannot be cast (it becomes null), else ``"too_long"`` if a string exceeds
    its length limit (it is not truncated), else null.
    """
    conformed = {name: col("_conformed")[name] for name in types}
    casts, cast_checks, length_checks = [], [], []
    for name, target_type in types.items():
        value = col(name)
        source_type = df.schema[name].dataType
        if isinstance(target_type, CharType):
            is_valid_length = value.isNull() | (length(value) <= target_type.length)
            casts.append(
                when(is_valid_length, rpad(value, target_type.length, " "))
                .otherwise(value)
                .alias(name)
            )
            length_checks.append(is_valid_length)
        elif source_type != target_type:
            is_null = (
                value.isNull() | is_variant_null(value)
                if source_type == VariantType()
                else value.isNull()
            )
            casts.append(value.try_cast(target_type).alias(name))
            cast_checks.append(is_null | conformed[name].isNotNull())
        else:
            casts.append(value)
    error_code = when(~all_of(cast_checks), OVERFLOW).when(
        ~all_of(length_checks), TOO_LONG
    )
    cast_df = with_column_no_inline(df, "_conformed", struct(*casts))
    return cast_df.withColumns({**conformed, error_col: error_code}).drop("_conformed")
