"""Column expressions and DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from keywharf.operators.joins import anti_join, lookup_join
from keywharf.session import changed_settings
from keywharf.workspace import ScratchSpace

TEXT_ID_SCHEMA = "struct<high: long, low: long>"

_MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def written_steps(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Yield scratch space for the intermediate tables of a job with several large steps.

    Within the block, Spark deletes a step's shuffle files as soon as its result is written rather than at the
    next garbage collection, so executors only need disk space for the largest step, not for all steps combined.
    """
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF), ScratchSpace(
        spark, label
    ) as scratch:
        yield scratch


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def text_id() -> Column:
    """Return a 128-bit hash of ``text`` that identifies rows by content, even if their IDs are null or duplicated."""
    text = coalesce("text", lit(""))
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


def select_with_text_id(docs_df: DataFrame) -> DataFrame:
    """Select each document's ``doc_id``, computed ``text_id`` and ``text``."""
    return docs_df.select(
        col("doc_id").cast("long"), text_id().alias("text_id"), "text"
    )


def doc_order() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold_index``. Nulls never match."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def exclude_texts(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``text_id`` is not in ``excluded_df``, preserving all columns."""
    keyed_df = docs_df.select(struct("*").alias("row"), text_id().alias("text_id"))
    return anti_join(keyed_df, excluded_df, ["text_id"]).select("row.*")


def keep_documents(
    docs_df: DataFrame, selected_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose (``doc_id``, ``text_id``) pair is in ``selected_df``, preserving all columns.

    If ``once`` is set, also deduplicate on that pair, which requires no extra shuffle.
    """

    def build_join_key(text_id_col: Column) -> Column:
        return struct(
            doc_order().alias("doc_order"), text_id_col.alias("text_id")
        ).alias("identity")

    keyed_df = docs_df.select(struct("*").alias("row"), build_join_key(text_id()))
    selected_keys_df = selected_df.select(build_join_key(col("text_id"))).distinct()
    if once:
        return (
            keyed_df.dropDuplicates(["identity"])
            .join(selected_keys_df, "identity")
            .select("row.*")
        )
    return lookup_join(keyed_df, selected_keys_df, ["identity"]).select("row.*")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per ``text_id``."""
    preceding_window = (
        Window.partitionBy("text_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("reached").isNull() | (col("start") > col("reached"))

    def collect_at_span_starts(col_name: str) -> Column:
        return sort_array(collect_list(when(is_span_start, col(col_name))))

    return (
        spans_df.withColumn("reached", F.max("end").over(preceding_window))
        .groupBy("text_id")
        .agg(
            collect_at_span_starts("start").alias("start"),
            array_append(collect_at_span_starts("reached"), F.max("end")).alias("end"),
        )
        .select("text_id", arrays_zip("start", "end").alias("spans"))
    )
