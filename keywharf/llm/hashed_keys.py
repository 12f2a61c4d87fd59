"""Prefilter large sets of hashed keys down to the relevant candidates before expensive joins."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, shiftright

from keywharf.shipping import broadcast_by_value

# A filter is always 8 MiB, which makes it safe to collect and to broadcast.
_FILTER_WORDS = 2**20


class KeyFilter(NamedTuple):
    """A single-hash Bloom filter. It has no false negatives, and its false positive rate grows as it fills up."""

    words: np.ndarray

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned keys that may be in the set."""
        word_indices = ((keys >> 6) & (_FILTER_WORDS - 1)).view(np.int64)
        return (self.words[word_indices] >> (keys & 63) & 1).astype(bool)


def build_key_filter(df: DataFrame) -> KeyFilter:
    """Build a fixed-size Bloom filter from any number of uniformly distributed hashes in the ``key`` column."""
    word_index = shiftright("key", 6).bitwiseAND(_FILTER_WORDS - 1).alias("slot")
    nonzero_words = (
        df.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
        .toArrow()
    )
    words = np.zeros(_FILTER_WORDS, np.int64)
    words[nonzero_words["slot"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return KeyFilter(words.view(np.uint64))


def owner_hash() -> Column:
    """Return the high half of ``text_id`` as a compact ID for tagging a text's keys. Collisions only add candidates."""
    return col("text_id.high").alias("owner")


def prefilter_by_owner(df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return the rows whose ``owner`` is in ``owners_df``, plus some false positives, without shuffling ``df``.

    The Bloom filter rejects nearly all non-matching rows for up to a few million owners, and fewer as it saturates.
    """
    broadcast_filter = broadcast_by_value(
        df.sparkSession, build_key_filter(owners_df.selectExpr("owner AS key"))
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                broadcast_filter.value.admits(batch["owner"].to_numpy().view(np.uint64))
            )

    return df.mapInArrow(filter_batches, df.schema)


def assign_key_salts(keys: np.ndarray) -> np.ndarray:
    """Assign a salt (the ``lane`` column) to each key in a chunk.

    Unique keys get 0. Duplicate keys get -1 on their first occurrence and a distinct positive salt on each later one.
    """
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    salts = np.arange(1, len(keys) + 1, dtype=np.int32)
    salts[first_indices] = np.where(counts > 1, -1, 0)
    return salts


def filter_shared_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` repeats within a chunk or has more than one ``owner``, using a single shuffle.

    A key that repeats within a chunk is already known to be shared, so only its first row in that chunk is grouped
    with rows from other chunks. The rest are salted by :func:`assign_key_salts` to avoid skew from hot keys.
    """
    key_window = Window.partitionBy("key", greatest("lane", lit(0)))
    has_multiple_owners = F.min("owner").over(key_window) != F.max("owner").over(
        key_window
    )
    return (
        df.withColumn("shared", has_multiple_owners | (col("lane") != 0))
        .where("shared")
        .drop("shared", "lane")
    )
