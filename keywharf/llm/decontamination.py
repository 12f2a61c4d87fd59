"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Identical windows select the
same one, so joining document and benchmark item fingerprints finds every shared window. Each fingerprint includes
its context words, which are used to extend a candidate match and verify that a full window is shared.

The corpus is read once and no text is shuffled. A fixed-size Bloom filter of the benchmark's fingerprints discards
most corpus fingerprints before the join; the benchmark itself can be any size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from keywharf.llm.arrays import (
    RaggedArray,
    run_start_mask,
    build_translation_table,
    iter_chunks,
    ngram_hashes,
    split_words,
    sliding_argmin,
)
from keywharf.llm.frames import TEXT_ID_SCHEMA, select_with_text_id, merge_spans
from keywharf.llm.hashed_keys import KeyFilter, build_key_filter
from keywharf.operators.joins import enrich_left_join, lookup_join
from keywharf.shipping import broadcast_by_value
from keywharf.workspace import ScratchSpace, materialize

WINDOW_WORDS = 10

# A window contains this many k-grams after its first, so about a third of all k-grams are fingerprints.
_MAX_EXTENSION_WORDS = 4

_ALPHANUMERIC_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_FINGERPRINT_SCHEMA = "n_words long, prints array<struct<key: long, start: long, before: array<long>, after: array<long>>>"


def _winnow(
    words: RaggedArray, window: int, is_eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, start index and length of the minimum-hash k-gram in each window of the eligible texts."""
    kgram_size = max(window - _MAX_EXTENSION_WORDS, (window + 1) // 2)
    keys = ngram_hashes(words.values + np.uint64(window), kgram_size)
    starts = sliding_argmin(keys, window - kgram_size + 1)
    last_window_start = words.spread(
        np.where(is_eligible, words.offsets[1:] - window, -1)
    )
    starts = starts[np.arange(len(starts)) <= last_window_start[: len(starts)]]
    starts = starts[run_start_mask(starts)]
    return keys[starts], starts, np.full(len(starts), kgram_size)


def _context_words(
    words: RaggedArray, row_indices: np.ndarray, starts: np.ndarray, direction: int
) -> pa.ListArray:
    """Collect up to ``_MAX_EXTENSION_WORDS`` word hashes from each start in ``direction``, within the same text."""
    positions = starts[:, None] + direction * np.arange(_MAX_EXTENSION_WORDS)
    in_bounds = (positions >= words.offsets[row_indices, None]) & (
        positions < words.offsets[row_indices + 1, None]
    )
    context_indices = RaggedArray(
        positions.ravel(), np.arange(len(row_indices) + 1) * _MAX_EXTENSION_WORDS
    ).where(in_bounds.ravel())
    return RaggedArray(
        words.values[context_indices.values].view(np.int64), context_indices.offsets
    ).to_arrow()


def _compute_fingerprints(
    words: RaggedArray,
    window_masks: dict[int, np.ndarray],
    wanted: KeyFilter | None = None,
) -> pa.ListArray:
    """Compute each text's fingerprints. ``window_masks`` maps each window length to a mask of the texts that use it."""
    winnowed = [
        _winnow(words, window, is_eligible)
        for window, is_eligible in window_masks.items()
    ]
    keys, starts, kgram_sizes = (
        np.concatenate(column) for column in zip(*winnowed, strict=True)
    )
    indices = (
        np.arange(len(keys)) if wanted is None else np.flatnonzero(wanted.admits(keys))
    )
    indices = indices[np.argsort(starts[indices], kind="stable")]
    keys = keys[indices]
    starts = starts[indices]
    kgram_sizes = kgram_sizes[indices]
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    before = _context_words(words, row_indices, starts - 1, -1)
    after = _context_words(words, row_indices, starts + kgram_sizes, 1)
    fields = [keys.view(np.int64), starts - words.offsets[row_indices], before, after]
    fingerprints = pa.StructArray.from_arrays(
        fields, ["key", "start", "before", "after"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.offsets).astype(np.int32), fingerprints
    )


def _with_fingerprints(
    chunk: pa.RecordBatch, words: RaggedArray, fingerprints: pa.ListArray
) -> pa.RecordBatch:
    return (
        chunk.drop_columns("text")
        .append_column("n_words", pa.array(words.sizes))
        .append_column("prints", fingerprints)
    )


def _winnow_items(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], _ALPHANUMERIC_TABLE).hashed()
        window_lengths = np.clip(words.sizes, 1, window)
        window_masks = {
            length: window_lengths == length
            for length in np.unique(window_lengths).tolist()
        }
        yield _with_fingerprints(
            chunk, words, _compute_fingerprints(words, window_masks)
        )


def _winnow_documents(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], _ALPHANUMERIC_TABLE).hashed()
        window_masks = {length: words.sizes >= length for length in lengths}
        yield _with_fingerprints(
            chunk, words, _compute_fingerprints(words, window_masks, wanted.value)
        )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays of context words."""
    count = lit(_MAX_EXTENSION_WORDS)
    for index in reversed(range(_MAX_EXTENSION_WORDS)):
        count = when(get(left, index) == get(right, index), count).otherwise(index)
    return count


def _find_matching_spans(docs_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Find the word spans, at least one window long, that a text shares with a benchmark item's ``passage``."""
    fingerprints_df = docs_df.select("text_id", inline("prints")).distinct()
    candidates_df = lookup_join(
        fingerprints_df,
        passages_df.select("passage.key", "passage", "window").distinct(),
        ["key"],
    )
    kgram_size = greatest(col("window") - _MAX_EXTENSION_WORDS, ceil(col("window") / 2))
    start = col("start") - _common_prefix_length(col("before"), col("passage.before"))
    end = (
        col("start")
        + kgram_size
        + _common_prefix_length(col("after"), col("passage.after"))
    )
    extended_df = candidates_df.select(
        "text_id", "passage", "window", start.alias("start"), end.alias("end")
    )
    return extended_df.where("end - start >= window").drop("window")


def benchmark_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find where the ``text`` of each row in ``docs_df`` overlaps the ``text`` of the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every sequence of ``window``
    consecutive words in an item is searched for; shorter items must match in full. Returns ``doc_id``, ``text_id``,
    ``n_words``, the sorted ``spans`` of matched words (zero-based ``start``, exclusive ``end``), the matched word
    count ``n_hit``, and the sorted distinct ``item_ids`` of the matching items.

    Null and empty texts have no words and never match. Rows with null or duplicate IDs each get their own result.
    Items with a null ``item_id`` produce matches but are not listed, and duplicate item IDs are listed once. An
    empty benchmark gives no matches, and an empty corpus gives no rows. Texts are never truncated, and other
    columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    spark = docs_df.sparkSession
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    with ScratchSpace(spark, "winnowing") as scratch:
        item_window = least("n_words", lit(window))
        winnowed_items_df = benchmark_df.select("item_id", "text").mapInArrow(
            partial(_winnow_items, window=window),
            f"item_id {id_type}, {_FINGERPRINT_SCHEMA}",
        )
        item_fingerprints = scratch.keep(
            winnowed_items_df.select(
                "item_id", item_window.alias("window"), inline("prints")
            ),
            lengths=collect_set("window"),
        )
        passages_df = item_fingerprints.rows.select(
            "item_id", "window", struct("key", "before", "after").alias("passage")
        )

        broadcast_filter = broadcast_by_value(
            spark, build_key_filter(item_fingerprints.rows)
        )
        winnow_docs = partial(
            _winnow_documents,
            lengths=item_fingerprints.figures["lengths"] or [window],
            wanted=broadcast_filter,
        )
        schema = f"doc_id long, text_id {TEXT_ID_SCHEMA}, {_FINGERPRINT_SCHEMA}"
        winnowed_docs_df = scratch.keep(
            select_with_text_id(docs_df).mapInArrow(winnow_docs, schema)
        ).rows

        matches_df = scratch.keep(
            _find_matching_spans(winnowed_docs_df, passages_df)
        ).rows
        item_ids_df = (
            lookup_join(matches_df, passages_df, ["passage"])
            .groupBy("text_id")
            .agg(collect_set("item_id").alias("ids"))
        )
        contaminated_df = merge_spans(
            matches_df.select("text_id", "start", "end").distinct()
        ).join(item_ids_df, "text_id")
        spans = coalesce("spans", array())
        n_hit = aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )
        overlap_df = enrich_left_join(
            winnowed_docs_df.drop("prints"), contaminated_df, ["text_id"]
        ).select(
            "doc_id",
            "text_id",
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            sort_array(coalesce("ids", array())).alias("item_ids"),
        )
        return materialize(overlap_df, "benchmark-overlap")
