"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A *window* is the first ``length`` bytes of a suffix, and its *minimizer* is its short substring with the smallest hash.
Equal windows share a minimizer, so the corpus's suffix array can be built in independent partitions, one per minimizer.

1. Adjacent windows usually share a minimizer and are grouped into a *piece* of text, keyed by the minimizer's hash.
   Only the hashes are shuffled at first: a piece whose minimizer occurs only once cannot contain a duplicate.
2. The remaining pieces are extracted and shuffled to the task that sorts their key.
3. Skewed keys, such as one from a line found in a third of all documents, have their pieces deduplicated (keeping the
   earliest) and are then re-keyed with longer minimizers, and finally with the full windows.
4. Deep-shallow sorting makes equal windows adjacent. All but the earliest are duplicates.

Hashes are used only to partition the pieces. Window equality is determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from keywharf.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    run_start_mask,
    iter_chunks,
    byte_windows,
    ragged_ranges,
    encode_utf8,
    sliding_argmin,
)
from keywharf.llm.frames import (
    TEXT_ID_SCHEMA,
    doc_order,
    let,
    merge_spans,
    text_id,
    written_steps,
)
from keywharf.llm.hashed_keys import assign_key_salts, owner_hash, filter_shared_keys
from keywharf.llm.suffix_sort import LETTER_BYTES, suffix_array
from keywharf.operators.joins import enrich_left_join, lookup_join
from keywharf.workspace import ScratchSpace, materialize

MIN_REPEAT_BYTES = 100

# Approximate number of windows a task sorts at a time, and the maximum for a single minimizer.
MAX_SORT_WINDOWS = 200_000

_MAX_PIECE_WINDOWS = 1024

_CHUNK_BYTES = 8 * 2**20

# Hashing allocates several arrays of eight bytes per input byte; this block size keeps them in the CPU cache.
_HASH_BLOCK_BYTES = 2**15

_PIECES_SCHEMA = "array<struct<key: long, start: long, windows: int, lane: int>>"


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every substring of ``size`` bytes."""
    hashes = byte_windows(data)[: len(data) - 7] * HASH_MULTIPLIER
    covered = 8
    while covered < size:
        step = min(covered, size - covered)
        combined = hashes[:-step] ^ (hashes[:-step] >> 29)
        combined *= HASH_MULTIPLIER
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def _anchor_runs(
    data: np.ndarray, length: int, minimizer_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows sharing a minimizer, return its start, its key and whether the minimizer recurs in it."""
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - length + 1, _HASH_BLOCK_BYTES):
        hashes = _rolling_hashes(
            data[block_start : block_start + _HASH_BLOCK_BYTES + length - 1],
            minimizer_bytes,
        )
        minimizer_positions = sliding_argmin(hashes, length - minimizer_bytes + 1)
        run_starts = np.flatnonzero(run_start_mask(minimizer_positions))
        starts.append(block_start + run_starts)
        keys.append(hashes[minimizer_positions[run_starts]])
    starts = np.concatenate(starts)
    keys = np.concatenate(keys).view(np.int64)
    first_indices = np.flatnonzero(run_start_mask(keys))
    return (
        starts[first_indices],
        keys[first_indices],
        np.diff(first_indices, append=len(keys)) > 1,
    )


def _find_pieces(texts: pa.Array, length: int, minimizer_bytes: int) -> pa.ListArray:
    """Split each text into pieces that cover every window exactly once."""
    data, offsets = encode_utf8(texts)
    starts, keys, has_repeat = _anchor_runs(data, length, minimizer_bytes)
    begin = offsets[:-1]
    end = offsets[1:] - length + 1
    first_run = np.searchsorted(starts, begin, "right") - 1
    runs = ragged_ranges(
        first_run, np.where(end > begin, np.searchsorted(starts, end) - first_run, 0)
    )
    run_start = np.maximum(starts[runs.values], runs.spread(begin))
    run_windows = (
        np.minimum(np.append(starts, len(data))[runs.values + 1], runs.spread(end))
        - run_start
    )

    pieces = ragged_ranges(
        np.zeros_like(run_windows), -(-run_windows // _MAX_PIECE_WINDOWS)
    )
    run_idx = pieces.spread(runs.values)
    offset_in_run = pieces.values * _MAX_PIECE_WINDOWS
    salts = assign_key_salts(keys[run_idx])
    salts[has_repeat[run_idx] & (salts == 0)] = -1
    fields = {
        "key": keys[run_idx],
        "start": pieces.spread(run_start - runs.spread(begin)) + offset_in_run,
        "windows": np.minimum(
            pieces.spread(run_windows) - offset_in_run, _MAX_PIECE_WINDOWS
        ).astype(np.int32),
        "lane": salts,
    }
    piece_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        pieces.offsets[runs.offsets].astype(np.int32), piece_structs
    )


def _with_pieces(
    df: DataFrame, keep_cols: list[str], length: int, minimizer_bytes: int
) -> DataFrame:
    """Select ``keep_cols`` and add a ``pieces`` column computed from ``text``."""

    def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield chunk.select(keep_cols).append_column(
                "pieces", _find_pieces(chunk["text"], length, minimizer_bytes)
            )

    return df.mapInArrow(
        add_pieces, f"{df.select(keep_cols).schema.toDDL()}, pieces {_PIECES_SCHEMA}"
    )


def _explode_pieces(df: DataFrame, length: int) -> DataFrame:
    """Explode ``pieces`` into one row per piece, with ``key``, ``text``, ``windows`` and ``origin`` columns."""

    def extract_piece(data: Column, piece: Column) -> Column:
        text = substring(data, piece["start"] + 1, piece["windows"] + length - 1)
        return struct(
            piece["key"].alias("key"),
            text.alias("text"),
            piece["start"].alias("skipped"),
        )

    pieces = let(
        col("text").cast("binary"),
        lambda data: transform("pieces", lambda piece: extract_piece(data, piece)),
    )
    origin = col("origin").withField("start", col("origin.start") + col("skipped"))
    exploded = df.select("origin", inline(pieces)).withColumn(
        "windows", F.length("text") - length + 1
    )
    return exploded.where("windows > 0").select(
        "key", "text", "windows", origin.alias("origin")
    )


def _folded(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("key", "text", "windows").agg(F.min("origin").alias("origin"))


def _reduce_key_skew(
    pieces: DataFrame, length: int, sort_windows: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate and re-key the pieces of hot keys, preserving the earliest occurrence of every window."""
    balanced_dfs = []
    for minimizer_bytes in (length - length // 6, length):
        window_counts = pieces.groupBy("key").agg(F.sum("windows").alias("windows"))
        hot_keys = scratch.keep(
            window_counts.where(col("windows") > sort_windows).select("key")
        )
        if not hot_keys.row_count:
            break
        balanced_dfs.append(lookup_join(pieces, hot_keys.rows, ["key"], "left_anti"))
        skewed = _folded(
            lookup_join(pieces, hot_keys.rows, ["key"], "left_semi")
        ).select("origin", "text")
        pieces = scratch.keep(
            _folded(
                _explode_pieces(
                    _with_pieces(skewed, skewed.columns, length, minimizer_bytes),
                    length,
                )
            )
        ).rows
    return reduce(DataFrame.unionByName, [*balanced_dfs, pieces])


def _first_occurrences(bucket: pa.Table, length: int) -> pa.Table:
    """Return the ranges of windows, by ``text_id``, that are first occurrences within the bucket."""
    bucket = bucket.flatten()
    sort_cols = [
        "key",
        "origin.doc_order",
        "origin.text_id.high",
        "origin.text_id.low",
        "origin.start",
    ]
    bucket = bucket.take(
        pc.sort_indices(bucket.flatten(), [(name, "ascending") for name in sort_cols])
    )
    # Deduplicate identical pieces, since only the earliest can contain a first occurrence.
    bucket = bucket.take(
        np.unique(
            bucket["text"].combine_chunks().dictionary_encode().indices,
            return_index=True,
        )[1]
    )
    pieces = encode_utf8(bucket["text"].combine_chunks())
    windows = ragged_ranges(pieces.offsets[:-1], pieces.sizes - length + 1)
    windows_by_key = RaggedArray(
        windows.values,
        windows.offsets[np.append(run_start_mask(bucket["key"].to_numpy()), True)],
    )

    order, equals_previous = suffix_array(pieces.values, windows_by_key, length)
    is_first = np.zeros(len(pieces.values), bool)
    is_first[windows.values[order[~equals_previous]]] = True

    boundaries = np.flatnonzero(np.diff(is_first, prepend=False))
    piece_idx = np.searchsorted(pieces.offsets, boundaries[::2], "right") - 1
    shift = bucket["origin.start"].to_numpy()[piece_idx] - pieces.offsets[piece_idx]
    text_ids = bucket["origin.text_id"].take(piece_idx)
    return pa.table(
        {
            "text_id": text_ids,
            "start": boundaries[::2] + shift,
            "end": boundaries[1::2] + shift,
        }
    )


def _subtract_ranges(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Subtract ``inner`` from ``outer`` for each text by keeping the endpoints that occur an odd number of times.

    The ranges within each input must be disjoint, and ``inner`` must be contained in ``outer``.
    """
    ranges = outer.unionByName(inner).repartition("text_id")
    endpoints = ranges.select("text_id", explode(array("start", "end")).alias("edge"))
    unpaired_endpoints = (
        endpoints.groupBy("text_id", "edge").count().where("count % 2 = 1")
    )
    sorted_endpoints = unpaired_endpoints.groupBy("text_id").agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    start = F.filter("edges", lambda _, i: i % 2 == 0)
    end = F.filter("edges", lambda _, i: i % 2 == 1)
    return sorted_endpoints.select(
        "text_id", inline(arrays_zip(start.alias("start"), end.alias("end")))
    )


def find_repeated_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    sort_windows: int = MAX_SORT_WINDOWS,
) -> DataFrame:
    """Return ``doc_order``, ``text_id`` and the duplicate byte ``spans`` for each document that contains duplicates."""
    if length <= LETTER_BYTES:
        raise ValueError(
            f"a repeat must be longer than {LETTER_BYTES} bytes, not {length}"
        )
    texts = docs.select(
        doc_order().alias("doc_order"), text_id().alias("text_id"), "text"
    )
    texts = texts.where(octet_length("text") >= length)
    with written_steps(docs.sparkSession, "suffixes") as scratch:
        doc_sizes = scratch.keep(
            texts.withColumn("n_bytes", octet_length("text")).drop("text").distinct()
        ).rows
        earliest = doc_sizes.groupBy("text_id").agg(
            F.min("doc_order").alias("earliest")
        )

        doc_pieces = _with_pieces(
            texts.select(owner_hash(), "text"),
            ["owner"],
            length,
            max(length * 8 // 25, 8),
        )
        shared = filter_shared_keys(doc_pieces.select("owner", inline("pieces")))
        pieces_agg = sort_array(collect_set(struct("start", "windows", "key"))).alias(
            "pieces"
        )
        candidates = scratch.keep(
            shared.groupBy("owner")
            .agg(pieces_agg)
            .join(earliest.select("*", owner_hash()), "owner")
        ).rows

        join_keys = {"text_id": col("text_id"), "earliest": col("doc_order")}
        origin = struct("doc_order", "text_id", lit(0).cast("long").alias("start"))
        originals = lookup_join(texts, candidates, join_keys).withColumn(
            "origin", origin
        )
        pieces, *_, metrics = scratch.keep(
            _explode_pieces(originals, length), windows=zeroifnull(F.sum("windows"))
        )

        bucket = pmod(xxhash64("key"), lit(metrics["windows"] // sort_windows + 1))
        buckets = (
            _reduce_key_skew(pieces, length, sort_windows, scratch)
            .withColumn("bucket", bucket)
            .groupBy("bucket")
        )
        schema = f"text_id {TEXT_ID_SCHEMA}, start long, end long"
        first_ranges = buckets.applyInArrow(
            lambda table: _first_occurrences(table, length), schema
        )
        candidate_ranges = pieces.selectExpr(
            "origin.text_id", "origin.start", "origin.start + windows AS end"
        ).distinct()
        duplicates = merge_spans(
            _subtract_ranges(candidate_ranges, first_ranges).withColumn(
                "end", col("end") + length - 1
            )
        )

        full_span = expr("array(struct(0L AS start, bigint(n_bytes) AS end))")
        spans = (
            when(col("doc_order") > col("earliest"), full_span)
            .otherwise(col("spans"))
            .alias("spans")
        )
        joined = lookup_join(
            doc_sizes, earliest.join(duplicates, "text_id", "left"), ["text_id"]
        )
        return materialize(
            joined.select("doc_order", "text_id", spans).where("spans IS NOT NULL"),
            "repeated-spans",
        )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside ``spans`` as a string. Valid UTF-8 is guaranteed only if ``whole_characters`` is set."""

    def align_to_char(position: Column, direction: int) -> Column:
        shift = lit(3)
        for step in (2, 1, 0):
            is_continuation = substring(
                data, position + direction * step + 1, 1
            ).between(b"\x80", b"\xbf")
            shift = when(is_continuation, shift).otherwise(step)
        return position + direction * shift if whole_characters else position

    starts = transform(
        array_prepend(spans["end"], 0), lambda position: align_to_char(position, 1)
    )
    ends = transform(
        array_append(spans["start"], F.length(data)),
        lambda position: align_to_char(position, -1),
    )
    return array_join(
        zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        ),
        "",
    )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    sort_windows: int = MAX_SORT_WINDOWS,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a lower ``doc_id`` or a lower offset in the same text. Matches may overlap, never
    cross document boundaries, and are all evaluated against the original input. Each output row contains:

    - ``row``: the input row as a struct, regardless of its column names, along with its ``doc_id``.
    - ``n_bytes``, ``n_removed``, and the maximal removed ``spans`` as ``[start, end)`` ranges.
    - ``kept_bytes``: the exact remaining bytes. ``kept_text``: the same, excluding characters split by a span.

    Null text is treated as empty, and text shorter than ``length`` is never modified. Null IDs sort last.
    Rows with the same ID and text count as one document and get the same result; different texts with the same ID are
    ordered by hash. Very long texts are sorted in pieces like any other, and empty input produces empty output.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        doc_order().alias("doc_order"),
        text_id().alias("text_id"),
    )
    with_spans = enrich_left_join(
        keyed_docs,
        find_repeated_spans(docs, length, sort_windows),
        ["doc_order", "text_id"],
    )
    data = coalesce("row.text", lit("")).cast("binary")
    spans = coalesce("spans", array())
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return with_spans.select(
        "row",
        "row.doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        spans.alias("spans"),
        let(data, lambda raw: _remove_spans(raw, spans, whole_characters=False))
        .cast("binary")
        .alias("kept_bytes"),
        let(data, lambda raw: _remove_spans(raw, spans, whole_characters=True)).alias(
            "kept_text"
        ),
    )
