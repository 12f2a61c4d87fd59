"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are placed longest first, each in the open sequence with the
smallest remaining capacity that fits it. A segment tree over the remaining capacities finds that sequence.

Pieces of equal length are interchangeable, so planning needs only a histogram of piece lengths. The plan is computed
once for the whole corpus, one run of sequences at a time, and each piece is then placed by its rank among pieces of
the same length. The result equals a single best-fit pass over all pieces, so sharding costs no packing efficiency.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from keywharf.llm.arrays import (
    RaggedArray,
    iter_chunks,
    sizes_to_offsets,
    ragged_ranges,
)
from keywharf.llm.token_ids import TextEncoder
from keywharf.operators.ordered import sliced_window, sum_preceding
from keywharf.shipping import broadcast_by_value
from keywharf.workspace import materialize

SEQUENCE_TOKENS = 2048

_CHUNK_BYTES = 4 * 2**20

_ID_TYPE = np.dtype("<u4")


class OpenSequences:
    """Runs of consecutive open sequences, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        """Register a run of sequences that can each hold ``free_space`` more tokens. Full sequences are skipped."""
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting ``(free_space, run)`` for ``length`` in logarithmic time. Return None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


class Placement(NamedTuple):
    """An assignment of equal-length pieces with ranks in ``[first_rank, end_rank)`` to consecutive sequences."""

    piece_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` pieces of each length.

    The best-fitting sequence remains the best fit until it cannot hold another piece of the same length, so a whole
    run is filled in one step. Each length adds at most two runs, and a run holds fewer than ``sqrt(2 * capacity)``
    distinct lengths, so the capacity alone bounds the number of placements.
    """
    if invalid_lengths := [
        length for length in counts if length is None or not 0 < length <= capacity
    ]:
        raise ValueError(
            f"a piece must have 1 to {capacity} tokens, not {invalid_lengths[0]}"
        )
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while n_remaining := counts[length] - rank:
            if best_fit := open_sequences.take_tightest(length):
                free_space, run = best_fit
            else:
                free_space = capacity
                run = range(
                    n_sequences,
                    n_sequences + max(n_remaining // (capacity // length), 1),
                )
                n_sequences = run.stop
            per_sequence = min(free_space // length, n_remaining)
            used = run[: n_remaining // per_sequence]
            yield Placement(
                length,
                rank,
                rank + per_sequence * len(used),
                used.start,
                capacity - free_space,
                per_sequence,
            )
            rank += per_sequence * len(used)
            open_sequences.add(free_space, run[len(used) :])
            open_sequences.add(free_space - per_sequence * length, used)


def _split_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        encoded = encoder.value.encode(chunk["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(_ID_TYPE)
        sizes = encoded.sizes + 1
        pieces = ragged_ranges(np.zeros_like(sizes), -(-sizes // capacity))
        starts = pieces.values * capacity
        lengths = np.minimum(pieces.spread(sizes) - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(pieces.owners()),
                "piece": pieces.values.astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids": RaggedArray(ids, sizes_to_offsets(lengths)).to_binary(),
            }
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split the ids every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``, and
    its ``ids`` as little-endian uint32 values. The result is materialized so that no text is tokenized twice.

    A null or empty text yields one piece containing only ``end_id``. Each row is a separate document, even if its id
    is null or duplicated, and empty input produces empty output. Very long texts simply yield more pieces. Other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    encoder = broadcast_by_value(docs.sparkSession, TextEncoder(tokenizer_path))
    split = partial(_split_batches, encoder=encoder, capacity=capacity, end_id=end_id)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return materialize(
        docs.select(col("doc_id").cast("long"), "text").mapInArrow(split, schema),
        "pieces",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Each sequence is filled contiguously from offset 0.

    Only ``length``, ``doc_id`` and ``piece`` are read; other columns pass through. Pieces of equal length are placed
    in ``(doc_id, piece)`` order, with duplicates adjacent. To handle skew, ranking a very common length is spread
    across many tasks.
    """
    # The limit is safe: any capacity + 1 distinct lengths include an invalid one, so validation still catches it.
    counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    placements = np.array(
        list(best_fit_decreasing(counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )

    rows = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    ranked = sliced_window(
        rows, ["length"], ["doc_id", "piece"], {"rank": sum_preceding(lit(1))}
    )
    joined = ranked.join(
        broadcast(plan),
        expr("length = piece_length AND rank >= first_rank AND rank < end_rank"),
    )
    placed_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return joined.select(placed_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(
            {
                "ids": ids,
                "doc_ids": col("pieces.doc_id"),
                "offsets": col("pieces.offset"),
            }
        )
        .drop("pieces")
    )
