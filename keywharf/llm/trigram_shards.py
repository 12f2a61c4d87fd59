"""A trigram model shard: a smoothed, quantised trie of trigrams, hash-partitioned by their first two words.

With interpolated absolute discounting, each word that meets the minimum count in a context gets the *discounted
probability* ``(count - discount) / context count``. The remaining mass, the *back-off weight*, goes to the next
shorter context.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from keywharf.llm.arrays import HASH_MULTIPLIER, RaggedArray, run_start_mask, mix64
from keywharf.llm.elias_fano import TrieLevel, join_sections, split_sections
from keywharf.llm.varints import pack, unpack

# Reserved token ids. Vocabulary ids start at FIRST_WORD.
BEGIN, END, RARE, FIRST_WORD = range(4)

# Maps one-byte codes to probabilities. Resolution is finest near 1 and the range extends to 1e-15; the last code is 0.
PROBABILITY_CODEBOOK = np.append(10 ** (-15 * (np.arange(255) / 254) ** 2), 0.0)
_CERTAIN, _NEVER = 0, 255

# Lookup batch size, chosen so that the working arrays fit in the CPU cache.
_BLOCK_TRIGRAMS = 2**15


class Smoothing(NamedTuple):
    """The absolute discount, and the minimum count for a word, bigram or trigram to be stored in the tries."""

    discount: float = 0.75
    min_count: int = 1


def extract_trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return the trigram starting at each token position, padding the end with ``BEGIN``."""
    padded = np.append(tokens, [BEGIN, BEGIN])
    return np.stack([padded[:-2], padded[1:-1], padded[2:]], axis=1)


def _radix_argsort(trigrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the trigrams, using an LSD radix sort on their concatenated bits.

    Each digit is packed into one integer with its position, because ``sort`` is several times faster than ``argsort``.
    """
    id_bits = int(trigrams.max(initial=0)).bit_length()
    position_bits = len(trigrams).bit_length()
    order = positions = np.arange(len(trigrams))
    for low_bit in range(0, 3 * id_bits, 64 - position_bits):
        digits = np.zeros(len(trigrams), np.int64)
        for ids, shift in zip(
            trigrams.T,
            (2 * id_bits - low_bit, id_bits - low_bit, -low_bit),
            strict=True,
        ):
            if -id_bits < shift < 64 - position_bits:
                digits |= ids << shift if shift >= 0 else ids >> -shift
        keys = digits.take(order) << position_bits | positions
        keys.view(np.uint64).sort()
        order = order.take(keys & (1 << position_bits) - 1)
    return order


def distinct_trigrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct trigrams and the inverse indices that reconstruct the input."""
    order = _radix_argsort(trigrams)
    ordered = trigrams.take(order, axis=0)
    inverse = np.empty_like(order)
    is_run_start = (
        run_start_mask(ordered[:, 0])
        | run_start_mask(ordered[:, 1])
        | run_start_mask(ordered[:, 2])
    )
    inverse[order] = np.cumsum(is_run_start) - 1
    return ordered.compress(is_run_start, axis=0), inverse


def assign_shards(trigrams: np.ndarray, shards: int) -> np.ndarray:
    """Return each trigram's shard id, based on a hash of its first two words."""
    ids = trigrams.view(np.uint64)
    return (mix64(ids[:, 0] * HASH_MULTIPLIER + ids[:, 1]) >> 32).view(
        np.int64
    ) * shards >> 32


def partition_by_shard(
    trigrams: np.ndarray, shards: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted ids of the non-empty shards and a row of sorted trigram indices for each."""
    sort_keys = np.sort(
        assign_shards(trigrams, shards) << 32 | np.arange(len(trigrams))
    )
    shard_starts = np.flatnonzero(run_start_mask(sort_keys >> 32))
    return sort_keys[shard_starts] >> 32, RaggedArray(
        sort_keys & 0xFFFFFFFF, np.append(shard_starts, len(trigrams))
    )


def pack_trigrams(
    indices: RaggedArray, trigrams: np.ndarray, *stats: np.ndarray
) -> pa.Array:
    """Varint-encode the trigrams and statistics for each row of indices. Frequent words have the shortest ids."""
    values = trigrams.take(indices.values, axis=0)
    if stats:
        values = np.column_stack(
            [*values.T, *[stat.take(indices.values) for stat in stats]]
        )
    return pack(RaggedArray(values.ravel(), indices.offsets * values.shape[1]))


def unpack_trigrams(
    packed: pa.Array, n_figures: int = 0
) -> tuple[RaggedArray, np.ndarray]:
    """Decode the output of :func:`pack_trigrams` into rows of trigrams and one flat array per statistic."""
    values, offsets = unpack(packed)
    values = values.reshape(-1, 3 + n_figures)
    return RaggedArray(values[:, :3], offsets // values.shape[1]), values[:, 3:].T


def _quantise(probabilities: np.ndarray) -> bytes:
    codes = np.sqrt(np.clip(-np.log10(probabilities) / 15, 0, 1)) * 254
    return np.rint(codes).astype(np.uint8).tobytes()


def build_shard(
    trigrams: np.ndarray,
    counts: np.ndarray,
    get_word_counts: Callable[[np.ndarray], np.ndarray],
    smoothing: Smoothing,
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Build a trie from sorted distinct trigrams.

    Returns the serialised trie, its distinct first words, and the total discounted bigram count of each of them.
    """
    is_bigram_start = run_start_mask(trigrams[:, 0]) | run_start_mask(trigrams[:, 1])
    bigram_counts = np.add.reduceat(counts, np.flatnonzero(is_bigram_start))
    bigram_mask = bigram_counts >= smoothing.min_count
    trigram_mask = counts >= smoothing.min_count
    bigrams = trigrams.take(np.flatnonzero(is_bigram_start)[bigram_mask], axis=0)
    bigram_counts = bigram_counts[bigram_mask]
    bigram_indices = (np.cumsum(bigram_mask) - 1)[
        np.cumsum(is_bigram_start)[trigram_mask] - 1
    ]
    trigram_probs = (counts[trigram_mask] - smoothing.discount) / bigram_counts[
        bigram_indices
    ]

    words, word_indices = np.unique(bigrams[:, 0], return_inverse=True)
    # A bigram ending in BEGIN is only padding between texts and takes no probability mass from its first word.
    discounted = bigram_counts - smoothing.discount
    discounted_totals = np.bincount(
        word_indices, discounted * (bigrams[:, 1] != BEGIN), len(words)
    ).astype(np.float64)
    sections = [
        TrieLevel.encode(np.zeros_like(words), words, 1),
        TrieLevel.encode(word_indices, bigrams[:, 1], len(words)),
        TrieLevel.encode(bigram_indices, trigrams[:, 2][trigram_mask], len(bigrams)),
        _quantise(discounted / get_word_counts(words)[word_indices]),
        _quantise(1 - np.bincount(bigram_indices, trigram_probs, len(bigrams))),
        _quantise(trigram_probs),
    ]
    return join_sections(sections), words, discounted_totals


def write_shard(folder: str, shard: int, trie: bytes) -> None:
    """Write a trie atomically. The write is idempotent: a retried task produces the same bytes."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(trie)
    fs.move(temp_path, f"{path}/{shard}.trie")


class Shard:
    """A stored trie, memory-mapped from a local or mounted filesystem and read in full from any other store."""

    def __init__(self, folder: str, shard: int):
        fs, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/{shard}.trie")
        with (
            pa.memory_map(path) if fs.type_name == "local" else fs.open_input_file(path)
        ) as file:
            sections = split_sections(np.frombuffer(file.read_buffer(), np.uint8))
        self._words, self._pairs, self._trigrams = map(TrieLevel, sections[:3])
        self._pair_shares, self._pair_backoffs, self._shares = sections[3:]

    def look_up(self, trigrams: np.ndarray) -> np.ndarray:
        """Return three codes per trigram: its leading bigram's probability and back-off, and its own probability."""
        ids, inverse = distinct_trigrams(trigrams)
        blocks = np.array_split(ids, len(ids) // _BLOCK_TRIGRAMS + 1)
        return np.concatenate([self._codes(block) for block in blocks]).take(
            inverse, axis=0
        )

    def _codes(self, ids: np.ndarray) -> np.ndarray:
        word_nodes = self._words.children(np.zeros(len(ids), np.int64), ids[:, 0])
        bigram_nodes = self._pairs.children(word_nodes, ids[:, 1])
        trigram_nodes = self._trigrams.children(bigram_nodes, ids[:, 2])
        codes = [
            np.where(bigram_nodes >= 0, self._pair_shares[bigram_nodes], _NEVER),
            np.where(bigram_nodes >= 0, self._pair_backoffs[bigram_nodes], _CERTAIN),
            np.where(trigram_nodes >= 0, self._shares[trigram_nodes], _NEVER),
        ]
        return np.stack(codes, axis=1)
