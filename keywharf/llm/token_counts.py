"""Exact token counts for every prefix of a text, computed with dynamic programming.

A prefix does not necessarily encode to the leading tokens of the full text, and a longer prefix can even need fewer
tokens. However, a token sequence is a valid byte-pair encoding (BPE) if and only if every adjacent pair re-encodes to
the same two tokens (Berglund and van der Merwe, 2023). So among the candidate final tokens of a prefix, exactly one is
compatible with the last token of the preceding prefix, and ``count[i] = count[i - len(token)] + 1``.

The resulting counts support truncation and token budget queries in SQL, without the tokenizer.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    least,
    lit,
    octet_length,
    reverse,
    transform,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from keywharf.llm.arrays import (
    SPACE,
    RaggedArray,
    to_string_array,
    iter_chunks,
    sizes_to_offsets,
    encode_utf8,
)
from keywharf.shipping import broadcast_by_value

# Each distinct word is processed once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 6 * 2**20

_MAX_REMEMBERED = 2**19

_SPACE_MARK = "▁"

_PROBE_TEXT = (
    " The  ﬁrst e\u0301tude,\tＡ <s> 12345 unbelievably\n\n\U0001f9ff▁      end "
)


class PrefixCounter:
    """Prefix token counter for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            index
            for index in range(len(model))
            if not any(check(index) for check in special_checks)
        ]
        self._scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in regular_ids
        }
        self._beginnings = {
            piece[:size] for piece in self._scores for size in range(1, len(piece) + 1)
        }
        self._moves: dict[
            str, tuple[str, list[tuple[str, int, int, dict[str, bool]]]]
        ] = {}
        self._followers: dict[str, dict[str, bool]] = {}
        self._remembered = 0

        has_multiword_tokens = any(" " in piece.lstrip(" ") for piece in self._scores)
        expected = [
            len(model.encode(_PROBE_TEXT[:size]))
            for size in range(len(_PROBE_TEXT) + 1)
        ]
        if (
            has_multiword_tokens
            or self.count_prefixes(pa.array([_PROBE_TEXT])).values.tolist() != expected
        ):
            raise ValueError(
                f"{model_path} is not a byte-pair model that keeps words apart and text unnormalised"
            )

    def _encode(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
        symbols, scores = list(text), self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, i = min(merges)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _move(
        self, context: str
    ) -> tuple[str, list[tuple[str, int, int, dict[str, bool]]]]:
        """Return the longest suffix of ``context`` that is a token prefix, and the candidate final tokens.

        Candidates are ordered longest first. Each includes its length, its cost, and a cache of its compatibility
        with preceding tokens.
        """
        suffixes = [context[start:] for start in range(len(context))]
        candidates = [
            (
                suffix,
                len(suffix),
                1 if suffix in self._scores else len(suffix.encode()),
                self._followers.setdefault(suffix, {}),
            )
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        self._moves[context] = (
            next((suffix for suffix in suffixes if suffix in self._beginnings), ""),
            candidates,
        )
        self._remembered += 1
        return self._moves[context]

    def _steps(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's per-character token count deltas, reusing the prefix shared with the previous word."""
        last_tokens = [""]
        counts = [0]
        states = [""]
        deltas = []
        prev_word = ""
        transitions = self._moves
        for word in words:
            if self._remembered > _MAX_REMEMBERED:
                transitions.clear()
                self._followers, self._remembered = {}, 0
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word, strict=False):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del (
                last_tokens[prefix_len + 1 :],
                counts[prefix_len + 1 :],
                states[prefix_len + 1 :],
                deltas[prefix_len:],
            )
            for next_char in word[prefix_len:]:
                context = states[-1] + next_char
                state, candidates = transitions.get(context) or self._move(context)
                for token, length, cost, compatibility_cache in candidates:
                    prev_token = last_tokens[-length]
                    is_compatible = compatibility_cache.get(prev_token)
                    if is_compatible is None:
                        is_compatible = compatibility_cache[prev_token] = (
                            self._encode(prev_token + token)[-1] == token
                        )
                        self._remembered += 1
                    if is_compatible:
                        break
                count = counts[-length] + cost
                deltas.append(count - counts[-1])
                counts.append(count)
                last_tokens.append(token)
                states.append(state)
            prev_word = word
            yield deltas

    def count_prefixes(self, texts: pa.Array) -> RaggedArray:
        """Return the token count of every prefix of each text, indexed by prefix length in code points."""
        data, offsets = encode_utf8(
            pc.replace_substring(texts, _SPACE_MARK, " "), before=b" "
        )
        is_space = data == SPACE
        is_boundary = np.append(is_space, True)
        is_boundary[1:-1] &= ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(data, boundaries).dictionary_encode()

        order = pc.sort_indices(words.dictionary)
        sorted_words = words.dictionary.take(order)
        flat_deltas: list[int] = []
        for word_deltas in self._steps(sorted_words.to_numpy(zero_copy_only=False)):
            flat_deltas += word_deltas
        deltas = RaggedArray(
            np.array(flat_deltas, np.int32),
            sizes_to_offsets(pc.utf8_length(sorted_words).to_numpy()),
        ).to_arrow()
        per_word = deltas.take(np.argsort(order.to_numpy())[words.indices.to_numpy()])

        counts = RaggedArray(
            per_word.values.to_numpy().copy(),
            per_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
        for index in range(len(texts)):
            np.cumsum(counts.row(index), out=counts.row(index))
        # SentencePiece does not add its dummy prefix space to empty text.
        counts.values[counts.offsets[:-1]] = 0
        return counts


def _count_batches(
    batches: Iterator[pa.RecordBatch], counter: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        with_counts = chunk.append_column(
            "prefix_tokens", counter.value.count_prefixes(chunk["text"]).to_arrow()
        )
        for output_chunk in iter_chunks([with_counts]):
            yield output_chunk.drop_columns("text")


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``prefix_tokens`` for each row.

    ``prefix_tokens[i]`` is the SentencePiece token count of the first ``i`` code points of ``text`` encoded on their
    own, excluding BOS and EOS tokens. The model is loaded on the driver and broadcast to the executors. Anything
    other than a plain BPE model is rejected. No shuffle is required.

    Null or empty text has 0 tokens and prefix counts of ``[0]``. Rows are processed independently, so null and duplicate
    IDs pass through, and empty input produces empty output. Runtime is linear in text length, with or without spaces.
    Other columns are ignored.
    """
    counter = broadcast_by_value(docs.sparkSession, PrefixCounter(model_path))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    with_counts = docs.select(
        col("doc_id").cast("long"), n_bytes.alias("n_bytes"), "text"
    ).mapInArrow(
        partial(_count_batches, counter=counter),
        "doc_id long, n_bytes long, prefix_tokens array<int>",
    )
    return with_counts.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(characters: Column | int) -> Column:
    """Return the token count of a text truncated to ``characters`` code points. Shorter texts are counted in full."""
    return get("prefix_tokens", least(lit(characters), F.size("prefix_tokens") - 1))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the longest prefix length, in code points, that fits in ``budget`` tokens, or null for a negative budget."""
    budget, size = lit(budget), F.size("prefix_tokens").cast("long")
    pos_from_end = array_position(
        reverse(transform("prefix_tokens", lambda count: count <= budget)), True
    )
    return when(element_at("prefix_tokens", -1) <= budget, size - 1).when(
        budget >= 0, size - pos_from_end
    )
