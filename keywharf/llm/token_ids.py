"""Batch text encoding with a Hugging Face ``tokenizers`` file."""

import re
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keywharf.llm.arrays import (
    CASED_WORD_TABLE,
    RaggedArray,
    TokenizedTexts,
    to_string_array,
    sizes_to_offsets,
    split_words,
)

_MAX_CACHE_BYTES = 32 * 2**20

_WORDS_PER_CALL = 1024

_PROBE_TEXT = " It's.  a\tTEST,\n\nof 12. 3,4 e.g.\r\nspaces\v. !\f\u0301end\u00a0 "


def _to_ragged_array(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(rows), np.int32),
        sizes_to_offsets(np.fromiter(map(len, rows), np.int64)),
    )


def _split_trailing_punctuation(words: TokenizedTexts) -> RaggedArray:
    """Return each text's word start offsets, plus the offsets of trailing commas and periods that follow a letter a-z."""
    last = words.data[words.ends - 1]
    prev = words.data[words.ends - 2]
    has_trailing_punct = (
        ((last == ord(",")) | (last == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    split_points = RaggedArray(
        np.stack([words.starts, words.ends - 1], axis=1).ravel(), 2 * words.offsets
    )
    return split_points.where(
        np.stack([np.ones_like(has_trailing_punct), has_trailing_punct], axis=1).ravel()
    )


class TextEncoder:
    """Encodes text to the tokenizer's exact token IDs, without adding special tokens, truncating or padding.

    If the tokenizer discards whitespace, each distinct word is encoded once and stored in a size-bounded cache. This
    is several times faster than encoding full texts, the fallback for other tokenizers. If the tokenizer is also
    case-insensitive and splits letters from punctuation, ``The``, ``the`` and ``the,`` share a cache entry.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

        self._added = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = all(
            token.split() == [token] for token in self._added
        ) and self._reads_as(_PROBE_TEXT.split())
        self._simplifies = (
            self._reads_as(
                re.sub(r"(?<=[a-z])(?=[,.]\s)", " ", _PROBE_TEXT.lower()).split()
            )
            and self._parts(ascii_lowercase) == [ascii_lowercase]
            and not any(token.isalpha() for token in self._added)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text. Null text produces no tokens."""
        if not self._by_word:
            text_list = texts.fill_null("").to_pylist()
            return _to_ragged_array(
                [
                    self._tokenizer.encode(text, add_special_tokens=False).ids
                    for text in text_list
                ]
            )
        data, starts = self._split(texts)
        words = to_string_array(
            data, np.append(starts.values, len(data))
        ).dictionary_encode()
        per_word = self._ids_of(pc.ascii_rtrim(words.dictionary, " ")).take(
            words.indices
        )
        return RaggedArray(
            per_word.values.to_numpy(),
            per_word.offsets.to_numpy()[starts.offsets].astype(np.int64),
        )

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the segments passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [segment for segment, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )

    def _reads_as(self, words: list[str]) -> bool:
        return self._parts(_PROBE_TEXT) == [
            segment for word in words for segment in self._parts(word)
        ]

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
        """Return the text bytes and the start offsets of segments that can be encoded independently."""
        if self._simplifies:
            words = split_words(texts)
            # Added tokens are matched before lowercasing or splitting.
            if not any(map(words.data.tobytes().count, self._added)):
                return words.data, _split_trailing_punctuation(words)
        words = split_words(texts, CASED_WORD_TABLE)
        return words.data, RaggedArray(words.starts, words.offsets)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the few requested words rather than the many cached ones to keep it small.
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[query_indices[query_indices >= 0]] = np.flatnonzero(query_indices >= 0)

        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._simplifies
        plain_misses = np.flatnonzero((slots < 0) & is_plain)
        other_misses = np.flatnonzero((slots < 0) & ~is_plain)
        cache_misses = np.append(plain_misses, other_misses)
        slots[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        batches = [
            words.take(other_misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(other_misses), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_plain(words.take(plain_misses)),
                *map(self._encode_words, batches),
            ]
        )
        if self._words.nbytes + words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(slots)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words containing only a-z directly with the model, since preprocessing leaves them unchanged."""
        tokenize = self._tokenizer.model.tokenize
        word_array = words.to_numpy(zero_copy_only=False)
        return _to_ragged_array(
            [[token.id for token in tokenize(word)] for word in word_array]
        ).to_arrow()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return RaggedArray(
            np.array(encoding.ids, np.int32), sizes_to_offsets(token_counts)
        ).to_arrow()
