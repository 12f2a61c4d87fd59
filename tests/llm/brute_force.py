"""Brute-force reference implementations of the operators, shared across test modules."""

import math
from collections import Counter
from itertools import groupby

from keywharf.llm.trigram_shards import PROBABILITY_CODEBOOK, Smoothing
from tests.llm.corpora import sort_rows, split_words


def remove_repeats_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    """Remove repeated substrings and return each row's id, size, removed byte and span counts, and remaining bytes and text."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        offset_groups = groupby(range(len(data)), removed_mask.__getitem__)
        spans = [
            (is_removed, bytes(data[offset] for offset in offsets))
            for is_removed, offsets in offset_groups
        ]
        retained_spans = [span for is_removed, span in spans if not is_removed]
        retained_text = "".join(span.decode(errors="ignore") for span in retained_spans)
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removed_mask),
            len(spans) - len(retained_spans),
            b"".join(retained_spans),
            retained_text,
        )
    return sort_rows(results[row] for row in rows)


def best_fit_decreasing_fills(lengths: list[int], capacity: int) -> list[int]:
    """Pack with best-fit decreasing and return the sequence fill levels in ascending order."""
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted fill levels from (sequence, offset, length) placements, asserting no gaps or overlaps."""
    fills = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    return sorted(fills.values())


class ReferenceTrigramModel:
    """Reference implementation of the trigram model, backed by dictionaries of counts."""

    def __init__(
        self,
        texts: list[str | None],
        smoothing: Smoothing = Smoothing(),
        quantised: bool = True,
    ):
        discount, min_count = smoothing
        self.counts = Counter(
            token for text in texts for token in [*split_words(text), "end"]
        )
        self.total = self.counts.total()
        self.quantised = quantised
        self.alone = {
            word: self.add_one(word)
            for word, n in self.counts.items()
            if n >= min_count or word == "end"
        }
        self.alone["rare"] = 1 - sum(self.alone.values())
        self.followers: dict[tuple, Counter] = {}
        for text in texts:
            for first, second, third in self.trigrams(text):
                for context in ((second,), (first, second)):
                    self.followers.setdefault(context, Counter())[third] += 1
        self.shares = {
            context: {
                word: (n - discount) / counts.total()
                for word, n in counts.items()
                if n >= min_count
            }
            for context, counts in self.followers.items()
        }
        self.backoffs = {
            context: 1 - sum(probs.values()) for context, probs in self.shares.items()
        }

    def add_one(self, token) -> float:
        return (self.counts[token] + 1) / (self.total + len(self.counts) + 1)

    def trigrams(self, text: str | None) -> list[tuple]:
        tokens = [
            "begin",
            "begin",
            *[word if word in self.alone else "rare" for word in split_words(text)],
            "end",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def stored(self, probability: float) -> float:
        if not (probability and self.quantised):
            return probability
        return PROBABILITY_CODEBOOK[
            round(254 * math.sqrt(-math.log10(probability) / 15))
        ]

    def probability(self, first, second, third) -> float:
        discounted_bigram_prob = self.stored(
            self.shares.get((second,), {}).get(third, 0)
        )
        bigram_prob = (
            discounted_bigram_prob + self.backoffs.get((second,), 1) * self.alone[third]
        )
        discounted_trigram_prob = self.stored(
            self.shares.get((first, second), {}).get(third, 0)
        )
        return (
            discounted_trigram_prob
            + self.stored(self.backoffs.get((first, second), 1)) * bigram_prob
        )

    def scores(self, text: str | None) -> tuple:
        tokens = [*split_words(text), "end"]
        unigram_log_prob = sum(math.log10(self.add_one(token)) for token in tokens)
        log_ratio = sum(
            math.log10(self.probability(*trigram) / self.alone[trigram[2]])
            for trigram in self.trigrams(text)
        )
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            self.total,
            unigram_log_prob,
            unigram_log_prob + log_ratio,
        )
