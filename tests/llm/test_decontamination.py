"""Tests comparing winnowing with a brute-force sliding-window search. The benchmark items are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from keywharf.llm.decontamination import benchmark_overlap
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlap_brute_force(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokens := words(text)) - window, 0) + 1):
            item_ids_by_ngram[tuple(tokens[start : start + window])].add(item_id)
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)) - {0}:
            for start in range(len(tokens) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(item_ids - {None}),
                sorted(matched_positions),
            )
        )
    return sort_rows(results)


def find_overlap_winnowed(
    spark, rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    overlap_df = benchmark_overlap(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items), window
    )
    matched_positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    return collect_sorted_rows(
        overlap_df.selectExpr(
            "doc_id", "n_words", "n_hit", "item_ids", matched_positions_expr
        )
    )


def test_detects_quoted_passages_ignoring_case_and_punctuation(spark):
    items = [
        (n, generate_text(n, size)) for n, size in enumerate([*range(2, 13), 40, 40])
    ]
    items += [(None, generate_text(50, 15)), (12, generate_text(51, 15)), items[11]]
    items += [(60, None), (61, "?!"), (62, "ONE"), (63, "ab " * 30)]
    rng, texts = random.Random(0), []
    for seed in range(200):
        quoted_words = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 5]) :][
            : rng.randint(8, 14)
        ]
        prefix, suffix = (
            generate_text(seed + seed_offset, rng.choice([0, 1, 30]))
            for seed_offset in (1000, 2000)
        )
        texts.append(
            f"{prefix} {rng.choice([' ', '-', ' _ ']).join(quoted_words).title()} {suffix}"
        )
    rows = [*enumerate(texts), *make_edge_case_documents()]
    expected = find_overlap_brute_force(rows, items, 10)
    assert find_overlap_winnowed(spark, rows, items) == expected
    assert 50 < sum(row[2] > 0 for row in expected) < 150


@pytest.mark.parametrize("window", [3, 10])
def test_no_false_negatives_when_most_fingerprints_tie(spark, window):
    rng = random.Random(window)
    texts = [(n, " ".join(rng.choices("ab", k=rng.randint(7, 25)))) for n in range(162)]
    rows, items = texts[:150], texts[150:]
    assert find_overlap_winnowed(
        spark, rows, items, window
    ) == find_overlap_brute_force(rows, items, window)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_overlap_winnowed(spark, [(1, "some words")], []) == [(1, 2, 0, [], [])]
    assert find_overlap_winnowed(spark, [], [(1, "some words")]) == []
