"""Tests for suffix sorting against ``sorted``, and substring deduplication against a brute-force set of all windows."""

import random

import numpy as np
import pytest

from keywharf.llm.arrays import RaggedArray
from keywharf.llm.suffix_dedup import remove_repeats
from keywharf.llm.suffix_sort import suffix_array
from tests.llm.brute_force import remove_repeats_brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def run_remove_repeats(docs, **options) -> list[tuple]:
    columns = [
        "doc_id",
        "n_bytes",
        "n_removed",
        "size(spans)",
        "kept_bytes",
        "kept_text",
    ]
    return collect_sorted_rows(remove_repeats(docs, **options).selectExpr(*columns))


@pytest.mark.parametrize("depth", [9, 33, 100])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00\xff", b"abc", bytes(range(256))])
def test_suffix_array_is_sorted_and_stable(alphabet, depth):
    rng = random.Random(depth)
    blocks = [bytes(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(5)]
    data = b"".join(rng.choices(blocks, k=200))
    n = len(data) - depth + 1
    order, ties = suffix_array(
        np.frombuffer(data, np.uint8),
        RaggedArray(np.arange(n), np.array([0, 1, n // 3, n])),
        depth,
    )
    expected = sorted(
        ((start >= 1) + (start >= n // 3), data[start : start + depth], start)
        for start in range(n)
    )
    assert order.tolist() == [start for *_, start in expected]
    assert ties.tolist() == [
        i > 0 and expected[i][:2] == expected[i - 1][:2] for i in range(n)
    ]


@pytest.mark.parametrize(
    ("length", "sort_windows"), [(100, 200_000), (100, 400), (20, 200_000)]
)
def test_remove_repeats_matches_brute_force(spark, length, sort_windows):
    passage = generate_text(100, 70)
    line = "this line, which very many of the documents have, is shorter than a repeat"
    texts = [
        f"{generate_text(seed, 30)} {passage if seed % 3 else line} {generate_text(seed + 500, 20)}"
        for seed in range(90)
    ]
    texts += (
        [apply_random_edits(generate_text(200, 300), seed, 3) for seed in range(5)]
        + [generate_text(201, 40)] * 4
        + ["short"] * 2
    )
    texts += ["x" * (length + extra) for extra in (-1, 0, 1)] + [
        "y" * (length + 1),
        "zw" * (length // 2 + 1),
    ]
    texts += [
        passage[:60],
        passage[60:],
        f"é{passage}é",
        f"©{passage}è",
        f"{generate_text(202, 30)} " * 3,
        "é" * 60 + "😀" * 40,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = run_remove_repeats(
        documents(spark, rows), length=length, sort_windows=sort_windows
    )
    assert actual == remove_repeats_brute_force(rows, length)


def test_deduplicates_passage_across_documents_with_same_id(spark):
    passage = "".join(map(str, range(100)))
    actual = run_remove_repeats(
        documents(spark, [(1, f"a{passage}b"), (1, f"c{passage}d")])
    )
    assert [row[2] for row in actual] == [0, len(passage)]


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert run_remove_repeats(documents(spark, rows)) == remove_repeats_brute_force(
        rows, 100
    )
