"""Tests for prefix token counts against encoding every prefix with SentencePiece."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keywharf.llm import token_counts
from keywharf.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path) -> token_counts.PrefixCounter:
    return token_counts.PrefixCounter(model_path)


def count_prefix_tokens(tokenizer: SentencePieceProcessor, text: str) -> list[int]:
    return [len(tokenizer.encode(text[:size])) for size in range(len(text) + 1)]


def assert_prefix_counts_match(counter, tokenizer, texts: list[str]) -> None:
    actual = counter.count_prefixes(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert actual == [count_prefix_tokens(tokenizer, text) for text in texts]


@settings(max_examples=200)
@given(st.lists(st.text() | st.text("aein st▁\n=-"), min_size=1, max_size=5))
def test_prefix_counts_for_arbitrary_text(counter, library, texts):
    assert_prefix_counts_match(counter, library, texts)


def test_prefix_counts_for_repeated_characters_and_random_tokens(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_REMEMBERED", 5000)
    rng = random.Random(0)
    random_texts = [
        "".join(library.id_to_piece(rng.choices(range(len(library)), k=8)))
        for _ in range(500)
    ]
    assert_prefix_counts_match(
        counter,
        library,
        [
            *random_texts,
            *[f"x{char * 70}y" for char in " a=-*.0é"],
            generate_text(1, 100),
        ],
    )


def test_totals_match_sentencepiece_on_edge_cases(spark, model_path, library):
    counts = token_counts.prefix_token_counts(
        documents(spark, make_edge_case_documents()), model_path
    )
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    expected = sort_rows(
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    )
    assert collect_sorted_rows(counts, "doc_id", "n_bytes", "n_tokens") == expected


def test_truncation_and_budget_queries_use_precomputed_counts(
    spark, model_path, library
):
    text = "An unbelievable internationalization 🧿"
    limits = range(-1, 45)
    counts = count_prefix_tokens(library, text)
    assert counts != sorted(counts)
    counts_df = token_counts.prefix_token_counts(
        documents(spark, [(1, text)]), model_path
    )
    assert list(
        counts_df.select(*map(token_counts.longest_prefix_within, limits)).first()
    ) == [
        max(
            (size for size, count in enumerate(counts) if count <= budget), default=None
        )
        for budget in limits
    ]
    actual = counts_df.select(*map(token_counts.tokens_in_prefix, limits[1:])).first()
    assert list(actual) == [len(library.encode(text[:size])) for size in limits[1:]]


def test_empty_input_returns_no_counts(spark, model_path):
    assert token_counts.prefix_token_counts(documents(spark, []), model_path).isEmpty()
