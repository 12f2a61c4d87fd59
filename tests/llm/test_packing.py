"""Tests for sequence packing against naive best-fit decreasing, and token IDs against the reference tokenizer."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keywharf.llm import packing
from keywharf.llm.queries import PACKING_TOKENIZER, tokenizer_path
from keywharf.llm.token_ids import TextEncoder
from tests.llm.brute_force import best_fit_decreasing_fills, get_contiguous_fills
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


@settings(max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_batched_packing_matches_naive_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            step.first_sequence + n // step.per_sequence,
            step.first_offset + n % step.per_sequence * length,
            length,
        )
        for step in packing.best_fit_decreasing(Counter(lengths), capacity)
        for n, length in enumerate(
            [step.piece_length] * (step.end_rank - step.first_rank)
        )
    ]
    assert get_contiguous_fills(placements) == best_fit_decreasing_fills(
        lengths, capacity
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        list(packing.best_fit_decreasing({length: 1}, 8))


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


FRAGMENTS = [
    *"aAsSΣé9'.,! \t\n\x1c\x85 \u0301",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected
    )


def test_packed_sequences_contain_every_token_exactly_once(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    capacity = 128
    rows = [(n, generate_text(n % 70, n % 70)) for n in range(200)] + [
        (200 + n, "a " * (126 + n)) for n in range(3)
    ]
    rows += make_edge_case_documents()
    packed = packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, rows), path, capacity), capacity
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert sort_rows(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in pieces
    ) == sort_rows(
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    sequence_lengths = get_contiguous_fills(
        [(row.sequence_id, row.offset, row.length) for row in pieces]
    )
    assert sequence_lengths == best_fit_decreasing_fills(
        [row.length for row in pieces], capacity
    )


def test_skewed_piece_length_is_ranked_across_tasks(spark):
    pieces = spark.range(30_000).selectExpr(
        "id % 9000 AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS length"
    )
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'extra' AS rank", "'extra' AS offset"), capacity=10
    )
    sequence_lengths = get_contiguous_fills(
        collect_sorted_rows(packed, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == [6] + [4 + 4] * 5000 + [3 + 3 + 3] * 6666


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_pieces(
        packing.tokenize_and_split(
            documents(spark, []), tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()
