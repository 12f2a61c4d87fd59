"""Tests for Elias-Fano encoding against plain arrays, and the trigram model against a dict-based reference."""

import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keywharf.llm import language_model, trigram_shards
from keywharf.llm.arrays import RaggedArray, sizes_to_offsets
from keywharf.llm.elias_fano import EliasFano, TrieLevel
from keywharf.llm.language_model import score_documents, train_language_model
from keywharf.llm.varints import pack, unpack
from keywharf.workspace import ScratchSpace
from tests.llm.brute_force import ReferenceTrigramModel
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("count", "spread"),
    [(1, 1), (1, 2**40), (64, 2), (1000, 1), (5000, 7), (5000, 2**30)],
)
def test_elias_fano_round_trip_and_successor_lookup(count, spread):
    rng = np.random.default_rng(count)
    values = np.cumsum(rng.integers(0, spread, count) * (rng.random(count) < 0.6))
    encoded = EliasFano.encode(values)
    sequence = EliasFano(np.frombuffer(encoded, np.uint8))
    targets = np.concatenate(
        [values, values + 1, rng.integers(0, 2 * values[-1] + 2, 500), [0, 2**62]]
    )
    indices, is_exact = sequence.successor(targets)
    assert sequence.at(np.arange(count)).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()
    assert 8 * (len(encoded) - 80) <= count * (
        3 + math.log2(max(values[-1] / count, 1))
    )


def test_with_next_handles_repeated_values_and_large_gaps():
    values = np.cumsum([0] * 200 + [2**30] + [1, 0, 7] * 100 + [2**31, 0])
    current_values, next_values = EliasFano(
        np.frombuffer(EliasFano.encode(values), np.uint8)
    ).with_next(np.arange(502))
    assert (current_values.tolist(), next_values.tolist()) == (
        values[:-1].tolist(),
        values[1:].tolist(),
    )


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_round_trip(rows):
    values = RaggedArray(
        np.array(sum(rows, []), np.int64),
        sizes_to_offsets(np.array([len(row) for row in rows])),
    )
    assert unpack(pack(values)).to_arrow().to_pylist() == rows


def test_trie_lookup_finds_word_only_under_its_parent():
    parents, words = np.divmod(
        np.unique(np.random.default_rng(0).integers(0, 40 * 30, 90)), 30
    )
    level = TrieLevel(np.frombuffer(TrieLevel.encode(parents, words, 41), np.uint8))
    nodes = {
        pair: node
        for node, pair in enumerate(zip(parents.tolist(), words.tolist(), strict=True))
    }
    lookup_keys = [
        (parent, word)
        for parent in range(-1, 41)
        for word in range(90)
        for _ in range(2)
    ]
    assert level.children(*np.array(lookup_keys).T).tolist() == [
        nodes.get(pair, -1) for pair in lookup_keys
    ]


TRAINING_DOCS = [
    *enumerate(
        apply_random_edits(generate_text(seed % 25, 150), seed, 20)
        for seed in range(60)
    ),
    *make_edge_case_documents(),
]
HELD_OUT_DOCS = [
    (100, apply_random_edits(generate_text(3, 150), 999, 5)),
    (101, generate_text(500, 200)),
    (102, "never seen"),
    (103, None),
]
COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


@pytest.mark.parametrize(
    ("max_vocabulary", "shard_tokens"), [(2**20, 2**20), (200, 3000)]
)
@pytest.mark.parametrize("min_count", [1, 2])
def test_scores_match_reference_model(
    spark, tmp_path, max_vocabulary, shard_tokens, min_count
):
    model_dir = f"{tmp_path}/a model"
    texts = [text for _, text in TRAINING_DOCS]
    smoothing = trigram_shards.Smoothing(min_count=min_count)
    train_language_model(
        documents(spark, TRAINING_DOCS),
        model_dir,
        smoothing,
        max_vocabulary,
        shard_tokens,
    )
    model = ReferenceTrigramModel(texts, smoothing)
    expected = sort_rows(
        (doc_id, *model.scores(text)) for doc_id, text in TRAINING_DOCS + HELD_OUT_DOCS
    )
    actual = collect_sorted_rows(
        score_documents(documents(spark, TRAINING_DOCS + HELD_OUT_DOCS), model_dir),
        *COLUMNS,
    )
    assert actual == [
        (*row[:4], *[pytest.approx(score, rel=1e-9) for score in row[4:]])
        for row in expected
    ]
    assert (
        len(list(Path(model_dir, "tries").iterdir())) == model.total // shard_tokens + 1
    )


def test_repeated_phrase_of_non_broadcast_words_scores_higher_than_unseen(
    spark, tmp_path
):
    texts = ["the red fox", "the blue owl"] * 3
    eval_rows = [(1, "the red fox"), (2, "the red owl")]
    train_language_model(
        documents(spark, list(enumerate(texts))), str(tmp_path), max_vocabulary=1
    )
    seen, unseen = collect_sorted_rows(
        score_documents(documents(spark, eval_rows), str(tmp_path)), *COLUMNS
    )
    assert seen[-1] > unseen[-1] + 1
    assert [seen, unseen] == [
        pytest.approx((doc_id, *ReferenceTrigramModel(texts).scores(text)))
        for doc_id, text in eval_rows
    ]


def test_scoring_does_not_materialize_a_row_per_non_broadcast_word(
    spark, tmp_path, monkeypatch
):
    texts = [
        " ".join(f"word{number}" for number in range(start, start + 2000))
        for start in (0, 1000, 2000)
    ]
    docs = documents(spark, list(enumerate(texts)))
    train_language_model(docs, str(tmp_path), max_vocabulary=10)
    original_keep, row_counts = ScratchSpace.keep, []

    def keep_spy(scratch, rows, **metrics):
        materialized = original_keep(scratch, rows, **metrics)
        row_counts.append(materialized.row_count)
        return materialized

    monkeypatch.setattr(ScratchSpace, "keep", keep_spy)
    actual = collect_sorted_rows(score_documents(docs, str(tmp_path)), *COLUMNS)
    model = ReferenceTrigramModel(texts)
    assert actual == [
        pytest.approx((doc_id, *model.scores(text)), rel=1e-9)
        for doc_id, text in enumerate(texts)
    ]
    assert max(row_counts) <= len(texts)


@pytest.mark.parametrize(
    "training", [TRAINING_DOCS, [(1, "never")]], ids=["many words", "one word"]
)
def test_scores_are_independent_of_word_lookup_strategy(
    spark, tmp_path, monkeypatch, training
):
    monkeypatch.setattr(language_model, "_BUCKET_WORDS", 16)
    monkeypatch.setattr(language_model, "_LISTED_COUNTS", 16)
    train_language_model(documents(spark, training), str(tmp_path), max_vocabulary=0)
    model = ReferenceTrigramModel([text for _, text in training])
    actual = collect_sorted_rows(
        score_documents(documents(spark, HELD_OUT_DOCS), str(tmp_path)), *COLUMNS
    )
    assert actual == [
        pytest.approx((doc_id, *model.scores(text)), rel=1e-9)
        for doc_id, text in HELD_OUT_DOCS
    ]


def test_phrase_seen_once_scores_higher_than_unseen(spark, tmp_path):
    train_language_model(
        documents(spark, [(1, "the red fox"), (2, "the blue owl")]), str(tmp_path)
    )
    scores = score_documents(
        documents(spark, [(1, "the red fox"), (2, "the red owl")]), str(tmp_path)
    )
    seen, unseen = collect_sorted_rows(scores, *COLUMNS)
    assert seen[-1] > unseen[-1] + 0.5


@pytest.mark.parametrize("bits", [8, 22, 33, 56])
def test_trigrams_with_large_ids_do_not_collide(tmp_path, bits):
    rng = np.random.default_rng(bits)
    ids = np.append(np.arange(3, 9), np.arange(3, 9) + 2 ** (bits - 1))
    train_trigrams, query_trigrams = (
        trigram_shards.extract_trigrams(rng.choice(ids, 1000)) for _ in range(2)
    )
    distinct, inverse_indices = trigram_shards.distinct_trigrams(train_trigrams)
    assert distinct.tolist() == np.unique(train_trigrams, axis=0).tolist()
    assert distinct[inverse_indices].tolist() == train_trigrams.tolist()

    smoothing = trigram_shards.Smoothing(min_count=1)
    trie, *_ = trigram_shards.build_shard(
        distinct,
        np.bincount(inverse_indices),
        lambda ids: np.full(len(ids), 1000),
        smoothing,
    )
    trigram_shards.write_shard(tmp_path.as_uri(), 0, trie)
    probabilities = trigram_shards.PROBABILITY_CODEBOOK[
        trigram_shards.Shard(tmp_path.as_uri(), 0).look_up(query_trigrams)[:, 2]
    ]
    known_trigrams = set(map(tuple, train_trigrams.tolist()))
    assert (probabilities > 0).tolist() == [
        tuple(trigram) in known_trigrams for trigram in query_trigrams.tolist()
    ]


def test_conditional_probabilities_sum_to_one_with_small_quantisation_error():
    texts = [text for _, text in TRAINING_DOCS]
    exact = ReferenceTrigramModel(texts, quantised=False)
    quantised = ReferenceTrigramModel(texts)
    for first, second, _ in exact.trigrams(texts[0])[:12]:
        assert sum(
            exact.probability(first, second, word) for word in exact.alone
        ) == pytest.approx(1)
        assert sum(
            quantised.probability(first, second, word) for word in exact.alone
        ) == pytest.approx(1, abs=0.03)


def test_training_does_not_overwrite_existing_model(spark, tmp_path):
    train_language_model(documents(spark, [(1, "the red fox")]), str(tmp_path))
    trie = (tmp_path / "tries" / "0.trie").read_bytes()
    with pytest.raises(FileExistsError):
        train_language_model(
            documents(spark, [(1, "a blue owl flew by")]), str(tmp_path)
        )
    assert (tmp_path / "tries" / "0.trie").read_bytes() == trie


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    train_language_model(documents(spark, []), str(tmp_path))
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), str(tmp_path)), *COLUMNS
    ) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), str(tmp_path)).count() == 0
