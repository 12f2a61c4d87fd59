"""Tests for the built-in queries on the sample tables against reference SQL, plain Python or ground-truth labels."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keywharf.llm import __main__ as command_line
from keywharf.llm import queries
from keywharf.registry import read_reference_sql
from tests.llm.brute_force import (
    ReferenceTrigramModel,
    best_fit_decreasing_fills,
    get_contiguous_fills,
    remove_repeats_brute_force,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def texts(small) -> list[tuple[int, str]]:
    return sorted(
        pd.read_parquet(f"{small}/documents.parquet")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.rule_verdicts,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    assert_same_table(
        query(spark, str(data_dir)),
        run_sql(read_reference_sql(query), data_dir, queries.TABLE_SCHEMAS),
    )


def test_cli_writes_job_output(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["chat_transcripts", small, f"{tmp_path}/chats"])
    conversations = (
        queries.read_table(spark, small, "conversations").select("conv_id").distinct()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/chats"), "conv_id"
    ) == collect_sorted_rows(conversations)


def test_document_tokens(spark, small, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    for (doc_id, text), row in zip(
        texts, collect_sorted_rows(queries.document_tokens(spark, small)), strict=True
    ):
        n_tokens = len(tokenizer.encode(text))
        assert row[:4] == (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        assert len(tokenizer.encode(text[: row[4]])) == min(n_tokens, 4096)


def test_repeated_passages(spark, small, texts):
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in remove_repeats_brute_force(texts, 100)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small)) == expected


def test_language_model_scores(spark, small, texts):
    held_out = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceTrigramModel(
        [text for doc_id, text in texts if doc_id not in held_out]
    )
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, small).drop("perplexity")
    )
    assert actual == [
        pytest.approx((doc_id, doc_id in held_out, *model.scores(text)))
        for doc_id, text in texts
    ]
    assert (
        sum(
            score - base_score
            for doc_id, *_, base_score, score in actual
            if doc_id in held_out
        )
        > 0
    )


def test_packed_pieces(spark, small, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    encoded = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts
    }
    actual = collect_sorted_rows(queries.packed_pieces(spark, small))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    ]
    placements = [
        (sequence_id, offset, length)
        for *_, length, _crc, sequence_id, offset in actual
    ]
    assert get_contiguous_fills(placements) == best_fit_decreasing_fills(
        [length for *_, length in placements], 2048
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    predicted = queries.predicted_languages(spark, str(data_dir)).toPandas()
    held_out = predicted.merge(pd.read_parquet(data_dir / "documents.parquet")).query(
        "held_out"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97


def test_resampling_selects_held_out_documents_by_quality(spark, data_root):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    resampled = queries.resample_by_quality(
        docs, labels.where("doc_id % 4 > 0")
    ).toPandas()
    retention_rates = (
        resampled.merge(labels.where("doc_id % 4 = 0").toPandas())
        .groupby(["quality", "toxic"])
        .kept.mean()
    )
    assert retention_rates[1, 0] >= 0.98
    assert retention_rates[0, 0] <= 0.03
    assert retention_rates[1, 1] <= 0.15
