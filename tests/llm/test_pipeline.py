"""Stage-by-stage pipeline tests on a synthetic corpus with cases for every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from keywharf.workspace import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

PASSAGE = generate_text(5000, 60)
QUESTION = generate_text(5001, 25)

CLEAN_DOCS = [(n, generate_text(n, 100)) for n in range(150)]
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(200 + n, 100).replace(" ", "### ")) for n in range(30)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, apply_random_edits(CLEAN_DOCS[1][1], 1, 1)),
]
REPEATED_PASSAGE_DOCS = [
    (400, f"{generate_text(400, 50)} {PASSAGE}"),
    (401, f"{PASSAGE}\n{generate_text(401, 50)}"),
    (402, PASSAGE),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text(500, 50)} {QUESTION} {generate_text(501, 50)}")
]


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 200), "toxic": 0}
        for doc_id, _ in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + REPEATED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_documents(),
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    ids = {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
    removed_by_stage = []
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == expected_dtypes
        removed_by_stage.append(
            ids - (ids := {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")})
        )

    assert [removed_ids & set(range(1000)) for removed_ids in removed_by_stage] == [
        set(range(200, 230)),
        {300, 301},
        {402},
        {500},
    ]
    assert removed_by_stage[0] > {9000, 9004, 9005}
    expected = [
        *CLEAN_DOCS,
        REPEATED_PASSAGE_DOCS[0],
        (401, f"\n{generate_text(401, 50)}"),
    ]
    assert (
        collect_sorted_rows(docs.where("doc_id BETWEEN 0 AND 999"), "doc_id", "text")
        == expected
    )
    assert collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id = 9001"), "doc_id"
    ) == [(None,), (9001,), (9001,)]
    assert docs.where("n_chars <> length(text)").isEmpty()
    assert collect_sorted_rows(
        pack(spark, docs, folder).where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_empty_input_returns_no_pieces(spark, folder):
    documents(spark, []).select("doc_id", "text").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()
