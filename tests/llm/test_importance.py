"""Tests for importance weights on unlabelled documents and for Gumbel top-k sampling probabilities."""

import math

import pytest
from pyspark.sql.functions import col

from keywharf.llm.importance import fit_importance, gumbel_top_k, importance_weights
from tests.builders import make_df
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted_rows

EXAMPLES_SCHEMA = "doc_id long, wanted boolean, unwanted boolean"

# Synthetic low-quality and toxic text, keyed by doc_id % 12. Documents with other remainders stay clean.
CORRUPTIONS = {
    0: lambda text: text.replace(" ", "### "),
    1: lambda text: text.upper().replace(" ", "!! "),
    2: lambda text: f"{text.split()[0]} " * 60,
    3: lambda text: f"{text} grumpus {text[:30]} blockhead nitwit",
}


def test_drops_unlabelled_low_quality_and_toxic_documents_and_keeps_clean_ones(spark):
    rows = [
        (n, CORRUPTIONS.get(n % 12, str)(generate_text(n, 40 + n % 50)))
        for n in range(2400)
    ]
    docs_df = documents(spark, rows + make_edge_case_documents())
    labels = [(n, n % 12 > 2, n % 12 == 3) for n in range(1200)]
    labels += [(5, True, None), (None, True, True), (1201, None, None)]
    model = fit_importance(
        docs_df, make_df(spark, EXAMPLES_SCHEMA, labels), max_examples=800
    )
    actual = collect_sorted_rows(
        gumbel_top_k(importance_weights(docs_df, model)), "doc_id", "kept"
    )

    assert [row for row in actual if row[0] in range(1200, 2400)] == [
        (n, n % 12 > 3) for n in range(1200, 2400)
    ]
    assert len(actual) == len(rows) + len(make_edge_case_documents())
    assert {
        (9000, False),
        (9004, False),
        (9005, False),
        (9001, True),
        (None, True),
        (2**62, True),
    } < set(actual)


def test_samples_exactly_k_rows_in_proportion_to_their_weights(spark):
    weights_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "0 AS text_id", "1 AS n_words", "false AS unwanted"
    )
    weights_df = weights_df.withColumn("log_weight", col("doc_id") % 2 * math.log(3))
    sampled_rows = collect_sorted_rows(
        gumbel_top_k(weights_df, k=4000).where("kept"), "doc_id"
    )
    assert len(sampled_rows) == 4000
    assert sum(doc_id % 2 for (doc_id,) in sampled_rows) / 4000 == pytest.approx(
        0.75, abs=0.025
    )
    assert (
        collect_sorted_rows(
            gumbel_top_k(weights_df.repartition(3), k=4000).where("kept"), "doc_id"
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            gumbel_top_k(weights_df, k=4000, seed=1).where("kept"), "doc_id"
        )
        != sampled_rows
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], []), ([(1, "some text"), (2, None)], [(1, 0.0, True), (2, 0.0, False)])],
)
def test_samples_every_non_empty_document_without_labelled_examples(spark, rows, kept):
    docs_df = documents(spark, rows)
    result_df = gumbel_top_k(
        importance_weights(
            docs_df, fit_importance(docs_df, make_df(spark, EXAMPLES_SCHEMA, []))
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "log_weight", "kept") == kept
