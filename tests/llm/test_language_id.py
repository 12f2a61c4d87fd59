"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from keywharf.llm.language_id import (
    fit_svm,
    identify_languages,
    train_language_identifier,
)
from tests.builders import make_df
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"

# Languages in the same family differ in only one of their six syllables.
SYLLABLES = {
    "da": ("sk", "en", "or", "ig", "de", "æj"),
    "sv": ("sk", "en", "or", "ig", "de", "äck"),
    "nb": ("sk", "en", "or", "ig", "de", "øy"),
    "es": ("la", "mi", "co", "ra", "pu", "ción"),
    "pt": ("la", "mi", "co", "ra", "pu", "ção"),
    "unlisted": ("ка", "то", "ри", "ме", "су", "ло"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    rows += [(generate_text(0, 30, SYLLABLES["da"]), "da")] * 500 + [
        (None, "da"),
        ("123", "digits"),
        (generate_text(1, 9), None),
    ]
    return train_language_identifier(
        make_df(spark, LABELLED_SCHEMA, rows), max_examples=40
    )


def test_trains_family_classifiers_then_pairwise_classifiers_within_families(
    identifier,
):
    assert identifier.among_families.classes == [
        ["da", "nb", "sv"],
        ["es", "pt"],
        ["unlisted"],
    ]
    assert len(identifier.weights) == 3 + 3 + 1


def test_distinguishes_related_languages_on_held_out_texts(spark, identifier):
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    rows = [
        (n, generate_text(1000 + n, 20, SYLLABLES[lang]).upper())
        for n, lang in enumerate(labels)
    ]
    _, predicted, scores = zip(
        *collect_sorted_rows(identify_languages(documents(spark, rows), identifier)),
        strict=True
    )
    assert np.mean(np.array(predicted) == labels) >= 0.98
    assert 0.9 < np.median(scores) <= max(scores) <= 1


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*make_edge_case_documents(), (1, "12 34 !?"), (2, "😀")]
    predictions = identify_languages(documents(spark, rows), identifier).collect()
    assert len(predictions) == len(rows)
    assert {
        (doc_id, score) for doc_id, lang, score in predictions if lang not in SYLLABLES
    } == {(doc_id, 0) for doc_id in (None, 1, 2, 9000, 9004, 9005)}
    assert identify_languages(documents(spark, []), identifier).isEmpty()


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("ja", "de")], ("de", 1))]
)
def test_fewer_than_two_languages_require_no_svm(spark, examples, expected):
    identifier = train_language_identifier(make_df(spark, LABELLED_SCHEMA, examples))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), identifier)
    ) == [(1, *expected)]


def test_svm_finds_maximum_margin():
    points = np.array([[1.0, 1.0], [4.0, -2.0], [9.0, 0.0], [-1.0, -1.0], [-7.0, 2.0]])
    assert fit_svm(points, np.array([1, 1, 1, -1, -1])) == pytest.approx(
        [0.5, 0.5], abs=0.05
    )
