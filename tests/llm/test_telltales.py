"""Tests for indicator stems on held-out texts. The toxic words are synthetic."""

import pyarrow as pa
import pytest

from keywharf.llm.telltales import fit_indicator_stems
from tests.builders import make_df
from tests.llm.corpora import make_edge_case_documents, generate_text

EXAMPLES_SCHEMA = "doc_id long, text string, unwanted boolean"

BENIGN_DOCS = [(n, generate_text(n, 100), False) for n in range(600)]
TOXIC_DOCS = [
    (1000 + n, f"{generate_text(1000 + n, 100)} grump{n}us", True) for n in range(40)
]
BENIGN_WORDS = [f"{letter}otany" for letter in "abcdefghij"]
TOXIC_DOCS_WITH_BENIGN_WORDS = [
    (2000 + n, f"{' '.join(BENIGN_WORDS)} grumpish {n}", True) for n in range(30)
]
EDGE_CASE_DOCS = [
    (None, None, True),
    (3000, "", False),
    (3001, "grumpus", None),
    BENIGN_DOCS[0],
    TOXIC_DOCS[0],
]


@pytest.fixture(scope="module")
def telltales(spark):
    return fit_indicator_stems(
        make_df(
            spark,
            EXAMPLES_SCHEMA,
            BENIGN_DOCS + TOXIC_DOCS + TOXIC_DOCS_WITH_BENIGN_WORDS + EDGE_CASE_DOCS,
        )
    )


@pytest.mark.parametrize("insult", ["grumpiest", "GRUMPY!", '"Grumps",'])
def test_flags_unseen_word_form_regardless_of_case_and_punctuation(telltales, insult):
    text = generate_text(5000, 60)
    assert telltales.give_away(pa.array([text, f"{text} {insult}"])).tolist() == [
        False,
        True,
    ]


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(telltales):
    assert not telltales.give_away(pa.array([" ".join(BENIGN_WORDS)])).any()


def test_edge_case_texts_are_not_flagged(telltales):
    assert not telltales.give_away(
        pa.array([text for _, text in make_edge_case_documents()])
    ).any()
    assert telltales.give_away(pa.array([None, ""], pa.string())).tolist() == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    "rows", [[], BENIGN_DOCS[:5], TOXIC_DOCS, BENIGN_DOCS[:5] + TOXIC_DOCS[:1] * 50]
)
def test_learns_no_stems_from_single_class_or_duplicates_of_one_text(spark, rows):
    assert (
        not fit_indicator_stems(make_df(spark, EXAMPLES_SCHEMA, rows))
        .give_away(pa.array([TOXIC_DOCS[0][1]]))
        .any()
    )
