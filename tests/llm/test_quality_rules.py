"""Tests for quality metrics against a Python reference, and policies and ablations against re-evaluating documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keywharf.llm import quality_rules as rules
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_rows

# Synthetic texts, keyed by the rules they fail.
SAMPLES = {
    "": generate_text(1, 50),
    "too_few_words": generate_text(2, 49),
    "repeated_phrases": f"{generate_text(3, 20)} " * 3,
    "odd_word_length": " ".join(f"{'long' * 4}{n}" for n in range(60)),
    "many_symbols": generate_text(4, 60).replace(" ", "## "),
    "repeated_lines": generate_text(5, 90) + "\nagain" * 6,
    "many_capitals": generate_text(6, 60).upper(),
    "few_letters": " ".join([generate_text(7, 40), *map(str, range(100, 120))]),
    "too_few_words,many_capitals": generate_text(8, 10).upper(),
}


def compute_expected_metrics(text: str | None) -> tuple:
    words = [word.decode() for word in split_words(text, lower=False)]
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture
def ledger(spark):
    return rules.evaluate_rules(documents(spark, list(enumerate(SAMPLES.values()))))


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é#", "\n", "\r\n", " ", "\t", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ] + make_edge_case_documents()
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_sorted_rows(rules.evaluate_rules(documents(spark, rows)), *columns)
    assert actual == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_policies_read_only_the_failure_bitmask(ledger):
    bitmasks = ledger.select("doc_id", "failure_bits")
    assert collect_sorted_rows(
        rules.apply_policy(bitmasks), "doc_id", "failed_rules", "kept", "policy_version"
    ) == [
        (doc_id, failed_rules, not failed_rules, 2)
        for doc_id, failed_rules in enumerate(SAMPLES)
    ]
    assert collect_sorted_rows(
        rules.apply_policy(bitmasks, rules.BASE_POLICY).where("NOT kept"), "doc_id"
    ) == [(1,), (2,), (8,)]


def test_ablation_matches_policy_without_the_rule(ledger):
    ablations = {row.rule: row for row in rules.rule_ablations(ledger).collect()}
    for rule in rules.RULES:
        ablated_policy = rules.Policy(
            3, tuple(other for other in rules.RULES if other != rule)
        )
        regained = rules.apply_policy(ledger, ablated_policy).where(
            "kept AND failure_bits <> 0"
        )
        row = ablations[rule.name]
        assert [(row.n_regained, row.words_regained)] == collect_sorted_rows(
            regained.agg(count("*"), F.sum("n_words"))
        )
    too_few_words = ablations["too_few_words"]
    assert (
        too_few_words.n_failed,
        too_few_words.always_with,
        too_few_words.ever_with,
    ) == (2, 0b1, 0b100001)


def test_policy_filter_splits_text_once_without_shuffle_or_udf(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    evaluated = rules.apply_policy(rules.evaluate_rules(docs))
    plan = get_executed_plan(evaluated.where("kept"))
    assert plan.count("regexp_extract_all") == get_executed_plan(evaluated).count(
        "regexp_extract_all"
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_input_returns_no_ablations(spark):
    assert rules.rule_ablations(rules.evaluate_rules(documents(spark, []))).isEmpty()


def test_two_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.evaluate_rules(
            documents(spark, []),
            [*rules.RULES, rules.Rule(0, "too_many_words", "n_words > 9")],
        )
