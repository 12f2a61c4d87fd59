"""Heuristic quality rules, with failures recorded as a per-document bitmask.

Scanning the text is the expensive step, so :func:`evaluate_rules` does it once and records the metrics and one bit
per failed rule. A policy is a mask over those bits, so applying a different policy or running a rule ablation reads
only the rule results. Everything is a native Spark expression, and evaluating the rules needs no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keywharf.llm.frames import let

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_PHRASE_WORDS = 3


class Rule(NamedTuple):
    """A SQL failure condition over the text metrics. Stored results depend on ``bit``, so never reassign it."""

    bit: int
    name: str
    fails_if: str


TOO_FEW_WORDS = Rule(0, "too_few_words", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
ODD_WORD_LENGTH = Rule(
    2, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"
)
MANY_SYMBOLS = Rule(3, "many_symbols", "100 * n_symbols > 20 * n_words")
REPEATED_LINES = Rule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines")
MANY_CAPITALS = Rule(5, "many_capitals", "100 * n_capitals > 40 * word_chars")
FEW_LETTERS = Rule(6, "few_letters", "100 * n_letterless_words > 20 * n_words")

RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    ODD_WORD_LENGTH,
    MANY_SYMBOLS,
    REPEATED_LINES,
    MANY_CAPITALS,
    FEW_LETTERS,
)


class Policy(NamedTuple):
    """The rules that a document must pass. Bump ``version`` whenever a policy changes."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy(1, (TOO_FEW_WORDS, REPEATED_PHRASES))
PROSE_POLICY = Policy(2, RULES)


def _repeated_phrase_starts(words: Column) -> Column:
    """Return the start positions of repeated phrases in ascending order. Sorting phrases makes duplicates adjacent."""

    def build_phrase(start: Column) -> Column:
        phrase = concat_ws(
            " ", *[words[start + offset] for offset in range(_PHRASE_WORDS)]
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(phrases: Column) -> Column:
        def is_repeated(current: Column, index: Column) -> Column:
            return current["phrase"].isin(
                get(phrases, index - 1)["phrase"], get(phrases, index + 1)["phrase"]
            )

        return F.filter(phrases, is_repeated)["start"]

    starts = sequence(lit(0), size(words) - _PHRASE_WORDS)
    return sort_array(
        let(sort_array(transform(starts, build_phrase)), find_duplicate_starts)
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the phrases at the given sorted start positions, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(_PHRASE_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    has_phrase = size(words) >= _PHRASE_WORDS
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            has_phrase, let(_repeated_phrase_starts(words), _count_covered_words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_capitals": count_matching_chars(_UPPERCASE_PATTERN),
        "n_letterless_words": regexp_count(text, lit(_NON_ALPHA_WORD_PATTERN)),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, the metrics of its full ``text``, and a ``failure_bits`` mask of failed rules.

    Words are split on ASCII whitespace, and blank lines are ignored.

    - ``n_words``, ``n_lines``, ``n_letterless_words``: words, lines, and words without a letter.
    - ``word_chars``, ``n_symbols``, ``n_capitals``: code points in words, in ``#*$%&|<>``, and in uppercase.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside any occurrence of a three-word phrase that occurs more than once.

    All metrics are 0 for a null or empty text. Rows are evaluated independently, so null and duplicate ids pass
    through, and empty input produces empty output. A text of ``n`` words takes ``O(n log n)`` time at any length.
    Other columns are ignored.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError(f"every rule needs a bit of its own from 0 to 62, not {bits}")
    text = coalesce("text", lit(""))
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: _compute_text_metrics(text, words, lines)
        ),
    )
    failure_flags = [
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    # The generator blocks predicate pushdown, so a downstream filter cannot make Spark compute the metrics twice.
    doc_metrics = docs.select("doc_id", inline(array(metrics)))
    return doc_metrics.withColumn(
        "failure_bits", sum(failure_flags, lit(0).cast("long"))
    )


def apply_policy(rule_results: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``kept``, the policy's comma-separated ``failed_rules``, and ``policy_version`` to the rule results."""
    failed_rules = [
        when(getbit("failure_bits", lit(rule.bit)) == 1, rule.name)
        for rule in policy.rules
    ]
    return rule_results.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": concat_ws(",", *failed_rules),
            "policy_version": lit(policy.version),
        }
    )


def rule_ablations(rule_results: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Report the effect of removing each ``rule`` from a policy. Empty input produces empty output.

    ``n_failed`` counts the documents that fail the rule. Removing it would recover ``n_regained`` of them, totaling
    ``words_regained`` words. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing documents'
    failure bits under the policy, or null if none fail. A rule is redundant if its ``always_with`` includes another
    rule's bit.
    """
    patterns = rule_results.groupBy(policy.failures().alias("bits")).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_masks = [
        struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("mask"))
        for rule in policy.rules
    ]
    fails_rule = col("bits").bitwiseAND(col("mask")) != 0
    is_sole_failure = col("bits") == col("mask")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        patterns.select("*", inline(array(*rule_masks)))
        .groupBy("rule")
        .agg(
            sum_if(fails_rule, "documents").alias("n_failed"),
            sum_if(is_sole_failure, "documents").alias("n_regained"),
            sum_if(is_sole_failure, "words").alias("words_regained"),
            bit_and(when(fails_rule, col("bits"))).alias("always_with"),
            bit_or(when(fails_rule, col("bits"))).alias("ever_with"),
        )
    )
