"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keywharf.llm.components import connected_components
from keywharf.llm.hashed_keys import KeyFilter
from keywharf.llm.jaccard_join import find_similar_groups, find_similar_pairs
from keywharf.llm.jaccard_sets import (
    BAND_BITS,
    JaccardSimilarity,
    blocking_keys,
    find_similar_pairs_in_tile,
)
from keywharf.workspace import ScratchSpace
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows

STRICT_SIMILARITY = JaccardSimilarity(4, Fraction(85, 100))


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def find_pairs_brute_force(
    texts: list[str | None], similarity: JaccardSimilarity
) -> set[tuple[int, int, int, int]]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    candidates = [
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    ]
    return {pair for pair in candidates if pair[2] >= similarity.threshold * pair[3]}


def find_groups_brute_force(
    rows: list[tuple], similarity: JaccardSimilarity
) -> list[tuple]:
    groups = [{row} for row in range(len(rows))]
    for a, b, *_ in find_pairs_brute_force([text for _, text in rows], similarity):
        for row in (merged := groups[a] | groups[b]):
            groups[row] = merged
    component_ids = [
        min((rows[row][0] for row in group if rows[row][0] is not None), default=None)
        for group in groups
    ]
    shingle_counts = [len(shingles(text, similarity.shingle_words)) for _, text in rows]
    return sort_rows(
        zip([doc_id for doc_id, _ in rows], shingle_counts, component_ids, strict=True)
    )


def generate_near_duplicates(lengths: list[int], variants: int) -> list[str]:
    """Generate texts of the given lengths, each with variants above and below the similarity thresholds."""
    texts = []
    for seed, length in enumerate(lengths):
        original = generate_text(seed, length)
        texts += [
            apply_random_edits(original, variant, variant * length // (12 * variants))
            for variant in range(variants)
        ]
        texts += [
            " ".join(original.split()[: length - n_dropped])
            for n_dropped in range(1, min(length // 4, variants) + 1)
        ]
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        JaccardSimilarity(),
        STRICT_SIMILARITY,
        JaccardSimilarity(1, Fraction(3, 5)),
        JaccardSimilarity(2, Fraction(1)),
    ],
)
def test_similar_pairs_share_enough_blocking_keys_and_tile_matches_brute_force(
    similarity,
):
    texts = [
        *generate_near_duplicates([*range(1, 45), 64, 70, 131, 140, 300], variants=8),
        None,
        "",
    ]
    shingle_sets = similarity.shingle_sets(pa.array(texts))
    expected = find_pairs_brute_force(texts, similarity)
    key_filter = KeyFilter(
        np.random.default_rng(0).integers(0, 2**64, 2**20, np.uint64)
    )
    rows, keys = blocking_keys(shingle_sets, similarity, key_filter)
    keys_by_row = [set(keys[rows == row].tolist()) for row in range(len(texts))]
    for a, b, *_ in expected:
        band = int(shingle_sets.sizes[[a, b]].min()).bit_length()
        shared_keys = {
            key for key in keys_by_row[a] & keys_by_row[b] if key % 2**BAND_BITS == band
        }
        assert band in shared_keys or len(shared_keys) > 2 * similarity.spare_keys(band)
    assert {
        (min(a, b), max(a, b), *sizes)
        for a, b, *sizes in find_similar_pairs_in_tile(shingle_sets, similarity, None)
    } == expected


def test_near_duplicate_cluster_yields_minimum_number_of_edges():
    texts = [f"{generate_text(0, 200)} end{copy}" for copy in range(300)]
    assert (
        len(
            list(
                find_similar_pairs_in_tile(
                    STRICT_SIMILARITY.shingle_sets(pa.array(texts)),
                    STRICT_SIMILARITY,
                    np.arange(300),
                )
            )
        )
        == 299
    )


def test_groups_match_brute_force(spark):
    words = [f"w{number}" for number in range(23)]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    chain = [
        " ".join(generate_text(77, 400).split()[step * 6 : step * 6 + 100])
        for step in range(20)
    ]
    texts = (
        generate_near_duplicates([3, 12, 36, 68, 140, 500], variants=6)
        + boundary_texts
        + chain
        + [generate_text(5, 500).upper()] * 30
    )
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = find_similar_groups(documents(spark, rows), STRICT_SIMILARITY)
    assert collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == find_groups_brute_force(rows, STRICT_SIMILARITY)


def test_splitting_candidate_group_into_blocks_preserves_all_pairs(spark):
    """Most variants fall just below the threshold, so the few similar pairs must be found across blocks."""
    texts = sorted(
        {apply_random_edits(generate_text(1, 120), variant, 4) for variant in range(60)}
    )
    docs = documents(spark, list(enumerate(texts)))
    actual = find_similar_groups(docs, block_bytes=4000)
    assert collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == find_groups_brute_force(list(enumerate(texts)), JaccardSimilarity())

    pairs, membership = find_similar_pairs(
        documents(spark, [*enumerate(texts), (99, texts[3])]), block_bytes=4000
    )
    assert collect_sorted_rows(pairs) == sorted(
        find_pairs_brute_force(texts, JaccardSimilarity())
    )
    assert collect_sorted_rows(membership.where("doc_id <> representative")) == [
        (99, 3)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0


def test_rejects_threshold_spanning_three_bands(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(documents(spark, []), JaccardSimilarity(5, Fraction(1, 2)))


def test_connected_components_contracts_long_chains_before_final_task(spark):
    nodes = [
        f"named_struct('high', xxhash64({endpoint}), 'low', {endpoint})"
        for endpoint in ("id", "id + 1")
    ]
    edges = spark.range(300).where("id % 100 <> 99").selectExpr(*nodes).toDF("a", "b")
    with ScratchSpace(spark, "test") as scratch:
        groups = connected_components(edges, scratch, last_links=40).groupBy(
            "component"
        )
        component_stats = groups.agg(F.min("text_id.low"), count("*")).drop("component")
        assert collect_sorted_rows(component_stats) == [
            (0, 100),
            (100, 100),
            (200, 100),
        ]
