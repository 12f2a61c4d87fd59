"""Tests for the graph algorithms against plain Python reference implementations."""

import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from keywharf.operators import graphs
from keywharf.plans.music import collaborations
from keywharf.plans.trips.network import compute_station_pagerank
from keywharf.workspace import ScratchSpace
from tests.builders import (
    make_artist_search,
    make_album_credit,
    make_df,
    make_search_hit,
    table,
    make_trip,
)
from tests.support import collect_sorted_rows


def generate_credits(chain: int) -> set[tuple[str, str]]:
    """Return (album, artist) pairs for a sparse random graph, one large album, a chain and an isolated artist."""
    rng = random.Random(6)
    return {
        *[
            (f"b{rng.randrange(60)}", rng.choice("aAé😀") + str(rng.randrange(25)))
            for _ in range(110)
        ],
        *[("crowd", f"guest{n}") for n in range(80)],
        *[
            (f"link{n}", f"chain{n + step:03d}")
            for n in range(chain)
            for step in (0, 1)
        ],
        ("solo", "alone"),
    }


def distances_from(source: str, credits: set[tuple[str, str]]) -> dict[str, int]:
    distances, frontier = {source: 0}, {source}
    while frontier:
        albums = {album for album, member in credits if member in frontier}
        frontier = {member for album, member in credits if album in albums} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_collaboration_groups_match_connected_components(spark):
    credits = generate_credits(chain=120)
    components = {member: distances_from(member, credits) for _, member in credits}
    albums_df = table(
        spark, "stored_albums", [make_album_credit(*pair) for pair in credits]
    )
    expected = sorted(
        (member, min(component), len(component))
        for member, component in components.items()
    )
    assert (
        collect_sorted_rows(collaborations.find_collaboration_groups(albums_df))
        == expected
    )


def test_large_album_is_contracted_in_one_iteration(spark):
    memberships_df = spark.range(50_000).selectExpr("'crowd' AS group", "id AS member")
    with mock.patch.object(
        graphs, "elect_leaders", wraps=graphs.elect_leaders
    ) as elect_leaders_spy:
        assert (
            graphs.connected_members(memberships_df)
            .select("component")
            .distinct()
            .count()
            == 1
        )
    assert elect_leaders_spy.call_count == 1


def test_discovery_hops_use_nearest_seed_and_break_ties_by_lowest_id(spark):
    credits = generate_credits(chain=10)
    seeds = [
        "chain000",
        "chain004",
        "guest7",
        "guest70",
        "uncredited",
        *[f"a{n}" for n in range(12)],
    ]
    responses = [
        make_artist_search(
            n, "term", make_search_hit(seed, []), make_search_hit("alone", [])
        )
        for n, seed in enumerate([*seeds, None])
    ]
    candidates = defaultdict(list)
    for seed in seeds:
        for member, hops in distances_from(seed, credits).items():
            candidates[member].append((hops, seed))
    all_artists = {*seeds, *[member for _, member in credits]}
    hops_df = collaborations.compute_discovery_hops(
        table(spark, "search_responses", responses),
        table(spark, "stored_albums", [make_album_credit(*pair) for pair in credits]),
    )
    assert collect_sorted_rows(hops_df) == sorted(
        (member, *min(candidates[member], default=(None, None)))
        for member in all_artists
    )


def test_bfs_traverses_long_chain_without_rewriting_edges(spark):
    chain_df = spark.range(200).selectExpr(
        "id AS group", "explode(array(id, id + 1)) AS member"
    )
    large_groups_df = spark.range(1000, 6000).selectExpr(
        "if(id < 1100, 199, -1) AS group", "id AS member"
    )
    writes, original_keep = [], ScratchSpace.keep

    def record_write(*args, **kwargs):
        writes.append(original_keep(*args, **kwargs))
        return writes[-1]

    with mock.patch.object(ScratchSpace, "keep", record_write):
        hops_df = graphs.breadth_first_search(
            spark.range(1).toDF("member"),
            chain_df.union(large_groups_df),
            shard_links=30,
        )
    assert collect_sorted_rows(hops_df) == [
        *[(n, n, 0) for n in range(201)],
        *[(n, 200, 0) for n in range(1000, 1100)],
    ]
    assert sum(write.row_count for write in writes) < 2.2 * 5400


def test_station_pagerank_matches_exact_solution(spark):
    rng, size = random.Random(7), 30
    routes = [
        (rng.randrange(20), 0 if rng.random() < 0.4 else rng.randrange(27))
        for _ in range(300)
    ]
    routes += (
        [(n, n) for n in range(20)]
        + [(0, n) for n in range(20, 27)]
        + [(27, 28), (28, 29), (29, 28)]
    )
    trips = [
        make_trip("2016-08-01", bikeid=n, start_station_id=a, end_station_id=b)
        for n, (a, b) in enumerate(routes)
    ]
    weights = np.zeros((size, size))
    np.add.at(weights, tuple(np.array(routes).T), 1)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    noise = [trips[0]] * 50 + [make_trip(None, end_station_id=None)]
    stations, scores = zip(
        *collect_sorted_rows(
            compute_station_pagerank(table(spark, "bike_trips", trips + noise))
        ),
        strict=True,
    )
    assert stations == tuple(range(size))
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_pagerank_converges_on_directed_cycle(spark):
    size = 12
    edges = [(n, (n + 1) % size, 1) for n in range(size)] + [
        (size + n, 0, 1) for n in range(5)
    ]
    transitions = np.zeros((size + 5, size + 5))
    transitions[tuple(np.array(edges).T[:2])] = 1
    expected = np.linalg.solve(
        np.eye(len(transitions)) - 0.85 * transitions.T,
        np.full(len(transitions), 0.15 / len(transitions)),
    )
    ranks_df = graphs.page_rank(
        make_df(spark, "source int, target int, weight int", edges), tolerance=0.01
    )
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        expected, rel=0.01
    )
