"""Iterative graph algorithms implemented with joins and aggregations.

Every pass is checkpointed to shared storage, so query plans stay short and a lost executor costs at most one pass.
Groups are given as ``(group, member)`` rows and are never expanded into pairwise edges.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from keywharf.operators.joins import enrich_left_join, lookup_join
from keywharf.workspace import ScratchSpace, materialize

EDGES_PER_SHARD = 100_000

_HOPS_PER_PASS = 3

_STEPS_PER_PASS = 4

# Extrapolation usually halves the number of passes but is not guaranteed to help. After this many passes, fall
# back to plain iteration, which always converges.
_EXTRAPOLATION_PASSES = 10


def relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    renamed = leaders.withColumnRenamed("leader", "_leader")
    joined = enrich_left_join(rows, renamed, {"node": col(column)})
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: its min-hash neighbour or that neighbour's own choice, whichever hashes lower.

    A node cannot choose itself, so all spokes of a hub get the same leader in one pass, regardless of the hub's hash.
    """
    # The join below filters one side for nulls; filtering both lets them reuse one shuffle.
    directed_edges = links.selectExpr("stack(2, a, b, b, a) AS (node, other)").where(
        col("node").isNotNull()
    )
    priority = struct(
        xxhash64(lit(seed), "other").alias("draw"), col("other").alias("id")
    )
    candidates = directed_edges.groupBy("node").agg(F.min(priority).alias("pick"))
    two_hop_candidates = enrich_left_join(
        candidates, candidates.toDF("node", "next_pick"), {"node": col("pick.id")}
    )
    return two_hop_candidates.select(
        "node", least("pick", "next_pick")["id"].alias("leader")
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge every node into its leader and return the remaining edges."""
    return _normalize_edges(relabel(relabel(links, "a", leaders), "b", leaders))


def connected_members(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with its connected ``component``, where shared groups connect members.

    Every member gets an edge to the smallest member of each of its groups. Each pass merges every node into a
    nearby one chosen by hash, which shrinks even a long chain by a constant factor, so the number of passes is
    logarithmic (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    hubs = memberships.groupBy("group").agg(F.min("member").alias("a"))
    star_edges = lookup_join(memberships, hubs, ["group"]).select(
        "a", col("member").alias("b")
    )
    members = (
        memberships.select("member")
        .distinct()
        .selectExpr("member AS node", "member AS leader")
    )
    with ScratchSpace(memberships.sparkSession, "components") as scratch:
        edges = scratch.keep(_normalize_edges(star_edges))
        leader_maps: list[DataFrame] = []
        while edges.row_count:
            leaders = scratch.keep(
                elect_leaders(edges.rows, seed=len(leader_maps))
            ).rows
            leader_maps.append(leaders)
            edges = scratch.keep(contract_edges(edges.rows, leaders))
        # Resolve leaders in reverse order so that each join is no larger than its corresponding pass.
        resolved = reduce(
            lambda acc, mapping: relabel(mapping, "leader", acc),
            [*reversed(leader_maps), members],
        )
        return materialize(resolved.toDF("member", "component"), "components")


def _node(is_group: bool, name: str) -> Column:
    return struct(lit(is_group).alias("is_group"), col(name).alias("id"))


def _build_adjacency(memberships: DataFrame, shard_links: int) -> DataFrame:
    """Build membership edges in both directions, from a ``shard`` of ``node`` to ``other``.

    The edges of a high-degree group or member are split across shards, so that no single task processes them all.
    ``other_shards`` is the shard count of ``other``.
    """
    member = _node(False, "member")
    group = _node(True, "group")
    edges = memberships.select(
        stack(lit(2), member, group, group, member).alias("node", "other")
    )
    hot_nodes = (
        edges.groupBy("node")
        .agg(ceil(count("*") / shard_links).alias("shards"))
        .where("shards > 1")
    )
    with_shard_counts = enrich_left_join(edges, hot_nodes, ["node"])
    with_shard_counts = enrich_left_join(
        with_shard_counts, hot_nodes.toDF("other", "other_shards"), ["other"]
    ).fillna(1)
    return with_shard_counts.withColumn("shard", pmod(xxhash64("other"), "shards"))


def _expand_frontier(reached: DataFrame, links: DataFrame, step: int) -> DataFrame:
    """Add the unvisited neighbours of the previous step's frontier to ``reached``."""
    shards = when(col("steps") == step - 1, sequence(lit(0), col("shards") - 1))
    joined = reached.withColumn("shard", explode_outer(shards)).join(
        links, ["node", "shard"], "left"
    )
    candidates = joined.selectExpr(
        "origin",
        f"stack(2, node, shards, steps, other, other_shards, {step}) AS (node, shards, steps)",
    )
    best = F.min(struct("steps", "origin")).alias("best")
    return (
        candidates.where("node IS NOT NULL")
        .groupBy("node", "shards")
        .agg(best)
        .select("node", "shards", "best.*")
    )


def breadth_first_search(
    sources: DataFrame, memberships: DataFrame, shard_links: int = EDGES_PER_SHARD
) -> DataFrame:
    """Run a multi-source breadth-first search from every ``member`` of ``sources``. One hop is a shared group.

    Returns each reachable ``member`` with its ``hops`` and its ``origin``, the smallest source at that distance.
    Group and member ids must have the same type.

    The search alternates between members and groups. A step can only revisit nodes from the previous frontier, so
    each pass starts from the last two frontiers and writes only the new ones. The adjacency list is written once
    and cached, partitioned and sorted by the join key.
    """
    spark = memberships.sparkSession
    with ScratchSpace(spark, "hops") as scratch:
        adjacency = scratch.keep(_build_adjacency(memberships, shard_links)).rows
        roots = sources.select(
            _node(False, "member").alias("node"), col("member").alias("origin")
        ).distinct()
        roots = enrich_left_join(
            roots,
            adjacency.where("shards > 1").select("node", "shards").distinct(),
            ["node"],
        )
        checkpoint = scratch.keep(
            roots.fillna({"shards": 1}).withColumn("steps", lit(0)),
            furthest=F.max("steps"),
        )

        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edges = (
            adjacency.drop("shards")
            .repartition(partitions, "node", "shard")
            .sortWithinPartitions("node", "shard")
        )
        paths, steps = [checkpoint.path], 0
        try:
            edges.persist()
            while checkpoint.figures["furthest"] == steps:
                # Number steps relative to the start of the pass so that every pass reuses the same generated code.
                reached = checkpoint.rows.withColumn(
                    "steps", col("steps") - steps
                ).where("steps >= -1")
                for step in range(1, 2 * _HOPS_PER_PASS + 1):
                    reached = _expand_frontier(reached, edges, step)
                new_nodes = reached.where("steps > 0").withColumn(
                    "steps", col("steps") + steps
                )
                checkpoint = scratch.keep(new_nodes, furthest=F.max("steps"))
                paths.append(checkpoint.path)
                steps += 2 * _HOPS_PER_PASS
        finally:
            edges.unpersist()
        members = (
            spark.read.schema(checkpoint.rows.schema)
            .parquet(*paths)
            .where("NOT node.is_group")
        )
        return materialize(
            members.selectExpr("node.id AS member", "int(steps / 2) AS hops", "origin"),
            "hops",
        )


def _moves(edges: DataFrame) -> DataFrame:
    """Return each edge's transition probability as ``share``, plus null-share self-loops that retain every node."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, totals, ["source"]).selectExpr(
        "source", "target", "weight / total AS share"
    )
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    return transitions.unionByName(
        nodes.withColumn("target", col("source")), allowMissingColumns=True
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration, returning each node's new ``y``, its ``change`` and the previous one as ``last_change``."""

    def previous(name: str) -> Column:
        return F.max(when(col("share").isNull(), col(name)))

    y = 1 + damping * zeroifnull(F.sum(col("share") * col("y")))
    return (
        lookup_join(transitions, scores, {"node": col("source")})
        .groupBy(col("target").alias("node"))
        .agg(
            y.alias("y"),
            (y - previous("y")).alias("change"),
            previous("change").alias("last_change"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    Dangling nodes distribute their score uniformly. This is equivalent to uniform teleportation, so it is enough
    to solve ``y = 1 + damping * inflow(y)`` and normalise ``y`` to sum to 1. If one more iteration changes no ``y``
    by more than ``e``, every ``y`` has a relative error of at most ``e``, which makes ``tolerance`` a guaranteed
    bound on the relative error of each score.

    The changes soon decay at a steady ratio, so after a pass ``y`` is extrapolated by the remainder of their
    geometric series (Aitken extrapolation).
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    with ScratchSpace(edges.sparkSession, "page-rank") as scratch:
        transitions = scratch.keep(_moves(edges)).rows
        nodes = transitions.where(col("share").isNull()).select(
            col("target").alias("node")
        )
        scores = nodes.withColumns({"y": lit(1 / (1 - damping)), "change": lit(0.0)})
        for pass_index in itertools.count():
            for _ in range(_STEPS_PER_PASS):
                scores = _propagate_scores(scores, transitions, damping)
            scores, _, node_count, metrics = scratch.keep(
                scores,
                total=F.sum("y"),
                moved=F.max(F.abs("change")),
                ratio=expr(
                    "try_divide(sum(change * last_change), sum(last_change * last_change))"
                ),
            )
            # Normalising by a total that itself has relative error e gives an error of up to 2e / (1 - e).
            if not node_count or metrics["moved"] <= tolerance / (2 + tolerance):
                break
            ratio = (
                min(metrics["ratio"], damping)
                if pass_index < _EXTRAPOLATION_PASSES
                else 0
            )
            scores = scores.withColumn(
                "y", col("y") + col("change") * (ratio / (1 - ratio))
            )
        return materialize(
            scores.select("node", (col("y") / lit(metrics["total"])).alias("score")),
            "page-rank",
        )
