"""Connected components of a graph of text IDs."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from keywharf.llm.frames import TEXT_ID_SCHEMA
from keywharf.operators.graphs import contract_edges, elect_leaders, relabel
from keywharf.workspace import ScratchSpace

# Switch to union-find at this size: contraction would take as many passes on the last few edges as on all the rest.
MAX_UNION_FIND_EDGES = 20_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in batch.to_pylist():
            min_root, max_root = sorted(
                find_root(tuple(endpoint.values())) for endpoint in edge.values()
            )
            parents[max_root] = min_root
    id_type = pa.struct({"high": pa.int64(), "low": pa.int64()})
    yield pa.record_batch(
        {
            "node": pa.array(list(parents), id_type),
            "leader": pa.array(list(map(find_root, parents)), id_type),
        }
    )


def connected_components(
    edges_df: DataFrame, scratch: ScratchSpace, last_links: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return the ``component`` of each ``text_id`` that appears as an edge endpoint, ``a`` or ``b``.

    Each pass of randomised contraction shrinks the graph by a constant factor. Once at most ``last_links`` edges
    remain, a single task merges them with union-find.
    """
    leader_dfs = []
    edges_df = edges_df.select("a", "b")
    edge_count = None
    while edge_count is None or edge_count > last_links:
        leader_dfs.append(
            scratch.keep(elect_leaders(edges_df, seed=len(leader_dfs))).rows
        )
        edges_df, _, edge_count, _ = scratch.keep(
            contract_edges(edges_df, leader_dfs[-1])
        )
    if edge_count:
        leader_dfs.append(
            edges_df.coalesce(1).mapInArrow(
                _union_find, f"node {TEXT_ID_SCHEMA}, leader {TEXT_ID_SCHEMA}"
            )
        )
    components_df = reduce(
        lambda later_df, earlier_df: relabel(earlier_df, "leader", later_df),
        reversed(leader_dfs),
    )
    return (
        scratch.keep(components_df).rows if len(leader_dfs) > 1 else components_df
    ).toDF("text_id", "component")
