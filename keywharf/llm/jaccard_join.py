"""Exact Jaccard similarity self-join of documents on word shingles, tiled by size band.

1. Each text emits blocking keys, and any two similar texts share at least one
   (:func:`~keywharf.llm.jaccard_sets.blocking_keys`).
2. A key's leader is the text with the lowest owner hash. Texts with the same leader and size band form a *candidate
   group* (the ``circle`` column), so a text is in few groups however many keys it shares, and every similar pair
   falls within some group. Redundant keys let a text be pruned from the groups it matches on the fewest keys.
3. Each candidate group is compared as one tile: bitmap signatures bound each overlap, then sorted arrays are
   intersected.

Exact duplicates count as one text throughout, and only texts in a candidate group are sent to a tile. A group that is
too large for one tile is split into blocks, and its tiles are pairs of blocks. No candidate is dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from keywharf.llm.arrays import RaggedArray, iter_chunks
from keywharf.llm.components import connected_components
from keywharf.llm.frames import (
    TEXT_ID_SCHEMA,
    doc_order,
    select_with_text_id,
    written_steps,
)
from keywharf.llm.hashed_keys import (
    KeyFilter,
    build_key_filter,
    assign_key_salts,
    prefilter_by_owner,
    owner_hash,
    filter_shared_keys,
)
from keywharf.llm.jaccard_sets import (
    BAND_BITS,
    JaccardSimilarity,
    blocking_keys,
    find_similar_pairs_in_tile,
)
from keywharf.operators.joins import enrich_left_join, lookup_join
from keywharf.shipping import broadcast_by_value
from keywharf.workspace import ScratchSpace, WriteResult, materialize

# Target text size and approximate maximum number of texts for each block of a candidate group.
BLOCK_BYTES = 4 * 2**20
_TEXTS_PER_BLOCK = 512

_CHUNK_BYTES = 2 * 2**20

# A text is shorter than 2 GiB, which bounds the number of size bands.
_BANDS = 32

# A shingle is counted as common once per chunk in which at least this many texts contain it.
_COMMON_SHINGLE_MIN_TEXTS = 3

# More common shingles than this would saturate the filter. Which ones are omitted affects speed, never the result.
_MAX_COMMON_SHINGLES = 2**22


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Count each text's shingles. The first row of each chunk also lists that chunk's common shingles."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        sets = similarity.shingle_sets(chunk["text"])
        shingles = np.sort(sets.values).view(np.int64)
        lag = _COMMON_SHINGLE_MIN_TEXTS - 1
        common = np.unique(shingles[lag:][shingles[lag:] == shingles[:-lag]])
        common_lists = RaggedArray(
            common, np.append(0, np.full(len(chunk), len(common)))
        ).to_arrow()
        stats = chunk.drop_columns("text").append_column(
            "n_shingles", pa.array(sets.sizes)
        )
        yield stats.append_column("common", common_lists)


def _emit_blocking_keys(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        row_indices, keys = blocking_keys(
            similarity.shingle_sets(chunk["text"]), similarity, common.value
        )
        yield pa.record_batch(
            {
                "key": keys,
                "owner": chunk["owner"].take(row_indices),
                "lane": assign_key_salts(keys),
            }
        )


def _compare_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    groups = tile["group"].to_numpy() if "group" in tile.column_names else None
    pairs = find_similar_pairs_in_tile(
        similarity.shingle_sets(tile["text"].combine_chunks()), similarity, groups
    )
    a, b, n_shared, n_union = np.array(list(pairs), np.int64).reshape(-1, 4).T
    ids = tile["text_id"]
    return pa.table(
        {"a": ids.take(a), "b": ids.take(b), "n_shared": n_shared, "n_union": n_union}
    )


def _build_common_shingle_filter(stats: DataFrame) -> KeyFilter:
    chunk_counts = (
        stats.select(explode("common").alias("key"))
        .groupBy("key")
        .agg(count("*").alias("chunks"))
    )
    magnitude = floor(log2("chunks"))
    min_magnitude, total = 64, 0
    # Collects only one row per power of two.
    for exponent, n_shingles in sorted(
        chunk_counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (total := total + n_shingles) <= _MAX_COMMON_SHINGLES:
            min_magnitude = exponent
    return build_key_filter(chunk_counts.where(magnitude >= min_magnitude))


def _assign_block(count_col: str, seed: int = 0) -> Column:
    """Hash a candidate group member to a block index, reading the number of blocks from ``count_col``."""
    return pmod(xxhash64(lit(seed), "circle", "text_id"), col(count_col))


class _CandidateGroups:
    """Builds the candidate groups of a corpus and compares the texts within each group."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        block_bytes: int,
        scratch: ScratchSpace,
    ):
        if not (similarity.shingle_words >= 1 and 0.5 < similarity.threshold <= 1):
            raise ValueError(
                f"shingles need a word, and the threshold must be above 1/2 and at most 1: {similarity}"
            )
        self._similarity = similarity
        self._scratch = scratch
        self._blocks = ceil(
            F.sum(greatest("n_bytes", lit(block_bytes // _TEXTS_PER_BLOCK)))
            / block_bytes
        )
        self._rows = select_with_text_id(docs).withColumn(
            "n_bytes", octet_length("text")
        )
        schema = f"doc_id long, text_id {TEXT_ID_SCHEMA}, n_bytes int, n_shingles long, common array<long>"
        stats = scratch.keep(
            self._rows.mapInArrow(
                partial(_compute_shingle_stats, similarity=similarity), schema
            )
        ).rows
        self.documents = stats.drop("n_bytes", "common")

        sizes = stats.select("text_id", "n_bytes").distinct().select("*", owner_hash())
        members = scratch.keep(
            lookup_join(
                self._gather(_build_common_shingle_filter(stats)), sizes, ["owner"]
            ).drop("owner")
        ).rows
        block_counts = members.groupBy("circle").agg(
            self._blocks.alias("blocks"), count("*").alias("texts")
        )
        non_singletons = lookup_join(
            members, block_counts.where("texts > 1").drop("texts"), ["circle"]
        )
        write_result = scratch.keep(non_singletons, cut=count_if(col("blocks") > 1))
        self.members = write_result.rows
        self.any_is_cut = write_result.figures["cut"] > 0

    def _gather(self, common: KeyFilter) -> DataFrame:
        """Return candidate group membership as rows of group id (``circle``) and member hash (``owner``)."""
        texts = self._rows.select(owner_hash(), "text")
        emit_keys = partial(
            _emit_blocking_keys,
            similarity=self._similarity,
            common=broadcast_by_value(texts.sparkSession, common),
        )
        keys = texts.mapInArrow(emit_keys, "key long, owner long, lane int")
        shared_keys = self._scratch.keep(filter_shared_keys(keys)).rows
        owner_bounds = shared_keys.groupBy("key").agg(
            F.min("owner").alias("leader"), F.max("owner").alias("last")
        )
        with_leader = lookup_join(
            shared_keys, owner_bounds.where("leader <> last").drop("last"), ["key"]
        )

        band = col("key").bitwiseAND(2**BAND_BITS - 1).cast("int").alias("band")
        matches = with_leader.groupBy("owner", band, "leader").agg(
            collect_set("key").alias("keys")
        )
        matches = matches.selectExpr(
            "owner",
            "band",
            "leader",
            "size(keys) AS n_keys",
            "array_contains(keys, band) AS bare",
        )
        by_key_count = Window.partitionBy("owner", "band").orderBy(
            "n_keys", desc("leader")
        )
        prune_budget = lit(self._similarity.spare_keys(np.arange(_BANDS)).tolist())[
            col("band")
        ]
        flagged = matches.withColumn(
            "needed", col("bare") | (F.sum("n_keys").over(by_key_count) > prune_budget)
        )
        return flagged.where("needed").select(
            xxhash64("leader", "band").alias("circle"), "owner"
        )

    def _texts_of(self, members: DataFrame) -> DataFrame:
        """Return the members' deduplicated texts, plus a few false positives, partitioned by ``text_id``."""
        prefiltered = prefilter_by_owner(
            self._rows.select("text_id", "text", owner_hash()),
            members.select(owner_hash()),
        )
        return prefiltered.drop("owner").dropDuplicates(["text_id"])

    def _compare(self, tiled: DataFrame) -> WriteResult:
        """Find the similar pairs in each ``tile``. With a ``group`` column, skip pairs that share its value."""
        similarity = self._similarity
        tiles = tiled.groupBy("circle", "tile")
        schema = f"a {TEXT_ID_SCHEMA}, b {TEXT_ID_SCHEMA}, n_shared long, n_union long"
        return self._scratch.keep(
            tiles.applyInArrow(lambda tile: _compare_tile(tile, similarity), schema)
        )

    def links_within_blocks(self) -> WriteResult:
        """Find enough pairs to span each block's connected components. Two hash seeds make a group's blocks overlap."""
        tile = explode(
            array_distinct(
                array(_assign_block("blocks", 0), _assign_block("blocks", 1))
            )
        ).alias("tile")
        # A text is in few candidate groups, so there are no hot keys and the join can reuse the deduplication shuffle.
        members = self.members.join(self._texts_of(self.members), "text_id")
        return self._compare(
            members.select(
                "circle", tile, "text_id", "text", col("text_id.high").alias("group")
            )
        )

    def links_across_blocks(self, members: DataFrame, is_probe: Column) -> WriteResult:
        """Find similar pairs between the members matching ``is_probe`` and all members of their candidate group."""
        probe_blocks = (
            members.where(is_probe)
            .groupBy("circle")
            .agg(self._blocks.alias("open_blocks"))
        )
        candidates = self._scratch.keep(
            lookup_join(members, probe_blocks, ["circle"])
        ).rows

        def block_indices(count_col: str) -> Column:
            return sequence(lit(0), col(count_col) - 1)

        column_tiles = transform(
            block_indices("open_blocks"),
            lambda row: row * col("blocks") + _assign_block("blocks"),
        )
        row_tiles = transform(
            block_indices("blocks"),
            lambda column: _assign_block("open_blocks") * col("blocks") + column,
        )
        tiles = when(is_probe, array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
        tiled = candidates.withColumn("tile", explode(tiles))
        return self._compare(
            lookup_join(tiled, self._texts_of(candidates), ["text_id"])
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return enrich_left_join(df, components, ["text_id"]).withColumn(
        "component", coalesce("component", "text_id")
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into the connected components of the Jaccard similarity graph.

    Returns each row's ``doc_id``, ``text_id``, ``n_shingles`` and ``component_id``, the lowest id in its component.
    ``is_first`` marks the id and text that sort first in each component.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A large cluster of near-duplicates is first connected
    within blocks, and only members left outside it are compared with all blocks, so its cost is roughly linear.

    A text shorter than one shingle yields a single shingle of all its words. A text that is null or has no words has
    no shingles and matches nothing, not even its duplicates. Rows are matched on text alone, so null and duplicate
    ids are treated like any other; a component with only null ids has a null ``component_id``. Empty input gives
    empty output. Texts are never truncated, the threshold is inclusive, and other columns are ignored.
    """
    with written_steps(docs.sparkSession, "jaccard") as scratch:
        candidates = _CandidateGroups(docs, similarity, block_bytes, scratch)
        edges = candidates.links_within_blocks().rows
        components = connected_components(edges, scratch)
        if candidates.any_is_cut:
            members = _with_component(
                candidates.members.where("blocks > 1"), components
            )
            members = scratch.keep(
                members.withColumn("group", col("component.high")).drop("component")
            ).rows
            sizes = members.groupBy("circle", "group").count()
            largest_components = sizes.groupBy("circle").agg(
                F.max(struct("count", "group"))["group"].alias("crowd")
            )
            extra_edges = candidates.links_across_blocks(
                lookup_join(members, largest_components, ["circle"]),
                expr("group <> crowd"),
            )
            if extra_edges.row_count:
                components = connected_components(
                    edges.union(extra_edges.rows), scratch
                )

        labelled = _with_component(candidates.documents, components)
        sort_key = struct(doc_order(), "text_id", "doc_id")
        first_keys = labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
        first_key = when(col("n_shingles") > 0, col("first")).otherwise(sort_key)
        clustered = lookup_join(labelled, first_keys, ["component"]).select(
            "doc_id",
            "text_id",
            "n_shingles",
            first_key["doc_id"].alias("component_id"),
            (first_key == sort_key).alias("is_first"),
        )
        return materialize(clustered, "similar-groups")


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each ``doc_id`` to its ``representative``.

    A text is represented by its lowest id. Each pair has the representatives ``doc_a`` and ``doc_b``, lower first,
    and the intersection and union sizes ``n_shared`` and ``n_union``. The pair count is quadratic in the size of a
    near-duplicate cluster; if only the clusters are needed, use :func:`find_similar_groups`, whose edge-case
    handling also applies here.
    """
    with written_steps(docs.sparkSession, "jaccard") as scratch:
        candidates = _CandidateGroups(docs, similarity, block_bytes, scratch)
        edges = candidates.links_across_blocks(candidates.members, lit(True)).rows
        edges = edges.withColumns(
            {"a": least("a", "b"), "b": greatest("a", "b")}
        ).distinct()
        representatives = candidates.documents.groupBy("text_id").agg(
            F.min("doc_id").alias("representative")
        )
        for side in ("a", "b"):
            edges = lookup_join(
                edges,
                representatives.toDF("text_id", f"doc_{side}"),
                {"text_id": col(side)},
            )
        sorted_ids = array_sort(array("doc_a", "doc_b"))
        pairs = edges.select(
            sorted_ids[0].alias("doc_a"),
            sorted_ids[1].alias("doc_b"),
            "n_shared",
            "n_union",
        )
        membership = lookup_join(
            candidates.documents, representatives, ["text_id"]
        ).select("doc_id", "representative")
        return materialize(pairs, "similar-pairs"), materialize(
            membership, "representatives"
        )
