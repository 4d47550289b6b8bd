"""Near-duplicate document detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen 2018).

1. Deduplicate documents with identical shingle sets, so exact copies add no comparison cost.
2. Partition the documents at each node of a random tree by one or two MinHash values. Similar sets tend to land in
   the same child, while dissimilar sets separate quickly. Build enough independent trees to reach the target recall.
3. Compare signatures pairwise within small nodes to form candidate groups. Dense nodes, which splitting barely
   shrinks, and nodes that are still oversized at the maximum depth become candidate groups directly.
4. Verify each group on the full shingle sets, in blocks of bounded size. Each block emits only a spanning forest of
   its edges. Blocks of a large group are cross-compared only for members that are not yet connected and whose
   unique shingles do not already rule out a match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.batches import (
    GOLDEN_RATIO_64,
    Ragged,
    chunk_slices,
    mix,
    permutation_multipliers,
    concat_ranges,
    shingle_hashes,
    make_struct_array,
    make_text_udf,
    word_hashes,
)
from tillwise.llm.components import connected_components
from tillwise.llm.rows import join_lookup, row_key, checkpoint_to_scratch

SIGNATURE_SIZE = 128

# A pair is discarded only if its MinHash estimate is more than this many standard deviations below the threshold.
_SIGNATURE_SLACK = 4.5

# A node is dense if its per-level retention rate is at least this fraction of the threshold; splitting it won't help.
_DENSE_SHARE = 0.9

# Maximum number of membership matrix cells that a task keeps in memory at once.
_MATRIX_CELLS = 1 << 22

# Shingle counts are pre-aggregated in chunks of about this many bytes before the shuffle.
_TALLY_BYTES = 1 << 23


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and partitioning settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``. ``recall`` is the
    worst-case probability of finding a match: a pair exactly at the threshold, in nodes that stay oversized down to
    the last of ``depths``. It is much higher otherwise. At each of ``depths``, node sizes are computed and small
    nodes become leaves.
    """

    min_percent: int = 80
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    depths: tuple[int, ...] = (2, 5, 12)
    block_size: int = 512
    block_shingles: int = 1_000_000

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    def tree_count(self) -> int:
        """Return the number of trees needed for ``recall``, modelling a pair's shared paths as a branching process."""
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(self.depths[-1]):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )


def cluster_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Text is split on ASCII whitespace and A-Z is lowercased; a text shorter than a shingle yields a single shingle.
    A document with no words or a null id matches nothing and forms its own component. Rows with the same id are
    treated as one document, which can match on any of its texts; ``n_rows`` counts rows with the same id and text.
    See the package docstring for other edge cases.
    """
    sketches = checkpoint_to_scratch(
        docs.select(row_key(), _make_sketch_udf(search)("text").alias("sketch")).select(
            "row_key", "sketch.*"
        )
    )
    doc_id = col("row_key.doc_id")
    distinct_sets = checkpoint_to_scratch(
        sketches.where(doc_id.isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min(doc_id).alias("doc_id"))
    )
    members = checkpoint_to_scratch(
        _candidate_groups(distinct_sets.select("doc_id", "signature"), search)
    )
    near_edges = _verified_edges(docs, members, search)
    exact_edges = sketches.join(
        distinct_sets.select("digest", "doc_id"), "digest"
    ).select(doc_id, "doc_id")
    components = connected_components(near_edges.union(exact_edges))
    cluster_lookup = (
        sketches.groupBy("row_key", "n_shingles")
        .agg(F.count("*").alias("n_rows"))
        .join(components, doc_id == col("doc_id"), "left")
        .select(
            "row_key",
            "n_shingles",
            "n_rows",
            coalesce("component_id", doc_id).alias("component_id"),
        )
    )
    return join_lookup(
        docs, row_key(), checkpoint_to_scratch(cluster_lookup), lambda match: match
    )


def _shingle_sets(texts: pa.Array, search: NearDedupConfig) -> Ragged:
    return shingle_hashes(word_hashes(texts), search.shingle_words).distinct()


def _make_sketch_udf(search: NearDedupConfig) -> Callable[[str], Column]:
    """Build a UDF that returns the size, 128-bit ``digest`` and MinHash ``signature`` of a text's shingle set."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, search)
        is_nonempty = sets.sizes > 0
        starts = sets.offsets[:-1][is_nonempty]
        minhashes = [
            np.minimum.reduceat(sets.values * perm, starts)
            for perm in permutation_multipliers(SIGNATURE_SIZE)
        ]
        signatures = np.zeros((len(texts), SIGNATURE_SIZE), np.uint32)
        signatures[is_nonempty] = np.stack(minhashes, axis=1)
        digests = np.stack(
            [sets.totals(sets.values), sets.totals(mix(sets.values))], axis=1
        )
        return make_struct_array(
            n_shingles=sets.sizes,
            digest=_rows_to_binary(digests),
            signature=_rows_to_binary(signatures),
        )

    return make_text_udf(
        compute_sketches,
        "n_shingles bigint, digest binary, signature binary",
        chunk_bytes=1 << 19,
    )


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return Ragged.of_sizes(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).to_binary()


def _signature_matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, SIGNATURE_SIZE)


def _candidate_groups(signatures: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Build the trees and return each ``doc_id`` with its candidate groups, keyed by their smallest member id.

    The trees mostly find the same groups. This key deduplicates them, so each set is shuffled only a few times.
    """
    is_oversized = col("size") > search.leaf_size
    roots = permutation_multipliers(search.tree_count()).view(np.int64).tolist()
    frontier = signatures.withColumn("nodes", array(*map(_root_node, roots)))
    leaves, dense_nodes = [], []
    for start_depth, end_depth in pairwise((0, *search.depths)):
        paths = checkpoint_to_scratch(
            _descend(frontier, end_depth - start_depth, search)
        )
        nodes = paths.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("group")
        )
        node_members = checkpoint_to_scratch(
            paths.join(checkpoint_to_scratch(nodes.where(col("size") > 1)), "node")
        )
        is_dense = col("size") >= col("size_above") * (
            _DENSE_SHARE * search.threshold
        ) ** (end_depth - start_depth)
        leaves.append(node_members.where(~is_oversized))
        dense_nodes.append(node_members.where(is_oversized & is_dense))
        to_split = node_members.where(is_oversized & ~is_dense)
        if to_split.count() == 0:
            break
        active_nodes = collect_list(struct("node", "size")).alias("nodes")
        frontier = (
            to_split.groupBy("doc_id").agg(active_nodes).join(signatures, "doc_id")
        )

    stddev = math.sqrt(search.threshold * (1 - search.threshold) * SIGNATURE_SIZE)
    min_matching_hashes = search.threshold * SIGNATURE_SIZE - _SIGNATURE_SLACK * stddev

    def match_signatures(members: list[bytes]) -> np.ndarray:
        minhashes = _signature_matrix(members)
        return (minhashes[:, None] == minhashes).sum(
            axis=2, dtype=np.uint8
        ) >= min_matching_hashes

    leaf_members = (
        reduce(DataFrame.unionByName, leaves)
        .select("node", "doc_id")
        .join(signatures, "doc_id")
    )
    leaf_groups = _compare_within(leaf_members, ["node"], "signature", match_signatures)
    return leaf_groups.union(
        reduce(DataFrame.unionByName, dense_nodes, to_split).select("doc_id", "group")
    ).distinct()


def _root_node(node: int) -> Column:
    """Build a root node with the maximum size, so that no node is classified as dense relative to it."""
    return struct(lit(node).cast("long").alias("node"), lit(2**63 - 1).alias("size"))


def _descend(frontier: DataFrame, levels: int, search: NearDedupConfig) -> DataFrame:
    """Return the nodes that each document reaches after descending ``levels`` levels from its current ``nodes``.

    A node's hash selects the MinHash values it splits on, 1 / threshold of them on average, so a pair at the
    threshold is expected to share one child. Each document's paths can therefore be computed without a shuffle.
    """

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minhashes = _signature_matrix(batch["signature"].to_pylist())
            rows = np.repeat(
                np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
            )
            nodes, sizes = (
                field.to_numpy() for field in batch["nodes"].flatten().flatten()
            )
            nodes = nodes.view(np.uint64)
            for _ in range(levels):
                fanout = (1 / search.threshold + mix(nodes) / 2.0**64).astype(np.int64)
                rows, parents, sizes = (
                    np.repeat(values, fanout) for values in (rows, nodes, sizes)
                )
                branch_ids = mix(
                    parents
                    + concat_ranges(np.ones_like(fanout), fanout).astype(np.uint64)
                    * GOLDEN_RATIO_64
                )
                nodes = mix(
                    branch_ids
                    + minhashes[rows, branch_ids % SIGNATURE_SIZE] * GOLDEN_RATIO_64
                )
            doc_ids = batch["doc_id"].cast(pa.int64()).take(rows)
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "doc_id": doc_ids, "size_above": sizes}
            )

    return frontier.mapInArrow(
        expand_nodes, "node bigint, doc_id bigint, size_above bigint"
    )


def _verified_edges(
    docs: DataFrame, members: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Verify each group by exact Jaccard similarity and return enough edges to preserve its connected components."""
    shingle_set_udf = make_text_udf(
        lambda texts: _shingle_sets(texts, search).to_binary(), "binary"
    )
    texts = docs.select("doc_id", "text").join(
        members.select("doc_id"), "doc_id", "left_semi"
    )
    distinct_sets = texts.select(
        "doc_id", shingle_set_udf("text").alias("set")
    ).distinct()
    sets = checkpoint_to_scratch(distinct_sets.withColumn("size", length("set") / 8))
    members = checkpoint_to_scratch(
        members.join(sets.select("doc_id", "size"), "doc_id")
    )
    groups = checkpoint_to_scratch(
        members.groupBy("group").agg(_block_count(search).alias("blocks"))
    )

    def find_edges(assignments: DataFrame) -> DataFrame:
        with_sets = assignments.select("group", "place", "doc_id").join(
            sets.select("doc_id", "set"), "doc_id"
        )
        return _compare_within(
            with_sets,
            ["group", "place"],
            "set",
            lambda block: _adjacency_matrix(block, search),
        )

    # Assign each member to two random blocks of its group, so the overlap connects a large near-duplicate cluster.
    block_ids = array_distinct(
        array(_assign_block("blocks", 1), _assign_block("blocks", 2))
    )
    assignments = members.join(groups, "group").select(
        "group", "doc_id", explode(block_ids).alias("place")
    )
    large_groups = groups.where(col("blocks") > 1)
    if large_groups.count() == 0:
        return find_edges(assignments)

    candidates = members.join(large_groups, "group")
    candidates = checkpoint_to_scratch(
        candidates.join(
            _prune_by_unique_shingles(
                sets.join(candidates.select("doc_id"), "doc_id", "left_semi"), search
            ),
            "doc_id",
        )
    )
    # Edited copies may match only their original, so replicate the most likely original to every block of its group.
    originals = candidates.groupBy("group", "blocks").agg(
        F.max(struct("slack", "doc_id"))["doc_id"].alias("doc_id")
    )
    replicated_originals = originals.select(
        "group", "doc_id", _explode_blocks("blocks").alias("place")
    )
    components = connected_components(
        find_edges(assignments.union(replicated_originals))
    )
    return components.union(
        find_edges(_open_tiles(candidates.drop("blocks"), components, search))
    )


def _prune_by_unique_shingles(sets: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Return the documents that could match another in ``sets``, each with its ``slack``.

    A shingle unique to one set cannot be in any intersection. If s of a set's n shingles are shared, a match at
    threshold t requires s >= t n, and the slacks (1 + t) s - 2 t n of the two sets must sum to at least 0. This
    avoids pairwise comparisons in large groups where each document adds unique words to a common template.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["set"]).to_numpy(), _TALLY_BYTES
            ):
                chunk_sets = Ragged.of_bytes(batch["set"][chunk].to_pylist(), np.int64)
                shingles, first_indices, counts = np.unique(
                    chunk_sets.values, return_index=True, return_counts=True
                )
                set_ids = batch["set_id"][chunk].take(
                    chunk_sets.owners()[first_indices]
                )
                yield pa.record_batch(
                    {"shingle": shingles, "holders": counts, "set_id": set_ids}
                )

    keyed_sets = sets.withColumn("set_id", xxhash64("doc_id", "set"))
    unique_counts = (
        keyed_sets.select("set_id", "set")
        .mapInArrow(count_shingles, "shingle bigint, holders bigint, set_id bigint")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("set_id").alias("set_id"))
        .where("holders = 1")
        .groupBy("set_id")
        .count()
    )
    size, percent = col("size"), search.min_percent
    shared_count = size - coalesce("count", lit(0))
    return (
        keyed_sets.select("doc_id", "set_id", "size")
        .join(unique_counts, "set_id", "left")
        .where(100 * shared_count >= percent * size)
        .groupBy("doc_id")
        .agg(F.max((100 + percent) * shared_count - 2 * percent * size).alias("slack"))
    )


def _open_tiles(
    members: DataFrame, components: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Assign members to tiles that pair each block of unresolved members with each block of their candidates.

    A member is unresolved if it is outside its group's largest component. A match needs non-negative slack on at
    least one side, so unresolved members that have it are compared with all members, and the rest only with members
    that have it.
    """
    labelled = checkpoint_to_scratch(
        members.join(components, "doc_id", "left").withColumns(
            {
                "component_id": coalesce("component_id", "doc_id"),
                "has_slack": col("slack") >= 0,
            }
        )
    )
    component_sizes = labelled.groupBy("group", "component_id").count()
    largest = component_sizes.groupBy("group").agg(
        max_by("component_id", "count").alias("component_id")
    )
    unresolved = checkpoint_to_scratch(
        labelled.join(
            checkpoint_to_scratch(largest), ["group", "component_id"], "left_anti"
        )
    )
    slack_join_keys = when(col("has_slack"), lit([True, False])).otherwise(lit([True]))
    candidates = labelled.withColumn("has_slack", explode(slack_join_keys))

    join_keys = ["group", "has_slack"]
    grid_heights = unresolved.groupBy(*join_keys).agg(
        _block_count(search).alias("stray_blocks")
    )
    grid_shapes = checkpoint_to_scratch(
        grid_heights.join(
            candidates.groupBy(*join_keys).agg(_block_count(search).alias("blocks")),
            join_keys,
        )
    )

    def assign_tiles(
        df: DataFrame, unresolved_block: Column, block: Column
    ) -> DataFrame:
        tiles = df.join(grid_shapes, join_keys).withColumns(
            {"stray_block": unresolved_block, "block": block}
        )
        return tiles.selectExpr(
            "group",
            "doc_id",
            "2 * (stray_block * blocks + block) + int(has_slack) AS place",
        )

    unresolved_tiles = assign_tiles(
        unresolved, _assign_block("stray_blocks", 3), _explode_blocks("blocks")
    )
    return unresolved_tiles.union(
        assign_tiles(
            candidates, _explode_blocks("stray_blocks"), _assign_block("blocks", 4)
        )
    ).distinct()


def _block_count(search: NearDedupConfig) -> Column:
    return ceil(
        greatest(
            F.count("*") / search.block_size, F.sum("size") / search.block_shingles
        )
    )


def _assign_block(count: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), col(count))


def _explode_blocks(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _compare_within(
    members: DataFrame,
    bucket_keys: list[str],
    content: str,
    adjacency_fn: Callable[[list[bytes]], np.ndarray],
) -> DataFrame:
    """Compare all pairs of members within each bucket defined by ``bucket_keys``. Buckets must be small.

    ``adjacency_fn`` builds an adjacency matrix from a bucket's ``content`` values. Each matched member is returned
    with ``group`` set to the smallest id in its connected component within that bucket.
    """

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch["members"].flatten().flatten()
            ids, labels = ids.to_numpy().astype(np.int64), np.arange(len(ids))
            for start, end in pairwise(
                [0, *np.cumsum(batch["members"].value_lengths()).tolist()]
            ):
                labels[start:end] = start + _component_labels(
                    adjacency_fn(contents[start:end].to_pylist())
                )
            has_match = np.bincount(labels)[labels] > 1
            yield pa.record_batch(
                {"doc_id": ids[has_match], "group": ids[labels[has_match]]}
            )

    sorted_members = sort_array(collect_list(struct("doc_id", content))).alias(
        "members"
    )
    return (
        members.groupBy(*bucket_keys)
        .agg(sorted_members)
        .select("members")
        .mapInArrow(compare_buckets, "doc_id bigint, group bigint")
    )


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric, reflexive adjacency matrix with the smallest row index in its component."""
    labels = adjacency.argmax(axis=1)
    while labels.any():
        next_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if np.array_equal(next_labels, labels):
            break
        labels = next_labels
    return labels


def _adjacency_matrix(block: list[bytes], search: NearDedupConfig) -> np.ndarray:
    """Return a boolean matrix of the pairs of sets that meet the Jaccard threshold.

    All intersection sizes are computed by multiplying the membership matrix by its transpose.
    """
    sets = Ragged.of_bytes(block, np.uint64)
    sizes = sets.sizes
    shingle_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    rows = sets.owners()[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(block), len(block)), np.int64)
    for chunk in chunk_slices(np.full(is_shared.sum(), len(block)), _MATRIX_CELLS):
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        membership = np.zeros((len(block), chunk.stop - chunk.start), np.float32)
        membership[rows[in_chunk], columns[in_chunk] - chunk.start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return 100 * intersections >= search.min_percent * (
        sizes[:, None] + sizes - intersections
    )
