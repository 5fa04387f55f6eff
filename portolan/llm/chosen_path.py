"""Find candidate clusters of similar sets with chosen-path trees (Christiani et al., 2018).

Each tree node selects a few MinHash functions and routes every set to one child per function, keyed
by its MinHash value. Similar sets keep colliding along some path, while dissimilar sets separate
within a few levels. Nodes are split until they are small, then their sketches are compared
pairwise. Candidate pairs are merged transitively into clusters (the ``crowd`` column).

Root nodes split on the 32-bit MinHash value, which separates unrelated sets immediately; all other
nodes split on the corresponding sketch byte. The children of large nodes are shuffled by Spark.
Once a node's sketches fit in a megabyte, a single task builds the rest of its subtree. Both code
paths call `Forest.children`, so the trees do not depend on that cutoff.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import (
    sizes_to_offsets,
    lowest_reachable,
    parent_indices,
    concat_ranges,
    find_run_boundaries,
    splitmix64,
)
from portolan.llm.corpus import store
from portolan.llm.texts import split_batch_by_size
from portolan.operators.batches import flatten_values, element_row_indices
from portolan.operators.components import connected_components
from portolan.operators.skew import salted_join

NUM_HASH_FUNCTIONS = 128
MAX_SETS_PER_LEAF = 256
MAX_SETS_PER_TASK = (1 << 20) // NUM_HASH_FUNCTIONS

# Tree depth is chosen to separate sets whose similarity is at most this value.
_UNRELATED_THRESHOLD = 0.25
_COMPARISON_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Forest:
    """Chosen-path trees sized to reach a target recall for pairs at the similarity ``threshold``."""

    threshold: float
    depth: int
    trees: int
    min_agreement: int
    leaf_sets: int

    @classmethod
    def plan(
        cls, num_sets: int, threshold: float, recall: float, leaf_sets: int
    ) -> "Forest":
        """Size the forest for the worst case: a pair that must collide at the maximum depth."""
        depth = max(
            1,
            math.ceil(math.log(max(num_sets, 1) / leaf_sets, 1 / _UNRELATED_THRESHOLD)),
        )
        match_counts = np.arange(NUM_HASH_FUNCTIONS + 1)
        coefficients = np.array(
            [float(math.comb(NUM_HASH_FUNCTIONS, count)) for count in match_counts]
        )
        pmf = (
            coefficients
            * threshold**match_counts
            * (1 - threshold) ** (NUM_HASH_FUNCTIONS - match_counts)
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))

        base_fanout, extra_prob = divmod(1 / threshold, 1)
        collision_prob = np.ones(NUM_HASH_FUNCTIONS + 1)
        for _ in range(depth):
            miss_prob = 1 - collision_prob * match_counts / NUM_HASH_FUNCTIONS
            collision_prob = 1 - miss_prob**base_fanout * (
                1 - extra_prob + extra_prob * miss_prob
            )
        collision_prob[:min_agreement] = 0
        num_trees = 1
        while pmf @ (1 - collision_prob) ** num_trees > 1 - recall:
            num_trees += 1
        return cls(threshold, depth, num_trees, min_agreement, leaf_sets)

    def children(
        self, minhashes: np.ndarray, member: np.ndarray, node: np.ndarray
    ) -> tuple:
        """Expand paths by one level, returning the parent path index and node ID of each child.

        A path is a ``member`` (a row index into ``minhashes``) at a ``node``. The average fan-out
        is 1 / threshold.
        """
        base_fanout, extra_prob = divmod(1 / self.threshold, 1)
        fanouts = int(base_fanout) + (splitmix64(node) % 1_000_000 < extra_prob * 1e6)
        path = parent_indices(fanouts)
        child = splitmix64(node[path] + concat_ranges(1, fanouts).view(np.uint64))
        return path, splitmix64(
            child + minhashes[member[path], child % NUM_HASH_FUNCTIONS]
        )

    def branch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each ``vertex`` from its ``nodes`` to their children based on its ``minima``."""
        for batch in batches:
            minhashes = _as_matrix(batch["minima"])
            member = element_row_indices(batch["nodes"])
            node = flatten_values(batch["nodes"])
            path, node = self.children(minhashes, member, node.view(np.uint64))
            columns = {
                "vertex": batch["vertex"].take(member[path]),
                "node": node.view(np.int64),
            }
            yield pa.record_batch(columns)

    def finish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each ``node`` from its ``level`` to its leaves, and group each leaf's ``members``.

        Yields each ``vertex`` with its group's ``root`` and ``size``, omitting singleton groups.
        """
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for chunk in split_batch_by_size(batch, sizes, _COMPARISON_BATCH_SIZE):
                members, row = chunk["members"].flatten(), element_row_indices(
                    chunk["members"]
                )
                vertices = members.field("vertex").to_numpy()
                sketches = _as_matrix(members.field("sketch"))
                node, level = (
                    chunk[name].to_numpy()[row] for name in ("node", "level")
                )
                for member, roots in self._descend(sketches, node, level):
                    vertex = vertices[member]
                    size = np.bincount(roots)[roots]
                    columns = {"vertex": vertex, "root": vertex[roots], "size": size}
                    yield pa.record_batch(columns).filter(size > 1)

    def _descend(
        self, sketches: np.ndarray, node: np.ndarray, level: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, level by level, the members whose paths end and their root indices among them."""
        member, node = np.arange(len(node)), node.view(np.uint64)
        while len(member):
            sizes = np.diff(find_run_boundaries(node))
            positions, is_leaf = concat_ranges(0, sizes), np.repeat(
                sizes <= self.leaf_sets, sizes
            )
            roots = _compare_leaves(
                sketches[member[is_leaf]], positions[is_leaf], self.min_agreement
            )
            yield member[is_leaf], roots
            is_oversized = ~is_leaf & (level == self.depth)
            yield member[is_oversized], np.arange(is_oversized.sum()) - positions[
                is_oversized
            ]

            member, node, level = (
                values[~is_leaf & ~is_oversized] for values in (member, node, level)
            )
            path, node = self.children(sketches, member, node)
            member, level = member[path], level[path] + 1
            order = np.lexsort((member, node))
            member, node, level = member[order], node[order], level[order]


def compute_minhashes(
    members: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty set's MinHash signature and a sketch of one byte per hash function."""
    multipliers = (
        splitmix64(np.arange(1, NUM_HASH_FUNCTIONS + 1, dtype=np.uint64)) | 1
    ).astype(np.uint32)
    values = members.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(sizes), NUM_HASH_FUNCTIONS), np.uint32)
    signatures[sizes > 0] = np.transpose(
        [np.minimum.reduceat(values * m, starts) for m in multipliers]
    )
    return signatures, (signatures * multipliers >> 24).astype(np.uint8)


def find_candidate_clusters(
    sets: DataFrame,
    threshold: float,
    recall: float,
    leaf_sets: int = MAX_SETS_PER_LEAF,
    task_sets: int = MAX_SETS_PER_TASK,
) -> DataFrame:
    """Return each ``vertex`` with a candidate match, its cluster (``crowd``) and ``centrality``.

    ``sets`` is a materialized table with a unique ``vertex`` and the binary ``tokens`` and
    ``sketch`` from `compute_minhashes`. A pair at the threshold shares a cluster with probability
    at least ``recall``. Nodes with up to ``task_sets`` sets are processed in a single task; this
    setting does not affect the result.
    """
    forest = Forest.plan(sets.count(), threshold, recall, leaf_sets)
    roots = F.lit(
        splitmix64(np.arange(1, forest.trees + 1, dtype=np.uint64)).view(np.int64)
    )
    frontier = sets.select("vertex", F.expr("tokens AS minima"), roots.alias("nodes"))
    subtrees = []
    task_sets = max(task_sets, leaf_sets)
    for level in range(1, forest.depth + 1):
        members = frontier.mapInArrow(forest.branch, "vertex bigint, node bigint")
        node_aggs = F.expr("count(*) AS size"), F.expr("min(vertex) AS root")
        nodes = store(members.groupBy("node").agg(*node_aggs).filter("size > 1"))
        assignments = store(salted_join(members, nodes, "node", "size", ["vertex"]))
        subtrees.append(
            assignments.filter(F.col("size") <= task_sets).withColumn(
                "level", F.lit(level)
            )
        )
        oversized = assignments.filter(F.col("size") > task_sets)
        if level == forest.depth or oversized.isEmpty():
            break
        pending_nodes = oversized.groupBy("vertex").agg(
            F.expr("collect_list(node) AS nodes")
        )
        frontier = store(
            sets.selectExpr("vertex", "sketch AS minima").join(pending_nodes, "vertex")
        )

    with_sketches = reduce(DataFrame.union, subtrees).join(
        sets.select("vertex", "sketch"), "vertex"
    )
    # Sort the members so that a retried task picks the same roots as its first attempt.
    sorted_members = F.expr(
        "sort_array(collect_list(struct(vertex, sketch))) AS members"
    )
    by_node = (
        with_sketches.repartition("node").groupBy("node", "level").agg(sorted_members)
    )
    leaf_groups = by_node.mapInArrow(
        forest.finish, "vertex bigint, root bigint, size bigint"
    )
    # Sets that still share an oversized node at the maximum depth are all somewhat similar.
    groups = leaf_groups.unionByName(oversized.select(leaf_groups.columns))
    edges = store(groups.groupBy("vertex", "root").agg(F.expr("sum(size) AS company")))
    centrality = edges.groupBy("vertex").agg(F.expr("sum(company) AS centrality"))
    clusters = connected_components(edges.select("vertex", "root")).toDF(
        "vertex", "crowd"
    )
    return clusters.join(centrality, "vertex")


def _as_matrix(minhashes: pa.Array) -> np.ndarray:
    """Decode a binary column of signatures or sketches into a (set, hash function) matrix."""
    data = b"".join(minhashes.to_pylist())
    return np.frombuffer(
        data, f"u{len(data) // len(minhashes) // NUM_HASH_FUNCTIONS}"
    ).reshape(-1, NUM_HASH_FUNCTIONS)


def _compare_leaves(
    sketches: np.ndarray, positions: np.ndarray, min_agreement: int
) -> np.ndarray:
    """Compare sketches pairwise within each leaf and return the lowest index each is connected to.

    ``positions`` holds the zero-based position of each sketch within its leaf.
    """
    left = parent_indices(positions)
    right = left - concat_ranges(1, positions)
    is_similar = np.empty(len(left), bool)
    for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        matches = sketches.take(left[batch], 0) == sketches.take(right[batch], 0)
        is_similar[batch] = matches.view(np.uint8).sum(1, np.uint8) >= min_agreement
    return lowest_reachable(len(sketches), left[is_similar], right[is_similar])
