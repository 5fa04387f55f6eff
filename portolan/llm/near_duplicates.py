"""Near-duplicate detection: chosen-path candidates, verified on their full shingle sets.

1. Documents with identical shingle sets collapse into one vertex, so copies add no further cost.
2. Chosen-path trees group potentially similar vertices into candidate clusters (``crowd``).
3. Each cluster is verified in blocks of bounded size, and every block includes the cluster's most
   central member, the pivot. Vertices connected to the pivot are resolved. Blocks return only
   spanning edges, never all pairs.
4. Unresolved vertices are compared with every block of their cluster if they fit into one block or
   the comparisons fit into one wave of tasks. Otherwise, as with pages generated from one template,
   a prefix filter first splits the cluster and the subclusters are verified again. Either way, no
   connection within a cluster is lost.
5. The duplicate groups are the connected components of the verified edges.

The cost is linear in the cluster size, except for vertices still unresolved after prefix filtering:
texts that share even their rarest shingles with many others but fall below the threshold. Their
cost is their count times the size of their subcluster.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm import arrays
from portolan.llm.chosen_path import (
    MAX_SETS_PER_LEAF,
    MAX_SETS_PER_TASK,
    find_candidate_clusters,
    compute_minhashes,
)
from portolan.llm.corpus import DOCUMENT_KEY, select_documents, document_key, store
from portolan.llm.prefix_filter import refine_candidate_clusters
from portolan.llm.texts import Words, to_utf8_bytes, map_texts
from portolan.operators.components import connected_components
from portolan.operators.sizing import get_parallelism
from portolan.operators.skew import salted_join

BLOCK_SETS = 768
BLOCK_SHINGLES = 500_000

_SKETCH_SCHEMA = (
    "id bigint, variant bigint, doc_id bigint, n_shingles bigint, fingerprint binary, "
    "tokens binary, sketch binary"
)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """The word shingle size and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, and the count per text.

        A text shorter than ``shingle_words`` yields one shingle, and one without words yields none.
        """
        words = Words.split(texts)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        padding = self.shingle_words - 1
        word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        window_hashes = np.zeros(len(word_hashes) - padding, np.uint64)
        for offset in range(self.shingle_words):
            window_hashes = arrays.splitmix64(
                window_hashes + word_hashes[offset : offset + len(window_hashes)]
            )
        shingle_hashes = window_hashes[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(words.counts + padding)[:-1], counts
            )
        ]
        return arrays.unique_per_sequence(shingle_hashes, counts)

    def sketch(self, texts: list[bytes], rows: pa.RecordBatch) -> dict:
        """Return the size, 128-bit fingerprint and MinHashes of each document's shingle set."""
        shingle_hashes, sizes = self.shingles(texts)
        offsets = arrays.sizes_to_offsets(sizes)
        hash_sums = [
            np.diff(np.cumulative_sum(values, include_initial=True)[offsets])
            for values in (shingle_hashes, arrays.splitmix64(shingle_hashes))
        ]
        tokens, sketches = compute_minhashes(shingle_hashes, sizes)
        return {name: rows[name] for name in (*DOCUMENT_KEY, "doc_id")} | {
            "n_shingles": sizes,
            "fingerprint": list(map(bytes, np.column_stack(hash_sums))),
            "tokens": list(map(bytes, tokens)),
            "sketch": list(map(bytes, sketches)),
        }

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Map each ``vertex`` of a tile to its component's ``root``, using exact Jaccard similarity.

        The root is the pivot if the component contains it, and otherwise the smallest vertex.
        """
        tile = tile.sort_by([("is_pivot", "descending"), ("vertex", "ascending")])
        shingle_hashes, sizes = self.shingles(to_utf8_bytes(tile["text"]))
        intersections = _compute_intersection_sizes(shingle_hashes, sizes)
        threshold = Fraction(str(self.threshold))
        is_similar = threshold.denominator * intersections >= threshold.numerator * (
            sizes + sizes[:, None] - intersections
        )
        roots = arrays.lowest_reachable(
            len(sizes), *np.nonzero(np.tril(is_similar, -1))
        )
        return tile.select(["crowd", "vertex"]).append_column(
            "root", tile["vertex"].take(roots)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    recall: float = 0.99999,
    leaf_sets: int = MAX_SETS_PER_LEAF,
    task_sets: int = MAX_SETS_PER_TASK,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A group's ``component_id`` is the id of its first document, which is the one kept. Every match
    is verified exactly, and a pair at the threshold is found with probability at least ``recall``.

    Null texts and texts without words match nothing. Repeated rows get the same result. Null ids
    sort last, so ``component_id`` is null only if the group has no other id. Texts are never
    truncated. Other columns are ignored, and empty input gives empty output.
    """
    keyed = docs.select(*document_key(), F.col("doc_id").cast("bigint"), "text")
    sketches = store(map_texts(keyed, similarity.sketch, _SKETCH_SCHEMA))
    doc_identity = F.struct(*DOCUMENT_KEY, "doc_id")
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    shingle_sets = by_fingerprint.agg(
        F.min(doc_identity).alias("first"),
        F.expr("count(*) AS copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")),
    )
    # These ids are nondeterministic, but only read once materialized, so task retries are safe.
    shingle_sets = store(
        shingle_sets.withColumn("vertex", F.monotonically_increasing_id())
    )

    candidates = find_candidate_clusters(
        shingle_sets, similarity.threshold, recall, leaf_sets, task_sets
    )
    members = candidates.join(
        shingle_sets.select("vertex", "n_shingles", "first.*"), "vertex"
    )
    texts = store(
        members.join(keyed, DOCUMENT_KEY)
        .drop("doc_id")
        .dropDuplicates(DOCUMENT_KEY)
        .drop(*DOCUMENT_KEY)
    )
    components = connected_components(
        _verify_candidate_clusters(texts, similarity, block_sets)
    )

    representatives = _with_representatives(
        shingle_sets, components.toDF("vertex", "group")
    )
    nonempty_docs = salted_join(
        sketches.filter("n_shingles > 0"),
        representatives,
        "fingerprint",
        "copies",
        DOCUMENT_KEY,
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn("leader", doc_identity)
    return nonempty_docs.unionByName(empty_docs, allowMissingColumns=True).select(
        *DOCUMENT_KEY,
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == doc_identity).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), **options
) -> DataFrame:
    """Return one row for the first document of each group, with only the input columns."""
    flagged = find_near_duplicates(docs, similarity, **options)
    return select_documents(docs, flagged.filter("kept").select(DOCUMENT_KEY))


def _with_representatives(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each set's ``fingerprint``, ``copies`` and its group's first document as ``leader``."""
    grouped = shingle_sets.join(components, "vertex", "left").withColumn(
        "group", F.nvl("group", "vertex")
    )
    grouped = store(grouped.select("fingerprint", "first", "copies", "group"))
    group_aggs = F.expr("min(first) AS leader"), F.expr("count(*) AS size")
    representatives = store(grouped.groupBy("group").agg(*group_aggs))
    return store(
        salted_join(grouped, representatives, "group", "size", ["fingerprint"])
    )


def _verify_candidate_clusters(
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
    *,
    narrowed: bool = False,
) -> DataFrame:
    """Return edges connecting all pairs in a cluster whose full shingle sets are similar."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return similarity.confirm(tile)

    def verify_by_tile(rows: DataFrame, *tile_columns: str) -> DataFrame:
        rows = rows.withColumns(
            {"tile": F.struct(*tile_columns), "is_pivot": F.expr("vertex = pivot")}
        )
        rows = rows.select("tile", "crowd", "vertex", "is_pivot", "text")
        by_tile = rows.repartition(get_parallelism(rows), "tile").groupBy("tile")
        return by_tile.applyInArrow(
            verify_tile, "crowd bigint, vertex bigint, root bigint"
        )

    def hash_bucket(count_column: str) -> Column:
        return F.expr(f"pmod(xxhash64(vertex), {count_column})")

    def all_buckets(count_column: str) -> Column:
        return F.expr(f"sequence(0L, {count_column} - 1)")

    size = F.expr("count(*) AS size")
    n_blocks = F.expr(
        f"ceil(greatest(count(*) / {block_sets}, sum(n_shingles) / {BLOCK_SHINGLES}))"
    )
    pivot = F.expr("max_by(vertex, centrality) AS pivot")
    clusters = store(texts.groupBy("crowd").agg(size, n_blocks.alias("blocks"), pivot))
    members = salted_join(texts, clusters, "crowd", "size", ["vertex"])
    block_ids = F.when(F.expr("vertex = pivot"), all_buckets("blocks")).otherwise(
        F.array(hash_bucket("blocks"))
    )
    block_edges = store(
        verify_by_tile(
            members.withColumn("block", F.explode(block_ids)), "crowd", "block"
        )
    )

    edges = block_edges.drop("crowd")
    with_roots = members.join(block_edges.distinct(), ["crowd", "vertex"])
    unresolved_vertices = store(with_roots.filter("blocks > 1 AND root != pivot"))
    if unresolved_vertices.isEmpty():
        return edges
    unresolved_clusters = store(
        clusters.join(
            unresolved_vertices.groupBy("crowd").agg(n_blocks.alias("lots")), "crowd"
        )
    )
    # Both strategies are exact. The prefix filter takes several stages, so it only pays off when
    # the tiles need more than one wave of tasks.
    tile_count = unresolved_clusters.filter("lots > 1").selectExpr(
        "ifnull(sum(lots * blocks), 0)"
    )
    if not narrowed and tile_count.first()[0] > get_parallelism(texts):
        to_refine = salted_join(
            texts, unresolved_clusters.filter("lots > 1"), "crowd", "size", ["vertex"]
        )
        to_refine = store(
            to_refine.select("vertex", "n_shingles", "text").join(
                edges.distinct(), "vertex"
            )
        )
        subclusters = refine_candidate_clusters(
            to_refine, similarity.shingles, similarity.threshold
        )
        refined_texts = store(to_refine.drop("root").join(subclusters, "vertex"))
        edges = edges.union(
            _verify_candidate_clusters(
                refined_texts, similarity, block_sets, narrowed=True
            )
        )
        unresolved_clusters = unresolved_clusters.filter("lots = 1")
    queries, targets = (
        salted_join(
            rows.select(texts.columns), unresolved_clusters, "crowd", "size", ["vertex"]
        )
        for rows in (unresolved_vertices, texts)
    )
    queries = queries.withColumn("lot", hash_bucket("lots")).withColumn(
        "block", F.explode(all_buckets("blocks"))
    )
    targets = targets.withColumn("block", hash_bucket("blocks")).withColumn(
        "lot", F.explode(all_buckets("lots"))
    )
    return edges.union(
        verify_by_tile(queries.unionByName(targets), "crowd", "block", "lot").drop(
            "crowd"
        )
    )


def _compute_intersection_sizes(
    shingle_hashes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Only shingles shared by several sets are counted, so the diagonal does not hold the set sizes.
    """
    sort_order = np.argsort(shingle_hashes)
    frequencies = np.diff(arrays.find_run_boundaries(shingle_hashes[sort_order]))
    set_idx = arrays.parent_indices(sizes)[
        sort_order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    offsets = arrays.sizes_to_offsets(frequencies)
    chunk_size = _MATRIX_CELLS // len(sizes)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(frequencies), chunk_size):
        chunk = frequencies[start : start + chunk_size]
        incidence = np.zeros((len(chunk), len(sizes)), np.float32)
        incidence[
            arrays.parent_indices(chunk),
            set_idx[offsets[start] : offsets[start + len(chunk)]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections
