"""Near-duplicate detection for embeddings using NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). Identical vectors are deduplicated into one node. Random hyperplanes
partition the nodes into small leaves, which provide the initial neighbour lists. Each pass then
self-joins the graph to score the neighbours of each node's nearest forward and reverse neighbours.

A link is a pair of nodes whose cosine similarity meets the threshold. When every entry in a list is
a link, its capacity doubles, with no upper bound, so large clusters lose no links to truncation.
Recall is audited by comparing a sample against all nodes, and a new forest is added whenever it is
too low. The sample grows until it contains enough low-degree nodes, whose links are the hardest to
find. If such nodes are very rare, the audit becomes an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import acos, ceil, log1p, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.documents import seeded_uniform, materialize_and_clean_shuffles
from indexwarden.llm.ranking import sample_by_hash
from indexwarden.llm.vectors import (
    apply_per_block,
    to_normalized_matrix,
    filter_valid_vectors,
)
from indexwarden.operators.frames import get_shuffle_partitions, union_all
from indexwarden.operators.graphs import connected_components
from indexwarden.operators.joins import lookup
from indexwarden.storage.scratch import materialize

_NEIGHBOUR_LIST_SCHEMA = "node bigint, neighbours array<bigint>, cosines array<double>"

_ELEMENTS_PER_BLOCK = 1 << 20
_ENTRIES_PER_BATCH = 1 << 18

# Forests deeper than this use more trees so that they miss no more links than at this depth.
_BASE_DEPTH = 7


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for NN-descent.

    Neighbour lists start with capacity `list_size` and are initialised from `n_trees` leaves (more
    for large tables) of about `leaf_size` nodes. Each pass expands `fan_out` forward and `fan_out`
    reverse neighbours. The audit sample starts at about `audit_size` nodes and grows until it has
    `min_sparse_nodes` nodes with 1 to `list_size` links, or covers all nodes. The search stops when
    a pass adds no links and the audited recall is at least `min_recall`. It fails if that recall is
    not reached within `max_passes`.
    """

    list_size: int = 10
    fan_out: int = 4
    n_trees: int = 12
    leaf_size: int = 512
    audit_size: int = 2_000
    min_recall: float = 0.99
    max_passes: int = 20
    seed: int = 0
    min_sparse_nodes: int = 500

    def n_trees_at(self, depth: int, threshold: float) -> int:
        """Return the tree count that maintains the collision probability of pairs at `threshold`.

        A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002).
        """
        if depth <= _BASE_DEPTH or threshold >= 1:
            return self.n_trees
        p_same_side = 1 - acos(max(threshold, 0)) / pi
        return ceil(
            self.n_trees
            * log1p(-(p_same_side**_BASE_DEPTH))
            / log1p(-(p_same_side**depth))
        )


def cluster_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Cluster vectors into connected components, linking pairs with cosine >= `threshold`.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the smallest id in the
    component), `kept` (whether the row has that id) and `audited_recall`. The recall is the mean
    fraction of true links found per audited vector, computed separately for low-degree and
    high-degree vectors, whichever is lower.

    Cosines use double precision, and no link is below the threshold. Rows dropped by
    `filter_valid_vectors` have no links, and rows with the same id get the same result. Raises
    `RuntimeError` if the search does not reach `config.min_recall`.
    """
    vectors = materialize(filter_valid_vectors(embeddings), "vectors")
    dedup_aggs = [F.min("vec_id").alias("node"), F.count("*").alias("copies")]
    nodes = materialize(vectors.groupBy("embedding").agg(*dedup_aggs), "nodes")
    graph, recall = build_neighbour_graph(nodes.drop("copies"), threshold, config)

    adjacency = graph.select(
        "node", F.slice("neighbours", 1, F.col("n_close")).alias("close")
    )
    adjacency = adjacency.where(F.size("close") > 0)
    duplicated_nodes = nodes.where("copies > 1")
    duplicate_to_node = vectors.join(duplicated_nodes, "embedding").select(
        "vec_id", "node", "copies"
    )
    joined = (
        embeddings.select(F.col("vec_id").cast("bigint"))
        .join(duplicate_to_node, "vec_id", "left")
        .withColumn("node", F.coalesce("node", "vec_id"))
        .join(_count_linked_vectors(adjacency, duplicated_nodes), "node", "left")
        .join(_find_components(adjacency), "node", "left")
    )
    component_id = F.coalesce("component", "node")
    return joined.fillna({"copies": 1, "n_reached": 0}).select(
        "vec_id",
        (F.col("copies") - 1 + F.col("n_reached")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _count_linked_vectors(
    adjacency: DataFrame, duplicated_nodes: DataFrame
) -> DataFrame:
    """Count the vectors linked to each node in either direction, including their duplicates."""
    edges = adjacency.select("node", F.explode("close").alias("other"))
    edges = edges.select(F.least("node", "other"), F.greatest("node", "other")).toDF(
        "a", "b"
    )
    symmetric_edges = edges.distinct().selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    weighted_edges = symmetric_edges.join(
        duplicated_nodes.select(F.col("node").alias("other"), "copies"), "other", "left"
    )
    return weighted_edges.groupBy("node").agg(
        F.sum(F.coalesce("copies", F.lit(1))).alias("n_reached")
    )


def _find_components(adjacency: DataFrame) -> DataFrame:
    """Find the connected components of the adjacency lists.

    Connecting each list to its smallest node id gives the same result with far fewer distinct edges.
    """
    members = F.array_append("close", F.col("node"))
    stars = adjacency.select(
        F.array_min(members).alias("least"), members.alias("members")
    )
    edges = stars.select("least", F.explode("members").alias("member"))
    return connected_components(edges, "least", "member")


def build_neighbour_graph(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Build the nearest-neighbour graph and return it with its audited recall.

    `nodes` must hold distinct, valid vectors in columns `node` and `embedding`. In the result,
    `neighbours` and `cosines` are sorted nearest first, and the first `n_close` meet the threshold.
    """
    if nodes.isEmpty():
        return (
            nodes.sparkSession.createDataFrame(
                [], f"{_NEIGHBOUR_LIST_SCHEMA}, n_close int"
            ),
            1.0,
        )
    search = _NNDescent(nodes, threshold, config)
    graph = search.merged(search.leaf_lists(forest=0))
    n_passes, n_links = 0, None
    while True:
        prev_n_links = n_links
        n_links = _count_edges(graph)
        recall = search.recall(graph)
        below_min_recall = recall < config.min_recall
        if not below_min_recall and n_links == prev_n_links:
            return graph, recall
        if below_min_recall and n_passes >= config.max_passes:
            raise RuntimeError(
                f"NN-descent has recall {recall:.4f} after {n_passes} passes, short of "
                f"{config.min_recall}; allow more trees or passes"
            )
        n_passes += 1
        new_leaf_lists = (
            [search.leaf_lists(forest=n_passes)] if below_min_recall else []
        )
        graph = search.merged(
            graph, search.scored(search.candidates(graph)), *new_leaf_lists
        )


class _NNDescent:
    """The stages of NN-descent. Candidates are shuffled as one list per node, not as pairs."""

    def __init__(
        self, nodes: DataFrame, threshold: float, config: NNDescentConfig
    ) -> None:
        self._nodes, self._n_nodes = nodes, nodes.count()
        self._threshold, self._descent = threshold, config
        sample = sample_by_hash(nodes, "node", config.audit_size, config.seed).toArrow()
        self._sample = to_normalized_matrix(sample["embedding"])
        self._truth = self._audit()

    def leaf_lists(self, forest: int) -> DataFrame:
        """Find each node's nearest neighbours in a random projection forest.

        Trees are built `n_trees` at a time to bound the shuffle size.
        """
        config = self._descent
        depth = ((self._n_nodes - 1) // config.leaf_size).bit_length()
        n_trees = config.n_trees_at(depth, self._threshold)
        rng = np.random.default_rng([config.seed, forest])
        neighbour_lists = self._tree_lists(forest, config.n_trees, depth, rng)
        for n_built in range(config.n_trees, n_trees, config.n_trees):
            new_lists = self._tree_lists(
                forest, min(config.n_trees, n_trees - n_built), depth, rng
            )
            neighbour_lists = (
                self.merged(neighbour_lists)
                .select(*new_lists.columns)
                .unionByName(new_lists)
            )
        return neighbour_lists

    def _tree_lists(
        self, forest: int, n_trees: int, depth: int, rng: np.random.Generator
    ) -> DataFrame:
        """Find each node's nearest neighbours within its leaf of each tree.

        Oversized cells are salted into multiple leaves to limit skew.
        """
        config = self._descent
        threshold = self._threshold
        centroid = self._sample.mean(axis=0)
        hyperplanes = rng.standard_normal((len(centroid), n_trees * depth))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                sign_bits = (
                    to_normalized_matrix(batch["embedding"]) - centroid
                ) @ hyperplanes > 0
                cells = sign_bits.reshape(len(batch), n_trees, depth) @ (
                    1 << np.arange(depth)
                )
                cells += np.arange(n_trees) << depth
                yield batch.append_column("cells", arrays.pack_rows(cells))

        def search_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_key(batches, "leaf"):
                leaf_starts = np.flatnonzero(
                    arrays.is_run_start(np.asarray(batch["leaf"]))
                )
                for start, stop in pairwise([*leaf_starts, len(batch)]):
                    yield _find_leaf_neighbours(
                        batch[start:stop], threshold, config.list_size
                    )

        schema = f"{self._nodes.schema.toDDL()}, cells array<bigint>"
        node_cells = self._nodes.mapInArrow(assign_cells, schema)
        node_cells = node_cells.select(
            "node", "embedding", F.explode("cells").alias("cell")
        )
        n_leaves = F.ceil(F.count("*") / (2 * config.leaf_size)).alias("n_leaves")
        node_cells = lookup(
            node_cells, node_cells.groupBy("cell").agg(n_leaves), ["cell"]
        )
        salt = F.pmod(F.xxhash64(F.lit(forest), "cell", "node"), F.col("n_leaves"))
        leaves = node_cells.select(
            "node", "embedding", F.xxhash64("cell", salt).alias("leaf")
        )
        leaves = leaves.repartition(get_shuffle_partitions(leaves), "leaf")
        return leaves.sortWithinPartitions("leaf", "node").mapInArrow(
            search_leaves, _NEIGHBOUR_LIST_SCHEMA
        )

    def candidates(self, graph: DataFrame) -> DataFrame:
        """Return each node's two-hop neighbours that are not already in its list.

        Only paths that involve a changed neighbour list are followed.
        """
        fan_out = self._descent.fan_out
        nearest = F.posexplode(F.slice("neighbours", 1, fan_out)).alias("place", "via")
        forward = graph.select("node", nearest, F.col("changed").alias("is_new"))
        reverse = forward.withColumns({"node": F.col("via"), "via": F.col("node")})
        rank = F.row_number().over(Window.partitionBy("node").orderBy("place", "via"))
        reverse = reverse.withColumn("place", rank).where(F.col("place") <= fan_out)
        paths = forward.unionByName(reverse).join(
            graph.withColumnRenamed("node", "via"), "via"
        )
        two_hop = F.flatten(F.collect_list(F.array_append("neighbours", F.col("via"))))
        two_hop = (
            paths.where("is_new or changed").groupBy("node").agg(two_hop.alias("met"))
        )
        new_candidates = F.array_except(
            "met", F.array_append("neighbours", F.col("node"))
        )
        return two_hop.join(graph, "node").select(
            "node", new_candidates.alias("candidates")
        )

    def scored(self, candidates: DataFrame) -> DataFrame:
        """Compute the cosine similarity between each node and its candidates.

        A node's vector is shuffled once to each block that contains any of its candidates.
        """
        dimension = self._sample.shape[1]
        n_blocks = self._n_nodes * dimension // _ELEMENTS_PER_BLOCK + 1

        def hash_to_block(node_ids: np.ndarray) -> np.ndarray:
            return (arrays.mix64(node_ids.view(np.uint64)) % np.uint64(n_blocks)).view(
                np.int64
            )

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "block", pa.array(hash_to_block(np.asarray(batch["node"])))
                )

        def route_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, candidate_ids, row_indices in _iter_list_slices(
                batches, "candidates", _ENTRIES_PER_BATCH
            ):
                candidate_ids = candidate_ids[
                    np.argsort(row_indices * n_blocks + hash_to_block(candidate_ids))
                ]
                run_starts = np.flatnonzero(
                    arrays.is_run_start(row_indices, hash_to_block(candidate_ids))
                )
                candidate_lists = arrays.pack_lists(
                    candidate_ids, np.append(run_starts, len(candidate_ids))
                )
                routed = batch.drop_columns("candidates").take(row_indices[run_starts])
                routed = routed.append_column(
                    "block", pa.array(hash_to_block(candidate_ids[run_starts]))
                )
                yield routed.append_column("candidates", candidate_lists)

        def score_block(
            block: pa.RecordBatch, requests: Iterator
        ) -> Iterator[pa.RecordBatch]:
            block = block.sort_by("node")
            node_ids = np.asarray(block["node"])
            vectors = to_normalized_matrix(block["embedding"])
            chunk_size = _ELEMENTS_PER_BLOCK // dimension + 1
            for batch, candidate_ids, row_indices in _iter_list_slices(
                requests, "candidates", chunk_size
            ):
                candidate_vectors = vectors[np.searchsorted(node_ids, candidate_ids)]
                cosines = np.einsum(
                    "ij,ij->i",
                    to_normalized_matrix(batch["embedding"])[row_indices],
                    candidate_vectors,
                )
                yield _pack_neighbour_lists(
                    np.asarray(batch["node"])[row_indices], candidate_ids, cosines
                )

        schema = f"{self._nodes.schema.toDDL()}, block bigint"
        query_nodes = self._nodes.join(candidates, "node").select(
            *self._nodes.columns, "candidates"
        )
        requests = query_nodes.mapInArrow(
            route_candidates, f"{schema}, candidates array<bigint>"
        )
        return apply_per_block(
            self._nodes.mapInArrow(assign_blocks, schema),
            requests,
            score_block,
            _NEIGHBOUR_LIST_SCHEMA,
        )

    def merged(self, *neighbour_lists: DataFrame) -> DataFrame:
        """Merge neighbour lists into a graph, keeping each node's nearest neighbours.

        At most one of the inputs may be an existing graph.
        """
        threshold = self._threshold
        list_size = self._descent.list_size

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for chunk, _, _ in _iter_list_slices(
                    batches, "neighbours", _ENTRIES_PER_BATCH
                )
            )
            for batch in arrays.rebatch_by_key(chunks, "node"):
                yield _merge_neighbour_lists(batch, threshold, list_size)

        combined = union_all(
            df.withColumn("old", F.lit("n_close" in df.columns))
            for df in neighbour_lists
        )
        combined = combined.select("node", "neighbours", "cosines", "old")
        combined = combined.repartition(
            get_shuffle_partitions(combined), "node"
        ).sortWithinPartitions("node")
        return materialize_and_clean_shuffles(
            combined.mapInArrow(
                merge_partition,
                f"{_NEIGHBOUR_LIST_SCHEMA}, n_close int, changed boolean",
            ),
            "graph",
        )

    def recall(self, graph: DataFrame) -> float:
        """Return the mean fraction of true links found for the audited nodes.

        Low-degree and high-degree nodes are averaged separately and the lower mean is returned, so
        large clusters cannot mask missed pairs. The audit is empty only if no two nodes are linked,
        in which case recall is 1.
        """
        degree_groups = graph.join(self._truth, "node").groupBy(
            F.col("n_true") <= self._descent.list_size
        )
        node_recall = F.least(F.col("n_close") / F.col("n_true"), F.lit(1.0))
        return min(
            (mean for _, mean in degree_groups.agg(F.avg(node_recall)).collect()),
            default=1.0,
        )

    def _audit(self) -> DataFrame:
        """Compute the ground-truth link count `n_true` for each sampled `node` that has links.

        The sample doubles each round, growing by at most about one block of vectors. No node is
        sampled twice.
        """
        config = self._descent
        sample_key = seeded_uniform(self._descent.seed, "node") * self._n_nodes
        block_size = _ELEMENTS_PER_BLOCK // self._sample.shape[1] + 1
        link_counts = []
        n_sparse = 0
        start = 0
        stop = config.audit_size
        while start < self._n_nodes and (
            not link_counts or n_sparse < config.min_sparse_nodes
        ):
            sample = self._nodes.where(
                (sample_key > start) & (sample_key <= stop)
            ).toArrow()
            if len(sample):
                link_counts.append(self._true_link_counts(sample))
                n_sparse += (
                    link_counts[-1].where(F.col("n_true") <= config.list_size).count()
                )
            start, stop = stop, stop + min(stop, block_size)
        return materialize(union_all(link_counts), "audit")

    def _true_link_counts(self, sample: pa.Table) -> DataFrame:
        """Count each sampled node's links by brute force, omitting nodes that have none."""
        sample_ids = np.asarray(sample["node"])
        sample_vectors = to_normalized_matrix(sample["embedding"])
        threshold = self._threshold

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(sample_ids), np.int64)
            chunk_size = _ELEMENTS_PER_BLOCK // len(sample_ids) + 1
            for batch in batches:
                for chunk in (
                    batch[start : start + chunk_size]
                    for start in range(0, len(batch), chunk_size)
                ):
                    is_linked = (
                        sample_vectors @ to_normalized_matrix(chunk["embedding"]).T
                        >= threshold
                    )
                    sample_indices, chunk_indices = np.divmod(
                        np.flatnonzero(is_linked), len(chunk)
                    )
                    np.add.at(
                        counts,
                        sample_indices[
                            sample_ids[sample_indices]
                            != np.asarray(chunk["node"])[chunk_indices]
                        ],
                        1,
                    )
            yield pa.record_batch(
                {"node": sample_ids[counts > 0], "n": counts[counts > 0]}
            )

        partial_counts = self._nodes.mapInArrow(count_links, "node bigint, n bigint")
        return materialize(
            partial_counts.groupBy("node").agg(F.sum("n").alias("n_true")), "audit"
        )


def _count_edges(graph: DataFrame) -> int:
    return graph.agg(F.sum("n_close")).first()[0] or 0


def _iter_list_slices(
    batches: Iterator[pa.RecordBatch], column: str, target_entries: int
) -> Iterator[tuple]:
    """Split batches into slices with about `target_entries` list entries in `column`.

    Yields each slice with its flattened entries and the row index of each entry.
    """
    for batch in batches:
        values, offsets = arrays.unpack_lists(batch[column])
        for start, stop in arrays.split_by_size(np.diff(offsets), target_entries):
            row_indices = arrays.offsets_to_row_indices(offsets[start : stop + 1])
            yield batch[start:stop], values[offsets[start] : offsets[stop]], row_indices


def _pack_neighbour_lists(
    nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
) -> pa.RecordBatch:
    run_starts = np.flatnonzero(arrays.is_run_start(nodes))
    offsets = np.append(run_starts, len(nodes))
    return pa.record_batch(
        {
            "node": nodes[run_starts],
            "neighbours": arrays.pack_lists(neighbours, offsets),
            "cosines": arrays.pack_lists(cosines, offsets),
        }
    )


def _find_leaf_neighbours(
    leaf: pa.RecordBatch, threshold: float, list_size: int
) -> pa.RecordBatch:
    nodes = np.asarray(leaf["node"])
    vectors = to_normalized_matrix(leaf["embedding"])
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    kth = max(len(nodes) - list_size, 0)
    cutoffs = np.clip(np.partition(cosines, kth, axis=1)[:, kth], -2, threshold)
    rows, columns = np.nonzero(cosines >= cutoffs[:, None])
    return _pack_neighbour_lists(nodes[rows], nodes[columns], cosines[rows, columns])


def _merge_neighbour_lists(
    batch: pa.RecordBatch, threshold: float, list_size: int
) -> pa.RecordBatch:
    """Merge and deduplicate each node's lists, doubling capacity until it exceeds the link count."""
    neighbours, offsets = arrays.unpack_lists(batch["neighbours"])
    cosines = arrays.unpack_lists(batch["cosines"])[0]
    row_indices = arrays.offsets_to_row_indices(offsets)
    nodes = np.asarray(batch["node"])[row_indices]
    is_new = ~np.asarray(batch["old"])[row_indices]
    order = np.lexsort((is_new, neighbours, nodes))
    order = order[arrays.is_run_start(nodes[order], neighbours[order])]
    order = order[np.lexsort((-cosines[order], nodes[order]))]

    is_list_start = arrays.is_run_start(nodes[order])
    list_starts = np.flatnonzero(is_list_start)
    n_close = np.add.reduceat(cosines[order] >= threshold, list_starts)
    capacity = list_size << np.frexp(n_close // list_size)[1]
    within_capacity = (
        arrays.positions_in_run(is_list_start) < capacity[np.cumsum(is_list_start) - 1]
    )
    changed = np.logical_or.reduceat(is_new[order] & within_capacity, list_starts)
    merged = _pack_neighbour_lists(
        nodes[order[within_capacity]],
        neighbours[order[within_capacity]],
        cosines[order[within_capacity]],
    )
    merged = merged.append_column("n_close", pa.array(n_close, pa.int32()))
    return merged.append_column("changed", pa.array(changed))
