"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the data distribution. The
index is a regular table that can be persisted and reused. Each query runs against every shard, and
the per-shard top results are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.llm.pruned_graph import (
    NO_NODE,
    SEARCH_BATCH_SIZE,
    beam_search,
    build_graph,
)
from indexwarden.llm.ranking import sample_by_hash
from indexwarden.llm.vectors import (
    apply_per_block,
    to_normalized_matrix,
    filter_valid_vectors,
)
from indexwarden.operators.frames import get_shuffle_partitions
from indexwarden.storage.scratch import materialize

_ELEMENTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class GraphIndexConfig:
    """Mean shard size and the `build_graph` parameters used for each shard."""

    shard_size: int = 8_192
    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2
    seed: int = 0


def build_index(
    embeddings: DataFrame, config: GraphIndexConfig = GraphIndexConfig()
) -> DataFrame:
    """Build a graph index over the vectors that pass `filter_valid_vectors`.

    Returns one row per node: `block` (shard id), `node` (index within the shard), the `vec_ids`
    that share its `embedding`, its `neighbours` and `is_entry`. Empty input gives an empty index.
    """
    vectors = materialize(filter_valid_vectors(embeddings), "vectors")
    n_shards = vectors.count() // config.shard_size + 1

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unit_vectors, first_indices, node_ids = np.unique(
            to_normalized_matrix(table["embedding"]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        graph, is_entry = build_graph(
            unit_vectors,
            config.degree,
            config.build_beam,
            config.relaxation,
            config.seed,
        )
        ids = np.asarray(table["vec_id"])[np.argsort(node_ids, kind="stable")]
        raw_embeddings = arrays.unpack_lists(table["embedding"].take(first_indices))
        return pa.table(
            {
                "block": table["block"].take(first_indices),
                "node": np.arange(len(unit_vectors)),
                "vec_ids": arrays.pack_lists(
                    ids, arrays.lengths_to_offsets(np.bincount(node_ids))
                ),
                "embedding": arrays.pack_lists(*raw_embeddings),
                "neighbours": arrays.pack_rows(graph),
                "is_entry": is_entry,
            }
        )

    schema = (
        "block bigint, node bigint, vec_ids array<bigint>, "
        f"embedding {dict(vectors.dtypes)['embedding']}, neighbours array<int>, is_entry boolean"
    )
    shards = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    shards = shards.repartition(get_shuffle_partitions(shards), "block").groupBy(
        "block"
    )
    return materialize(shards.applyInArrow(build_shard, schema), "graph-index")


def search(
    index: DataFrame, queries: DataFrame, k: int, beam: int | None = 64
) -> DataFrame:
    """Return the top `k` matches per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have `vec_id` and `embedding` columns; those rejected by `filter_valid_vectors` produce
    no rows. Self-matches are excluded and ties go to the smaller id. Scores are cosine similarities
    computed in double precision from the original vectors. `beam=None` runs a brute-force search.
    """
    max_shard_id, dimension = index.agg(
        F.max("block"), F.max(F.size("embedding"))
    ).first()
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(max_shard_id or 0).cast("bigint")))
    shard_queries = filter_valid_vectors(queries, dimension or 0).withColumn(
        "block", shard_ids
    )

    def search_shard(
        nodes: pa.RecordBatch, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        shard = _Shard(nodes)
        step = min(
            SEARCH_BATCH_SIZE,
            _ELEMENTS_PER_BATCH // (dimension * (beam or len(nodes))) + 1,
        )
        for batch in batches:
            for start in range(0, len(batch), step):
                yield shard.nearest(batch[start : start + step], k, beam)

    hits = apply_per_block(
        index,
        shard_queries,
        search_shard,
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_with_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    sample_size: int = 200,
    beam: int = 64,
) -> DataFrame:
    """Run `search`, doubling the beam width until recall on a query sample reaches `min_recall`.

    Recall is measured against brute-force results for `sample_size` queries and returned in the
    `audited_recall` column. A beam as wide as the largest shard makes the search exhaustive.
    """
    sample = sample_by_hash(
        queries.select("vec_id", "embedding"), "vec_id", sample_size
    )
    exact = _pairs(search(index, sample, k, beam=None))
    max_shard_size = (index.agg(F.max("node")).first()[0] or 0) + 1
    while True:
        recall = (
            len(exact & _pairs(search(index, sample, k, beam))) / len(exact)
            if exact
            else 1.0
        )
        if recall >= min_recall or beam >= max_shard_size:
            return search(index, queries, k, beam).withColumn(
                "audited_recall", F.lit(recall)
            )
        beam *= 2


class _Shard:
    def __init__(self, nodes: pa.RecordBatch) -> None:
        nodes = nodes.sort_by("node")
        self._vectors = to_normalized_matrix(nodes["embedding"])
        self._graph = arrays.unpack_lists(nodes["neighbours"])[0].reshape(
            len(nodes), -1
        )
        self._entries = np.flatnonzero(np.asarray(nodes["is_entry"]))
        self._ids, self._id_offsets = arrays.unpack_lists(nodes["vec_ids"])

    def nearest(
        self, queries: pa.RecordBatch, k: int, beam: int | None
    ) -> pa.RecordBatch:
        """Return at least the top k ids per query, fetching k + 1 to allow for a self-match."""
        query_vectors = to_normalized_matrix(queries["embedding"])
        limit = k + 1
        if beam is None:
            nodes = _brute_force_top_k(query_vectors @ self._vectors.T, limit)
        else:
            beam = max(beam, limit)
            nodes = beam_search(
                self._vectors, self._graph, self._entries, query_vectors, beam
            )
        # Use a plain sum so equal vectors score identically in every shard; BLAS may not ensure it.
        scores = (self._vectors[nodes] * query_vectors[:, None]).sum(axis=2)
        scores[nodes == NO_NODE] = -np.inf
        top_indices = np.lexsort((self._ids[self._id_offsets[:-1][nodes]], -scores))[
            :, :limit
        ]
        nodes, scores = (
            np.take_along_axis(a, top_indices, axis=1).ravel() for a in (nodes, scores)
        )

        n_ids = np.minimum(np.diff(self._id_offsets)[nodes], limit) * (nodes != NO_NODE)
        ids = self._ids[arrays.concat_ranges(self._id_offsets[nodes], n_ids)]
        query_ids = (
            np.asarray(queries["vec_id"]).repeat(top_indices.shape[1]).repeat(n_ids)
        )
        hits = {"query_id": query_ids, "vec_id": ids, "score": scores.repeat(n_ids)}
        return pa.record_batch(hits).filter(query_ids != ids)


def _brute_force_top_k(similarities: np.ndarray, k: int) -> np.ndarray:
    """Return at least the top k column indices per row, including ties within rounding error."""
    k = min(k, similarities.shape[1])
    kth_score = np.partition(similarities, -k)[:, -k, None]
    n_candidates = (similarities >= kth_score - 1e-9).sum(axis=1).max()
    return np.argpartition(similarities, -n_candidates)[:, -n_candidates:]


def _pairs(hits: DataFrame) -> set[tuple[int, int]]:
    return {(row.query_id, row.vec_id) for row in hits.collect()}
