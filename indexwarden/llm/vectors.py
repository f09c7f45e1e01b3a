"""Shared helpers for embedding operators. Embedding tables have `vec_id` and `embedding` columns."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.llm import arrays
from indexwarden.operators.frames import get_shuffle_partitions, union_all

BlockHandler = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Drop invalid vectors and deduplicate by `vec_id`.

    A row is invalid if its id is null, or its vector is null, all zeros, has a null or non-finite
    component, or does not match `dimension` (by default, the most common one). When an id has
    several vectors, the lexicographically smallest is kept.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_normalizable = is_finite & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    vectors = vectors.where(F.col("vec_id").isNotNull() & is_normalizable)
    if dimension is None:
        dimension = (
            vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0
        )
    vectors = vectors.where(F.size("embedding") == dimension)
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def to_normalized_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid vectors to a float64 matrix with L2-normalised rows."""
    matrix = arrays.unpack_lists(column)[0].astype(np.float64).reshape(len(column), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def apply_per_block(
    members: DataFrame, requests: DataFrame, handler: BlockHandler, schema: str
) -> DataFrame:
    """Call `handler(members, requests)` for each value of `block`.

    Unlike a cogroup, this buffers only a block's members and streams its requests, so the number of
    requests is not limited by memory. Requests for a block with no members are dropped.
    """

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_group_start = arrays.is_run_start(
                np.asarray(batch["block"]), np.asarray(batch["is_request"])
            )
            for start, stop in pairwise([*np.flatnonzero(is_group_start), len(batch)]):
                yield batch[start:stop]

    def get_group_key(batch: pa.RecordBatch) -> tuple[int, bool]:
        return batch["block"][0].as_py(), batch["is_request"][0].as_py()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block, current_members = None, None
        for (block, is_request), group_batches in groupby(
            split_by_group(batches), get_group_key
        ):
            if not is_request:
                current_block = block
                current_members = pa.concat_batches(list(group_batches))
            elif block == current_block:
                yield from handler(current_members, group_batches)

    combined = union_all(
        df.withColumn("is_request", F.lit(df is requests)) for df in (members, requests)
    )
    partitioned = combined.repartition(get_shuffle_partitions(combined), "block")
    return partitioned.sortWithinPartitions("block", "is_request").mapInArrow(
        process_partition, schema
    )
