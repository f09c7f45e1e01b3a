"""Exact ranking and bounded sampling without shuffling all rows, or any group, into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.llm.documents import seeded_uniform
from indexwarden.storage.scratch import materialize

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based global `rank` in the given sort order. Ties are broken arbitrarily.

    Rows are range-partitioned, sorted and materialized so that recomputation cannot change the
    partition boundaries. Only the per-partition row counts are summed in a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "ranked"
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    rank = F.col("_before") + F.col("_place") % (1 << _ROW_BITS)
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    with_offsets = indexed.join(F.broadcast(partition_offsets), "_range")
    return with_offsets.select(*df.columns, rank.alias("rank"))


def sample_by_hash(df: DataFrame, key: str, n_rows: int, seed: int = 0) -> DataFrame:
    """Return a materialized sample of up to `n_rows` rows with the lowest key hashes.

    Prefilters to about twice that many, because a plain top-k takes k rows from every partition.
    """
    uniform_hash = seeded_uniform(seed, key)
    fraction = (2 * n_rows + 20) / max(df.count(), 1)
    return materialize(
        df.where(uniform_hash < fraction).orderBy(uniform_hash).limit(n_rows), "sample"
    )
