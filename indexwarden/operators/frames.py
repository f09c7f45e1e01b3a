"""General-purpose DataFrame utilities."""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Target on-disk input size per task. In a hash table or a sort, compressed rows can expand to a
# hundred times their size on disk.
SOURCE_BYTES_PER_TASK = 4 << 20

# Less input does not justify another core, and more tasks make shuffle blocks too small.
_SOURCE_BYTES_PER_CORE = 128 << 10
_MAX_TASKS = 20_000

# With one task, Spark would plan a single partition instead of partitioning by key.
_MIN_TASKS = 2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).where(F.lit(False))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one verdict per suite, without starting a Python worker."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        F.struct(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def has_small_sources(rows: DataFrame) -> bool:
    """Return whether the total source size is within Spark's broadcast threshold.

    Uses file sizes only and does not trigger a job. A source of unknown size counts as large.
    """
    return (
        _estimate_source_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to `repartition` stops adaptive query execution (AQE) from coalescing
    partitions that are small in bytes but expensive to process.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, fan_out: int = 1) -> int:
    """Estimate the task count that keeps partitions small when each row yields `fan_out` rows.

    Uses file sizes only and does not trigger a job. Falls back to the session's number of shuffle
    partitions if a source's size is unknown.
    """
    spark = rows.sparkSession
    n_bytes = _estimate_source_bytes(rows)
    if n_bytes >= spark._jconf.defaultSizeInBytes():
        return get_shuffle_partitions(rows)
    n_bytes *= fan_out
    n_cores = min(
        n_bytes // _SOURCE_BYTES_PER_CORE + 1, spark.sparkContext.defaultParallelism
    )
    n_tasks = math.ceil(n_bytes / SOURCE_BYTES_PER_TASK)
    return max(
        _MIN_TASKS, n_cores, min(n_tasks, max(_MAX_TASKS, get_shuffle_partitions(rows)))
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the source size.

    Use this before a window, or an aggregation whose keys are mostly unique. Otherwise Spark
    pre-aggregates all rows of a scan task in a hash table and then coalesces partitions by
    compressed size, so tasks grow with the input.
    """
    return rows.repartition(estimate_task_count(rows), *keys)


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    cannot do so through a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def with_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row without shuffling the rows to a single partition."""
    totals = F.struct(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return rows.withColumn("_totals", rows.agg(totals).scalar()).select(
        *rows.columns, "_totals.*"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _estimate_source_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
