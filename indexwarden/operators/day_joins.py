"""A join whose output can be written partitioned by day without another shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.logic import all_of
from indexwarden.operators.joins import join_null_safe
from indexwarden.storage.scratch import materialize

# Target rows joined and written per task: about 20 MB of sort memory for rows of a few ids.
ROWS_PER_TASK = 200_000

# A key exceeding this fraction of a task's rows is salted across all tasks for its day. The
# threshold rises for very large tables to keep the list of hot keys small enough to broadcast.
_HOT_KEY_FRACTION = 1 / 8
_MAX_HOT_KEYS = 100_000


def join_by_day(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], day: str, counts: DataFrame
) -> DataFrame:
    """Left join to a summary with one row per key and day, using as few tasks per day as needed.

    A plain join scatters every day across all tasks. Here, days map to consecutive row ranges that
    are split into equal-sized tasks, and each key is hashed to an offset within its day. `counts`
    must provide the row `count` per key and day. The join is null-safe on `keys`, but a null day
    never matches.
    """
    n_rows = F.col("_n_rows")
    # The number of days is bounded, so a single-partition window and a broadcast are both safe.
    days = counts.groupBy(day).agg(F.sum("count").alias("_n_rows"))
    days = days.withColumn("_start", F.sum(n_rows).over(Window.orderBy(day)) - n_rows)
    days = materialize(days, "day-sizes")
    n_total = days.agg(F.sum(n_rows)).first()[0] or 0
    # With one task, Spark would plan a single partition instead of partitioning by key.
    n_tasks = max(math.ceil(n_total / ROWS_PER_TASK), 2)
    threshold = math.ceil(
        max(ROWS_PER_TASK * _HOT_KEY_FRACTION, n_total / _MAX_HOT_KEYS)
    )
    hot_keys = counts.where(F.col("count") > threshold).select(
        *keys, day, F.lit(True).alias("_is_hot")
    )

    def get_task_id(offset: Column | int) -> Column:
        return F.floor((F.col("_start") + offset) / ROWS_PER_TASK).cast("int")

    def hash_to_task(*columns: str) -> Column:
        return get_task_id(F.pmod(F.xxhash64(*columns), n_rows))

    def repartition(side: DataFrame, task: Column) -> DataFrame:
        with_day_sizes = join_null_safe(side, F.broadcast(days), [day])
        flagged = join_null_safe(
            with_day_sizes, F.broadcast(hot_keys), [*keys, day], "left"
        )
        return flagged.select(*side.columns, task.alias("_task")).repartitionById(
            n_tasks, "_task"
        )

    is_hot = F.col("_is_hot")
    key_task = hash_to_task(*keys)
    day_tasks = F.sequence(get_task_id(0), get_task_id(n_rows - 1))
    left = repartition(
        df, F.when(is_hot, hash_to_task(*df.columns)).otherwise(key_task)
    )
    right = repartition(
        summary, F.explode(F.when(is_hot, day_tasks).otherwise(F.array(key_task)))
    )

    # With the day as the first equi-join key, the output is already sorted as the writer requires.
    aliases = {name: f"_summary_{name}" for name in (day, "_task", *keys)}
    same_partition = all_of(
        F.col(name) == F.col(aliases[name]) for name in (day, "_task")
    )
    same_keys = all_of(F.col(name).eqNullSafe(F.col(aliases[name])) for name in keys)
    joined = left.join(
        right.withColumnsRenamed(aliases), same_partition & same_keys, "left"
    )
    return joined.drop("_task", *aliases.values())
