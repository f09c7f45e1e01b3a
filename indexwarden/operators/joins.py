"""Joins that handle null keys and data skew.

A side is broadcast only after its size is measured, here or by Spark; otherwise it is shuffled.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.logic import all_of, any_of
from indexwarden.operators.frames import (
    has_small_sources,
    get_shuffle_partitions,
    union_all,
)
from indexwarden.storage.scratch import materialize

# Maximum fan-out per left row before `join_spread` salts keys into slices. It is also the target
# minimum for the average number of rows per slice.
ROWS_PER_SLICE = 64

# Upper bound on the average number of one key's grid cells (slice pairs) per task.
_CELLS_PER_TASK = 16

# Broadcast limits for `join_selected_keys`: about 100 MB of ids and dates, plus another 50 MB of
# string data.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_TEXT_BYTES = 50_000_000

# Number of range filters used for a selection that is sparse between its minimum and maximum key.
_KEY_RANGES = 16


def join_selected_keys(rows: DataFrame, selection: DataFrame, key: str) -> DataFrame:
    """Inner join a very large table to a cheap-to-compute selection of its integer keys.

    The planner cannot estimate a filter's selectivity and would shuffle the entire large table
    before finding out, so the selection is measured first and broadcast if it is small enough.
    A larger one uses a shuffle hash join to avoid sorting the large table. The selection's key
    ranges are pushed down as a filter so the scan can skip files and row groups.
    Small sources are broadcast without measuring, so the selection must not fan out its sources.
    """
    if has_small_sources(selection):
        return rows.join(F.broadcast(selection), key)
    text = F.concat_ws(
        "", *[name for name, dtype in selection.dtypes if dtype == "string"]
    )
    n_selected, n_text_bytes, min_key, max_key = selection.agg(
        F.count("*"), F.sum(F.octet_length(text)), F.min(key), F.max(key)
    ).first()
    ranges = [(min_key, max_key)]
    if n_selected and max_key - min_key > 2 * n_selected:
        scaled_key = (F.col(key).cast("double") - float(min_key)) / float(
            max_key - min_key + 1
        )
        bucket = F.floor(scaled_key * _KEY_RANGES).alias("part")
        bucket_bounds = selection.groupBy(bucket).agg(F.min(key), F.max(key))
        ranges = sorted(
            (lower, upper) for _, lower, upper in bucket_bounds.dropna().collect()
        )
    size_ratio = max(
        n_selected / MAX_BROADCAST_ROWS, (n_text_bytes or 0) / MAX_BROADCAST_TEXT_BYTES
    )
    if size_ratio <= 1:
        selection = F.broadcast(selection)
    elif size_ratio <= get_shuffle_partitions(rows):
        selection = selection.hint("shuffle_hash")
    in_range = any_of(F.col(key).between(lower, upper) for lower, upper in ranges)
    return rows.where(in_range).join(selection, key)


def lookup(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a summary that was just aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, and a plain join would reuse the summary's partitioning. Adding the keys' hash as a
    join key forces a separate shuffle of the summary without changing the result.
    """
    key_hash = F.xxhash64(*keys)
    hashed = summary.withColumn("_route", key_hash)
    return (
        rows.withColumn("_route", key_hash)
        .join(hashed, [*keys, "_route"], how)
        .drop("_route")
    )


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys occur in `other`; either side may be skewed."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys are null or missing from `other`; either side may be skewed."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    same_keys = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), same_keys, how).drop(
        *aliases.values()
    )


def join_spread(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run a many-to-many join, salting high fan-out keys across tasks even for small inputs.

    AQE only considers input size, so it leaves a large cross product of a few rows to a single
    task. The right side is therefore counted first. If any key has more than `ROWS_PER_SLICE` rows
    there, both sides of each key are salted into slices according to their sizes, and a fixed
    number of tasks joins every left slice to every right slice. Duplicate rows are distributed
    too. The two sides must have no columns in common other than the join keys.
    """
    if not null_safe:
        right = right.dropna(subset=list(keys))
    if right.groupBy(*keys).count().where(F.col("count") > ROWS_PER_SLICE).isEmpty():
        if null_safe:
            return join_null_safe(left, right, keys, how)
        return left.join(right, list(keys), how).select(
            *left.columns, *right.drop(*keys).columns
        )

    matched = _grid_join(left, right, keys)
    if how == "inner":
        return matched
    unmatched = join_null_safe(left, right.select(*keys).distinct(), keys, "left_anti")
    return union_all([matched, unmatched])


def _grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join by grid cell, where a cell pairs one left and one right slice of a key."""
    n_tasks = get_shuffle_partitions(left)
    cell_keys = ["_key", "_left", "_right"]
    left, right = (side.withColumn("_key", F.struct(*keys)) for side in (left, right))
    grids = materialize(
        _compute_grid_sizes(left, right, n_cells=_CELLS_PER_TASK * n_tasks),
        "join-grids",
    )

    def add_salt(rows: DataFrame, salt_col: str, other: str) -> DataFrame:
        n_slices = F.col(f"_n{salt_col}")
        n_copies = F.col("_n_repeats")
        offset = F.col("_turn")
        row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n_repeats"))
        # Assign duplicate rows to slices round-robin, and expand them only after the shuffle.
        copies_in_slice = F.floor((n_copies - offset - 1) / n_slices) + 1
        return (
            row_counts.join(grids, "_key")
            .withColumn(
                "_turn",
                F.explode(F.sequence(F.lit(0), F.least(n_copies, n_slices) - 1)),
            )
            .withColumn(
                salt_col,
                (F.pmod(F.xxhash64(*rows.columns), n_slices) + offset) % n_slices,
            )
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"_n{other}") - 1)))
            .repartition(n_tasks, *cell_keys)
            .withColumn("_repeat", F.explode(F.sequence(F.lit(1), copies_in_slice)))
            .select(*rows.columns, salt_col, other)
        )

    lhs = add_salt(left, "_left", "_right")
    rhs = add_salt(right.drop(*keys), "_right", "_left")
    return lhs.join(rhs, cell_keys).drop(*cell_keys)


def _compute_grid_sizes(left: DataFrame, right: DataFrame, n_cells: int) -> DataFrame:
    """Compute slice counts for each key on both sides, for up to `n_cells` roughly square cells."""
    max_left, max_right = F.col("wide"), F.col("high")
    max_slices = F.ceil(F.count("*") / ROWS_PER_SLICE)
    sizes = left.groupBy("_key").agg(max_slices.alias("wide"))
    sizes = sizes.join(right.groupBy("_key").agg(max_slices.alias("high")), "_key")
    n_left = F.least(
        max_left, F.ceil(F.sqrt(n_cells * max_left / max_right)), F.lit(n_cells)
    )
    n_right = F.least(max_right, F.ceil(n_cells / n_left))
    return sizes.select("_key", n_left.alias("_n_left"), n_right.alias("_n_right"))


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti join, deduplicating a large right side because Spark cannot split it."""
    other_keys = other.select(*keys)
    if has_small_sources(other_keys):
        return rows.join(other_keys, list(keys), how)
    return lookup(rows, other_keys.distinct(), keys, how)
