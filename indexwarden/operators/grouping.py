"""Per-key row selection and counting.

These operators use aggregations rather than windows: each task partially aggregates its rows before
the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.storage.scratch import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates
) -> DataFrame:
    """Return the `order` columns of the last row per key, sorted by `order` with nulls first.

    Every selected column is part of the sort order, so the result is deterministic even with ties.
    With no keys, returns the latest row overall, or no rows for empty input. Additional
    `aggregates` are computed in the same pass.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("_latest"), *aggregates
    )
    agg_cols = grouped.columns[len(keys) + 1 :]
    return grouped.where(F.col("_latest").isNotNull()).select(
        *keys, "_latest.*", *agg_cols
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_as: str = "n_rows"
) -> DataFrame:
    """Return duplicate keys, including null keys, with their row counts."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias(count_as)).where(F.col(count_as) > 1)
    )


def find_heavy_hitters(
    df: DataFrame, group_col: str, value_col: str, min_share: float
) -> DataFrame:
    """Return the values found in more than `min_share` of a group's rows (`n_rows` of `n_total`).

    The result is exact, but avoids shuffling the long tail of rare values (Fang et al., "Computing
    Iceberg Queries Efficiently", 1998). The first pass counts rows per hash bucket. Only a heavy
    bucket can contain a heavy hitter, so the second pass counts values in those buckets only.
    """
    n_buckets = int(16 / min_share)
    bucket = F.pmod(F.xxhash64(value_col), F.lit(n_buckets))
    bucketed = df.select(group_col, value_col, bucket.alias("bucket"))
    bucket_counts = bucketed.groupBy(group_col, "bucket").agg(
        F.count("*").alias("n_in_bucket")
    )
    heavy_buckets = (
        bucket_counts.groupBy(group_col)
        .agg(
            F.sum("n_in_bucket").alias("n_total"),
            # At most `n_buckets` entries, regardless of the group's size.
            F.collect_list(F.struct("bucket", "n_in_bucket")).alias("buckets"),
        )
        .select(group_col, "n_total", F.inline("buckets"))
        .where(F.col("n_in_bucket") > F.col("n_total") * min_share)
    )
    return (
        bucketed.join(
            materialize(heavy_buckets, "heavy-buckets"), [group_col, "bucket"]
        )
        .groupBy(group_col, value_col, "n_total")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > F.col("n_total") * min_share)
    )
