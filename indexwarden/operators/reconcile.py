"""Reconciliation of two sources by key or by nearest date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.logic import is_true
from indexwarden.functions.text import strip
from indexwarden.operators.frames import union_all
from indexwarden.operators.joins import lookup


@dataclass(frozen=True)
class Comparison:
    """A pair of columns to compare, the output `flag` column, and whether equality is null-safe."""

    flag: str
    ours: str
    theirs: str
    nulls_agree: bool = False


def reconcile(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    comparisons: Sequence[Comparison],
    stripped: Sequence[str] = (),
) -> DataFrame:
    """Left join the two sources on `keys` and add one non-null match flag per comparison.

    An unmatched row fails every comparison. Join keys must match exactly, as the `stripped`
    columns are trimmed of whitespace only after the join.
    """
    joined = lookup(left_df, right_df.withColumn("_found", F.lit(True)), keys)
    trimmed = joined.withColumns({name: strip(F.col(name)) for name in stripped})
    flags = {}
    for comparison in comparisons:
        left = F.col(comparison.ours)
        right = F.col(comparison.theirs)
        is_equal = left.eqNullSafe(right) if comparison.nulls_agree else left == right
        flags[comparison.flag] = is_true(F.col("_found") & is_equal)
    return trimmed.withColumns(flags).drop("_found")


def find_nearest_by_day(
    queries: DataFrame, candidates: DataFrame, key: str, date_col: str, id_col: str
) -> DataFrame:
    """For each distinct key and date in `queries`, find that key's nearest candidate by date.

    The match is returned as the struct `nearest` of `date_col` and `id_col`, or null if the key has
    no candidates. Ties are broken by earlier date, then lower id. Both sides are aggregated to one
    row per key and date and scanned together, so each row is compared only with its two neighbours.
    """
    combined = union_all(
        [
            queries.select(key, date_col, F.lit(True).alias("_wanted")),
            candidates.where(F.col(date_col).isNotNull()).select(key, date_col, id_col),
        ]
    )
    daily = combined.groupBy(key, date_col).agg(
        F.bool_or("_wanted").alias("_wanted"), F.min(id_col).alias(id_col)
    )
    candidate = F.when(F.col(id_col).isNotNull(), F.struct(date_col, id_col))
    window = Window.partitionBy(key)
    neighbours = daily.withColumns(
        {
            "_before": F.last(candidate, ignorenulls=True).over(
                window.orderBy(date_col)
            ),
            "_after": F.last(candidate, ignorenulls=True).over(
                window.orderBy(F.desc(date_col))
            ),
        }
    )
    before, after = F.col("_before"), F.col("_after")
    after_is_nearer = F.datediff(after[date_col], date_col) < F.datediff(
        date_col, before[date_col]
    )
    nearest = F.when(before.isNull() | after_is_nearer, after).otherwise(before)
    return neighbours.where("_wanted").select(key, date_col, nearest.alias("nearest"))
