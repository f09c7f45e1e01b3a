"""Merging, gap detection and overlap detection for periods from `valid_from` to `valid_to`.

Both bounds are inclusive, and rows without a valid period are dropped. Every operator first
aggregates to one row per key and calendar day, so window sizes are bounded by the number of days
regardless of a key's row count. A larger history increases the task count, not the task size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.logic import is_true
from indexwarden.operators.frames import spread
from indexwarden.operators.joins import join_null_safe, join_spread
from indexwarden.operators.validity import has_valid_period, valid_on
from indexwarden.storage.scratch import materialize

_DAYS_PER_BLOCK = 512


def merge_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent periods per key, counting the merged rows in `n_merged`."""
    contiguous = is_true(F.datediff("valid_from", "covered_until") <= 1)
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        _aggregate_by_start_day(df, keys)
        .withColumn(
            "stretch", F.max(F.when(~contiguous, F.col("valid_from"))).over(window)
        )
        .groupBy(*keys, F.col("stretch").alias("valid_from"))
        .agg(F.max("valid_to").alias("valid_to"), F.sum("n_starting").alias("n_merged"))
    )


def find_period_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each maximal range of uncovered days between a key's periods."""
    n_days = F.datediff("valid_from", "covered_until") - 1
    return (
        _aggregate_by_start_day(df, keys)
        .where(n_days > 0)
        .select(
            *keys,
            F.date_add("covered_until", 1).alias("gap_from"),
            F.date_sub("valid_from", 1).alias("gap_to"),
            n_days.alias("n_days"),
        )
    )


def find_overlapping_pairs(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each pair of distinct overlapping rows per key, with the overlap's first and last day.

    The `value_cols` of the two rows are returned as the structs `earlier` and `later`. An overlap
    begins on the later row's start date, so a row is joined only to rows that start within its
    period. Non-overlapping rows are never paired, regardless of the length of the key's history.
    """
    overlap_starts = materialize(_get_overlap_start_days(df, keys), "contested-days")
    periods = (
        join_null_safe(df.where(has_valid_period()), overlap_starts, keys, "left_semi")
        .select(*keys, *value_cols, "valid_from", "valid_to")
        .distinct()
        .select(*keys, "valid_from", "valid_to", F.struct(*value_cols).alias("value"))
    )
    covering_periods = (
        join_null_safe(periods, overlap_starts, keys)
        .where(F.col("first_day") <= F.col("valid_to"))
        .where(F.col("last_day") >= F.col("valid_from"))
        .select(
            *keys,
            F.struct("valid_from", "valid_to", "value").alias("period"),
            F.explode(F.filter("days", valid_on)).alias("overlap_from"),
        )
    )
    covering_periods = materialize(covering_periods, "covering-periods")
    starting_periods = covering_periods.where(
        F.col("period.valid_from") == F.col("overlap_from")
    )
    pairs = join_spread(
        covering_periods.withColumnRenamed("period", "earlier"),
        starting_periods.withColumnRenamed("period", "later"),
        [*keys, "overlap_from"],
        null_safe=True,
    )
    return pairs.where(F.col("earlier") < F.col("later")).select(
        *keys,
        "overlap_from",
        F.least("earlier.valid_to", "later.valid_to").alias("overlap_to"),
        F.col("earlier.value").alias("earlier"),
        F.col("later.value").alias("later"),
    )


def find_shared_periods(df: DataFrame, keys: Sequence[str], holder: str) -> DataFrame:
    """Return each maximal period in which a key has multiple distinct holders, with their peak."""
    df = df.where(has_valid_period())
    multi_holder_keys = (
        df.groupBy(*keys)
        .agg((F.min(holder) < F.max(holder)).alias("several"))
        .where("several")
    )
    candidates = join_null_safe(df, multi_holder_keys, keys, "left_semi")
    start_event = F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("step"))
    end_event = F.struct(
        F.date_add("valid_to", 1).alias("day"), F.lit(-1).alias("step")
    )
    daily_deltas = (
        merge_periods(candidates, [*keys, holder])
        .select(*keys, F.inline(F.array(start_event, end_event)))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )

    window = Window.partitionBy(*keys).orderBy("day")
    shared = daily_deltas.withColumns(
        {
            "n_holders": F.sum("step").over(window),
            "until": F.date_sub(F.lead("day").over(window), 1),
        }
    ).where(F.col("n_holders") > 1)
    is_period_start = F.col("n_holders") - F.col("step") <= 1
    return (
        shared.withColumn(
            "shared_from", F.max(F.when(is_period_start, F.col("day"))).over(window)
        )
        .groupBy(*keys, "shared_from")
        .agg(
            F.max("until").alias("shared_to"), F.max("n_holders").alias("peak_holders")
        )
    )


def _aggregate_by_start_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key and start day, with the latest end date of earlier periods."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.where(has_valid_period())
        .transform(spread, *keys, "valid_from")
        .groupBy(*keys, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"), F.count("*").alias("n_starting"))
        .transform(spread, *keys)
        .withColumn("covered_until", F.max("valid_to").over(preceding_window))
    )


def _get_overlap_start_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's overlap start days, grouped into blocks of at most `_DAYS_PER_BLOCK`."""
    is_overlap_start = (F.col("n_starting") > 1) | (
        F.col("covered_until") >= F.col("valid_from")
    )
    return (
        _aggregate_by_start_day(df, keys)
        .where(is_overlap_start)
        .groupBy(
            *keys, F.floor(F.unix_date("valid_from") / _DAYS_PER_BLOCK).alias("block")
        )
        .agg(
            F.min("valid_from").alias("first_day"),
            F.max("valid_from").alias("last_day"),
            F.collect_list("valid_from").alias("days"),
        )
    )
