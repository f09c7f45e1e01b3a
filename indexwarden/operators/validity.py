"""Operators for rows with an inclusive validity period from `valid_from` to `valid_to`."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal


def valid_on(day: date | Column) -> Column:
    """Return whether a row is valid on `day`; a row with a null bound never matches."""
    day = day_literal(day) if isinstance(day, date) else day
    return (F.col("valid_from") <= day) & (F.col("valid_to") >= day)


def ends_on_or_after(day: date) -> Column:
    """Return whether a row's period ends on or after `day`, even if it has not started yet."""
    return F.col("valid_to") >= day_literal(day)


def ends_after(day: date) -> Column:
    """Return whether a row's period ends after `day`, even if it has not started yet."""
    return F.col("valid_to") > day_literal(day)


def has_valid_period() -> Column:
    """Return whether a row's period covers at least one day, or null if either bound is null."""
    return F.col("valid_from") <= F.col("valid_to")


def aggregate_as_of_days(
    df: DataFrame, history: DataFrame, key: str, day: str, *aggregates: Column
) -> DataFrame:
    """Compute point-in-time aggregates of `history` for each distinct key and day in `df`.

    Aggregates are null if no history row is valid on that day. The range condition is evaluated
    once per key, day and period, however many rows share them, and joining the result back causes
    no fan-out. This requires two-stage aggregation, so each aggregate must be aliased to its input
    column name and be safe to reapply to its own partial results.
    """
    key_days = df.select(key, day).distinct()
    periods = history.groupBy(F.col(key).alias("_key"), "valid_from", "valid_to").agg(
        *aggregates
    )
    joined_df = key_days.join(
        periods, (F.col(key) == F.col("_key")) & valid_on(F.col(day)), "left"
    )
    return joined_df.groupBy(key, day).agg(*aggregates)
