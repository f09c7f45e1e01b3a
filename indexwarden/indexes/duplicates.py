"""Checks for duplicate and missing snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal, weekdays_between
from indexwarden.indexes.membership import get_snapshots
from indexwarden.operators.grouping import find_duplicate_keys
from indexwarden.settings import CLOSE, OPEN
from indexwarden.sources.tables import Tables

_MONDAY = 0


def get_check_dates(as_of: date) -> dict[str, date]:
    """Return the dates of the Open ('T') and Close ('T-1') snapshots to check on `as_of`."""
    return {
        "T": as_of,
        "T-1": as_of - timedelta(days=3 if as_of.weekday() == _MONDAY else 1),
    }


def find_duplicate_snapshots(tables: Tables, as_of: date) -> DataFrame:
    """Find variations with duplicate Opens on T or duplicate Closes on T-1, counted in `ct`.

    Closes with a null `variation_id` are reported as one group; Opens with one are excluded.
    """
    check_dates = get_check_dates(as_of)
    opens = get_snapshots(tables, [OPEN], check_dates["T"]).where(
        F.col("variation_id").isNotNull()
    )
    closes = get_snapshots(tables, [CLOSE], check_dates["T-1"])
    snapshot_keys = opens.union(closes).select(
        F.when(F.col("type") == OPEN, "T").otherwise("T-1").alias("check_day"),
        "variation_id",
        F.col("snapshot_day").alias("valid_from"),
    )
    return find_duplicate_keys(snapshot_keys, snapshot_keys.columns, count_as="ct")


def find_coverage_issues(tables: Tables, as_of: date) -> DataFrame:
    """Find missing or duplicate Opens and Closes on weekdays since each variation's first Open.

    The Close for `as_of` is excluded because it is not due yet.
    """
    join_keys = ["variation_id", "snapshot_day", "snapshot_type"]
    today = day_literal(as_of)
    expected = (
        get_snapshots(tables, [OPEN])
        .groupBy("variation_id")
        .agg(F.min("snapshot_day").alias("first_day"))
        .join(tables.index_variations, "variation_id", "left_semi")
        .withColumn(
            "snapshot_day", F.explode(weekdays_between(F.col("first_day"), today))
        )
        .withColumn("snapshot_type", F.explode(F.lit([OPEN, CLOSE])))
        .where((F.col("snapshot_type") == OPEN) | (F.col("snapshot_day") < today))
    )
    actual = get_snapshots(tables, [OPEN, CLOSE]).withColumnRenamed(
        "type", "snapshot_type"
    )
    return (
        expected.join(actual.groupBy(*join_keys).count(), join_keys, "left")
        .select(*join_keys, F.coalesce("count", F.lit(0)).alias("n_timespans"))
        .where(F.col("n_timespans") != 1)
        .withColumn(
            "problem",
            F.when(F.col("n_timespans") == 0, "missing").otherwise("duplicate"),
        )
    )
