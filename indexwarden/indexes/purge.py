"""Archive superseded duplicate snapshots in copies of the timespan and member tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.indexes.membership import (
    get_latest_snapshots,
    get_members,
    get_snapshots,
)
from indexwarden.operators.frames import run_concurrently
from indexwarden.operators.joins import lookup
from indexwarden.settings import CLOSE, OPEN
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun

PURGED_TABLES = ("index_timespans", "timespan_members")


def find_superseded_snapshots(tables: Tables) -> DataFrame:
    """Find Opens and Closes superseded by a later timespan of the same variation, day and type."""
    timespans = get_snapshots(tables, [OPEN, CLOSE])
    latest = get_latest_snapshots(timespans).withColumnRenamed(
        "timespan_id", "kept_timespan_id"
    )
    return (
        lookup(timespans, latest, ["variation_id", "snapshot_day", "type"], "inner")
        .where(F.col("timespan_id") != F.col("kept_timespan_id"))
        .select(
            "timespan_id",
            "variation_id",
            "snapshot_day",
            F.col("type").alias("snapshot_type"),
            "kept_timespan_id",
        )
    )


def purge_duplicates(tables: Tables, run: JobRun) -> DataFrame:
    """Write both tables partitioned into `state=kept` and `state=archived`; return the removals.

    Each table is read and written once. The run commits both tables atomically, and only after
    validating that the retained timespans contain no duplicates.
    """
    superseded = run.write("superseded", find_superseded_snapshots(tables))
    states = superseded.select("timespan_id", F.lit("archived").alias("state"))

    def write_partitioned(name: str) -> DataFrame:
        tagged = (
            getattr(tables, name)
            .join(states, "timespan_id", "left")
            .fillna({"state": "kept"})
        )
        return run.write(name, tagged, partition_by=["state"])

    outputs = run_concurrently(tables.spark, write_partitioned, PURGED_TABLES)

    def filter_by_state(state: str) -> Tables:
        filtered = [df.where(F.col("state") == state).drop("state") for df in outputs]
        return tables.replacing(**dict(zip(PURGED_TABLES, filtered)))

    retained = filter_by_state("kept")
    if not find_superseded_snapshots(retained).isEmpty():
        raise RuntimeError(
            f"duplicate snapshots remain in {run.path('index_timespans')}"
        )
    removals = run.write(
        "removals",
        _with_removal_counts(superseded, retained, filter_by_state("archived")),
    )
    run.finish()
    return removals


def _with_removal_counts(
    superseded: DataFrame, retained: Tables, archived: Tables
) -> DataFrame:
    """Add each removed timespan's counts of member rows and of listings its successor lacks."""
    successors = superseded.select(
        F.col("kept_timespan_id").alias("timespan_id")
    ).distinct()
    retained_listings = get_members(retained, successors).select(
        F.col("timespan_id").alias("kept_timespan_id"),
        "listing_id",
        F.lit(True).alias("survives"),
    )
    removal_counts = (
        get_members(archived, superseded, "kept_timespan_id")
        .groupBy("timespan_id", "kept_timespan_id", "listing_id")
        .count()
        .join(retained_listings.distinct(), ["kept_timespan_id", "listing_id"], "left")
        .groupBy("timespan_id")
        .agg(
            F.sum("count").alias("n_member_rows"),
            F.count_if(F.col("survives").isNull()).alias("n_listings_lost"),
        )
    )
    return superseded.join(removal_counts, "timespan_id", "left").fillna(
        0, ["n_member_rows", "n_listings_lost"]
    )
