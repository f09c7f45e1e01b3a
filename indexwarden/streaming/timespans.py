"""Streaming monitor for duplicate snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.settings import CLOSE, OPEN
from indexwarden.storage.versioned import DatePartitioning, VersionedTable
from indexwarden.streaming.monitor import Monitor, is_new_batch

_SNAPSHOT_KEY = ("variation_id", "snapshot_day", "snapshot_type")


def duplicate_monitor(timespans: DataFrame, folder: str, unit: str = "day") -> Monitor:
    """Count Open and Close snapshots per variation and day, and maintain a table of duplicates.

    As in the daily check, when `variation_id` is null, Closes form one group and Opens are ignored.
    """
    type_col = F.col("type")
    is_monitored = (type_col == CLOSE) | (
        (type_col == OPEN) & F.col("variation_id").isNotNull()
    )
    snapshots = timespans.where(is_monitored & F.col("valid_from").isNotNull()).select(
        "variation_id",
        F.col("valid_from").alias("snapshot_day"),
        type_col.alias("snapshot_type"),
        F.lit(1).cast("bigint").alias("ct"),
        F.col("timespan_id").alias("first_timespan_id"),
        F.col("timespan_id").alias("last_timespan_id"),
    )
    spark = timespans.sparkSession
    partitioning = DatePartitioning("snapshot_day", unit)
    counts, duplicates = (
        VersionedTable(spark, f"{folder}/{name}", partitioning).create_if_missing(
            snapshots.schema
        )
        for name in ("counts", "duplicates")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = counts.partitioning.touched_by(batch_df)
        if is_new_batch(counts, batch_id):
            counts.replace(
                _aggregate_counts(counts.read(partitions).union(batch_df)),
                partitions,
                progress=batch_id,
            )
        duplicates.replace(counts.read(partitions).where(F.col("ct") > 1), partitions)

    return Monitor(
        folder, snapshots.writeStream.foreachBatch(process_batch), duplicates.read
    )


def _aggregate_counts(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*_SNAPSHOT_KEY).agg(
        F.sum("ct").alias("ct"),
        F.min("first_timespan_id").alias("first_timespan_id"),
        F.max("last_timespan_id").alias("last_timespan_id"),
    )
