"""Queries on index snapshots and members, each run against a folder of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from indexwarden.indexes import (
    duplicates,
    ledger,
    membership,
    overlap,
    point_in_time,
    weights,
)
from indexwarden.indexes.purge import purge_duplicates
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder
from indexwarden.storage.versioned import DatePartitioning, VersionedTable


def client_snapshot_members(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each client's universe: securities with non-zero weight in its indexes on `as_of`."""
    return membership.get_client_universes(Tables.from_folder(spark, data_dir), as_of)


def timespan_coverage_backfill(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find past weekdays on which a variation has missing or duplicate Open or Close snapshots."""
    return duplicates.find_coverage_issues(Tables.from_folder(spark, data_dir), as_of)


def overnight_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings added, removed or reweighted between each Close and the next Open."""
    return weights.compute_overnight_changes(Tables.from_folder(spark, data_dir))


def upcoming_action_exposure(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of each index's weight affected by upcoming corporate actions."""
    return weights.compute_action_exposure(
        Tables.from_folder(spark, data_dir), as_of, settings.actions
    )


def absorbed_index_members(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find securities still held by indexes after being acquired in a merger or takeover."""
    return weights.find_acquired_members(Tables.from_folder(spark, data_dir), as_of)


def members_point_in_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_day: date | None = None,
) -> DataFrame:
    """Write all members with their point-in-time ISIN and RIC, partitioned by snapshot day.

    If `snapshot_day` is given, only that partition is overwritten.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/constituent_history"
    table = VersionedTable(spark, path, DatePartitioning("snapshot_day"))
    history = point_in_time.constituent_history(
        Tables.from_folder(spark, data_dir), snapshot_day
    )
    partitions = [str(snapshot_day)] if snapshot_day else None
    table.replace(history, partitions=partitions, rebalance=False)
    return table.read()


def completeness_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the index members missing each key identifier, per client and day."""
    return point_in_time.completeness_scorecard(Tables.from_folder(spark, data_dir))


def member_master_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings calculated with a security or exchange that differs from the master data."""
    return point_in_time.find_master_mismatches(Tables.from_folder(spark, data_dir))


def findings_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the missing-identifier ledger to the day before `as_of`, then merge later days."""
    tables = Tables.from_folder(spark, data_dir)
    table = ledger.get_ledger_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/findings_ledger"
    )
    ledger.update_ledger(table, tables, until=as_of - timedelta(days=1))
    ledger.update_ledger(table, tables)
    return table.read()


def approx_client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct securities held per client and day, with subtotals and a grand total."""
    return overlap.estimate_security_coverage(Tables.from_folder(spark, data_dir))


def similar_index_configs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find pairs of index configurations with nearly identical opening listings on `as_of`."""
    return overlap.find_similar_configs(Tables.from_folder(spark, data_dir), as_of)
