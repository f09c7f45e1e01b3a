"""A ledger of missing member identifiers. Daily runs open, extend and resolve its entries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.functions.logic import matching_labels
from indexwarden.indexes.membership import get_members, get_snapshots
from indexwarden.indexes.point_in_time import find_missing_attributes_by_day
from indexwarden.master.catalog import EXCHANGE_TICKER, RIC, SEDOL
from indexwarden.settings import OPEN
from indexwarden.sources.tables import Tables
from indexwarden.storage.versioned import (
    NULL_PARTITION,
    DatePartitioning,
    VersionedTable,
)

TRACKED_ATTRIBUTES = (RIC, SEDOL, EXCHANGE_TICKER)


def get_ledger_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ledger table. Only the partition of unresolved entries is ever rewritten."""
    return VersionedTable(spark, path, DatePartitioning("resolved_on", "month"))


def update_ledger(
    ledger: VersionedTable, tables: Tables, until: date = date.max
) -> None:
    """Incrementally merge findings from unprocessed days into the ledger, through `until`.

    Each day with an Open snapshot counts as one run. All pending days are merged in a single pass,
    with the same result as merging them sequentially. The last day is committed with the entries
    as a high-water mark, so reruns are idempotent.
    """
    day_col = F.col("snapshot_day")
    opens = get_snapshots(tables, [OPEN]).where(day_col <= day_literal(until))
    if ledger.progress:
        opens = opens.where(day_col > day_literal(date.fromisoformat(ledger.progress)))
    run_days = sorted(
        run_day for (run_day,) in opens.select(day_col).distinct().collect()
    )
    if ledger.exists() and not run_days:
        return

    run_calendar = F.array(*map(day_literal, run_days)).cast("array<date>")
    entries = _find_missing_attributes(tables, opens).select(
        "listing_id",
        "attribute",
        day_col.alias("opened_on"),
        day_col.alias("last_seen"),
        F.lit(1).alias("n_runs"),
    )
    if ledger.exists():
        entries = entries.unionByName(ledger.read([NULL_PARTITION]).drop("resolved_on"))

    # Gaps and islands: a finding has at most one row per run, so run number minus rank is constant
    # across consecutive runs. Unresolved entries predate the new days and get run number 0.
    run_number = F.array_position(run_calendar, F.col("last_seen")).cast("int")
    rank = F.row_number().over(
        Window.partitionBy("listing_id", "attribute").orderBy("last_seen")
    )
    merged = (
        entries.withColumn("streak", run_number - rank)
        .groupBy("listing_id", "attribute", "streak")
        .agg(
            F.min("opened_on").alias("opened_on"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_runs").cast("int").alias("n_runs"),
        )
        .withColumn("resolved_on", F.get(run_calendar, run_number))
        .drop("streak")
    )
    ledger.replace(
        merged,
        [NULL_PARTITION],
        progress=run_days[-1].isoformat() if run_days else None,
    )


def _find_missing_attributes(tables: Tables, opens: DataFrame) -> DataFrame:
    members = get_members(tables, opens, "snapshot_day")
    flagged = find_missing_attributes_by_day(
        members, tables.master_attributes, TRACKED_ATTRIBUTES
    )
    missing_names = matching_labels({a.name: F.col(a.name) for a in TRACKED_ATTRIBUTES})
    return flagged.select(
        "listing_id", "snapshot_day", F.explode(missing_names).alias("attribute")
    )
