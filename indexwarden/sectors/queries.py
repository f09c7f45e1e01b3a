"""Entry points for running the sector queries on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.sectors import history, reconciliation
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder
from indexwarden.storage.versioned import VersionedTable


def latest_sector_facts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the provider's latest sector per ISIN, flagging stale and conflicting records."""
    facts = Tables.from_folder(spark, data_dir).sector_facts
    return reconciliation.get_latest_facts(facts, as_of, settings.sectors)


def sector_two_way_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the full master with the provider, including ISINs present in only one source."""
    tables = Tables.from_folder(spark, data_dir)
    return reconciliation.compare_sectors_two_way(tables, as_of, settings.sectors)


def sector_break_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each reconciliation break lasted, using point-in-time master data."""
    return history.find_break_periods(Tables.from_folder(spark, data_dir))


def sector_history_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the provider's latest codes into a stored copy of the master's sector history."""
    target = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/sector_history"
    )
    tables = Tables.from_folder(spark, data_dir)
    history.merge_provider_sectors(target, tables, as_of, settings.sectors)
    return target.read()
