"""Entry points that run individual day-shift checks and repairs on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.day_checks import completeness, consistency, impact, pricing, repairs
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder
from indexwarden.storage.versioned import VersionedTable


def missing_realtime_config(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 4: find members of real-time indexes without a real-time price config."""
    tables = Tables.from_folder(spark, data_dir)
    return pricing.missing_realtime_config(tables, as_of, settings)


def missing_realtime_symbol(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 4.1: find members with no unexpired symbol at their real-time price source."""
    tables = Tables.from_folder(spark, data_dir)
    return pricing.missing_realtime_symbol(tables, as_of, settings)


def missing_currency_override(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 5: find price configs in a minor currency that have no currency override."""
    tables = Tables.from_folder(spark, data_dir)
    return pricing.missing_currency_override(tables, as_of, settings)


def incomplete_member_identifiers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 6: find the client's common stocks that lack an identifier or a classification."""
    tables = Tables.from_folder(spark, data_dir)
    return completeness.incomplete_member_identifiers(tables, as_of, settings)


def incomplete_fixing_identifiers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 6.1: find common stocks in rebalance fixings whose master data is incomplete."""
    tables = Tables.from_folder(spark, data_dir)
    return completeness.incomplete_fixing_identifiers(tables, as_of, settings)


def ric_symbol_mismatch(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 12: find held common stocks whose RIC and price-source symbol do not match."""
    tables = Tables.from_folder(spark, data_dir)
    return consistency.ric_symbol_mismatch(tables, as_of, settings)


def security_name_mismatch(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 14: find the client's common stocks whose two names differ, ignoring case."""
    tables = Tables.from_folder(spark, data_dir)
    return consistency.security_name_mismatch(tables, as_of, settings)


def duplicate_provider_symbols(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check 15: find terminal symbols that appear in more than one unexpired row."""
    tables = Tables.from_folder(spark, data_dir)
    return consistency.duplicate_provider_symbols(tables, as_of, settings)


def findings_by_client(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the clients and indexes that hold listings with findings, to prioritize repairs."""
    tables = Tables.from_folder(spark, data_dir)
    return impact.findings_by_client(tables, as_of, settings)


def realtime_config_repair(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return a copy of the price config with the rows proposed by check 4 inserted."""
    out_dir = resolve_output_folder(spark, out_dir)
    target = VersionedTable(spark, f"{out_dir}/realtime_repair/config_listings")
    quarantine = VersionedTable(spark, f"{out_dir}/realtime_repair/without_config")
    tables = Tables.from_folder(spark, data_dir)
    repairs.insert_realtime_configs(target, quarantine, tables, as_of, settings)
    return target.read()


def currency_override_repair(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return a copy of the price config with check 5's missing overrides filled in."""
    out_dir = resolve_output_folder(spark, out_dir)
    target = VersionedTable(spark, f"{out_dir}/override_repair/config_listings")
    repairs.fill_currency_overrides(
        target, Tables.from_folder(spark, data_dir), as_of, settings
    )
    return target.read()
