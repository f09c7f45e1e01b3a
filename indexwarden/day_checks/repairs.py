"""Repairs to the price config table based on the findings of checks 4 and 5.

Each repair is idempotent and atomic: it evaluates the target's current state and commits once,
so an interrupted run never leaves the target partially repaired.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.day_checks import pricing
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import lookup
from indexwarden.settings import DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize
from indexwarden.storage.versioned import VersionedTable


def insert_realtime_configs(
    target: VersionedTable,
    quarantine: VersionedTable,
    tables: Tables,
    as_of: date,
    settings: Settings = DEFAULTS,
) -> None:
    """Append one real-time row, flagged `inserted`, per config and listing found by check 4.

    A new target is initialized from `config_listings`. Proposals with a null `config_id` cannot
    be applied and are written to `quarantine`.
    """
    if not target.exists():
        target.replace(tables.config_listings.withColumn("inserted", F.lit(False)))
    current_tables = tables.replacing(config_listings=target.read())
    proposals = materialize(
        pricing.missing_realtime_config(current_tables, as_of, settings), "proposals"
    )
    quarantine.replace(proposals.where(F.col("config_id").isNull()))
    deduplicated = get_latest_per_key(
        proposals.where(F.col("config_id").isNotNull()),
        keys=["config_id", "listing_id", "price_type"],
        order=["provider_query_id", "currency_override"],
    )
    new_rows = deduplicated.withColumnRenamed(
        "currency_override", "listing_currency_override"
    )
    target.append(new_rows.withColumn("inserted", F.lit(True)))


def fill_currency_overrides(
    target: VersionedTable, tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> None:
    """Fill the missing overrides found by check 5 where there is exactly one candidate currency.

    A new target is initialized from `config_listings`. Each row's `outcome` is 'filled',
    'ambiguous' (multiple candidate currencies) or 'unchanged'.
    """
    if not target.exists():
        target.replace(tables.config_listings.withColumn("outcome", F.lit("unchanged")))
    quotes = pricing.get_minor_currency_quotes(tables, as_of, settings)
    target.replace(_with_overrides(target.read(), quotes))


def _with_overrides(configs: DataFrame, quotes: DataFrame) -> DataFrame:
    candidates = quotes.groupBy("listing_id").agg(
        F.min("currency_to").alias("candidate"),
        (F.min("currency_to") == F.max("currency_to")).alias("is_only"),
    )
    should_fill = pricing.is_missing_override() & F.col("is_only")
    override = F.when(should_fill, F.col("candidate")).otherwise(
        F.col("listing_currency_override")
    )
    outcome = (
        F.when(should_fill | (F.col("outcome") == "filled"), "filled")
        .when(pricing.is_missing_override() & ~F.col("is_only"), "ambiguous")
        .otherwise("unchanged")
    )
    return (
        lookup(configs, candidates, ["listing_id"])
        .withColumns({"listing_currency_override": override, "outcome": outcome})
        .select(*configs.columns)
    )
