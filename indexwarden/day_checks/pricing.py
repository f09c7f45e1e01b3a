"""Checks that every index member can be priced: source, symbol and currency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.indexes.membership import get_members, get_snapshots
from indexwarden.master import catalog
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.joins import anti_join, join_spread, semi_join
from indexwarden.operators.validity import ends_on_or_after, ends_after
from indexwarden.settings import DEFAULTS, OPEN, Settings
from indexwarden.sources.static_data import get_constant_rates
from indexwarden.sources.tables import Tables

CLOSING = "CLOSE"
REALTIME = "REALTIME"
OVERRIDDEN_PRICE_TYPES = (CLOSING, REALTIME)


def missing_realtime_config(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 4: propose config rows for real-time index members with no real-time config."""
    pricing_settings = settings.pricing
    realtime_flags = catalog.REALTIME_ENABLED.rows(get_master_snapshot(tables, as_of))
    realtime_snapshots = (
        get_snapshots(tables, [OPEN], as_of)
        .transform(semi_join, tables.index_variations, "variation_id")
        .transform(
            semi_join,
            realtime_flags.where(F.col("realtime_enabled") == 1),
            "variation_id",
        )
    )
    realtime_configs = tables.config_listings.where(F.col("price_type") == REALTIME)

    is_alternative_exchange = F.col("stock_exchange_id").isin(
        list(pricing_settings.alternative_exchanges)
    )
    source = F.when(
        is_alternative_exchange, pricing_settings.alternative_source
    ).otherwise(pricing_settings.default_source)
    override = F.when(
        F.col("currency").isin(list(pricing_settings.override_currencies)),
        F.col("currency"),
    )
    return (
        get_members(tables, realtime_snapshots)
        .transform(anti_join, realtime_configs, "config_id", "listing_id")
        .select(
            "config_id",
            source.cast("bigint").alias("provider_query_id"),
            F.lit(REALTIME).alias("price_type"),
            "listing_id",
            override.alias("currency_override"),
            F.lit(1).alias("flag"),
        )
        .distinct()
    )


def missing_realtime_symbol(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 4.1: return `members_without_symbol` enriched with the RIC and any trading halt."""
    master = tables.master_attributes.where(ends_after(as_of))
    halts = catalog.TRADING_STATUS.values(master).where(F.col("trading_status") != 0)
    return (
        members_without_symbol(tables, as_of, settings)
        .transform(join_spread, catalog.RIC.values(master), ["listing_id"], "left")
        .transform(join_spread, halts, ["listing_id"], "left")
        .select(
            "security_id", "listing_id", "provider_query_id", "ric", "trading_status"
        )
    )


def members_without_symbol(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return opening snapshot members with no symbol at their real-time source, plus that source.

    Symbols that end on `as_of` count as expired; future-dated symbols count as present.
    """
    sources = [settings.pricing.default_source, settings.pricing.alternative_source]
    master = tables.master_attributes.where(ends_after(as_of))
    symbols = catalog.PROVIDER_SYMBOL.rows(master, "provider_query_id")
    configs_without_symbol = (
        tables.config_listings.where(F.col("price_type") == REALTIME)
        .where(F.col("provider_query_id").isin(sources))
        .transform(anti_join, symbols, "listing_id", "provider_query_id")
        .select("config_id", "listing_id", "provider_query_id")
        .distinct()
    )
    return (
        get_members(tables, get_snapshots(tables, [OPEN], as_of))
        .join(configs_without_symbol, ["config_id", "listing_id"])
        .select("security_id", "listing_id", "provider_query_id")
        .distinct()
    )


def missing_currency_override(
    tables: Tables,
    as_of: date,
    settings: Settings = DEFAULTS,
    price_types: Sequence[str] = OVERRIDDEN_PRICE_TYPES,
) -> DataFrame:
    """Check 5: find closing and real-time configs in a minor currency without an override.

    Returns one finding per config, currency row and rate; input rows are not deduplicated.
    """
    return (
        tables.config_listings.where(is_missing_override(price_types))
        .transform(
            join_spread,
            get_minor_currency_quotes(tables, as_of, settings),
            ["listing_id"],
        )
        .select(
            "config_id",
            "listing_id",
            "price_type",
            "provider_query_id",
            "currency",
            "valid_from",
            "valid_to",
            "currency_to",
            "factor",
        )
    )


def listings_without_override(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the listings that fail check 5, using a semi join to avoid fan-out on quotes."""
    configs = tables.config_listings.where(is_missing_override()).select("listing_id")
    return semi_join(
        configs, get_minor_currency_quotes(tables, as_of, settings), "listing_id"
    )


def is_missing_override(price_types: Sequence[str] = OVERRIDDEN_PRICE_TYPES) -> Column:
    """Return whether a config row has one of `price_types` and no currency override."""
    return (
        F.col("price_type").isin(*price_types)
        & F.col("listing_currency_override").isNull()
    )


def get_minor_currency_quotes(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listing's current and future minor-currency periods, with conversion rates."""
    master = tables.master_attributes.where(ends_on_or_after(as_of))
    return (
        catalog.CURRENCY.rows(master, "valid_from", "valid_to")
        .where(F.col("currency").isin(list(settings.pricing.minor_currencies)))
        .join(get_constant_rates(tables.static_data), "currency")
    )
