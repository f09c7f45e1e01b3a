"""Completeness checks for the required identifiers and classifications of index members.

Each finding includes all of the member's attributes. The house symbol is included but optional.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.indexes.membership import get_members, get_snapshots, with_client
from indexwarden.master import catalog
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.attributes import Attribute, any_missing, with_attributes
from indexwarden.settings import DEFAULTS, FIXING, LIVE_TYPES, Settings
from indexwarden.sources.static_data import get_market_codes
from indexwarden.sources.tables import Tables


def get_in_scope_listings(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Return listings of the security type covered by the identifier checks."""
    return tables.listings.where(
        F.col("security_type") == settings.identifiers.security_type
    )


def incomplete_member_identifiers(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 6: find the client's index members on `as_of` missing an attribute or market code."""
    rules = settings.identifiers
    identifiers = [
        catalog.COUNTRY,
        catalog.ISIN,
        catalog.NAME,
        catalog.STOCK_EXCHANGE_ID,
        catalog.CURRENCY,
        catalog.RIC,
        catalog.HOUSE_SYMBOL,
        catalog.TERMINAL_TICKER.from_source(rules.terminal_source),
        catalog.EXCHANGE_TICKER,
        catalog.NON_BLANK_SEDOL,
    ]
    descriptive_attributes = [
        catalog.ECONOMY_ID.from_source(rules.master_source),
        catalog.ECONOMY_NAME.from_source(rules.master_source),
        catalog.HOUSE_NAME,
    ]
    attributes = identifiers + descriptive_attributes

    timespans = with_client(
        tables, get_snapshots(tables, LIVE_TYPES, as_of), [settings.client_id]
    )
    held_listings = (
        get_members(tables, timespans, F.col("config_id").alias("timespan_config"))
        .where(F.col("config_id") == F.col("timespan_config"))
        .select("listing_id")
        .distinct()
    )
    members = held_listings.join(get_in_scope_listings(tables, settings), "listing_id")
    market_codes = get_market_codes(tables.static_data, as_of)
    missing_conditions = _missing_value_conditions(attributes)
    missing_conditions[catalog.STOCK_EXCHANGE_ID] |= ~_has_complete_market_codes(
        market_codes
    )
    return (
        with_attributes(
            members,
            get_master_snapshot(tables, as_of),
            attributes,
            only_with_faults=missing_conditions,
        )
        .join(market_codes, "stock_exchange_id", "left")
        .where(any_missing(list(missing_conditions)) | F.col("mic").isNull())
        .select(
            "security_id",
            "listing_id",
            *[attribute.column for attribute in identifiers],
            "mic",
            *[attribute.column for attribute in descriptive_attributes],
        )
    )


def incomplete_fixing_identifiers(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 6.1: find fixing members missing an issuer, security or listing attribute."""
    rules = settings.fixings
    attributes = [
        catalog.COMPANY_ID,
        catalog.COUNTRY_OF_CLASSIFICATION,
        catalog.COUNTRY_OF_DOMICILE,
        catalog.MARKET_SEGMENT,
        catalog.REGION,
        catalog.HOUSE_NAME,
        catalog.SHARE_CLASS_ID,
        catalog.INDUSTRY_CODE,
        catalog.STOCK_EXCHANGE_ID,
        catalog.CURRENCY,
        catalog.RIC,
        catalog.HOUSE_SYMBOL,
        catalog.TERMINAL_TICKER.from_source(settings.identifiers.terminal_source),
        catalog.EXCHANGE_TICKER,
        catalog.SEDOL,
    ]
    fixings = (
        with_client(tables, get_snapshots(tables, [FIXING]), rules.client_ids)
        .where(F.col("snapshot_day") >= day_literal(rules.since))
        .where(~F.col("variation_id").isin(list(rules.excluded_variations)))
    )
    issuers = (
        get_in_scope_listings(tables, settings)
        .select("security_id", "issuer_id")
        .distinct()
    )
    members = (
        get_members(tables, fixings, "client_name")
        .select("client_name", "listing_id", "security_id")
        .distinct()
        .join(issuers, "security_id")
        .select("client_name", "listing_id", "security_id", "issuer_id")
    )
    is_exchange_in_scope = F.coalesce(
        ~F.col("stock_exchange_id").isin(list(rules.excluded_exchanges)),
        F.lit(rules.report_unknown_exchange),
    )
    master = get_master_snapshot(tables, as_of)
    missing_conditions = _missing_value_conditions(attributes)
    enriched = with_attributes(
        members, master, attributes, only_with_faults=missing_conditions
    )
    return enriched.where(is_exchange_in_scope & any_missing(list(missing_conditions)))


def _missing_value_conditions(
    attributes: Sequence[Attribute],
) -> dict[Attribute, Column]:
    """Map each required attribute to a condition matching master rows that lack its value."""
    return {
        a: a.is_missing(F.col(a.stored_in))
        for a in attributes
        if a != catalog.HOUSE_SYMBOL
    }


def _has_complete_market_codes(market_codes: DataFrame) -> Column:
    """Check that a row's exchange has at least one market code and no null codes.

    The list of exchanges is small enough to collect to the driver.
    """
    by_exchange = market_codes.groupBy("stock_exchange_id").agg(
        F.every(F.isnotnull("mic")).alias("coded")
    )
    complete_exchanges = (
        by_exchange.where("coded").select("stock_exchange_id").dropna().collect()
    )
    return F.col("stock_exchange_id").isin(
        sorted(exchange for (exchange,) in complete_exchanges)
    )
