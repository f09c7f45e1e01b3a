"""Cross-source consistency checks for symbols and names. Nulls always count as mismatches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.day_checks.completeness import get_in_scope_listings
from indexwarden.functions.text import TEXT_NORMALIZERS, texts_match
from indexwarden.indexes.membership import (
    get_client_securities,
    get_holdings,
    get_snapshots,
)
from indexwarden.master.catalog import ISIN, PROVIDER_SYMBOL, RIC
from indexwarden.master.names import get_security_and_house_names
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.attributes import filter_by_attributes
from indexwarden.operators.grouping import find_duplicate_keys
from indexwarden.operators.joins import join_spread, lookup, semi_join
from indexwarden.operators.validity import ends_after
from indexwarden.settings import DEFAULTS, OPEN, Settings
from indexwarden.sources.tables import Tables


def ric_symbol_mismatch(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 12: find held stocks whose RIC differs from their symbol at the RIC pricing source."""
    rules = settings.identifiers
    master = get_master_snapshot(tables, as_of)
    rics = RIC.values(
        master, "provider_query_id", F.col("valid_from").alias("ric_valid_from")
    )
    symbols = PROVIDER_SYMBOL.from_source(rules.ric_source).values(
        master, F.col("valid_from").alias("symbol_valid_from")
    )
    is_match = texts_match(F.col("ric"), F.col("symbol"), rules.symbol_comparison)
    # Start from held listings to avoid joining RICs to symbols for any other listing.
    return (
        _get_held_listings(tables, as_of)
        .transform(join_spread, rics, ["listing_id"])
        .transform(join_spread, symbols, ["listing_id"])
        .where(~is_match)
        .transform(
            join_spread, _get_in_scope_isins(tables, as_of, settings), ["security_id"]
        )
        .select("security_id", "isin", *rics.columns, "symbol", "symbol_valid_from")
    )


def listings_with_symbol_mismatch(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the listings that fail check 12, without joining every RIC to every symbol.

    A listing with both a RIC and a symbol fails unless all normalized values are non-null and equal.
    """
    rules = settings.identifiers
    normalized = TEXT_NORMALIZERS[rules.symbol_comparison](F.col("string_value"))
    has_ric_and_symbol = F.min("name") != F.max("name")
    has_mismatch = F.bool_or(normalized.isNull()) | (
        F.min(normalized) != F.max(normalized)
    )
    mismatched_listings = (
        filter_by_attributes(
            get_master_snapshot(tables, as_of),
            [RIC, PROVIDER_SYMBOL.from_source(rules.ric_source)],
        )
        .groupBy(F.col("entity_id").alias("listing_id"))
        .agg((has_ric_and_symbol & has_mismatch).alias("disagrees"))
        .where("disagrees")
    )
    return (
        _get_held_listings(tables, as_of)
        .transform(lookup, mismatched_listings, ["listing_id"], "left_semi")
        .transform(
            semi_join, _get_in_scope_isins(tables, as_of, settings), "security_id"
        )
    )


def security_name_mismatch(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 14: find client-held stocks whose names differ between two sources, ignoring case."""
    rules = settings.identifiers
    names, house_names = get_security_and_house_names(
        tables.master_attributes, as_of, rules
    )
    is_match = texts_match(
        F.col("security_name"), F.col("house_name"), rules.name_comparison
    )
    return (
        get_client_securities(
            tables, as_of, settings.client_id, rules.name_snapshot_types
        )
        .transform(join_spread, names, ["security_id"])
        .transform(join_spread, house_names, ["security_id"])
        .where(~is_match)
        .transform(
            join_spread, _get_in_scope_isins(tables, as_of, settings), ["security_id"]
        )
        .select("security_id", "isin", "security_name", "house_name")
    )


def duplicate_provider_symbols(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check 15: find duplicate symbols among the terminal source's unexpired rows."""
    symbol_attribute = PROVIDER_SYMBOL.from_source(settings.identifiers.terminal_source)
    return find_duplicate_keys(
        symbol_attribute.rows(tables.master_attributes.where(ends_after(as_of))),
        ["symbol"],
    )


def _get_held_listings(tables: Tables, as_of: date) -> DataFrame:
    holdings = get_holdings(tables, get_snapshots(tables, [OPEN], as_of))
    return holdings.select("security_id", "listing_id").distinct()


def _get_in_scope_isins(tables: Tables, as_of: date, settings: Settings) -> DataFrame:
    isins = ISIN.values(get_master_snapshot(tables, as_of))
    return semi_join(isins, get_in_scope_listings(tables, settings), "security_id")
