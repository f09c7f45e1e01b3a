"""Client impact analysis of the daily findings, used to prioritize repairs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.day_checks import consistency, pricing
from indexwarden.indexes.membership import get_holdings, get_snapshots, with_client
from indexwarden.operators.frames import union_all
from indexwarden.settings import DEFAULTS, OPEN, Settings
from indexwarden.sources.tables import Tables

LISTING_CHECKS = {
    "missing_realtime_symbol": pricing.members_without_symbol,
    "missing_currency_override": pricing.listings_without_override,
    "ric_symbol_mismatch": consistency.listings_with_symbol_mismatch,
}


def findings_by_client(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the flagged listings held and the variations affected, per client and check.

    `top_listing_id` is the flagged listing held by the most variations.
    """
    flagged_listings = union_all(
        check(tables, as_of, settings).select(
            "listing_id", F.lit(name).alias("check_name")
        )
        for name, check in LISTING_CHECKS.items()
    ).distinct()
    open_snapshots = with_client(tables, get_snapshots(tables, [OPEN], as_of))
    group_keys = ["client_id", "check_name"]
    affected_holdings = (
        get_holdings(tables, open_snapshots, "client_id", "variation_id")
        .join(flagged_listings, "listing_id")
        .select(*group_keys, "listing_id", "variation_id")
        .distinct()
    )
    listing_and_variation_counts = affected_holdings.groupingSets(
        [[*group_keys, "listing_id"], [*group_keys, "variation_id"]],
        *affected_holdings.columns
    ).count()
    listing_id = F.col("listing_id")
    listing_sort_key = F.when(
        listing_id.isNotNull(), F.struct(-F.col("count"), listing_id)
    )
    return listing_and_variation_counts.groupBy(*group_keys).agg(
        F.count("listing_id").alias("n_listings"),
        F.count("variation_id").alias("n_variations"),
        F.min(listing_sort_key)["listing_id"].alias("top_listing_id"),
    )
