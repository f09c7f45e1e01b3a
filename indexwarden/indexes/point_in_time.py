"""Point-in-time joins and checks of historical index members against master data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.logic import any_of, is_true
from indexwarden.indexes.membership import get_members, get_snapshots, with_client
from indexwarden.master import catalog
from indexwarden.operators.attributes import Attribute, filter_by_attributes
from indexwarden.operators.day_joins import join_by_day
from indexwarden.operators.frames import union_all
from indexwarden.operators.joins import join_null_safe, lookup
from indexwarden.operators.validity import aggregate_as_of_days, valid_on
from indexwarden.settings import OPEN
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize

SCORECARD_ATTRIBUTES = (
    catalog.ISIN,
    catalog.NAME,
    catalog.COUNTRY,
    catalog.RIC,
    catalog.NON_BLANK_SEDOL,
    catalog.EXCHANGE_TICKER,
)


def constituent_history(tables: Tables, day: date | None = None) -> DataFrame:
    """Return every member row with the ISIN and RIC valid on its snapshot day.

    If several values are valid, the one with the latest `valid_from` is used. Both identifiers are
    looked up per distinct listing and day, so the members are joined only once. That join leaves
    the output clustered by day. If `day` is given, only that day's snapshots are read.
    """
    members = get_members(
        tables, get_snapshots(tables, day=day), "snapshot_day"
    ).select(
        "timespan_id",
        "snapshot_day",
        "config_id",
        "security_id",
        "listing_id",
        "fraction",
    )
    join_keys = ["listing_id", "security_id"]
    key_counts = materialize(
        members.groupBy(*join_keys, "snapshot_day").count(), "held-listings"
    )
    enriched = key_counts.drop("count")
    for attribute in (catalog.ISIN, catalog.RIC):
        periods = attribute.rows(
            tables.master_attributes, "valid_from", "valid_to"
        ).dropna()
        latest_value = F.max(F.struct("valid_from", attribute.column))[attribute.column]
        daily_values = aggregate_as_of_days(
            key_counts,
            periods,
            attribute.key,
            "snapshot_day",
            latest_value.alias(attribute.column),
        )
        enriched = lookup(enriched, daily_values, [attribute.key, "snapshot_day"])
    return join_by_day(members, enriched, join_keys, "snapshot_day", counts=key_counts)


def find_missing_attributes_by_day(
    df: DataFrame, master: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Find the distinct (entity, `snapshot_day`) pairs that are missing any of the attributes.

    All attributes must share an entity type. Each gets a boolean column, named after it, that is
    true when the attribute is missing.
    """
    key = attributes[0].key
    names = [attribute.name for attribute in attributes]
    periods = filter_by_attributes(master, attributes).select(
        F.col("entity_id").alias(key),
        "valid_from",
        "valid_to",
        *[
            (a.matches() & ~a.is_missing(F.col(a.stored_in))).alias(a.name)
            for a in attributes
        ],
    )
    presence_flags = [F.bool_or(name).alias(name) for name in names]
    return (
        aggregate_as_of_days(df, periods, key, "snapshot_day", *presence_flags)
        .withColumns({name: ~is_true(F.col(name)) for name in names})
        .where(any_of(map(F.col, names)))
    )


def completeness_scorecard(tables: Tables) -> DataFrame:
    """Count the Open snapshot members missing each key identifier, per client and day."""
    opens = with_client(
        tables, get_snapshots(tables, [OPEN]).where(F.col("snapshot_day").isNotNull())
    )
    member_rows = get_members(tables, opens, "client_id", "snapshot_day").select(
        "client_id", "snapshot_day", "security_id", "listing_id"
    )
    members = materialize(member_rows.distinct(), "client-members")
    flagged = members
    for key in ("security_id", "listing_id"):
        entity_attrs = [
            attribute for attribute in SCORECARD_ATTRIBUTES if attribute.key == key
        ]
        missing = find_missing_attributes_by_day(
            members, tables.master_attributes, entity_attrs
        )
        missing_lookup = materialize(missing, "missing-attributes")
        flagged = join_null_safe(flagged, missing_lookup, [key, "snapshot_day"], "left")

    names = [attribute.name for attribute in SCORECARD_ATTRIBUTES]
    return (
        flagged.groupBy("client_id", "snapshot_day")
        .agg(
            F.count("*").alias("n_members"),
            *[F.count_if(name).alias(name) for name in names],
        )
        .unpivot(
            ["client_id", "snapshot_day", "n_members"], names, "attribute", "n_missing"
        )
        .select(
            "client_id",
            "snapshot_day",
            "attribute",
            "n_members",
            "n_missing",
            (1 - F.col("n_missing") / F.col("n_members")).alias("complete_share"),
        )
    )


def find_master_mismatches(tables: Tables) -> DataFrame:
    """Find listings calculated with a security or exchange that differs from the master data.

    Each distinct (listing, day, security, exchange) key is validated once. Only the few mismatches
    are then joined back to the members to identify the affected timespans.
    """
    snapshots = get_snapshots(tables).where(F.col("snapshot_day").isNotNull())
    members = get_members(tables, snapshots, "snapshot_day")
    key_cols = ["listing_id", "snapshot_day", "security_id", "stock_exchange_id"]
    listings = tables.listings.select(
        "listing_id", F.col("security_id").alias("master_security")
    )
    member_keys = members.select(*key_cols).distinct().join(listings, "listing_id")

    wrong_security = member_keys.where(F.col("security_id") != F.col("master_security"))
    wrong_exchange = _find_exchange_mismatches(member_keys, tables.master_attributes)
    mismatches = union_all(
        df.select(
            *key_cols, F.lit(field).alias("field"), F.col(field).alias("member_value")
        )
        for field, df in (
            ("security_id", wrong_security),
            ("stock_exchange_id", wrong_exchange),
        )
    )
    return (
        join_null_safe(members, materialize(mismatches, "wrong-uses"), key_cols)
        .groupBy("listing_id", "field", "member_value")
        .agg(
            F.count_distinct("timespan_id").alias("n_timespans"),
            F.min("snapshot_day").alias("first_day"),
            F.max("snapshot_day").alias("last_day"),
        )
    )


def _find_exchange_mismatches(member_keys: DataFrame, master: DataFrame) -> DataFrame:
    """Find rows where the master has exchanges for that listing and day, but none match."""
    exchanges = (
        catalog.STOCK_EXCHANGE_ID.values(master, "valid_from", "valid_to")
        .dropna()
        .toDF("master_listing", "master_exchange", "valid_from", "valid_to")
    )
    as_of_match = (F.col("listing_id") == F.col("master_listing")) & valid_on(
        F.col("snapshot_day")
    )
    exchange_match = as_of_match & (
        F.col("stock_exchange_id") == F.col("master_exchange")
    )
    return (
        member_keys.where(F.col("stock_exchange_id").isNotNull())
        .join(exchanges, exchange_match, "left_anti")
        .join(exchanges, as_of_match, "left_semi")
    )
