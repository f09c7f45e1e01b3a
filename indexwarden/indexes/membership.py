"""Helpers for selecting snapshots and their members, used by most checks.

Timespans are always filtered first, so only the matching member rows are shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.operators.joins import join_selected_keys
from indexwarden.settings import LIVE_TYPES, OPEN
from indexwarden.sources.tables import Tables

MEMBERSHIP_TABLES = ("index_variations", "index_timespans", "timespan_members")


def get_snapshots(
    tables: Tables, types: Sequence[str] = (), day: date | None = None
) -> DataFrame:
    """Return timespans with their `snapshot_day`, optionally filtered by type and day."""
    timespans = tables.index_timespans.withColumnRenamed("valid_from", "snapshot_day")
    if types:
        timespans = timespans.where(F.col("type").isin(*types))
    if day:
        timespans = timespans.where(F.col("snapshot_day") == day_literal(day))
    return timespans


def with_client(
    tables: Tables, timespans: DataFrame, client_ids: Sequence[int] | None = None
) -> DataFrame:
    """Add client columns to timespans and filter to `client_ids` (default: any non-null client)."""
    client = F.col("client_id")
    client_filter = (
        client.isNotNull() if client_ids is None else client.isin(list(client_ids))
    )
    variations = tables.index_variations.where(client_filter)
    return timespans.join(
        variations.select("variation_id", client, "client_name"), "variation_id"
    )


def get_members(
    tables: Tables, timespans: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the member rows for `timespans`, joined with the given timespan columns."""
    selected_timespans = timespans.select("timespan_id", *columns)
    return join_selected_keys(
        tables.timespan_members, selected_timespans, "timespan_id"
    )


def get_holdings(
    tables: Tables, timespans: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the rows from `get_members` that have a non-zero weight."""
    return get_members(tables, timespans, *columns).where(F.col("fraction") != 0)


def get_client_securities(
    tables: Tables, as_of: date, client_id: int, types: Sequence[str] = LIVE_TYPES
) -> DataFrame:
    """Return the distinct securities with non-zero weight in a client's snapshots on `as_of`."""
    timespans = with_client(tables, get_snapshots(tables, types, as_of), [client_id])
    return get_holdings(tables, timespans).select("security_id").dropna().distinct()


def get_client_universes(tables: Tables, as_of: date) -> DataFrame:
    """Return the securities each client holds on `as_of`, with listing and variation counts."""
    timespans = with_client(tables, get_snapshots(tables, LIVE_TYPES, as_of))
    in_open = (F.col("type") == OPEN).alias("in_open")
    return (
        get_holdings(tables, timespans, "client_id", "variation_id", in_open)
        .where(F.col("security_id").isNotNull())
        .groupBy("client_id", "security_id")
        .agg(
            F.count_distinct("listing_id").alias("n_listings"),
            F.count_distinct("variation_id").alias("n_variations"),
            F.bool_or("in_open").alias("in_open"),
        )
    )


def get_latest_snapshots(timespans: DataFrame) -> DataFrame:
    """Return the latest `timespan_id` per variation, day and type from `get_snapshots` output."""
    return (
        timespans.where(
            F.col("variation_id").isNotNull() & F.col("snapshot_day").isNotNull()
        )
        .groupBy("variation_id", "snapshot_day", "type")
        .agg(F.max("timespan_id").alias("timespan_id"))
    )
