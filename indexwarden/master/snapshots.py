"""Point-in-time snapshots of the security master."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.functions.logic import is_true
from indexwarden.master import catalog
from indexwarden.operators.attributes import with_attributes
from indexwarden.operators.joins import join_null_safe
from indexwarden.operators.validity import ends_on_or_after, ends_after, valid_on
from indexwarden.sources.static_data import get_market_codes
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize

SECURITY_ATTRIBUTES = (
    catalog.ISIN,
    catalog.NAME,
    catalog.HOUSE_NAME,
    catalog.COUNTRY,
    catalog.ECONOMY_ID,
    catalog.ECONOMY_NAME,
    catalog.INDUSTRY_CODE,
)


def get_master_snapshot(tables: Tables, as_of: date) -> DataFrame:
    """Return the master rows valid on `as_of`."""
    return tables.master_attributes.where(valid_on(as_of))


def get_unexpired_attributes(master: DataFrame, as_of: date) -> DataFrame:
    """Return master rows that do not end before `as_of`, with validity flags for the daily checks.

    `in_force` marks rows that have started; `outlasts_day` marks rows that extend past `as_of`.
    """
    return master.where(ends_on_or_after(as_of)).withColumns(
        {"in_force": is_true(valid_on(as_of)), "outlasts_day": ends_after(as_of)}
    )


def pivot_security_attributes(tables: Tables, as_of: date) -> DataFrame:
    """Pivot security attributes into columns; conflicting values produce `n_combinations` rows."""
    securities = tables.listings.select("security_id").distinct()
    master = get_master_snapshot(tables, as_of)
    return with_attributes(
        securities, master, SECURITY_ATTRIBUTES, count_as="n_combinations"
    )


def resolve_listing_exchanges(tables: Tables, as_of: date) -> DataFrame:
    """Look up each listing's exchanges and market codes, reporting missing mappings in `state`."""
    exchanges = catalog.STOCK_EXCHANGE_ID.values(get_master_snapshot(tables, as_of))
    state = (
        F.when(F.col("stock_exchange_id").isNull(), "no_exchange")
        .when(F.col("mic").isNull(), "no_mic")
        .otherwise("ok")
    )
    return (
        tables.listings.join(exchanges, "listing_id", "left")
        .join(get_market_codes(tables.static_data, as_of), "stock_exchange_id", "left")
        .select("listing_id", "stock_exchange_id", "mic", state.alias("state"))
    )


def find_daily_changes(master: DataFrame, as_of: date) -> DataFrame:
    """Return the series whose set of valid values differs between `as_of` and the previous day."""
    previous_day = as_of - timedelta(days=1)
    rows = master.select(
        *catalog.SERIES_KEY,
        "valid_from",
        "valid_to",
        catalog.value_as_text().alias("value"),
        valid_on(previous_day).alias("was_valid"),
        valid_on(as_of).alias("is_valid"),
    ).where(F.col("value").isNotNull() & (F.col("was_valid") | F.col("is_valid")))

    # Collect values only for the few series with a period boundary between the two days.
    boundary_rows = rows.where(
        (F.col("valid_to") == day_literal(previous_day))
        | (F.col("valid_from") == day_literal(as_of))
    )
    candidate_keys = materialize(
        boundary_rows.select(*catalog.SERIES_KEY).distinct(), "turning-series"
    )
    candidate_rows = join_null_safe(
        rows, candidate_keys, catalog.SERIES_KEY, "left_semi"
    )
    value_sets = candidate_rows.groupBy(*catalog.SERIES_KEY).agg(
        F.sort_array(F.collect_set(F.when(F.col("was_valid"), F.col("value")))).alias(
            "old_values"
        ),
        F.sort_array(F.collect_set(F.when(F.col("is_valid"), F.col("value")))).alias(
            "new_values"
        ),
    )
    change_type = (
        F.when(F.size("old_values") == 0, "added")
        .when(F.size("new_values") == 0, "removed")
        .otherwise("changed")
    )
    return value_sets.where(F.col("old_values") != F.col("new_values")).select(
        *catalog.SERIES_KEY, change_type.alias("change"), "old_values", "new_values"
    )
