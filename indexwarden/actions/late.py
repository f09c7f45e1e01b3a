"""Late actions: confirmed after the daily file was sent and effective within the next few days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.actions.bookings import parse_dividend_amounts
from indexwarden.actions.provider_events import get_confirmations
from indexwarden.functions.dates import (
    day_literal,
    is_weekday,
    shift_weekdays,
    time_literal,
)
from indexwarden.indexes.membership import get_client_securities
from indexwarden.master.catalog import ISIN, NAME
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import join_null_safe, lookup, semi_join
from indexwarden.settings import DEFAULTS, OPEN, ActionRules, Settings
from indexwarden.sources.tables import Tables


def is_imminent(confirmed_on: Column, rules: ActionRules) -> Column:
    """Check that `confirmed_on` is a weekday and `effective_date` falls within its horizon."""
    horizon_end = shift_weekdays(confirmed_on, rules.horizon_weekdays)
    return is_weekday(confirmed_on) & F.col("effective_date").between(
        confirmed_on, horizon_end
    )


def late_actions(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return imminent bookings confirmed on or after `as_of` for ISINs the client held at the open.

    Rows are deduplicated by ISIN, action name and effective date, keeping the latest confirmation
    and breaking ties by the highest `action_id`.
    """
    master = get_master_snapshot(tables, as_of)
    isins = ISIN.values(master).dropna()
    held_securities = get_client_securities(tables, as_of, settings.client_id, [OPEN])
    names = (
        NAME.rows(master)
        .groupBy("security_id")
        .agg(F.min(NAME.column).alias(NAME.column))
    )
    confirmations = (
        get_confirmations(tables.provider_actions, settings.actions)
        .where(F.col("last_updated_at") >= time_literal(as_of))
        .groupBy("isin", F.col("provider_event_id").alias("provider_action_id"))
        .agg(F.max("last_updated_at").alias("last_updated_at"))
    )
    imminent_bookings = tables.booked_actions.where(
        is_imminent(day_literal(as_of), settings.actions)
    )
    matches = (
        _with_confirmed_isins(imminent_bookings, confirmations, isins)
        .transform(semi_join, isins.join(held_securities, "security_id"), "isin")
        .transform(lookup, names, ["security_id"], "inner")
    )
    deduplicated = get_latest_per_key(
        matches,
        keys=["isin", "action_name", "effective_date"],
        order=["last_updated_at", "action_id", "security_name", "dividend"],
    )
    return deduplicated.select(
        "isin",
        "security_name",
        "action_name",
        "effective_date",
        *parse_dividend_amounts(),
        "dividend.currency",
        "last_updated_at",
    ).withColumnRenamed("gross_distribution_rate", "gross_amount")


def client_report(actions: DataFrame) -> DataFrame:
    """Format `late_actions` for the client: drop the update time and sort by effective date."""
    return actions.drop("last_updated_at").orderBy(
        "effective_date", "isin", "action_name"
    )


def _with_confirmed_isins(
    bookings: DataFrame, confirmations: DataFrame, isins: DataFrame
) -> DataFrame:
    """Join each booking to the ISINs that match both its security and its event's confirmations.

    Most events have a single ISIN, which is used directly as a join key. Only the rest are joined
    to all of the security's ISINs, which avoids join fan-out on skewed securities or events.
    """
    sole_isin = F.when(F.count("*") == 1, F.min("isin")).alias("sole_isin")
    events = confirmations.groupBy("provider_action_id").agg(sole_isin)
    candidate_isins = isins.withColumn(
        "sole_isin", F.explode(F.array("isin", F.lit(None)))
    )
    return (
        lookup(bookings, events, ["provider_action_id"], "inner")
        .transform(join_null_safe, candidate_isins, ["security_id", "sole_isin"])
        .transform(lookup, confirmations, ["isin", "provider_action_id"], "inner")
    )
