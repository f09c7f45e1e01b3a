"""Index weight changes and exposure to corporate actions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.actions.bookings import get_latest_acquisitions
from indexwarden.functions.dates import add_weekdays, day_literal, shift_weekdays
from indexwarden.functions.logic import is_distinct_from, is_true
from indexwarden.indexes.membership import (
    get_latest_snapshots,
    get_holdings,
    get_snapshots,
)
from indexwarden.operators.frames import spread
from indexwarden.operators.joins import lookup
from indexwarden.settings import CLOSE, DEFAULTS, OPEN, ActionRules
from indexwarden.sources.tables import Tables


def compute_overnight_changes(tables: Tables) -> DataFrame:
    """Return the listings added, removed or reweighted between a Close and the next Open.

    Both timespans in a Close/Open pair are keyed by the Open's day, so all pairs are compared in a
    single aggregation over one scan of the members.
    """
    closes = get_latest_snapshots(get_snapshots(tables, [CLOSE])).select(
        "variation_id",
        F.col("snapshot_day").alias("close_day"),
        F.col("timespan_id").alias("close_id"),
    )
    pair_ids = F.create_map(F.lit(True), "timespan_id", F.lit(False), "close_id")
    paired_snapshots = (
        get_latest_snapshots(get_snapshots(tables, [OPEN]))
        .withColumn("close_day", shift_weekdays(F.col("snapshot_day"), -1))
        .join(closes, ["variation_id", "close_day"])
        .select(
            "variation_id",
            "snapshot_day",
            F.explode(pair_ids).alias("at_open", "timespan_id"),
        )
    )
    close_weight = F.col("close_fraction")
    open_weight = F.col("open_fraction")
    change = F.when(close_weight.isNull(), "added").when(
        open_weight.isNull(), "removed"
    )
    keys = ["variation_id", "snapshot_day", "listing_id"]
    return (
        get_holdings(
            tables, paired_snapshots, "variation_id", "snapshot_day", "at_open"
        )
        .transform(spread, *keys)
        .groupBy(*keys)
        .agg(
            F.max(F.when(~F.col("at_open"), F.col("fraction"))).alias("close_fraction"),
            F.max(F.when(F.col("at_open"), F.col("fraction"))).alias("open_fraction"),
        )
        .where(is_distinct_from(close_weight, open_weight))
        .select(
            *keys,
            change.otherwise("reweighted").alias("change"),
            close_weight,
            open_weight
        )
    )


def compute_action_exposure(
    tables: Tables, as_of: date, rules: ActionRules = DEFAULTS.actions
) -> DataFrame:
    """Compute the share of each variation's opening weight affected by upcoming booked actions.

    Uses absolute weights, so short positions add to the exposure instead of offsetting it.
    """
    horizon = add_weekdays(as_of, rules.horizon_weekdays)
    is_upcoming = F.col("effective_date").between(
        day_literal(as_of), day_literal(horizon)
    )
    affected_securities = (
        tables.booked_actions.where(is_upcoming).select("security_id").distinct()
    )
    opens = get_latest_snapshots(get_snapshots(tables, [OPEN], as_of))
    holdings = get_holdings(tables, opens, "variation_id")
    listings = (
        lookup(
            holdings,
            affected_securities.withColumn("affected", F.lit(True)),
            ["security_id"],
        )
        .groupBy("variation_id", "timespan_id", "listing_id")
        .agg(
            F.max(F.abs("fraction")).alias("weight"),
            F.bool_or(is_true(F.col("affected"))).alias("affected"),
        )
    )
    affected_weight = F.sum(F.when(F.col("affected"), F.col("weight")).otherwise(0.0))
    return listings.groupBy("variation_id", "timespan_id").agg(
        F.count("*").alias("n_listings"),
        F.count_if("affected").alias("n_affected"),
        (affected_weight / F.sum("weight")).alias("affected_share"),
    )


def find_acquired_members(tables: Tables, as_of: date) -> DataFrame:
    """Find securities acquired before `as_of` that still have a non-zero opening weight.

    Each row includes the latest acquisition and the number of variations holding the security.
    """
    acquisitions = get_latest_acquisitions(
        tables.booked_actions.where(F.col("effective_date") < day_literal(as_of))
    )
    variation_counts = (
        get_holdings(
            tables,
            get_latest_snapshots(get_snapshots(tables, [OPEN], as_of)),
            "variation_id",
        )
        .groupBy("security_id")
        .agg(F.count_distinct("variation_id").alias("n_variations"))
    )
    days_overdue = F.datediff(day_literal(as_of), "effective_date")
    return acquisitions.join(variation_counts, "security_id").withColumn(
        "days_overdue", days_overdue
    )
