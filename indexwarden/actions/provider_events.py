"""Provider updates to corporate actions and the current event state derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.settings import DEFAULTS, ActionRules
from indexwarden.sources.tables import Tables
from indexwarden.storage.versioned import DatePartitioning, VersionedTable

EVENT_KEY = ("provider_id", "provider_event_id")

# An event's current state is its last update when ordered by these columns.
_UPDATE_ORDER = ("last_updated_at", "status_id", "isin")


def get_confirmations(
    updates: DataFrame, rules: ActionRules = DEFAULTS.actions
) -> DataFrame:
    """Return the primary provider's confirmation updates that have a non-null timestamp."""
    return updates.where(
        (F.col("provider_id") == rules.provider_id)
        & (F.col("status_id") == rules.confirmed_status_id)
        & F.col("last_updated_at").isNotNull()
    )


def get_event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the current-state event table. Unchanged monthly partitions are not rewritten."""
    return VersionedTable(spark, path, DatePartitioning("last_updated_at", "month"))


def upsert_events(
    event_table: VersionedTable,
    updates: DataFrame,
    rules: ActionRules = DEFAULTS.actions,
) -> None:
    """Upsert a batch of updates, keeping each event's latest state and first confirmation time.

    The merge uses only max and min, so it is idempotent and batches can arrive out of order.
    """
    is_confirmed = F.col("status_id") == rules.confirmed_status_id
    changes = updates.withColumn(
        "first_confirmed_at", F.when(is_confirmed, F.col("last_updated_at"))
    )
    columns = [*EVENT_KEY, "isin", "status_id", "last_updated_at", "first_confirmed_at"]

    def get_current_state(df: DataFrame) -> DataFrame:
        first_confirmation = F.min("first_confirmed_at").alias("first_confirmed_at")
        return get_latest_per_key(
            df, EVENT_KEY, _UPDATE_ORDER, first_confirmation
        ).select(*columns)

    event_table.merge(changes.select(*columns), EVENT_KEY, get_current_state)


def find_booking_breaks(
    tables: Tables, rules: ActionRules = DEFAULTS.actions
) -> DataFrame:
    """Return primary provider events whose booking count conflicts with their current status."""
    updates = tables.provider_actions.where(F.col("provider_id") == rules.provider_id)
    events = get_latest_per_key(updates, ["provider_event_id"], _UPDATE_ORDER)
    event_id = F.col("provider_action_id").alias("provider_event_id")
    booking_counts = tables.booked_actions.groupBy(event_id).count()

    n_bookings = F.coalesce("count", F.lit(0))
    is_confirmed = F.col("status_id") == rules.confirmed_status_id
    is_cancelled = F.col("status_id") == rules.cancelled_status_id
    break_type = (
        F.when(is_confirmed & (n_bookings == 0), "not_booked")
        .when(is_confirmed & (n_bookings > 1), "booked_twice")
        .when(is_cancelled & (n_bookings > 0), "cancelled_but_booked")
    )
    return (
        events.join(booking_counts, "provider_event_id", "left")
        .where(break_type.isNotNull())
        .select(
            "provider_event_id",
            "isin",
            "status_id",
            "last_updated_at",
            n_bookings.alias("n_bookings"),
            break_type.alias("problem"),
        )
    )
