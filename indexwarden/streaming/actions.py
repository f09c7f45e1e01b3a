"""Streaming monitors for corporate action files, confirmations and bookings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indexwarden.actions.deliveries import ACTION_KEY
from indexwarden.actions.late import is_imminent
from indexwarden.actions.provider_events import get_confirmations
from indexwarden.functions.dates import (
    day_literal,
    duration_literal,
    seconds_between,
    shift_weekdays,
)
from indexwarden.indexes.membership import get_holdings, get_snapshots, with_client
from indexwarden.operators.frames import cached, union_all
from indexwarden.operators.joins import join_spread, semi_join
from indexwarden.settings import DEFAULTS, OPEN, ActionRules
from indexwarden.sources.action_files import (
    CONFIRMED,
    action_files,
    action_lines,
    filter_valid_lines,
    filter_malformed_lines,
)
from indexwarden.sources.tables import Tables
from indexwarden.storage.versioned import DatePartitioning, VersionedTable
from indexwarden.streaming.change_log import ChangeLog
from indexwarden.streaming.monitor import Monitor, is_new_batch

_ALERTS_SCHEMA = "client_id bigint, action_id bigint, confirmed_on date, security_id bigint, effective_date date"
_DELAYS_SCHEMA = (
    "provider_event_id bigint, confirmed_on date, confirmed_at timestamp_ntz, action_id bigint, "
    "delay_seconds double"
)
_EVENT_DAY_KEY = ("provider_event_id", "confirmed_on")


def action_register_monitor(
    drop_files: DataFrame, folder: str, unit: str = "day"
) -> Monitor:
    """Maintain a register of all actions announced in files and quarantine malformed lines."""
    spark = drop_files.sparkSession
    lines = action_lines(action_files(drop_files))
    register = VersionedTable(
        spark, f"{folder}/register", DatePartitioning("effective_date", unit)
    )
    register.create_if_missing(_extract_announcements(lines).schema)
    quarantine = VersionedTable(spark, f"{folder}/quarantine").create_if_missing(
        lines.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if is_new_batch(quarantine, batch_id):
                quarantine.append(filter_malformed_lines(batch_df), progress=batch_id)
            if is_new_batch(register, batch_id):
                register.merge(
                    _extract_announcements(batch_df),
                    ACTION_KEY,
                    _aggregate_announcements,
                    progress=batch_id,
                )

    return Monitor(folder, lines.writeStream.foreachBatch(process_batch), register.read)


def late_action_monitor(
    updates: DataFrame,
    tables: Tables,
    folder: str,
    rules: ActionRules = DEFAULTS.actions,
    unit: str = "day",
) -> Monitor:
    """Alert once per client, booking and day on short-notice confirmations for index members.

    Each batch reads the bookings and opening members for its dates as of processing time.
    """
    alerts = VersionedTable(
        tables.spark, f"{folder}/late", DatePartitioning("confirmed_on", unit)
    )
    alerts.create_if_missing(StructType.fromDDL(_ALERTS_SCHEMA))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if days := [
            day
            for (day,) in batch_df.select("confirmed_on").dropna().distinct().collect()
        ]:
            batch_alerts = _build_alerts(batch_df, days, tables, rules)
            alerts.append_missing(
                batch_alerts, ["client_id", "action_id", "confirmed_on"]
            )

    confirmed = get_confirmations(updates, rules).select(
        F.col("provider_event_id").alias("provider_action_id"),
        F.col("last_updated_at").cast("date").alias("confirmed_on"),
    )
    return Monitor(
        folder, confirmed.writeStream.foreachBatch(process_batch), alerts.read
    )


def booking_delay_monitor(
    updates: DataFrame,
    bookings: DataFrame,
    folder: str,
    rules: ActionRules = DEFAULTS.actions,
    unit: str = "day",
) -> Monitor:
    """Maintain a left join of confirmations to the bookings made within `booking_hours` of them.

    A stream-stream outer join requires a watermark, which drops late rows and delays the latest
    unmatched ones. Instead, both streams are logged by date, with each booking exploded to every
    confirmation date it could match. Each batch recomputes the matches for its (event, day) keys.
    """
    spark = updates.sparkSession
    tolerance = duration_literal(timedelta(hours=rules.booking_hours))
    confirmed = get_confirmations(updates, rules).select(
        "provider_event_id",
        F.col("last_updated_at").cast("date").alias("confirmed_on"),
        F.col("last_updated_at").alias("confirmed_at"),
    )
    booked_at = F.col("booked_at")
    candidate_days = F.sequence(
        (booked_at - tolerance).cast("date"), (booked_at + tolerance).cast("date")
    )
    booked = bookings.where(F.col("provider_action_id").isNotNull()).select(
        F.col("provider_action_id").alias("provider_event_id"),
        F.explode(candidate_days).alias("confirmed_on"),
        booked_at,
        "action_id",
    )
    event_log = VersionedTable(
        spark, f"{folder}/events", DatePartitioning("confirmed_on", unit)
    )
    delays = ChangeLog(spark, f"{folder}/delays", _DELAYS_SCHEMA, _EVENT_DAY_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(event_log, batch_id):
            event_log.append(batch_df, progress=batch_id)
        logged_events = event_log.read(event_log.partitioning.touched_by(batch_df))
        with cached(get_events_to_match(logged_events, batch_df)) as events:
            # Every confirmation yields a row, matched or not, so no tombstones are needed.
            delays.record(batch_id, None, compute_booking_delays(events, tolerance))

    writer = union_all([confirmed, booked]).writeStream.foreachBatch(process_batch)
    return Monitor(folder, writer, lambda: delays.read().drop("confirmed_on"))


def get_events_to_match(logged_events: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the distinct confirmations and their bookings for the batch's (event, day) keys.

    Most of a booking's candidate days have no confirmation and produce no output. The final join
    uses only event and day as the join key, so downstream matching can reuse its partitioning.
    """
    # Unlike a timestamp_ntz filter, an ID filter is pushed down to skip the other event type.
    is_booking = F.col("action_id").isNotNull()
    booked = logged_events.where(is_booking)
    confirmed = logged_events.where(~is_booking & F.col("confirmed_at").isNotNull())
    changed_keys = semi_join(
        confirmed.select(*_EVENT_DAY_KEY).distinct(), batch_df, *_EVENT_DAY_KEY
    )
    return union_all([confirmed.distinct(), booked]).join(
        changed_keys, list(_EVENT_DAY_KEY)
    )


def compute_booking_delays(events: DataFrame, tolerance: Column) -> DataFrame:
    """Left-join the confirmations from `get_events_to_match` to bookings within `tolerance`."""
    confirmed = events.select(*_EVENT_DAY_KEY, "confirmed_at").dropna()
    booked = events.select(*_EVENT_DAY_KEY, "booked_at", "action_id").dropna()
    confirmed_at = F.col("confirmed_at")
    booked_at = F.col("booked_at")
    delay = seconds_between(confirmed_at, booked_at).alias("delay_seconds")
    matched = (
        join_spread(confirmed, booked, _EVENT_DAY_KEY)
        .where(F.abs(booked_at - confirmed_at) <= tolerance)
        .select(*confirmed.columns, "action_id", delay)
    )
    matched_keys = matched.select(*confirmed.columns).distinct()
    return union_all(
        [matched, confirmed.join(matched_keys, confirmed.columns, "left_anti")]
    )


def _extract_announcements(lines: DataFrame) -> DataFrame:
    file_date = F.col("file_date")
    lines_with_isin = filter_valid_lines(lines).where(F.col("isin").isNotNull())
    return lines_with_isin.select(
        *ACTION_KEY,
        file_date.alias("first_file_date"),
        file_date.alias("last_file_date"),
        F.when(F.col("status") == CONFIRMED, file_date).alias("first_confirmed_date"),
        F.lit(1).cast("bigint").alias("n_lines"),
    )


def _aggregate_announcements(announcements: DataFrame) -> DataFrame:
    return announcements.groupBy(*ACTION_KEY).agg(
        F.min("first_file_date").alias("first_file_date"),
        F.max("last_file_date").alias("last_file_date"),
        F.min("first_confirmed_date").alias("first_confirmed_date"),
        F.sum("n_lines").alias("n_lines"),
    )


def _build_alerts(
    confirmed: DataFrame, days: list[date], tables: Tables, rules: ActionRules
) -> DataFrame:
    """Return imminent bookings confirmed on `days`, joined to the clients holding the security."""
    day = F.col("confirmed_on")
    horizon = shift_weekdays(day_literal(max(days)), rules.horizon_weekdays)
    is_upcoming = F.col("effective_date").between(day_literal(min(days)), horizon)
    matched = tables.booked_actions.where(is_upcoming).join(
        confirmed.distinct(), "provider_action_id"
    )
    opens = with_client(
        tables, get_snapshots(tables, [OPEN]).where(F.col("snapshot_day").isin(days))
    )
    holdings = get_holdings(
        tables, opens, "client_id", F.col("snapshot_day").alias("confirmed_on")
    )
    holders = holdings.select("client_id", day, "security_id").distinct()
    alerts = matched.where(is_imminent(day, rules)).join(
        holders, ["security_id", "confirmed_on"]
    )
    return alerts.select(*StructType.fromDDL(_ALERTS_SCHEMA).names)
