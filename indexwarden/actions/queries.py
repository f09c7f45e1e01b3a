"""Corporate action queries that run against a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.actions import (
    bookings,
    deliveries,
    late,
    matching,
    notices,
    provider_events,
)
from indexwarden.functions.dates import time_literal
from indexwarden.functions.logic import is_true
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.action_files import (
    action_files,
    action_lines,
    filter_valid_lines,
)
from indexwarden.sources.drop_folder import restore_drop_folder
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder, new_scratch_path


def action_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore and ingest the archived action files, quarantining malformed lines."""
    drop_dir = new_scratch_path(spark, "drop")
    restore_drop_folder(
        action_files(Tables.from_folder(spark, data_dir).drop_files), drop_dir
    )
    return deliveries.load_drop_folder(
        spark, drop_dir, resolve_output_folder(spark, out_dir)
    )


def action_file_delivery_check(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that each feed delivered a file of at least the minimum size on every weekday."""
    drop_files = Tables.from_folder(spark, data_dir).drop_files
    return deliveries.get_delivery_statuses(drop_files, as_of, settings.actions)


def action_file_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each action file against the previous file from the same feed."""
    return deliveries.diff_consecutive_files(
        Tables.from_folder(spark, data_dir).drop_files
    )


def action_notices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List confirmed mergers, takeovers and delistings in the latest files, with notice dates."""
    tables = Tables.from_folder(spark, data_dir)
    lines = notices.get_latest_file_lines(tables.drop_files, as_of)
    return notices.notices(lines, tables.static_data, as_of, settings.actions)


def notice_recipients(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the recipients of each pending notice: clients whose indexes hold the security."""
    all_notices = action_notices(spark, data_dir, as_of, settings)
    return notices.get_notice_recipients(
        all_notices, Tables.from_folder(spark, data_dir), as_of
    )


def late_actions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List imminent actions confirmed on or after `as_of` for the client's index members."""
    return late.late_actions(Tables.from_folder(spark, data_dir), as_of, settings)


def action_file_vs_booked(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check that each confirmed action in the latest files is booked for the same date."""
    tables = Tables.from_folder(spark, data_dir)
    return matching.match_bookings(
        notices.get_latest_file_lines(tables.drop_files, as_of), tables, as_of
    )


def fuzzy_constituent_match(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fuzzy-match action lines without an ISIN to securities by name."""
    tables = Tables.from_folder(spark, data_dir)
    lines = filter_valid_lines(action_lines(action_files(tables.drop_files)))
    return matching.fuzzy_match_securities(lines, tables, as_of)


def business_day_offsets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each booking's notice date, follow-up date and remaining business days."""
    tables = Tables.from_folder(spark, data_dir)
    return bookings.with_business_day_offsets(tables, as_of, settings.actions)


def dividend_amount_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amounts of all booked dividends and flag non-numeric fields."""
    return bookings.validate_dividends(
        Tables.from_folder(spark, data_dir).booked_actions
    )


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each acquired security to its final successor and flag cycles."""
    return bookings.resolve_final_successors(
        Tables.from_folder(spark, data_dir).booked_actions
    )


def provider_booking_breaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find events that are confirmed but not booked, double-booked, or cancelled but booked."""
    return provider_events.find_booking_breaks(
        Tables.from_folder(spark, data_dir), settings.actions
    )


def provider_action_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the event table by upserting the backlog, then current-day updates, then the rest."""
    updates = Tables.from_folder(spark, data_dir).provider_actions
    event_table = provider_events.get_event_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/provider_events"
    )
    is_backlog = F.col("last_updated_at") < time_literal(as_of - timedelta(days=1))
    is_current = F.col("last_updated_at") >= time_literal(as_of)
    for batch_filter in (is_backlog, is_current, ~is_true(is_backlog | is_current)):
        provider_events.upsert_events(
            event_table, updates.where(batch_filter), settings.actions
        )
    return event_table.read()
