"""Client notices for mergers, takeovers and delistings, due a few business days in advance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import add_weekdays, day_literal
from indexwarden.functions.text import contains_any
from indexwarden.indexes.membership import get_holdings, get_snapshots, with_client
from indexwarden.master.catalog import ISIN
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.calendar import with_business_days
from indexwarden.operators.joins import join_spread
from indexwarden.settings import DEFAULTS, OPEN, ActionRules
from indexwarden.sources.action_files import (
    CONFIRMED,
    action_files,
    action_lines,
    filter_valid_lines,
)
from indexwarden.sources.static_data import get_holidays
from indexwarden.sources.tables import Tables


def last_file_date(as_of: date) -> date:
    """Return the latest expected file date: the weekday before `as_of`, even if it is a holiday."""
    return add_weekdays(as_of, -1)


def get_latest_file_lines(drop_files: DataFrame, as_of: date) -> DataFrame:
    """Return the valid lines from every feed's file for `last_file_date`."""
    return filter_valid_lines(
        action_lines(action_files(drop_files, last_file_date(as_of)))
    )


def notices(
    lines: DataFrame,
    static_data: DataFrame,
    as_of: date,
    rules: ActionRules = DEFAULTS.actions,
) -> DataFrame:
    """Return the distinct confirmed actions in `lines` that require a notice, with its due date.

    Only holidays within `calendar_reach_weekdays` of the file date are considered.
    """
    needs_notice = contains_any(
        F.col("action_type"), rules.notice_types
    ) | contains_any(F.col("action_category"), rules.notice_categories)
    actions = (
        lines.where((F.col("status") == CONFIRMED) & needs_notice)
        .select("isin", "ric", "constituent_name", "action_type", "effective_date")
        .distinct()
    )
    start_date, end_date = (
        day_literal(
            add_weekdays(
                last_file_date(as_of), direction * rules.calendar_reach_weekdays
            )
        )
        for direction in (-1, 1)
    )
    with_notice_date = with_business_days(
        actions,
        "effective_date",
        get_holidays(static_data, rules.calendar_id).where(
            F.col("holiday").between(start_date, end_date)
        ),
        lambda calendar, day: {
            "notice_date": calendar.shift(day, -rules.notice_business_days)
        },
    )
    due_today = F.when(F.col("notice_date") == day_literal(as_of), "Yes").otherwise(
        "No"
    )
    return with_notice_date.withColumn("send_notice_today", due_today)


def get_notice_recipients(
    all_notices: DataFrame, tables: Tables, as_of: date
) -> DataFrame:
    """Return the clients holding the security for each notice due on or after `as_of`.

    `n_variations` counts the client's variations that held the security at the open. Securities are
    matched by ISIN only, so a notice without an ISIN has no recipients and must be traced manually.
    """
    pending_notices = (
        all_notices.where(F.col("notice_date") >= day_literal(as_of))
        .select("isin", "action_type", "effective_date", "notice_date")
        .distinct()
    )
    open_snapshots = with_client(tables, get_snapshots(tables, [OPEN], as_of))
    holders = (
        get_holdings(tables, open_snapshots, "client_id", "variation_id")
        .groupBy("client_id", "security_id")
        .agg(F.count_distinct("variation_id").alias("n_variations"))
    )
    return (
        join_spread(
            pending_notices, ISIN.values(get_master_snapshot(tables, as_of)), ["isin"]
        )
        .join(holders, "security_id")
        .select("client_id", "security_id", *pending_notices.columns, "n_variations")
    )
