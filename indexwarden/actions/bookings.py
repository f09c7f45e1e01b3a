"""Corporate actions booked in the index system."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal, shift_weekdays
from indexwarden.functions.text import is_blank, to_number
from indexwarden.operators.calendar import BusinessCalendar, with_business_days
from indexwarden.operators.graphs import resolve_chains
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import lookup
from indexwarden.settings import DEFAULTS, ActionRules
from indexwarden.sources.static_data import get_holidays
from indexwarden.sources.tables import Tables

AMOUNT_FIELDS = ("gross_distribution_rate", "non_taxable_amount", "pid", "non_pid")


def parse_dividend_amounts() -> list[Column]:
    """Parse each `dividend` amount field as a number, or null if it is not numeric."""
    return [to_number(F.col("dividend")[name]).alias(name) for name in AMOUNT_FIELDS]


def validate_dividends(bookings: DataFrame) -> DataFrame:
    """Parse dividend amounts and list the non-blank fields that fail to parse in `bad_fields`."""
    invalid_fields = [
        F.when(F.col(name).isNull() & ~is_blank(F.col("dividend")[name]), name)
        for name in AMOUNT_FIELDS
    ]
    return (
        bookings.where(F.col("dividend").isNotNull())
        .select("action_id", *parse_dividend_amounts(), "dividend.currency", "dividend")
        .withColumn("bad_fields", F.concat_ws(",", *invalid_fields))
        .drop("dividend")
    )


def with_business_day_offsets(
    tables: Tables, as_of: date, rules: ActionRules = DEFAULTS.actions
) -> DataFrame:
    """Return each booking's T-3 and T+3 business days and the business days until it is effective."""

    def build_offset_columns(
        calendar: BusinessCalendar, day: Column
    ) -> dict[str, Column]:
        return {
            "is_business_day": calendar.is_business_day(day),
            "minus_3": calendar.shift(day, -3),
            "plus_3": calendar.shift(day, 3),
            "previous_weekday": shift_weekdays(day, -1),
            "days_left": calendar.days_between(day_literal(as_of), day),
        }

    bookings = tables.booked_actions.select("action_id", "effective_date")
    holidays = get_holidays(tables.static_data, rules.calendar_id)
    dates = bookings.select("effective_date").distinct()
    offsets = with_business_days(
        dates, "effective_date", holidays, build_offset_columns
    )
    return lookup(bookings, offsets, ["effective_date"]).select(
        "action_id", *offsets.columns
    )


def get_latest_acquisitions(bookings: DataFrame) -> DataFrame:
    """Return each security's latest acquisition by another security, ignoring undated bookings."""
    acquisitions = bookings.where(
        F.col("effective_date").isNotNull()
        & (F.col("successor_id") != F.col("security_id"))
    )
    return get_latest_per_key(
        acquisitions,
        keys=["security_id"],
        order=["effective_date", "action_id", "successor_id"],
    )


def resolve_final_successors(bookings: DataFrame) -> DataFrame:
    """Return the direct and final successor of each acquired security."""
    return resolve_chains(
        get_latest_acquisitions(bookings), "security_id", "successor_id"
    )
