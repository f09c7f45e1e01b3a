"""Business-day arithmetic: Monday to Friday, excluding a list of holidays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import (
    is_weekday,
    from_weekday_ordinal,
    to_weekday_ordinal,
)
from indexwarden.functions.logic import let
from indexwarden.operators.frames import with_column_evaluated_once


class BusinessCalendar:
    """Closed-form business-day expressions with no limit on the date range."""

    def __init__(self, holiday_ordinals: Column):
        """`holiday_ordinals` is an ascending array of the holidays' distinct weekday ordinals."""
        self._holidays = holiday_ordinals

    def is_business_day(self, day: Column) -> Column:
        """Return whether `day` is a weekday and not a holiday."""
        return is_weekday(day) & ~F.array_contains(
            self._holidays, to_weekday_ordinal(day)
        )

    def days_between(self, start: Column, end: Column) -> Column:
        """Count the business days in (`start`, `end`]; negative if `end` is before `start`."""
        return (self._position(end) - self._position(start)).cast("int")

    def shift(self, day: Column, n_days: int) -> Column:
        """Return the date `n_days` business days after `day`, or before it if negative.

        `day` itself is never counted. A shift of 0 rolls forward to a business day.
        """
        if n_days > 0:
            return self._day_at(self._position(day) + n_days)
        return self._day_at(self._position(F.date_sub(day, 1)) + n_days + 1)

    def _position(self, day: Column) -> Column:
        """Return the business-day index of the last business day on or before `day`."""
        return let(
            to_weekday_ordinal(day),
            lambda ordinal: ordinal
            - self._n_holidays(lambda holiday, _: holiday <= ordinal),
        )

    def _day_at(self, position: Column) -> Column:
        """Invert `_position`. A holiday's ordinal minus its rank indexes the next business day."""
        ordinal = let(
            position,
            lambda i: i + self._n_holidays(lambda holiday, rank: holiday - rank <= i),
        )
        return from_weekday_ordinal(ordinal)

    def _n_holidays(self, predicate: Callable[[Column, Column], Column]) -> Column:
        return F.size(F.filter(self._holidays, predicate))


def with_business_days(
    df: DataFrame,
    date_col: str,
    holidays: DataFrame,
    build_columns: Callable[[BusinessCalendar, Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that `build_columns` derives from `date_col` and a business calendar.

    The calendar excludes the dates in the `holiday` column of `holidays`. Each added column scans
    the holidays once per row, so for a large table, pass its distinct dates instead.
    """
    holiday = F.col("holiday")
    ordinals = holidays.where(is_weekday(holiday)).agg(
        F.sort_array(F.collect_set(to_weekday_ordinal(holiday)))
    )
    new_columns = build_columns(BusinessCalendar(F.col("_holidays")), F.col(date_col))
    fields = F.struct(*[column.alias(name) for name, column in new_columns.items()])
    enriched = with_column_evaluated_once(
        df.withColumn("_holidays", ordinals.scalar()), "_added", fields
    )
    return enriched.select(*df.columns, "_added.*")
