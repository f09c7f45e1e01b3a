"""Date, weekday and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's date epoch, 1970-01-01, is a Thursday: three days after Monday.
_EPOCH_WEEKDAY_OFFSET = 3


def add_weekdays(day: date, offset: int) -> date:
    """Add `offset` weekdays to `day`, going back if negative. `day` itself is never counted."""
    step = timedelta(days=1 if offset > 0 else -1)
    for _ in range(abs(offset)):
        day += step
        while day.weekday() > 4:
            day += step
    return day


def day_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def time_literal(timestamp: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time.min)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def duration_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal, comparable with the difference of two timestamps."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds as a double."""
    return exact_seconds_between(start, end).cast("double")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the bucket containing `timestamp`. `width` must be whole seconds."""
    seconds = (timestamp - time_literal(date.min)).cast("bigint")
    return F.floor(seconds / (width // timedelta(seconds=1)))


def parse_date(text: Column, separator: str = "-") -> Column:
    """Parse a yyyy-MM-dd date with the given separator, returning null if it is invalid."""
    pattern = rf"\A(?!0000)\d{{4}}{separator}\d{{2}}{separator}\d{{2}}\z"
    year = text.substr(1, 4)
    month = text.substr(5 + len(separator), 2)
    day = text.substr(-2, 2)
    return F.when(
        text.rlike(pattern), F.concat_ws("-", year, month, day).try_cast("date")
    )


def is_weekday(day: Column) -> Column:
    """Return whether `day` is Monday to Friday."""
    return F.weekday(day) < 5


def to_weekday_ordinal(day: Column) -> Column:
    """Convert a date to an ordinal that counts only weekdays; weekends map to the prior Friday."""
    weeks = F.floor((F.unix_date(day) + _EPOCH_WEEKDAY_OFFSET) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(4))


def from_weekday_ordinal(ordinal: Column) -> Column:
    """Convert an ordinal from `to_weekday_ordinal` back to a date."""
    epoch_days = (
        F.floor(ordinal / 5) * 7 + F.pmod(ordinal, F.lit(5)) - _EPOCH_WEEKDAY_OFFSET
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def shift_weekdays(day: Column, offset: int) -> Column:
    """Shift a date column by `offset` weekdays, with the same semantics as `add_weekdays`."""
    if offset > 0:
        return from_weekday_ordinal(to_weekday_ordinal(day) + offset)
    if offset < 0:
        return from_weekday_ordinal(to_weekday_ordinal(F.date_sub(day, 1)) + offset + 1)
    return day


def weekdays_between(start: Column, end: Column) -> Column:
    """Return an array of the weekdays from `start` to `end` inclusive, or null if `start > end`."""
    return F.when(start <= end, F.filter(F.sequence(start, end), is_weekday))
