from datetime import date
from random import Random

import numpy as np
import pytest

from indexwarden.functions.dates import day_literal
from indexwarden.operators.calendar import with_business_days
from tests.builders import T, day, make_df, collect_sorted_rows

DAY_OFFSETS = (-10, -3, -1, 0, 1, 3, 10)


def shifts(calendar, start):
    return {
        f"shift_{offset}": calendar.shift(start, offset) for offset in DAY_OFFSETS
    } | {
        "is_business_day": calendar.is_business_day(start),
        "days_left": calendar.days_between(day_literal(T), start),
    }


@pytest.mark.parametrize("n_holidays", [0, 8, 90])
def test_business_day_offsets_match_numpy(spark, n_holidays):
    holiday_dates = [
        day(offset)
        for offset in Random(n_holidays).choices(range(-40, 40), k=n_holidays)
    ]
    start_dates = [date(1900, 1, 1), *map(day, range(-45, 45)), date(9000, 6, 1)]

    def build_expected_row(start):
        def add_business_days(offset):
            roll = "backward" if offset > 0 else "forward"
            return np.busday_offset(
                start, offset, roll=roll, holidays=holiday_dates
            ).item()

        first, last = sorted(np.datetime64(endpoint) + 1 for endpoint in (T, start))
        days_left = np.busday_count(first, last, holidays=holiday_dates) * (
            1 if start > T else -1
        )
        return (
            start,
            *map(add_business_days, DAY_OFFSETS),
            np.is_busday(start, holidays=holiday_dates),
            days_left,
        )

    holidays_df = make_df(
        spark, [(holiday,) for holiday in [*holiday_dates, None]], "holiday date"
    )
    df = make_df(spark, [(start,) for start in start_dates], "start date")
    assert collect_sorted_rows(
        with_business_days(df, "start", holidays_df, shifts)
    ) == [*map(build_expected_row, start_dates)]


def test_preserves_row_with_null_date(spark):
    holidays_df = make_df(spark, [(T,)], "holiday date")
    result_df = with_business_days(
        make_df(spark, [(None,)], "start date"), "start", holidays_df, shifts
    )
    assert collect_sorted_rows(result_df) == [(None,) * (len(DAY_OFFSETS) + 3)]
