"""Tests for period operators against a brute-force reference built from sets of days."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from indexwarden.operators import frames, periods
from indexwarden.operators.joins import ROWS_PER_SLICE
from tests.builders import OPEN_END, day, make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, assert_rows_distributed

SCHEMA = "key int, value int, valid_from date, valid_to date"
KEYS = (1, 2, None)


def group_consecutive_days(days):
    for _, group in groupby(enumerate(sorted(days)), lambda item: item[1] - item[0]):
        yield [offset for _, offset in group]


@pytest.fixture(scope="module")
def spans():
    rng = Random(5)
    starts = [rng.randrange(-900, 900) for _ in range(300)]
    rows = [
        (rng.choice(KEYS), rng.choice([1, 2, 3]), start, start + rng.randrange(-3, 30))
        for start in starts
    ]
    return rows + rows[:20]


@pytest.fixture(scope="module")
def history(spark, spans):
    rows = [(key, value, day(start), day(end)) for key, value, start, end in spans]
    return make_df(spark, [*rows, (1, 1, None, day(0)), (1, 1, day(0), None)], SCHEMA)


def expand_spans_to_days(spans, target_key):
    return {
        (value, offset)
        for key, value, start, end in spans
        if key == target_key
        for offset in range(start, end + 1)
    }


def test_merge_periods(history, spans):
    def count_rows_in_run(key, run):
        return sum(
            k == key and start <= end and start in run for k, _, start, end in spans
        )

    expected = [
        (key, day(run[0]), day(run[-1]), count_rows_in_run(key, run))
        for key in KEYS
        for run in group_consecutive_days(
            {offset for _, offset in expand_spans_to_days(spans, key)}
        )
    ]
    assert_same_rows(periods.merge_periods(history, ["key"]).collect(), expected)


def test_period_gaps(history, spans):
    expected = []
    for key in KEYS:
        covered_days = {offset for _, offset in expand_spans_to_days(spans, key)}
        missing_days = set(range(min(covered_days), max(covered_days))) - covered_days
        expected += [
            (key, day(run[0]), day(run[-1]), len(run))
            for run in group_consecutive_days(missing_days)
        ]
    assert_same_rows(periods.find_period_gaps(history, ["key"]).collect(), expected)


def test_overlapping_pairs(history, spans):
    expected = [
        (a[0], day(max(a[2], b[2])), day(min(a[3], b[3])))
        for a, b in combinations(set(spans), 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    pairs_df = periods.find_overlapping_pairs(history, ["key"], ["value"])
    assert_same_rows(
        pairs_df.select("key", "overlap_from", "overlap_to").collect(), expected
    )


def test_shared_periods(history, spans):
    expected = []
    for key in KEYS:
        n_values_by_day = Counter(
            offset for _, offset in expand_spans_to_days(spans, key)
        )
        for run in group_consecutive_days(
            offset for offset, n in n_values_by_day.items() if n > 1
        ):
            expected.append(
                (key, day(run[0]), day(run[-1]), max(map(n_values_by_day.get, run)))
            )
    assert_same_rows(
        periods.find_shared_periods(history, ["key"], "value").collect(), expected
    )


def test_open_ended_periods_stay_open(spark):
    history_df = make_df(
        spark, [(1, 1, day(0), OPEN_END), (1, 2, day(5), OPEN_END)], SCHEMA
    )
    assert collect_sorted_rows(periods.merge_periods(history_df, ["key"])) == [
        (1, day(0), OPEN_END, 2)
    ]
    assert collect_sorted_rows(
        periods.find_shared_periods(history_df, ["key"], "value")
    ) == [(1, day(5), OPEN_END, 2)]


def test_pairs_all_periods_with_same_start_date_across_slices(spark):
    n_rows = 16 * ROWS_PER_SLICE + 1
    history_df = make_df(
        spark, [(1, value, day(0), OPEN_END) for value in range(n_rows)], SCHEMA
    )
    pairs_df = periods.find_overlapping_pairs(history_df, ["key"], ["value"])
    assert_rows_distributed(pairs_df, n_rows * (n_rows - 1) // 2)


def test_overlap_detection_scales_to_long_history(spark):
    history_df = make_df(
        spark, [(1, 1, day(2 * n), day(2 * n + 2)) for n in range(50_000)], SCHEMA
    )
    assert (
        periods.find_overlapping_pairs(history_df, ["key"], ["value"]).count() == 49_999
    )


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(frames, "SOURCE_BYTES_PER_TASK", 4_000)
    period_columns = {"valid_from": F.lit(day(0)), "valid_to": F.lit(day(1))}
    for n_keys in (2_000, 20_000):
        merged_df = periods.merge_periods(
            spark.range(n_keys).withColumns(period_columns), ["id"]
        )
        partition_sizes = [
            n for _, n in merged_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_keys and max(partition_sizes) < 700
