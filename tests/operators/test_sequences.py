"""Tests for block-wise sequence operators against a single-pass reference over sorted rows."""

from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indexwarden.operators.sequences import aggregate_segments, find_event_gaps
from tests.builders import at, make_df, collect_sorted_rows

MAX_GAP = timedelta(minutes=20)
EVENT_SCHEMA = "time timestamp_ntz, id int"
EVENT_GAPS = [
    timedelta(0),
    timedelta(seconds=7),
    MAX_GAP,
    MAX_GAP + timedelta.resolution,
    timedelta(days=9),
]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(EVENT_GAPS), min_size=20, max_size=80))
def test_event_gaps_match_global_lag(spark, intervals):
    events = sorted(
        (time, -idx) for idx, time in enumerate(accumulate(intervals, initial=at()))
    )
    expected = [(a, b) for a, b in pairwise(events) if b[0] - a[0] > MAX_GAP]
    gaps_df = find_event_gaps(
        make_df(spark, [*events, (None, 1)], EVENT_SCHEMA), ["time", "id"], MAX_GAP
    )
    assert collect_sorted_rows(gaps_df) == expected


def test_reports_leading_and_trailing_gaps_when_bounds_are_given(spark):
    events_df = make_df(
        spark, [(at(hours=hour), hour) for hour in (-1, 1, 2, 9)], EVENT_SCHEMA
    )
    gaps_df = find_event_gaps(
        events_df, ["time", "id"], MAX_GAP, since=at(), until=at(hours=3)
    )
    assert collect_sorted_rows(gaps_df, "before.id", "after.id") == [
        (None, 1),
        (1, 2),
        (2, None),
    ]


def test_events_on_range_bounds_are_not_treated_as_sentinels(spark):
    events_df = make_df(spark, [(at(), 1), (at(hours=1), 2)], EVENT_SCHEMA)
    gaps_df = find_event_gaps(
        events_df, ["time", "id"], MAX_GAP, since=at(), until=at(hours=1)
    )
    assert collect_sorted_rows(gaps_df, "before.id", "after.id") == [(1, 2)]


@pytest.mark.parametrize("share_closing", [0.0, 0.005, 0.5, 1.0])
@pytest.mark.parametrize("block_size", [None, 7])
def test_merges_segments_across_blocks(spark, configure, share_closing, block_size):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    rows = [(n, rng.random() < share_closing) for n in range(600)]
    segment_ends = sorted(
        {-1, 599} | {n for n, is_segment_end in rows if is_segment_end}
    )
    segments_df = aggregate_segments(
        make_df(spark, rows, "n int, closes boolean"),
        order=["n"],
        closes=F.col("closes"),
        measures={"first": (F.min, F.col("n")), "size": (F.sum, F.lit(1))},
        block=block_size and F.floor(F.col("n") / block_size),
    )
    assert collect_sorted_rows(segments_df) == [
        (prev_end + 1, end - prev_end) for prev_end, end in pairwise(segment_ends)
    ]
