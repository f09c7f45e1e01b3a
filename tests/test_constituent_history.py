"""Tests that the constituent history is joined in its write stage, even for skewed or null keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from indexwarden import Tables
from indexwarden.indexes.point_in_time import constituent_history
from indexwarden.indexes.queries import members_point_in_time
from indexwarden.master.catalog import ISIN, RIC
from indexwarden.operators import day_joins
from tests.awkward_data import write_tables
from tests.builders import T, attribute, day, collect_sorted_rows, make_tables, timespan
from tests.comparison import assert_matches_reference, shuffled_columns

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(day_joins, "ROWS_PER_TASK", ROWS_PER_TASK)


def member(timespan_id, listing_id, security_id, fraction=1.0) -> dict:
    return dict(
        timespan_id=timespan_id,
        listing_id=listing_id,
        security_id=security_id,
        fraction=fraction,
    )


def create_tables_with_members(spark, members: list[dict]) -> Tables:
    """Build tables with timespans dated T-1, T and null. The ISIN of security 1 changes on T."""
    return make_tables(
        spark,
        index_timespans=[
            timespan(n, 1, on=snapshot_day)
            for n, snapshot_day in enumerate([day(-1), T, None])
        ],
        timespan_members=members,
        master_attributes=[
            attribute(ISIN, 1, "old"),
            attribute(ISIN, 1, "new", start=T),
            attribute(RIC, 1, "ric"),
        ],
    )


def test_full_member_rows_are_shuffled_once_before_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    writer_cls = type(spark.range(0).write)
    shuffles = []
    original_parquet = writer_cls.parquet

    def record_shuffles_and_write(self, path: str) -> None:
        if "constituent_history" in path:
            shuffles.extend(shuffled_columns(self._df))
        original_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", record_shuffles_and_write)
    history_df = members_point_in_time(spark, awkward_dir, str(tmp_path))
    assert sum("fraction" in columns for columns in shuffles) == 1
    assert_matches_reference(history_df, "members_point_in_time", awkward_dir)


def test_partitions_per_day_are_balanced_despite_skewed_listing(spark):
    listing_ids = [1] * 700 + list(range(2, 302))
    members = [
        member(t, listing_id, 1, n)
        for t in (0, 1)
        for n, listing_id in enumerate(listing_ids)
    ]
    history_df = constituent_history(create_tables_with_members(spark, members))
    rows = collect_sorted_rows(
        history_df.select(F.spark_partition_id(), "snapshot_day", "isin", "ric")
    )

    assert Counter(row[1:] for row in rows) == {
        (day(-1), "old", "ric"): 700,
        (day(-1), "old", None): 300,
        (T, "new", "ric"): 700,
        (T, "new", None): 300,
    }
    counts_by_partition_and_day = Counter(row[:2] for row in rows)
    assert len(counts_by_partition_and_day) == len(members) / ROWS_PER_TASK
    assert max(counts_by_partition_and_day.values()) < 1.5 * ROWS_PER_TASK


def test_preserves_null_keys_null_dates_and_duplicate_members(spark):
    keys = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, None),
        (1, None, 1),
        (2, 1, 1),
        (9, 1, 1),
        (None, 1, 1),
    ]
    history_df = constituent_history(
        create_tables_with_members(spark, [member(*key) for key in keys])
    )
    assert collect_sorted_rows(
        history_df, "snapshot_day", "listing_id", "security_id", "isin", "ric"
    ) == [
        (None, 1, 1, None, None),
        (T, None, 1, "new", None),
        (T, 1, None, None, "ric"),
        (T, 1, 1, "new", "ric"),
        (T, 1, 1, "new", "ric"),
    ]


def test_history_is_empty_without_members(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    history_df = members_point_in_time(spark, data_dir)
    assert assert_matches_reference(history_df, "members_point_in_time", data_dir) == 0
