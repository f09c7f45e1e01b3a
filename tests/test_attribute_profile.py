"""Tests that master attribute profiling returns exact counts while keeping partitions small."""

import re

from indexwarden.master.catalog import ISIN, NAME
from indexwarden.master.history import profile_attributes
from indexwarden.operators import frames
from tests.builders import attribute, collect_sorted_rows, make_tables


def test_repartitions_by_input_size_before_aggregating(spark, monkeypatch):
    monkeypatch.setattr(frames, "SOURCE_BYTES_PER_TASK", 4_000)
    rows = [attribute(NAME, n % 100, f"name {n % 300}") for n in range(600)]
    rows += [attribute(ISIN, 1, None), attribute(ISIN, 1, None, end=None)]
    master_df = make_tables(spark, master_attributes=rows).master_attributes
    profile_df = profile_attributes(master_df)
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    partition_counts = [
        int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    ]
    assert len(partition_counts) == 2 and min(
        partition_counts
    ) > frames.get_shuffle_partitions(master_df)
    assert collect_sorted_rows(profile_df) == [
        ("security", "ISIN", 2, 0, 1, 0, 2, 0, 1, None),
        ("security", "Name", 600, 300, 100, 300, 0, 0, 0, 8),
    ]
