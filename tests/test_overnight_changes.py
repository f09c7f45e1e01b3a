"""Task sizes stay bounded when comparing each Open snapshot with the preceding Close."""

from pyspark.sql import functions as F

from indexwarden.indexes.weights import compute_overnight_changes
from indexwarden.operators import frames, joins
from tests.builders import day, make_tables, timespan


def test_partition_size_stays_bounded_as_member_count_grows(spark, monkeypatch):
    monkeypatch.setattr(frames, "SOURCE_BYTES_PER_TASK", 4_000)
    tables = make_tables(
        spark, index_timespans=[timespan(1, 1, "Close", day(-1)), timespan(2, 1)]
    )
    columns = {
        "timespan_id": F.col("id") % 2 + 1,
        "listing_id": F.col("id"),
        "fraction": F.lit(0.5),
    }
    for n_members in (2_000, 20_000):
        members = spark.range(n_members).withColumns(columns)
        changes = compute_overnight_changes(tables.replacing(timespan_members=members))
        partition_sizes = [
            n for _, n in changes.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_members and max(partition_sizes) < 700


def test_selection_over_broadcast_limit_uses_shuffled_hash_join_without_sort(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    joined = joins.join_selected_keys(spark.range(100), spark.range(0, 50, 5), "id")
    assert sorted(row.id for row in joined.collect()) == [*range(0, 50, 5)]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
