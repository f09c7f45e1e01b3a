"""Tests for the physical plan properties that determine how the checks scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden import Tables
from indexwarden.indexes.membership import get_client_securities
from indexwarden.operators import joins
from indexwarden.registry import get_all_queries
from tests.builders import T
from tests.comparison import assert_matches_reference

QUERIES = get_all_queries()
TODAY_FILTER = f"snapshot_day = DATE'{T}'"


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_scans(df: DataFrame, table: str) -> list[str]:
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "missing_realtime_config",
        "missing_realtime_symbol",
        "incomplete_member_identifiers",
        "incomplete_fixing_identifiers",
        "findings_by_client",
        "late_actions",
        "action_file_delta",
        "action_file_vs_booked",
        "fuzzy_constituent_match",
        "attribute_overlaps",
        "identifier_collisions",
        "completeness_scorecard",
        "overnight_membership_changes",
        "sector_break_ageing",
        "import_run_gaps",
        "import_failure_streaks",
    ],
)
def test_large_table_plan_is_distributed_and_matches_reference(
    spark, awkward_dir, name
):
    result = QUERIES[name](spark, awkward_dir)
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|EvalPython", get_executed_plan(result)
    )
    assert_matches_reference(result, name, awkward_dir)


def test_member_history_is_filtered_and_pruned_before_shuffle(spark, sample_dir):
    securities = get_client_securities(
        Tables.from_folder(spark, sample_dir), T, client_id=3
    )
    (scan,) = get_table_scans(securities, "timespan_members")
    assert "GreaterThanOrEqual(timespan_id," in scan
    assert "struct<timespan_id:bigint,security_id:bigint,fraction:double>" in scan
    assert "BroadcastHashJoin [timespan_id" in get_executed_plan(securities)


def test_selection_over_broadcast_row_limit_is_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    joined = joins.join_selected_keys(spark.range(100), spark.range(0, 50, 5), "id")
    assert "Broadcast" not in get_executed_plan(joined)
    assert joined.agg(F.sum("id")).first()[0] == sum(range(0, 50, 5))


def test_selection_over_broadcast_text_limit_is_shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 99)
    selection = spark.range(2).withColumn("name", F.lit("x" * 50))
    assert "Broadcast" not in get_executed_plan(
        joins.join_selected_keys(spark.range(100), selection, "id")
    )


def test_outlier_key_does_not_widen_scan_range(spark, tmp_path):
    spark.range(10_000).write.parquet(f"{tmp_path}/history.parquet")
    history = spark.read.parquet(f"{tmp_path}/history.parquet")
    joined = joins.join_selected_keys(
        history, spark.range(3, 4).union(spark.range(9_900, 9_950)), "id"
    )
    (scan,) = get_table_scans(joined, "history")
    assert "LessThanOrEqual(id,3)" in scan and "GreaterThanOrEqual(id,9900)" in scan
    assert joined.count() == 51


def test_empty_selection_returns_no_rows(spark):
    assert joins.join_selected_keys(
        spark.range(100), spark.range(9).where("id < 0"), "id"
    ).isEmpty()


def test_attribute_lookup_uses_one_scan_per_entity_type(spark, sample_dir):
    scans = get_table_scans(
        QUERIES["incomplete_fixing_identifiers"](spark, sample_dir), "master_attributes"
    )
    assert len(scans) == 3
    assert all(f"GreaterThanOrEqual(valid_to,{T})" in scan for scan in scans)
    assert all("EqualTo(name," in scan for scan in scans)


@pytest.mark.parametrize("name", ["missing_realtime_config", "missing_realtime_symbol"])
def test_missing_row_checks_use_anti_join(spark, sample_dir, name):
    assert "LeftAnti" in get_executed_plan(QUERIES[name](spark, sample_dir))


def test_each_line_is_parsed_once(spark, sample_dir):
    plan = get_executed_plan(QUERIES["action_file_delta"](spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1


def test_constituent_history_prunes_partitions_and_rebuilds_single_day(
    spark, sample_dir, tmp_path
):
    history = QUERIES["members_point_in_time"](spark, sample_dir, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^]]*snapshot_day",
        get_executed_plan(history.where(TODAY_FILTER)),
    )
    rebuilt = QUERIES["members_point_in_time"](spark, sample_dir, str(tmp_path), T)
    changed_files = set(history.inputFiles()) ^ set(rebuilt.inputFiles())
    assert changed_files and all(f"snapshot_day={T}" in path for path in changed_files)
    assert_matches_reference(rebuilt, "members_point_in_time", sample_dir)
