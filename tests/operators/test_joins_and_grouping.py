import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from indexwarden.operators.baselines import clip_outliers
from indexwarden.operators.grouping import (
    find_duplicate_keys,
    find_heavy_hitters,
    get_latest_per_key,
)
from indexwarden.operators.joins import join_null_safe, join_spread, lookup
from indexwarden.operators.reconcile import Comparison, find_nearest_by_day, reconcile
from tests.builders import day, make_df, collect_sorted_rows
from tests.comparison import assert_rows_distributed


def test_lookup_allows_aqe_skew_join_on_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 90_000, numPartitions=8).select(
        skewed_key, F.sha1(F.hex("id")).alias("payload")
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.count("count"), F.max("payload")
    )
    assert joined_df.collect()[0][0] == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "n_left, n_right, value", [(2000, 2000, "id"), (2000, 2000, "0"), (1, 50_000, "id")]
)
def test_join_spread_distributes_hot_key_across_tasks(spark, n_left, n_right, value):
    left_df = spark.range(n_left).selectExpr("1 AS key", f"{value} AS a")
    joined_df = join_spread(
        left_df, spark.range(n_right).selectExpr("1 AS key", f"{value} AS b"), ["key"]
    )
    assert joined_df.columns == ["key", "a", "b"]
    assert_rows_distributed(joined_df, n_left * n_right)


@pytest.mark.parametrize("how, null_safe", [("left", False), ("inner", True)])
def test_join_spread_matches_standard_join(spark, how, null_safe):
    rng = Random(1)
    left_df, right_df = (
        make_df(
            spark,
            [(rng.choice(keys), rng.choice([None, 1, 2])) for _ in range(400)],
            schema,
        )
        for keys, schema in (
            ([None, 1, 1, 2], "k int, a int"),
            ([None, 1, 1, 3], "k int, b int"),
        )
    )
    expected_df = (
        join_null_safe(left_df, right_df, ["k"], how)
        if null_safe
        else left_df.join(right_df, "k", how)
    )
    assert collect_sorted_rows(
        join_spread(left_df, right_df, ["k"], how, null_safe)
    ) == collect_sorted_rows(expected_df)


def test_latest_per_key_breaks_ties_with_nulls_lowest(spark):
    rows = [(1, 5, None), (1, 5, "a"), (1, None, "z"), (None, None, None)]
    rows = make_df(spark, rows, "key int, time int, value string")
    assert collect_sorted_rows(
        get_latest_per_key(rows, ["key"], ["time", "value"])
    ) == [(None,) * 3, (1, 5, "a")]
    assert (
        collect_sorted_rows(get_latest_per_key(rows.where("key = 2"), [], ["time"]))
        == []
    )


def test_finds_duplicate_null_keys(spark):
    df = make_df(spark, [(None,), (None,), ("a",), ("A",)], "key string")
    assert collect_sorted_rows(find_duplicate_keys(df, ["key"])) == [(None, 2)]


def test_heavy_hitters_are_exact_at_the_threshold(spark):
    values = ["above"] * 11 + ["at"] * 10 + [""] * 300 + [str(n) for n in range(679)]
    df = make_df(
        spark, [("a", value) for value in values] + [("b", "at")], "g string, v string"
    )
    assert collect_sorted_rows(
        find_heavy_hitters(df, "g", "v", 0.01), "g", "v", "n_rows", "n_total"
    ) == [
        ("a", "", 300, 1000),
        ("a", "above", 11, 1000),
        ("b", "at", 1, 1),
    ]


def test_reconcile_trims_after_join_and_returns_non_null_flags(spark):
    left_df = make_df(
        spark,
        [("a", None), ("b", "x\t"), (" b", "x"), ("c", None)],
        "k string, o string",
    )
    right_df = make_df(spark, [("a", None), ("b", " x")], "k string, t string")
    comparisons = [
        Comparison("lenient", "o", "t", nulls_agree=True),
        Comparison("strict", "o", "t"),
    ]
    reconciled_df = reconcile(
        left_df, right_df, ["k"], comparisons, stripped=["k", "o", "t"]
    )
    assert collect_sorted_rows(reconciled_df, "k", "lenient", "strict") == [
        ("a", True, False),
        ("b", False, False),
        ("b", True, True),
        ("c", False, False),
    ]


def test_nearest_by_day_breaks_ties_by_earlier_date_then_lower_id(spark):
    targets_df = make_df(
        spark, [(1, day(0)), (1, day(1)), (1, day(-9)), (2, day(0))], "k int, d date"
    )
    candidates = [(1, day(-2), 8), (1, day(-2), 7), (1, day(2), 1), (2, None, 3)]
    nearest_df = find_nearest_by_day(
        targets_df, make_df(spark, candidates, "k int, d date, id int"), "k", "d", "id"
    )
    assert collect_sorted_rows(nearest_df, "k", "d", "nearest.id") == [
        (1, day(-9), 7),
        (1, day(0), 7),
        (1, day(1), 1),
        (2, day(0), None),
    ]


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [5, 5, 5],
        [2**n for n in range(45)],
        Random(2).choices(range(99), k=80) + [900],
    ],
)
def test_clip_outliers_matches_iterative_sigma_clipping(spark, values):
    inliers, outlier_iterations = dict(enumerate(values)), {}
    for iteration in range(1, len(values)):
        mean, stddev = statistics.mean(inliers.values()), statistics.stdev(
            inliers.values()
        )
        outlier_iterations |= {
            n: iteration
            for n, value in inliers.items()
            if abs(value - mean) > 2 * stddev
        }
        inliers = {
            n: value for n, value in inliers.items() if n not in outlier_iterations
        }

    result_rows = collect_sorted_rows(
        clip_outliers(make_df(spark, enumerate(values), "n int, v bigint"), "v", 2.0)
    )
    assert [row[2] for row in result_rows] == [
        outlier_iterations.get(n) for n in range(len(values))
    ]
    stddev = (
        pytest.approx(statistics.stdev(inliers.values())) if len(inliers) > 1 else None
    )
    assert result_rows[0][3:] == (
        pytest.approx(statistics.mean(inliers.values())),
        stddev,
    )
