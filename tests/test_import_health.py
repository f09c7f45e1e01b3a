import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from indexwarden import Tables
from indexwarden.functions.dates import time_literal
from indexwarden.imports import backfill
from indexwarden.imports.runs import get_run_findings
from indexwarden.imports.verdicts import compute_health_verdicts
from indexwarden.imports.volume import score_volumes
from indexwarden.settings import ImportLimits
from tests.builders import T, at, day, import_run, collect_sorted_rows, make_tables

TICK = timedelta.resolution


def get_failing_run_ids(spark, runs, check_name):
    findings = get_run_findings(make_tables(spark, import_runs=runs).import_runs, T)
    return [
        run_id
        for run_id, name in collect_sorted_rows(findings, "id", "check_name")
        if name == check_name
    ]


def test_success_status_requires_exact_match(spark):
    statuses = ["success", "failed", None, "SUCCESS", "success "]
    runs = [import_run(run_id, at(), status) for run_id, status in enumerate(statuses)]
    excluded_runs = [
        import_run(8, None, "running"),
        import_run(9, at(days=-2) - TICK, "failed"),
    ]
    assert get_failing_run_ids(spark, runs + excluded_runs, "non_success") == [
        1,
        2,
        3,
        4,
    ]


def test_count_mismatch_uses_null_safe_comparison(spark):
    counts = [(None, None), (None, 1), (1, None), (1, 1), (1, 2)]
    runs = [
        import_run(run_id, at(), total_securities=total, done_securities=done)
        for run_id, (total, done) in enumerate(counts)
    ]
    assert get_failing_run_ids(spark, runs, "count_mismatch") == [1, 2, 4]


def test_flags_run_one_microsecond_over_duration_limit(spark):
    start_times = [at(minutes=-10), at(minutes=-10) - TICK, None, at(hours=1)]
    runs = [
        import_run(run_id, at(), start_time=start)
        for run_id, start in enumerate(start_times)
    ]
    assert get_failing_run_ids(spark, runs, "long_run") == [1]


def test_gap_is_attributed_to_lowest_run_id_when_end_times_tie(spark):
    end_times = {
        1: at(),
        2: at(minutes=20),
        4: at(minutes=40) + TICK,
        3: at(minutes=40) + TICK,
    }
    assert get_failing_run_ids(
        spark, [import_run(*run) for run in end_times.items()], "gap"
    ) == [3]


def compute_verdicts(runs_df, as_of, limits):
    findings = get_run_findings(runs_df, as_of, limits)
    volumes = score_volumes(runs_df, as_of, limits)
    return compute_health_verdicts(runs_df, findings, volumes, as_of, limits)


@pytest.mark.parametrize("volumes", [[None], [4], [4, 4]])
def test_baseline_requires_two_distinct_daily_volumes(spark, volumes):
    runs = [
        import_run(n, at(days=-n), no_of_cas=volume) for n, volume in enumerate(volumes)
    ]
    verdicts = compute_verdicts(
        make_tables(spark, import_runs=runs).import_runs, T, ImportLimits()
    )
    message = "CHECK: not enough history to build baseline"
    assert ("volume", "CHECK", None, message) in collect_sorted_rows(verdicts)


def test_volume_spike_is_detected_only_when_baseline_excludes_recent_days(spark):
    volumes = {0: 1000, -7: 10, -14: 12}
    runs = [
        import_run(-n, at(days=n), no_of_cas=volume) for n, volume in volumes.items()
    ]
    runs_df = make_tables(spark, import_runs=runs).import_runs
    for includes_recent in (True, False):
        scored = score_volumes(
            runs_df, T, ImportLimits(baseline_includes_recent=includes_recent)
        )
        assert collect_sorted_rows(scored, "run_date", "unusual")[-1] == (
            T,
            not includes_recent,
        )


def test_backfill_matches_daily_check_with_custom_limits(spark, sample_dir):
    limits = ImportLimits(4, 40, 3, 90, 0.8, baseline_includes_recent=False)
    runs_df = Tables.from_folder(spark, sample_dir).import_runs
    history = collect_sorted_rows(backfill.compute_daily_verdicts(runs_df, limits))
    for offset in (-200, -3):
        completed_runs = runs_df.where(
            F.col("end_time") < time_literal(day(offset + 1))
        )
        daily_verdicts = collect_sorted_rows(
            compute_verdicts(completed_runs, day(offset), limits),
            "check_name",
            "n_findings",
            "verdict",
        )
        assert [row[1:] for row in history if row[0] == day(offset)] == daily_verdicts


def test_replaying_a_day_replaces_only_its_rows(spark, tmp_path):
    history = backfill.get_history_table(spark, str(tmp_path))
    for status, days in (("success", ()), ("failed", [T])):
        runs = [import_run(1, at(days=-1), status), import_run(2, at(), status)]
        backfill.replay(history, make_tables(spark, import_runs=runs).import_runs, days)
    verdicts = history.read().where("check_name = 'non_success'")
    assert collect_sorted_rows(verdicts, "as_of", "n_findings") == [
        (day(-1), 0),
        (T, 2),
    ]
