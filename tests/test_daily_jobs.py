"""Tests for daily suite outputs and failure handling."""

import csv
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from indexwarden import Settings, Tables
from indexwarden.actions.late import late_actions
from indexwarden.day_checks.completeness import incomplete_fixing_identifiers
from indexwarden.day_checks.consistency import security_name_mismatch
from indexwarden.plans import queries
from indexwarden.plans.corporate_action import CORPORATE_ACTION, load_daily_inputs
from indexwarden.plans.daily_report import publish_daily_report
from indexwarden.plans.duplicate_timespan import DUPLICATE_TIMESPAN
from indexwarden.plans.restart import run_unfinished_suites, read_stored_results
from indexwarden.settings import FixingRules, IdentifierRules
from tests.builders import (
    T,
    action_file,
    day,
    collect_sorted_rows,
    make_tables,
    timespan,
)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def duplicated(spark) -> Tables:
    variation_ids = [1, 1, 2, 2, 2, 3, None, None]
    return make_tables(
        spark, index_timespans=[timespan(*item) for item in enumerate(variation_ids)]
    )


def make_failing_suite(suite):
    def run_then_fail(*args):
        suite.work(*args)
        raise OSError("storage went away")

    return replace(suite, work=run_then_fail)


def test_monday_run_checks_friday_closes(spark, out_dir):
    close_timespans = [
        timespan(timespan_id, None, "Close", on=day(2)) for timespan_id in range(2)
    ]
    outcome = DUPLICATE_TIMESPAN.run(
        make_tables(spark, index_timespans=close_timespans), day(5), out_dir
    )
    expected_status = "T: 21/09/2026 clear | T-1: 18/09/2026 T-1:CHECK"
    assert collect_sorted_rows(outcome.result) == [
        ("T-1", None, day(2), 2, expected_status)
    ]


def test_skips_client_report_without_late_actions(spark, out_dir):
    tables = make_tables(spark, drop_files=[action_file("feed", day(-1))])
    outcome = CORPORATE_ACTION.run(tables, T, out_dir)
    assert [*outcome.checks.values()] == [
        "Last bd: 2026-09-15 | Late CAs:clear | ECA notice:clear"
    ]
    assert not list(Path(out_dir).rglob("client_report"))


def test_no_late_actions_on_weekends(spark, awkward_dir):
    assert late_actions(Tables.from_folder(spark, awkward_dir), day(-4)).isEmpty()


def test_custom_rules_restrict_check_scope(spark, awkward_dir):
    tables = Tables.from_folder(spark, awkward_dir)
    restricted_settings = Settings(
        fixings=FixingRules(report_unknown_exchange=False),
        identifiers=IdentifierRules(name_snapshot_types=("Fixing",)),
    )
    all_rows = set(incomplete_fixing_identifiers(tables, T).collect())
    rows_with_exchange = {row for row in all_rows if row.stock_exchange_id is not None}
    assert (
        set(incomplete_fixing_identifiers(tables, T, restricted_settings).collect())
        == rows_with_exchange
        < all_rows
    )
    fixing_mismatches = set(
        collect_sorted_rows(security_name_mismatch(tables, T, restricted_settings))
    )
    assert fixing_mismatches < set(
        collect_sorted_rows(security_name_mismatch(tables, T))
    )


def test_missing_drop_folder_fails_only_dependent_suite(
    spark, awkward_dir, tmp_path, out_dir
):
    tables = load_daily_inputs(spark, awkward_dir, T, drop_dir=f"{tmp_path}/nowhere")
    report_df = publish_daily_report(
        tables, T, out_dir, suites=[CORPORATE_ACTION, DUPLICATE_TIMESPAN]
    )
    assert collect_sorted_rows(report_df, "position", "colour") == [
        (1, "orange"),
        (2, "red"),
    ]


def test_restart_skips_finished_suites_and_is_idempotent(spark, duplicated, out_dir):
    first, second, third = suites = [
        replace(DUPLICATE_TIMESPAN, name=name) for name in "abc"
    ]
    with pytest.raises(OSError):
        run_unfinished_suites(
            [first, make_failing_suite(second), third], duplicated, T, out_dir
        )
    assert run_unfinished_suites(suites, duplicated, T, out_dir) == ["b", "c"]
    assert run_unfinished_suites(suites, duplicated, T, out_dir) == []
    results_df = read_stored_results(spark, suites, T, out_dir)
    assert collect_sorted_rows(results_df) == [
        ("a", T, 1, 2),
        ("b", T, 2, 2),
        ("c", T, 2, 2),
    ]


def test_restart_reruns_suite_whose_input_files_were_missing(spark, out_dir):
    tables_with_files = make_tables(spark, drop_files=[action_file("feed", day(-1))])
    attempts = [make_tables(spark), tables_with_files, tables_with_files]
    run_counts = [
        len(run_unfinished_suites([CORPORATE_ACTION], tables, T, out_dir))
        for tables in attempts
    ]
    assert run_counts == [1, 1, 0]
