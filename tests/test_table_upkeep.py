"""Repairs and merges are idempotent and do not lose data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from indexwarden import Tables
from indexwarden.actions import provider_events
from indexwarden.day_checks.pricing import missing_realtime_config
from indexwarden.indexes import ledger
from indexwarden.master.catalog import ECONOMY_ID, ISIN
from indexwarden.registry import get_all_queries
from indexwarden.sectors.history import merge_provider_sectors
from indexwarden.storage.versioned import VersionedTable
from tests.builders import OPEN_END, T, attribute, day, collect_sorted_rows, make_tables
from tests.comparison import assert_matches_reference, assert_same_rows


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables.from_folder(spark, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "realtime_config_repair",
        "currency_override_repair",
        "sector_history_merge",
        "provider_action_upsert",
        "findings_ledger_merge",
    ],
)
def test_repairs_and_merges_are_idempotent(spark, awkward_dir, tmp_path, name):
    for _ in range(2):
        result = get_all_queries()[name](spark, awkward_dir, out_dir=str(tmp_path))
    assert_matches_reference(result, name, awkward_dir)


def test_repair_leaves_only_members_without_config_unresolved(
    spark, tables, awkward_dir, tmp_path
):
    repaired = get_all_queries()["realtime_config_repair"](
        spark, awkward_dir, out_dir=str(tmp_path)
    )
    unresolved = missing_realtime_config(
        tables.replacing(config_listings=repaired), T
    ).collect()
    quarantined = VersionedTable(
        spark, f"{tmp_path}/realtime_repair/without_config"
    ).read()
    assert {row.config_id for row in unresolved} == {None}
    assert_same_rows(quarantined.collect(), unresolved)


def test_merge_inserts_new_sector_between_past_and_future_periods(spark, tmp_path):
    periods = [(1, day(-9), day(5)), (2, T, T), (3, day(6), OPEN_END)]
    tables = make_tables(
        spark,
        master_attributes=[
            attribute(ISIN, 7, "X"),
            *(attribute(ECONOMY_ID, 7, *p) for p in periods),
        ],
        sector_facts=[{"isin": "X", "econ_num": 4, "fact_date": day(-4)}],
    )
    target = VersionedTable(spark, str(tmp_path))
    merge_provider_sectors(target, tables, T)
    assert collect_sorted_rows(
        target.read(), "economy_id", "valid_from", "valid_to"
    ) == [
        (1, day(-9), day(-1)),
        (3, day(6), OPEN_END),
        (4, T, day(5)),
    ]


def test_event_upsert_handles_out_of_order_batches(
    spark, tables, awkward_dir, tmp_path
):
    events = provider_events.get_event_table(spark, str(tmp_path))
    for status in (3, None, 2, 1):
        batch = tables.provider_actions.where(F.col("status_id").eqNullSafe(status))
        provider_events.upsert_events(events, batch)
    assert_matches_reference(events.read(), "provider_action_upsert", awkward_dir)


def test_incremental_ledger_updates_match_full_rebuild(
    spark, tables, awkward_dir, tmp_path
):
    for end_date in (day(-999), day(-77), day(-4), day(-2), day(-1), T, T, date.max):
        table = ledger.get_ledger_table(spark, str(tmp_path))
        ledger.update_ledger(table, tables, end_date)
    assert_matches_reference(table.read(), "findings_ledger_merge", awkward_dir)
