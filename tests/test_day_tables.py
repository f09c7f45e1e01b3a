"""Tests that a report's suites share materialized day tables without changing their findings."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden import Tables
from indexwarden.master.catalog import ISIN
from indexwarden.plans.daily_report import publish_daily_report
from indexwarden.plans.day_tables import materialize_day_tables
from indexwarden.plans.duplicate_timespan import DUPLICATE_TIMESPAN
from indexwarden.plans.sector_reconciliation import SECTOR_RECONCILIATION
from indexwarden.settings import DEFAULTS
from indexwarden.sources.tables import SchemaError
from indexwarden.storage.scratch import materialize
from tests.builders import T, attribute, day, collect_sorted_rows, make_tables, timespan
from tests.comparison import assert_matches_reference

SUITES = [
    SECTOR_RECONCILIATION,
    replace(SECTOR_RECONCILIATION, name="again"),
    DUPLICATE_TIMESPAN,
]


@pytest.fixture
def odd_members(spark) -> Tables:
    """Security 1 is duplicated, 2 has only an expired master row, 3 has none, and one ID is null."""
    base_member = {"timespan_id": 1, "listing_id": 1, "fraction": 1.0}
    return make_tables(
        spark,
        index_variations=[{"variation_id": 1, "client_id": 3}],
        index_timespans=[
            timespan(1, 1),
            *[timespan(n, 1, "Close", day(-1)) for n in (2, 3)],
        ],
        timespan_members=[
            base_member | {"security_id": security_id}
            for security_id in (1, 1, 2, 3, None)
        ],
        master_attributes=[
            attribute(ISIN, 1, "X"),
            attribute(ISIN, 2, "Y", end=day(-9)),
        ],
    )


def test_report_reads_member_history_once(spark, awkward_dir, tmp_path):
    source_tables = Tables.from_folder(spark, awkward_dir)
    table_reads = []

    def read_table(name: str) -> DataFrame:
        table_reads.append(name)
        return getattr(source_tables, name)

    tables = Tables(spark, read_table, lambda name: getattr(source_tables, name).schema)
    report_df = publish_daily_report(tables, T, str(tmp_path))
    assert_matches_reference(report_df, "daily_validation_report", awkward_dir)
    read_counts = Counter(table_reads)
    assert read_counts["timespan_members"] == 1
    # The second read looks up all securities in the full master history.
    assert read_counts["master_attributes"] == 2


def test_suites_retain_access_to_required_history(odd_members, tmp_path):
    report_df = publish_daily_report(odd_members, T, str(tmp_path), suites=SUITES)
    assert collect_sorted_rows(report_df, "position", "n_findings") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_materialization_failure_does_not_fail_unaffected_suites(
    odd_members, tmp_path, caplog
):
    # Inject an error into a column that the day tables include but these suites never read.
    members_df = materialize(odd_members.timespan_members, "members")
    corrupted_df = members_df.withColumn(
        "currency", (F.col("listing_id") / 0).cast("string")
    )
    tables = odd_members.replacing(timespan_members=corrupted_df)
    report_df = publish_daily_report(tables, T, str(tmp_path), suites=SUITES)
    assert "cannot share" in caplog.text
    assert collect_sorted_rows(report_df, "position", "n_findings") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_materialization_does_not_mask_missing_source_column(
    spark, odd_members, tmp_path
):
    members_df = odd_members.timespan_members.drop("fraction")
    members_df.write.parquet(f"{tmp_path}/timespan_members.parquet")
    tables = odd_members.taking(
        "timespan_members", Tables.from_folder(spark, str(tmp_path))
    )
    with pytest.raises(SchemaError, match="fraction is missing"):
        materialize_day_tables(tables, T, DEFAULTS).verify("timespan_members")
