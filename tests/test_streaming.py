"""Tests for monitor results between micro-batches and for idempotent batch replay."""

import os
import shutil
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indexwarden import Tables
from indexwarden.master.catalog import ECONOMY_ID, ISIN
from indexwarden.operators.frames import cached
from indexwarden.registry import get_area_queries
from indexwarden.sources.drop_folder import restore_drop_folder
from indexwarden.sources.schemas import SCHEMAS
from indexwarden.storage.versioned import VersionedTable
from indexwarden.streaming import actions, change_log, imports, sectors, timespans
from indexwarden.streaming.live import MONITORS, run_monitor
from indexwarden.streaming.monitor import Monitor, read_inbox_stream
from tests.builders import (
    T,
    make_arrow_table,
    at,
    attribute,
    day,
    make_df,
    import_run,
    collect_sorted_rows,
    make_tables,
    timespan,
)
from tests.comparison import assert_matches_reference, shuffled_columns


class Inbox:
    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = count()

    def stream(self, table: str):
        (self._folder / table).mkdir(parents=True, exist_ok=True)
        return read_inbox_stream(self._spark, str(self._folder), table)

    def as_tables(self) -> Tables:
        def read_table(table: str):
            return self._spark.read.schema(SCHEMAS[table]).parquet(
                str(self._folder / table)
            )

        for table in SCHEMAS:
            (self._folder / table).mkdir(parents=True, exist_ok=True)
        return Tables(self._spark, read_table)

    def deliver(self, table: str, *rows: dict) -> Path:
        staging_path = self._folder / table / "_draft"
        pq.write_table(make_arrow_table(rows, SCHEMAS[table]), staging_path)
        return staging_path.rename(
            staging_path.with_name(f"{next(self._numbers)}.parquet")
        )


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/monitor"


def get_monitor_rows(monitor: Monitor, *columns: str) -> list[tuple]:
    monitor.catch_up()
    return collect_sorted_rows(monitor.result(), *columns)


def test_alert_monitor_resumes_after_restart(inbox, folder):
    for run_id in (1, 2):
        monitor = imports.alert_monitor(inbox.stream("import_runs"), folder)
        inbox.deliver("import_runs", import_run(run_id, at(), "failed"))
        assert get_monitor_rows(monitor, "id") == [(1,), (2,)][:run_id]


def test_new_file_is_processed_regardless_of_modification_time(inbox, folder):
    monitor = imports.alert_monitor(inbox.stream("import_runs"), folder)
    inbox.deliver("import_runs", import_run(1, at(), "failed"))
    monitor.catch_up()
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(
        inbox.deliver("import_runs", import_run(2, at(), "failed")),
        (old_mtime, old_mtime),
    )
    assert get_monitor_rows(monitor, "id") == [(1,), (2,)]


def test_late_arriving_run_merges_two_sessions(inbox, folder):
    monitor = imports.session_monitor(inbox.stream("import_runs"), folder)
    inbox.deliver(
        "import_runs", import_run(1, at(minutes=-20)), import_run(2, at(minutes=20))
    )
    assert get_monitor_rows(monitor, "n_runs") == [(1,), (1,)]
    inbox.deliver("import_runs", import_run(3, at(), "failed"))
    assert get_monitor_rows(monitor) == [(at(minutes=-20), at(minutes=20), 3, 1)]


def test_duplicate_is_reported_when_second_snapshot_arrives(inbox, folder):
    monitor = timespans.duplicate_monitor(inbox.stream("index_timespans"), folder)
    inbox.deliver("index_timespans", timespan(9, 1))
    assert get_monitor_rows(monitor) == []
    inbox.deliver("index_timespans", timespan(4, 1))
    assert get_monitor_rows(monitor) == [(1, T, "Open", 2, 4, 9)]


def test_sector_break_is_opened_resolved_and_not_reopened_by_stale_fact(
    spark, inbox, folder
):
    master = make_tables(
        spark, master_attributes=[attribute(ISIN, 7, "X"), attribute(ECONOMY_ID, 7, 1)]
    )
    for offset, code, expected in (
        (-2, 2, [(7, "X", day(-2), 2, 1)]),
        (0, 1, []),
        (-1, 3, []),
    ):
        monitor = sectors.break_monitor(inbox.stream("sector_facts"), master, T, folder)
        inbox.deliver(
            "sector_facts", {"isin": "X", "econ_num": code, "fact_date": day(offset)}
        )
        assert get_monitor_rows(monitor) == expected


def test_running_monitor_reads_bookings_and_open_snapshots_written_after_start(
    inbox, folder
):
    tables = inbox.as_tables()
    monitor = actions.late_action_monitor(
        inbox.stream("provider_actions"), tables, folder
    )
    query = monitor.start(processingTime="1 second")
    try:
        inbox.deliver("index_variations", {"variation_id": 1, "client_id": 3})
        inbox.deliver("index_timespans", timespan(1, 1))
        inbox.deliver(
            "timespan_members", {"timespan_id": 1, "security_id": 5, "fraction": 1.0}
        )
        booking = dict(
            action_id=8, security_id=5, provider_action_id=2, effective_date=day(1)
        )
        inbox.deliver("booked_actions", booking)
        confirmation = dict(
            provider_event_id=2, provider_id=7, status_id=2, last_updated_at=at()
        )
        inbox.deliver("provider_actions", confirmation)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(monitor.result()) == [(3, 8, T, 5, day(1))]


def test_break_monitor_refreshes_master_and_date_without_rewriting_files(
    spark, inbox, folder
):
    days = [T]
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    facts = inbox.stream("sector_facts")
    tables = inbox.as_tables()
    monitor = sectors.break_monitor(
        facts, tables, lambda: days[-1], folder, n_state_partitions=2
    )
    for security_id, isin in enumerate("XY"):
        existing_files = set(monitor.result().inputFiles())
        inbox.deliver(
            "master_attributes", attribute(ISIN, security_id, isin, start=days[-1])
        )
        inbox.deliver("sector_facts", {"isin": isin, "econ_num": 1, "fact_date": T})
        assert get_monitor_rows(monitor, "isin") == [("X",), ("Y",)][: security_id + 1]
        assert existing_files < set(monitor.result().inputFiles())
        days.append(day(1))
    assert len(list(Path(folder).glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_change_log_compaction_preserves_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(change_log, "BATCHES_PER_COMPACTION", 2)
    log = change_log.ChangeLog(spark, folder, "key int, value int", ["key"])
    batches = [
        ([1, 2, 3], [(1, 1), (1, 2), (2, 1), (3, 1)]),
        ([2], []),
        ([3, 3], [(3, 9)]),
    ]
    for batch_id in (0, 1, 1, 2):
        keys, rows = batches[batch_id]
        evaluated_keys = make_df(spark, zip(keys), "key int")
        log.record(batch_id, evaluated_keys, make_df(spark, rows, "key int, value int"))
    assert collect_sorted_rows(log.read()) == [(1, 1), (1, 2), (3, 9)]


def test_bookings_within_one_day_resolve_unmatched_confirmation(inbox, folder):
    streams = inbox.stream("provider_actions"), inbox.stream("booked_actions")
    monitor = actions.booking_delay_monitor(*streams, folder)
    confirmed_at = datetime(2026, 5, 31, 23)
    confirmation = {"provider_event_id": 1, "provider_id": 7, "status_id": 2}
    inbox.deliver("provider_actions", confirmation | {"last_updated_at": confirmed_at})
    assert get_monitor_rows(monitor, "action_id", "delay_seconds") == [(None, None)]

    delays = [-86_400.000001, -86_400.0, 86_400.0, 86_400.000001]
    bookings = [
        dict(
            action_id=n,
            provider_action_id=1,
            booked_at=confirmed_at + timedelta(seconds=delay),
        )
        for n, delay in enumerate(delays)
    ]
    inbox.deliver("booked_actions", *bookings)
    assert get_monitor_rows(monitor, "action_id", "delay_seconds") == [
        (1, -86_400.0),
        (2, 86_400.0),
    ]


def test_delay_monitor_records_only_confirmation_dates_and_handles_nulls_and_duplicates(
    spark, inbox, folder
):
    streams = inbox.stream("provider_actions"), inbox.stream("booked_actions")
    monitor = actions.booking_delay_monitor(*streams, folder)
    confirmations = [
        dict(
            provider_event_id=event_id,
            provider_id=7,
            status_id=2,
            last_updated_at=updated_at,
        )
        for event_id, updated_at in (
            (1, at()),
            (1, at()),
            (2, at()),
            (3, None),
            (None, at()),
        )
    ]
    bookings = [
        (1, 1, at(hours=1)),
        (2, 2, None),
        (None, 2, at()),
        (3, 3, at()),
        (4, None, at()),
    ]
    columns = ("action_id", "provider_action_id", "booked_at")
    for n_copies in (1, 2):
        inbox.deliver("provider_actions", *confirmations)
        inbox.deliver(
            "booked_actions", *[dict(zip(columns, booking)) for booking in bookings]
        )
        assert get_monitor_rows(monitor) == [(1, at(), 1, 3600.0)] * n_copies + [
            (2, at(), None, None)
        ]
    assert VersionedTable(spark, f"{folder}/delays").read().count() == 2 + 3


def test_matching_does_not_reshuffle_selected_bookings(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    event_log = make_df(
        spark,
        [(1, T, at(), None, None), (1, T, None, at(), 5), (2, T, at(), None, None)],
        "provider_event_id bigint, confirmed_on date, confirmed_at timestamp_ntz, "
        "booked_at timestamp_ntz, action_id bigint",
    )
    with cached(
        actions.get_events_to_match(event_log, event_log.where("action_id = 5"))
    ) as events:
        delays = actions.compute_booking_delays(events, F.expr("INTERVAL '1' DAY"))
        assert collect_sorted_rows(delays) == [(1, T, at(), 5, 0.0)]
        assert not any("booked_at" in columns for columns in shuffled_columns(delays))


@pytest.mark.parametrize(
    "name", sorted(get_area_queries("streaming").keys() - {"stream_import_alerts"})
)
def test_failure_between_batch_write_and_commit_creates_no_duplicates(
    spark, awkward_dir, monkeypatch, name
):
    written_batch_ids = []
    foreach_batch = DataStreamWriter.foreachBatch
    catch_up = Monitor.catch_up

    def foreach_batch_failing_once(writer, write_batch):
        def write_then_fail(batch, batch_id):
            write_batch(batch, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise OSError("stopped on purpose")

        return foreach_batch(writer, write_then_fail)

    def catch_up_with_restart(monitor):
        try:
            catch_up(monitor)
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
            catch_up(monitor)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_failing_once)
    monkeypatch.setattr(Monitor, "catch_up", catch_up_with_restart)
    assert_matches_reference(
        get_area_queries("streaming")[name](spark, awkward_dir), name, awkward_dir
    )
    assert written_batch_ids == [0, 1, 1, 2]


@pytest.fixture(scope="module")
def full_inbox(spark, awkward_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("inbox")
    for table in SCHEMAS:
        (folder / table).mkdir()
        shutil.copy(f"{awkward_dir}/{table}.parquet", folder / table)
    restore_drop_folder(Tables.from_folder(spark, awkward_dir).drop_files, str(folder))
    return str(folder)


@pytest.mark.parametrize("monitor", MONITORS)
def test_live_monitor_matches_reference_with_single_batch(
    spark, awkward_dir, full_inbox, folder, monitor
):
    result = run_monitor(spark, monitor, full_inbox, folder, T, data_dir=awkward_dir)
    assert_matches_reference(result, f"stream_{monitor}", awkward_dir)
