"""Queries that replay a folder of input tables through each monitor and return its result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.action_files import action_files
from indexwarden.sources.tables import Tables
from indexwarden.streaming import actions, imports, sectors, timespans
from indexwarden.streaming.replay import Replay

# Every replay delivery spans all dates, so finer partitioning would only create more files.
_PARTITION_UNIT = "month"


def stream_import_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert on each unsuccessful, incomplete or slow import run."""
    replay = Replay(Tables.from_folder(spark, data_dir))
    runs = replay.rows("import_runs")
    return replay.run(imports.alert_monitor(runs, replay.folder, settings.imports))


def stream_import_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the importer's rolling three-day counters and volume as runs arrive."""
    replay = Replay(Tables.from_folder(spark, data_dir))
    runs = replay.rows("import_runs")
    return replay.run(imports.counter_monitor(runs, replay.folder, settings.imports))


def stream_import_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group import runs into sessions separated by inactivity gaps."""
    replay = Replay(Tables.from_folder(spark, data_dir))
    runs = replay.rows("import_runs")
    return replay.run(imports.session_monitor(runs, replay.folder, settings.imports))


def stream_duplicate_timespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate opening and closing snapshots as they arrive."""
    replay = Replay(Tables.from_folder(spark, data_dir))
    index_timespans = replay.rows("index_timespans")
    return replay.run(
        timespans.duplicate_monitor(index_timespans, replay.folder, _PARTITION_UNIT)
    )


def stream_late_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert on confirmations affecting any client's index members within the weekday horizon."""
    tables = Tables.from_folder(spark, data_dir)
    replay = Replay(tables)
    updates = replay.rows("provider_actions")
    monitor = actions.late_action_monitor(
        updates, tables, replay.folder, settings.actions, _PARTITION_UNIT
    )
    return replay.run(monitor)


def stream_booking_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report confirmations with their booking delays, including those not booked within a day."""
    replay = Replay(Tables.from_folder(spark, data_dir))
    streams = replay.rows("provider_actions"), replay.rows("booked_actions")
    monitor = actions.booking_delay_monitor(
        *streams, replay.folder, settings.actions, _PARTITION_UNIT
    )
    return replay.run(monitor)


def stream_sector_breaks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Track open sector reconciliation breaks, removing those resolved by newer facts."""
    tables = Tables.from_folder(spark, data_dir)
    replay = Replay(tables)
    facts = replay.rows("sector_facts")
    return replay.run(sectors.break_monitor(facts, tables, as_of, replay.folder))


def stream_action_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a register of all announced actions as files land in the drop folder."""
    tables = Tables.from_folder(spark, data_dir)
    replay = Replay(tables)
    file_stream = replay.files(action_files(tables.drop_files))
    return replay.run(
        actions.action_register_monitor(file_stream, replay.folder, _PARTITION_UNIT)
    )
