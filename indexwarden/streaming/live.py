"""Run a monitor against a live inbox."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.settings import DEFAULTS, Settings
from indexwarden.sources.action_files import file_name
from indexwarden.sources.drop_folder import watch_drop_folder
from indexwarden.sources.tables import Tables
from indexwarden.streaming import actions, imports, sectors, timespans
from indexwarden.streaming.monitor import Monitor, read_inbox_stream


@dataclass(frozen=True)
class MonitorContext:
    """Input paths, output path and settings for a monitor."""

    spark: SparkSession
    inbox: str
    folder: str
    as_of: date
    settings: Settings
    data_dir: str | None
    started_on: date = field(default_factory=date.today)

    def today(self) -> date:
        """Return the as-of date, advanced by the calendar days elapsed since startup."""
        return self.as_of + (date.today() - self.started_on)

    def rows(self, table: str) -> DataFrame:
        """Read a table from the inbox as a stream."""
        return read_inbox_stream(self.spark, self.inbox, table)

    @property
    def tables(self) -> Tables:
        """The static input tables."""
        if self.data_dir is None:
            raise ValueError("this monitor also needs the folder of the input tables")
        return Tables.from_folder(self.spark, self.data_dir)


MONITORS: dict[str, Callable[[MonitorContext], Monitor]] = {
    "import_alerts": lambda ctx: imports.alert_monitor(
        ctx.rows("import_runs"), ctx.folder, ctx.settings.imports
    ),
    "import_volume": lambda ctx: imports.counter_monitor(
        ctx.rows("import_runs"), ctx.folder, ctx.settings.imports
    ),
    "import_sessions": lambda ctx: imports.session_monitor(
        ctx.rows("import_runs"), ctx.folder, ctx.settings.imports
    ),
    "duplicate_timespans": lambda ctx: timespans.duplicate_monitor(
        ctx.rows("index_timespans"), ctx.folder
    ),
    "late_actions": lambda ctx: actions.late_action_monitor(
        ctx.rows("provider_actions"), ctx.tables, ctx.folder, ctx.settings.actions
    ),
    "booking_delay": lambda ctx: actions.booking_delay_monitor(
        ctx.rows("provider_actions"),
        ctx.rows("booked_actions"),
        ctx.folder,
        ctx.settings.actions,
    ),
    "sector_breaks": lambda ctx: sectors.break_monitor(
        ctx.rows("sector_facts"), ctx.tables, ctx.today, ctx.folder
    ),
    "action_files": lambda ctx: actions.action_register_monitor(
        watch_drop_folder(ctx.spark, ctx.inbox, file_name()), ctx.folder
    ),
}


def run_monitor(
    spark: SparkSession,
    monitor: str,
    inbox: str,
    out_dir: str,
    as_of: date,
    settings: Settings = DEFAULTS,
    data_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a monitor on the data available in an inbox, once or at a trigger interval.

    Table rows arrive as Parquet files in INBOX/TABLE, and action files in INBOX/actions/FEED.
    """
    ctx = MonitorContext(
        spark, inbox, f"{out_dir}/{monitor}", as_of, settings, data_dir
    )
    selected_monitor = MONITORS[monitor](ctx)
    if every:
        selected_monitor.start(processingTime=every).awaitTermination()
    else:
        selected_monitor.catch_up()
    return selected_monitor.result()
