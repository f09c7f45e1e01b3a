"""Entry points for running the daily jobs on a folder of input tables.

Jobs that use delivered files read them from `drop_dir` if it is given, and otherwise from the
archive in the `drop_files` table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.plans.corporate_action import CORPORATE_ACTION, load_daily_inputs
from indexwarden.plans.daily_report import ALL_SUITES, publish_daily_report
from indexwarden.plans.day_shift import DAY_SHIFT
from indexwarden.plans.desk_rollup import desk_report
from indexwarden.plans.duplicate_timespan import DUPLICATE_TIMESPAN
from indexwarden.plans.import_health import IMPORT_HEALTH
from indexwarden.plans.restart import run_restart_drill
from indexwarden.plans.sector_reconciliation import SECTOR_RECONCILIATION
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder
from indexwarden.storage.versioned import DatePartitioning, VersionedTable


def daily_validation_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Run the four daily suites, isolating failures, and publish a colour-coded report."""
    tables = load_daily_inputs(spark, data_dir, as_of, drop_dir)
    return publish_daily_report(
        tables, as_of, resolve_output_folder(spark, out_dir), settings
    )


def corporate_action_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Build the notices, client report and status from the latest files and the day's updates."""
    tables = load_daily_inputs(spark, data_dir, as_of, drop_dir)
    return CORPORATE_ACTION.run(
        tables, as_of, resolve_output_folder(spark, out_dir), settings
    ).result


def sector_reconciliation_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    provider_dir: str | None = None,
) -> DataFrame:
    """Reconcile the client's sectors with provider facts, read from `provider_dir` if given."""
    provider_tables = Tables.from_folder(spark, provider_dir or data_dir)
    tables = Tables.from_folder(spark, data_dir).taking("sector_facts", provider_tables)
    return SECTOR_RECONCILIATION.run(
        tables, as_of, resolve_output_folder(spark, out_dir), settings
    ).result


def duplicate_timespan_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Find variations with duplicate Open snapshots on `as_of` or Close snapshots the day before."""
    tables = Tables.from_folder(spark, data_dir)
    return DUPLICATE_TIMESPAN.run(
        tables, as_of, resolve_output_folder(spark, out_dir)
    ).result


def day_shift_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the nine checks on configuration and master data, with one verdict each."""
    tables = Tables.from_folder(spark, data_dir)
    return DAY_SHIFT.run(
        tables, as_of, resolve_output_folder(spark, out_dir), settings
    ).result


def import_health_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run six health checks on recent import runs, using the thresholds in `settings.imports`."""
    tables = Tables.from_folder(spark, data_dir)
    return IMPORT_HEALTH.run(
        tables, as_of, resolve_output_folder(spark, out_dir), settings
    ).result


def daily_validation_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate a failure in the second of three suites, restart, and return the stored results."""
    suites = (IMPORT_HEALTH, DUPLICATE_TIMESPAN, SECTOR_RECONCILIATION)
    tables = Tables.from_folder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return run_restart_drill(
        suites, DUPLICATE_TIMESPAN, tables, as_of, out_dir, settings
    )


def status_file_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Write all desks' statuses as colour-coded rows partitioned by date.

    Missing, unreadable and stale status documents are reported as ERROR.
    """
    drop_files = (
        Tables.from_folder(spark, data_dir)
        .with_drop_folder(drop_dir, "*.json")
        .drop_files
    )
    path = f"{resolve_output_folder(spark, out_dir)}/desk_report"
    report = VersionedTable(spark, path, DatePartitioning("report_day"))
    report.replace_partitions_of(
        desk_report(drop_files, [suite.name for suite in ALL_SUITES])
    )
    return report.read()
