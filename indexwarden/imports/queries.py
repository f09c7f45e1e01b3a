"""Entry points that query the importer's run log from a folder of input tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from indexwarden.imports import backfill, runs, verdicts, volume
from indexwarden.settings import DEFAULT_AS_OF, DEFAULT_CHECK_TIME, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder


def import_run_findings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the findings behind the health verdicts, one row per recent run and failed check."""
    run_log = Tables.from_folder(spark, data_dir).import_runs
    return runs.get_run_findings(run_log, as_of, settings.imports)


def import_status_messages(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Format the findings for recent runs as status document messages, including run ids."""
    run_log = Tables.from_folder(spark, data_dir).import_runs
    findings = runs.get_run_findings(run_log, as_of, settings.imports)
    health_verdicts = verdicts.compute_health_verdicts(
        run_log, findings, None, as_of, settings.imports
    )
    return health_verdicts.select("check_name", "message")


def import_run_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
    check_time: time = DEFAULT_CHECK_TIME,
) -> DataFrame:
    """Find all gaps in the full run log that exceed the limit, including any ongoing gap."""
    run_log = Tables.from_folder(spark, data_dir).import_runs
    return runs.find_run_gaps(
        run_log, datetime.combine(as_of, check_time), settings.imports
    )


def import_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive unsuccessful runs into incidents, with run count and recovery time."""
    return runs.find_failure_streaks(Tables.from_folder(spark, data_dir).import_runs)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly run duration percentiles, used to review the duration limit."""
    return runs.compute_monthly_duration_percentiles(
        Tables.from_folder(spark, data_dir).import_runs
    )


def import_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each weekday's import volume against the baseline, with and without recent days."""
    run_log = Tables.from_folder(spark, data_dir).import_runs
    return volume.score_volumes(run_log, as_of, settings.imports)


def clipped_volume_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute a volume baseline that excludes historical outliers, and flag the excluded days."""
    run_log = Tables.from_folder(spark, data_dir).import_runs
    return volume.compute_clipped_baseline(run_log, as_of, settings.imports)


def import_health_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the end-of-day health verdicts for each past day and return the stored history."""
    history = backfill.get_history_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/import_verdicts"
    )
    run_log = Tables.from_folder(spark, data_dir).import_runs
    backfill.replay(history, run_log, limits=settings.imports)
    return history.read()
