"""Run the daily validation suites and publish a colour-coded status report."""

import html
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.logic import ERROR, colour
from indexwarden.operators.frames import create_literal_df, run_concurrently
from indexwarden.plans.corporate_action import CORPORATE_ACTION
from indexwarden.plans.day_shift import DAY_SHIFT
from indexwarden.plans.day_tables import materialize_day_tables
from indexwarden.plans.duplicate_timespan import DUPLICATE_TIMESPAN
from indexwarden.plans.import_health import IMPORT_HEALTH
from indexwarden.plans.sector_reconciliation import SECTOR_RECONCILIATION
from indexwarden.plans.suite import Suite
from indexwarden.settings import DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun, time_stamp

REPORT_JOB = "daily_validation"
REPORTED_SUITES = (
    CORPORATE_ACTION,
    SECTOR_RECONCILIATION,
    DUPLICATE_TIMESPAN,
    DAY_SHIFT,
)
ALL_SUITES = (*REPORTED_SUITES, IMPORT_HEALTH)

_log = logging.getLogger(__name__)


def publish_daily_report(
    tables: Tables,
    as_of: date,
    out_dir: str,
    settings: Settings = DEFAULTS,
    suites: Sequence[Suite] = REPORTED_SUITES,
) -> DataFrame:
    """Run the suites concurrently and write the report as a table and as HTML.

    Each suite's status is read from the run directory created by this call, so a stale status from
    an earlier run is never used. A suite that fails or writes no valid status is reported as ERROR
    and does not affect the others.
    """
    spark = tables.spark
    shared_tables = _prepare_shared_tables(tables, as_of, settings, suites)

    def run_suite(suite: Suite) -> tuple[int | None, str]:
        try:
            run = JobRun.start(spark, out_dir, suite.name, as_of)
            suite.run_into(
                run,
                shared_tables if suite.takes_day_tables else tables,
                as_of,
                settings,
            )
            if checks := run.read_status():
                return run.facts()["n_findings"], " | ".join(checks.values())
            _log.error("suite %s left no valid status for %s", suite.name, as_of)
        except Exception:
            _log.exception("suite %s failed for %s", suite.name, as_of)
        return None, ERROR

    statuses = run_concurrently(spark, run_suite, suites)
    rows = [
        (suite.name, index + 1, *statuses[index]) for index, suite in enumerate(suites)
    ]
    schema = "suite string, position int, n_findings bigint, status string"
    status_df = create_literal_df(spark, rows, schema).withColumn(
        "colour", colour(F.col("status"))
    )

    report_run = JobRun.start(spark, out_dir, REPORT_JOB, as_of)
    report = report_run.write("report", status_df)
    report_run.write_text("report.html", _render_html(status_df, as_of))
    report_run.finish()
    return report


def _prepare_shared_tables(
    tables: Tables, as_of: date, settings: Settings, suites: Sequence[Suite]
) -> Tables:
    """Materialize the day's filtered tables once if at least two suites can share them.

    On failure, fall back to the source tables so that only suites that need the bad input fail.
    """
    if sum(suite.takes_day_tables for suite in suites) < 2:
        return tables
    try:
        return materialize_day_tables(tables, as_of, settings)
    except Exception:
        _log.exception("the suites cannot share their inputs for %s", as_of)
        return tables


def _render_html(report: DataFrame, as_of: date) -> str:
    lines = [
        '<!doctype html><meta charset="utf-8">',
        f"<title>Daily validation, {as_of}</title>",
        f"<table><caption>Daily validation, {as_of} (run at {time_stamp()})</caption>",
        "<tr><th>Task</th><th>Status</th></tr>",
        *(
            f"<tr><td>{html.escape(row.suite)}</td>"
            f'<td style="color: {row.colour}">{html.escape(row.status)}</td></tr>'
            for row in report.collect()
        ),
        "</table>",
    ]
    return "\n".join(lines)
