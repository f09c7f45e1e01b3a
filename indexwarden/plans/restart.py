"""Resumable execution of the daily suites."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.operators.frames import union_all
from indexwarden.plans.corporate_action import load_daily_inputs
from indexwarden.plans.daily_report import ALL_SUITES
from indexwarden.plans.suite import Outcome, Suite
from indexwarden.settings import DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a restart drill."""


def run_unfinished_suites(
    suites: Sequence[Suite],
    tables: Tables,
    as_of: date,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Run the suites that have not finished for `as_of`, in order, as a single attempt.

    Completion state is read only from `out_dir`. Partial output from an unfinished suite is
    replaced, never appended to. A suite that could not run its checks because its input files were
    missing is also rerun. Returns the names of the suites that were run.
    """
    spark = tables.spark
    attempt = JobRun.start(spark, out_dir, "attempts", as_of)
    pending = [suite for suite in suites if not _is_done(spark, suite, as_of, out_dir)]
    for suite in pending:
        suite.run(tables, as_of, out_dir, settings, attempt=attempt.number)
    names = [suite.name for suite in pending]
    attempt.finish(suites=names)
    return names


def read_stored_results(
    spark: SparkSession, suites: Sequence[Suite], as_of: date, out_dir: str
) -> DataFrame:
    """Return, for each suite, the attempt that completed it and its number of stored findings."""

    def read_result(suite: Suite) -> DataFrame:
        run = JobRun.current(spark, out_dir, suite.name, as_of)
        if run is None:
            raise FileNotFoundError(f"suite {suite.name} has not finished for {as_of}")
        return suite.stored_findings(run).agg(
            F.lit(suite.name).alias("suite"),
            day_literal(as_of).alias("as_of"),
            F.lit(run.facts().get("attempt")).cast("int").alias("attempt"),
            F.count("*").alias("n_findings"),
        )

    return union_all(map(read_result, suites))


def resume_daily_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    out_dir: str,
    settings: Settings = DEFAULTS,
    drop_dir: str | None = None,
) -> DataFrame:
    """Run the suites that have not finished for `as_of` and return stored results for all five."""
    tables = load_daily_inputs(spark, data_dir, as_of, drop_dir)
    run_unfinished_suites(ALL_SUITES, tables, as_of, out_dir, settings)
    return read_stored_results(spark, ALL_SUITES, as_of, out_dir)


def run_restart_drill(
    suites: Sequence[Suite],
    failing_suite: Suite,
    tables: Tables,
    as_of: date,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test failure recovery on the target storage and return the `read_stored_results` output.

    The first attempt fails at the worst point: `failing_suite` has written its findings but is not
    marked as finished. The second attempt recovers, and the third must find no suites to run.
    """

    def run_then_fail(*args) -> Outcome:
        failing_suite.work(*args)
        raise _SimulatedFailure

    patched_suites = [
        replace(s, work=run_then_fail) if s is failing_suite else s for s in suites
    ]
    with suppress(_SimulatedFailure):
        run_unfinished_suites(patched_suites, tables, as_of, out_dir, settings)
    run_unfinished_suites(suites, tables, as_of, out_dir, settings)
    if rerun_suites := run_unfinished_suites(suites, tables, as_of, out_dir, settings):
        raise RuntimeError(
            f"{out_dir} lost the record of finished suites: {rerun_suites}"
        )
    return read_stored_results(tables.spark, suites, as_of, out_dir)


def _is_done(spark: SparkSession, suite: Suite, as_of: date, out_dir: str) -> bool:
    run = JobRun.current(spark, out_dir, suite.name, as_of)
    return run is not None and run.facts()["n_findings"] is not None
