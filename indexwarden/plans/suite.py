"""Shared types and run logic for the daily validation suites."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from operator import methodcaller

from pyspark.sql import DataFrame

from indexwarden.settings import DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun


@dataclass(frozen=True)
class Outcome:
    """A suite's main result, status message per check and number of findings (None if unknown)."""

    result: DataFrame
    checks: Mapping[str, str] | DataFrame
    n_findings: int | None


@dataclass(frozen=True)
class Suite:
    """A named group of checks.

    `work` writes findings to the given run, and `stored_findings` reads them back.
    `takes_day_tables` means that the suite produces the same findings from the output of
    `materialize_day_tables` as from the full tables.
    """

    name: str
    inputs: tuple[str, ...]
    work: Callable[[Tables, date, Settings, JobRun], Outcome]
    stored_findings: Callable[[JobRun], DataFrame] = methodcaller("read", "findings")
    takes_day_tables: bool = False

    def run(
        self,
        tables: Tables,
        as_of: date,
        out_dir: str,
        settings: Settings = DEFAULTS,
        **metadata
    ) -> Outcome:
        """Run the suite for a day, replacing that day's outputs in `out_dir`."""
        run = JobRun.start(tables.spark, out_dir, self.name, as_of)
        return self.run_into(run, tables, as_of, settings, **metadata)

    def run_into(
        self,
        run: JobRun,
        tables: Tables,
        as_of: date,
        settings: Settings = DEFAULTS,
        **metadata
    ) -> Outcome:
        """Validate inputs, write the findings and status, and finish `run` with `metadata`."""
        tables.verify(*self.inputs)
        outcome = self.work(tables, as_of, settings, run)
        run.write_status(self.name, outcome.checks)
        run.finish(n_findings=outcome.n_findings, **metadata)
        return outcome
