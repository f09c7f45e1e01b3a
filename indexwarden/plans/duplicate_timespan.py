"""Check for duplicate opening and closing snapshots.

Writes the duplicates as `findings`, highest count first.
"""

from datetime import date

from pyspark.sql import functions as F

from indexwarden.functions.logic import CHECK, CLEAR
from indexwarden.indexes.duplicates import get_check_dates, find_duplicate_snapshots
from indexwarden.plans.suite import Outcome, Suite
from indexwarden.settings import Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun


def check_duplicate_timespans(
    tables: Tables, as_of: date, _: Settings, run: JobRun
) -> Outcome:
    """Find duplicates on both check dates; the result lists them with the overall `status`."""
    duplicates = find_duplicate_snapshots(tables, as_of)
    findings = run.write(
        "findings", duplicates.orderBy(F.desc("ct"), "check_day", "variation_id")
    )
    counts = dict(findings.groupBy("check_day").count().collect())
    status = " | ".join(
        f"{label}: {day:%d/%m/%Y} " + (f"{label}:{CHECK}" if label in counts else CLEAR)
        for label, day in get_check_dates(as_of).items()
    )
    result = findings.withColumn("status", F.lit(status))
    return Outcome(result, {"Duplicate open timespans": status}, sum(counts.values()))


DUPLICATE_TIMESPAN = Suite(
    "duplicate_timespan", ("index_timespans",), check_duplicate_timespans
)
