"""The day shift's nine checks on price configuration and master data.

Writes each check's findings to `findings/CHECK` and one row per check to `verdicts`.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.day_checks import completeness, consistency, pricing
from indexwarden.functions.logic import verdict
from indexwarden.indexes.membership import MEMBERSHIP_TABLES
from indexwarden.operators.frames import run_concurrently, union_all
from indexwarden.plans.day_tables import materialize_day_tables
from indexwarden.plans.suite import Outcome, Suite
from indexwarden.settings import Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun

CHECKS: dict[str, Callable[[Tables, date, Settings], DataFrame]] = {
    "4": pricing.missing_realtime_config,
    "4.1": pricing.missing_realtime_symbol,
    "5 CLOSE": partial(
        pricing.missing_currency_override, price_types=[pricing.CLOSING]
    ),
    "5 REALTIME": partial(
        pricing.missing_currency_override, price_types=[pricing.REALTIME]
    ),
    "6": completeness.incomplete_member_identifiers,
    "6.1": completeness.incomplete_fixing_identifiers,
    "12": consistency.ric_symbol_mismatch,
    "14": consistency.security_name_mismatch,
    "15": consistency.duplicate_provider_symbols,
}

# Sort column by check ID, for findings that the desk reviews in a specific order.
_SORT_COLUMNS = {"6": "security_id"}


def findings_output_name(check_id: str) -> str:
    """Return the name of the run output that holds a check's findings."""
    return f"findings/{check_id.replace(' ', '_')}"


def run_day_checks(
    tables: Tables, as_of: date, settings: Settings, run: JobRun
) -> Outcome:
    """Run all checks concurrently; the result has one verdict per check."""
    tables = materialize_day_tables(tables, as_of, settings)

    def run_check(check_id: str) -> DataFrame:
        findings = CHECKS[check_id](tables, as_of, settings)
        if check_id in _SORT_COLUMNS:
            findings = findings.orderBy(_SORT_COLUMNS[check_id])
        stored_findings = run.write(findings_output_name(check_id), findings)
        return stored_findings.select(F.lit(check_id).alias("check_id"))

    all_findings = union_all(run_concurrently(tables.spark, run_check, CHECKS))
    verdicts = run.write("verdicts", _build_verdicts(all_findings))
    summary, n_findings = verdicts.agg(F.max("summary"), F.sum("n_findings")).first()
    return Outcome(verdicts, {"Day shift checks": summary}, n_findings)


def _build_verdicts(findings: DataFrame) -> DataFrame:
    counts = {
        check_id: F.count_if(F.col("check_id") == check_id) for check_id in CHECKS
    }
    rows = [
        F.struct(
            F.lit(name).alias("check_id"),
            n.alias("n_findings"),
            verdict(n).alias("verdict"),
        )
        for name, n in counts.items()
    ]
    messages = [F.concat(F.lit(f"{name}: "), verdict(n)) for name, n in counts.items()]
    totals = findings.agg(
        F.array(*rows).alias("rows"), F.concat_ws(" | ", *messages).alias("summary")
    )
    return totals.select(F.inline("rows"), "summary")


def _read_findings(run: JobRun) -> DataFrame:
    return union_all(
        run.read(findings_output_name(check_id)).withColumn("check_id", F.lit(check_id))
        for check_id in CHECKS
    )


DAY_SHIFT = Suite(
    "day_shift",
    (
        *MEMBERSHIP_TABLES,
        "listings",
        "config_listings",
        "master_attributes",
        "static_data",
    ),
    run_day_checks,
    _read_findings,
    takes_day_tables=True,
)
