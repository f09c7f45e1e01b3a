"""Reconcile the sectors of the client's index members with the external provider.

Writes the full `comparison` and, as `findings`, the rows with a name or code mismatch.
"""

import logging
from datetime import date

from pyspark.sql import functions as F

from indexwarden.functions.logic import CHECK, CLEAR
from indexwarden.indexes.membership import MEMBERSHIP_TABLES
from indexwarden.plans.day_tables import get_full_tables
from indexwarden.plans.suite import Outcome, Suite
from indexwarden.sectors.reconciliation import compare_client_sectors
from indexwarden.settings import Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun

_log = logging.getLogger(__name__)


def reconcile_sectors(
    tables: Tables, as_of: date, settings: Settings, run: JobRun
) -> Outcome:
    """Compare both sources and write the name and code mismatch totals to `mismatch_counts`."""
    history = get_full_tables(tables).master_attributes
    comparison = run.write(
        "comparison", compare_client_sectors(tables, as_of, settings, history)
    )
    mismatches = comparison.where(~(F.col("name_match") & F.col("num_match")))
    _, counts = run.write_all(
        findings=mismatches,
        mismatch_counts=mismatches.agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("name_match")).alias("n_names"),
            F.count_if(~F.col("num_match")).alias("n_codes"),
        ),
    )
    n_rows, n_names, n_codes = counts.first()
    _log.info(
        "%d sector names and %d sector codes do not match on %s",
        n_names,
        n_codes,
        as_of,
    )
    return Outcome(
        comparison, {"Sector comparison": CHECK if n_rows else CLEAR}, n_rows
    )


SECTOR_RECONCILIATION = Suite(
    "sector_reconciliation",
    (*MEMBERSHIP_TABLES, "master_attributes", "sector_facts"),
    reconcile_sectors,
    takes_day_tables=True,
)
