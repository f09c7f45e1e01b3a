"""Health checks for the corporate-action importer.

Writes `findings` (runs that fail a check), the scored `volumes`, `unusual_days` (recent volume
anomalies) and the six `verdicts`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.imports.runs import get_run_findings
from indexwarden.imports.verdicts import (
    CHECK_MESSAGES,
    compute_health_verdicts,
    format_message,
)
from indexwarden.imports.volume import is_recent_day, score_volumes
from indexwarden.plans.suite import Outcome, Suite
from indexwarden.settings import ImportLimits, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun


def check_import_health(
    tables: Tables, as_of: date, settings: Settings, run: JobRun
) -> Outcome:
    """Evaluate recent import runs and volumes; the result has one verdict per check."""
    import_runs = tables.import_runs
    limits = settings.imports
    findings, volumes = run.write_all(
        findings=get_run_findings(import_runs, as_of, limits),
        volumes=score_volumes(import_runs, as_of, limits),
    )
    _, verdicts = run.write_all(
        unusual_days=volumes.where(F.col("unusual") & is_recent_day(as_of, limits)),
        verdicts=compute_health_verdicts(import_runs, findings, volumes, as_of, limits),
    )
    n_findings = (
        verdicts.where(F.col("check_name") != "volume")
        .agg(F.sum("n_findings"))
        .first()[0]
    )
    return Outcome(verdicts, _build_status_messages(verdicts, limits), n_findings or 0)


def _build_status_messages(verdicts: DataFrame, limits: ImportLimits) -> DataFrame:
    """Build a map from check label to status message.

    Messages list every failing ID, so they are not collected to the driver.
    """
    entries = [
        F.struct(
            F.lit(format_message(templates.label, limits)).alias("label"),
            F.max(F.when(F.col("check_name") == name, F.col("message"))).alias(
                "message"
            ),
        )
        for name, templates in CHECK_MESSAGES.items()
    ]
    non_null_entries = F.filter("entries", lambda entry: entry["message"].isNotNull())
    entries_df = verdicts.agg(F.array(*entries).alias("entries"))
    return entries_df.select(F.map_from_entries(non_null_entries).alias("checks"))


IMPORT_HEALTH = Suite("import_health", ("import_runs",), check_import_health)
