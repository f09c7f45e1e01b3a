"""Aggregation of the importer's findings into one verdict and one message per check."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import exact_seconds_between, time_literal
from indexwarden.functions.logic import is_true, verdict
from indexwarden.imports.runs import RUN_ORDER, filter_recent_runs
from indexwarden.imports.volume import is_recent_day
from indexwarden.settings import DEFAULTS, ImportLimits

CLEAR = "CLEAR"


class CheckMessages(NamedTuple):
    """A check's status document label and its message templates with and without findings."""

    label: str
    found: str
    clear: str


# Status document templates. Brace placeholders take the limits; %s takes the finding details.
CHECK_MESSAGES = {
    "latest_status": CheckMessages(
        "Latest run status", "CHECK: id %s status=%s", "CLEAR: id %s status=%s"
    ),
    "non_success": CheckMessages(
        "Non-success entries (last {n_days} days)",
        "CHECK: ids [%s]",
        "CLEAR: all runs status=success",
    ),
    "volume": CheckMessages(
        "Unexpected CA volume",
        "CHECK: unusual CA volume on [%3$s] (baseline mean=%1$s, std=%2$s)",
        "CLEAR: CA volume within {max_deviations} std of baseline (mean=%s)",
    ),
    "count_mismatch": CheckMessages(
        "Total vs done securities mismatch",
        "CHECK: ids [%s]",
        "CLEAR: total_securities == done_securities for all runs",
    ),
    "long_run": CheckMessages(
        "Start/End duration > {max_run_minutes}min",
        "CHECK: ids [%s] (run duration > {max_run_minutes} min)",
        "CLEAR: all runs completed within {max_run_minutes} min",
    ),
    "gap": CheckMessages(
        "Gap between runs > {max_gap_minutes}min",
        "CHECK: ids [%s] (gap since previous run > {max_gap_minutes} min)",
        "CLEAR: no gaps > {max_gap_minutes} min between runs",
    ),
}
NO_RUNS_MESSAGE = "CHECK: no rows found in last {n_days} days"
NO_BASELINE_MESSAGE = "CHECK: not enough history to build baseline"


def format_message(template: str, limits: ImportLimits) -> str:
    """Substitute the configured limits into a message template."""
    return template.format(n_days=limits.lookback_days + 1, **vars(limits))


def compute_health_verdicts(
    runs: DataFrame,
    findings: DataFrame,
    volumes: DataFrame | None,
    as_of: date,
    limits: ImportLimits = DEFAULTS.imports,
) -> DataFrame:
    """Return `check_name`, `verdict`, `n_findings` and `message` for each check.

    `findings` comes from `get_run_findings` and `volumes` from `score_volumes`. The volume check
    is skipped if `volumes` is None. If there are no recent runs, a single row reports that.
    """
    check_summaries = _format_id_lists(findings)
    if volumes is not None:
        check_summaries = check_summaries.unionByName(
            _summarize_volume_check(volumes, as_of, limits)
        )
    checks = [
        F.struct(
            F.lit(name),
            *[F.lit(format_message(text, limits)) for text in (found, clear)]
        )
        for name, (_, found, clear) in CHECK_MESSAGES.items()
        if name != "volume" or volumes is not None
    ]

    latest_run = F.col("latest")
    applicable_checks = F.when(latest_run.isNull(), F.array(checks[0])).otherwise(
        F.array(*checks)
    )
    check_results = (
        filter_recent_runs(runs, as_of, limits)
        .agg(F.max(F.struct(*RUN_ORDER)).alias("latest"))
        .select(
            latest_run,
            F.inline(applicable_checks).alias("check_name", "if_found", "if_clear"),
        )
        .join(check_summaries, "check_name", "left")
    )

    n_findings = F.when(F.col("check_name") == "volume", F.col("n_found")).when(
        latest_run.isNotNull(), F.coalesce("n_found", F.lit(0))
    )
    latest_details = F.array(
        latest_run["id"].cast("string"), F.coalesce(latest_run["status"], F.lit("None"))
    )
    details = F.when(F.col("check_name") == "latest_status", latest_details).otherwise(
        F.col("details")
    )
    template = (
        F.when(n_findings > 0, F.col("if_found"))
        .when(n_findings == 0, F.col("if_clear"))
        .when(latest_run.isNull(), format_message(NO_RUNS_MESSAGE, limits))
        .otherwise(NO_BASELINE_MESSAGE)
    )
    return check_results.select(
        "check_name",
        verdict(n_findings, CLEAR).alias("verdict"),
        n_findings.alias("n_findings"),
        F.printf(template, *[F.get(details, i) for i in range(3)]).alias("message"),
    )


def _format_id_lists(findings: DataFrame) -> DataFrame:
    """Concatenate each check's run ids: oldest first for gaps, newest first otherwise.

    Ids are sorted and concatenated per hour first, so the final task only merges hourly chunks.
    """
    sort_direction = F.when(F.col("check_name") == "gap", 1).otherwise(-1)
    sort_seconds = (
        exact_seconds_between(time_literal(date.min), F.col("end_time"))
        * sort_direction
    )
    tie_breaker = F.col("id").cast("decimal(19,0)") * sort_direction
    entry = F.struct(
        sort_seconds, tie_breaker, F.col("id").cast("string").alias("text")
    )
    hourly_chunks = findings.groupBy(
        "check_name", F.floor(sort_seconds / 3600).alias("hour")
    ).agg(F.count("*").alias("n_found"), _concat_sorted_text(entry).alias("text"))
    ids = _concat_sorted_text(F.struct("hour", "text"))
    return hourly_chunks.groupBy("check_name").agg(
        F.sum("n_found").alias("n_found"), F.array(ids).alias("details")
    )


def _summarize_volume_check(
    volumes: DataFrame, as_of: date, limits: ImportLimits
) -> DataFrame:
    is_recent_outlier = is_true(F.col("unusual") & is_recent_day(as_of, limits))
    quoted_date = F.format_string("'%s'", F.col("run_date").cast("string"))
    outlier_dates = _concat_sorted_text(
        F.when(is_recent_outlier, F.struct(quoted_date.alias("text")))
    )
    mean = F.max("baseline_mean")
    stddev = F.max("baseline_std")
    rounded_stats = [
        F.bround(value).cast("bigint").cast("string") for value in (mean, stddev)
    ]
    return volumes.agg(
        F.lit("volume").alias("check_name"),
        F.when(stddev > 0, F.count_if(is_recent_outlier)).alias("n_found"),
        F.array(*rounded_stats, outlier_dates).alias("details"),
    )


def _concat_sorted_text(entry: Column) -> Column:
    """Sort a group's non-null structs and join their `text` fields with commas."""
    return F.array_join(F.sort_array(F.collect_list(entry))["text"], ", ")
