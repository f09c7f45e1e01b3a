"""Checks on individual runs and on the sequence of runs. Unfinished runs are always excluded."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import duration_literal, seconds_between, time_literal
from indexwarden.functions.logic import is_distinct_from, matching_labels
from indexwarden.operators.frames import union_all
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.sequences import aggregate_segments, find_event_gaps
from indexwarden.settings import DEFAULTS, ImportLimits

SUCCESS = "success"

# Runs are ordered by end time, then id; status is included only so it is available in the result.
RUN_ORDER = ("end_time", "id", "status")

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def is_unsuccessful(status_col: str = "status") -> Column:
    """Return whether the status is null or anything other than exactly 'success'."""
    return is_distinct_from(F.col(status_col), F.lit(SUCCESS))


def run_duration_seconds() -> Column:
    """Return the run duration in seconds."""
    return seconds_between(F.col("start_time"), F.col("end_time"))


def run_failure_conditions(limits: ImportLimits) -> dict[str, Column]:
    """Return the failure condition of each single-run check, keyed by check name."""
    max_duration = duration_literal(timedelta(minutes=limits.max_run_minutes))
    return {
        "non_success": is_unsuccessful(),
        "count_mismatch": is_distinct_from(
            F.col("total_securities"), F.col("done_securities")
        ),
        "long_run": F.col("end_time") - F.col("start_time") > max_duration,
    }


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have an end time."""
    return runs.where(F.col("end_time").isNotNull())


def filter_recent_runs(runs: DataFrame, as_of: date, limits: ImportLimits) -> DataFrame:
    """Return the runs that ended in or after the lookback window for `as_of`."""
    window_start = as_of - timedelta(days=limits.lookback_days)
    return runs.where(F.col("end_time") >= time_literal(window_start))


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently finished run, if any."""
    return get_latest_per_key(filter_finished_runs(runs), keys=[], order=RUN_ORDER)


def get_run_findings(
    runs: DataFrame, as_of: date, limits: ImportLimits = DEFAULTS.imports
) -> DataFrame:
    """Return one row per recent run and failed check. A gap is attributed to the run after it."""
    runs = filter_recent_runs(runs, as_of, limits)
    gaps = find_event_gaps(runs, RUN_ORDER, timedelta(minutes=limits.max_gap_minutes))
    findings = [
        runs.withColumn(
            "check_name", F.explode(matching_labels(run_failure_conditions(limits)))
        ),
        get_latest_run(runs)
        .where(is_unsuccessful())
        .withColumn("check_name", F.lit("latest_status")),
        gaps.select("after.*", F.lit("gap").alias("check_name")),
    ]
    return union_all(
        df.select("id", "check_name", "end_time", "status") for df in findings
    )


def find_run_gaps(
    runs: DataFrame,
    checked_at: datetime,
    limits: ImportLimits = DEFAULTS.imports,
    since: datetime | None = None,
) -> DataFrame:
    """Find gaps that exceed the limit, up to `checked_at`. An ongoing gap has a null `next_id`.

    If `since` is set, earlier runs are ignored and the gap from it to the first run is checked too.
    """
    max_gap = timedelta(minutes=limits.max_gap_minutes)
    start = F.col("before.end_time")
    end = F.col("after.end_time")
    return find_event_gaps(
        runs, ["end_time", "id"], max_gap, since=since, until=checked_at
    ).select(
        F.col("before.id").alias("previous_id"),
        F.col("after.id").alias("next_id"),
        start.alias("gap_start"),
        end.alias("gap_end"),
        (seconds_between(start, end) / 60).alias("gap_minutes"),
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find streaks of consecutive unsuccessful runs, each with the end time of the next success."""
    is_failed = F.col("failed")
    failed_run = F.when(is_failed, F.struct("end_time", "id"))
    streaks = aggregate_segments(
        filter_finished_runs(runs).select(
            "end_time", "id", is_unsuccessful().alias("failed")
        ),
        order=["end_time", "id"],
        closes=~is_failed,
        measures={
            "first": (F.min, failed_run),
            "last": (F.max, failed_run),
            "n_runs": (F.sum, is_failed.cast("int")),
            "recovered_at": (F.max, F.when(~is_failed, F.col("end_time"))),
        },
        having=F.col("n_runs") > 0,
    )
    return streaks.select(
        F.col("first.id").alias("first_id"),
        F.col("last.id").alias("last_id"),
        F.col("first.end_time").alias("first_end"),
        F.col("last.end_time").alias("last_end"),
        "n_runs",
        "recovered_at",
    )


def compute_monthly_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 run duration in seconds for each month."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    percentiles = F.percentile_approx(
        run_duration_seconds(), list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        runs.where(F.col("end_time") >= F.col("start_time"))
        .groupBy(F.trunc(F.col("end_time").cast("date"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_runs"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
