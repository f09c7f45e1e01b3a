"""Backfill of the importer's health verdicts as of the end of each historical day."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.functions.dates import is_weekday
from indexwarden.functions.logic import verdict
from indexwarden.imports.runs import (
    RUN_ORDER,
    filter_finished_runs,
    is_unsuccessful,
    run_failure_conditions,
)
from indexwarden.imports.verdicts import CLEAR
from indexwarden.operators.baselines import z_score
from indexwarden.operators.frames import create_literal_df
from indexwarden.operators.sequences import find_event_gaps
from indexwarden.settings import DEFAULTS, ImportLimits
from indexwarden.storage.versioned import DatePartitioning, VersionedTable


def get_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the verdict history table, partitioned by the year of `as_of`."""
    return VersionedTable(spark, path, DatePartitioning("as_of", "year"))


def replay(
    history: VersionedTable,
    runs: DataFrame,
    days: Collection[date] = (),
    limits: ImportLimits = DEFAULTS.imports,
) -> None:
    """Recompute and overwrite the stored verdicts for `days`, or for all days by default."""
    verdicts = compute_daily_verdicts(runs, limits)
    if not days:
        history.replace(verdicts)
        return
    target_dates = create_literal_df(
        runs.sparkSession, [(day.isoformat(),) for day in days], "as_of date"
    )
    history.upsert(
        verdicts.join(target_dates, "as_of", "left_semi"), ["as_of"], target_dates
    )


def compute_daily_verdicts(
    runs: DataFrame, limits: ImportLimits = DEFAULTS.imports
) -> DataFrame:
    """Compute `n_findings` and `verdict` per check and calendar day, from first run to last.

    To avoid rescanning the log for each day, it is aggregated to one row per day. Each row is then
    exploded to every date whose lookback window or baseline includes it.
    """
    runs = filter_finished_runs(runs)
    window_metrics = (
        _build_date_spine(runs)
        .join(_compute_rolling_totals(runs, limits), "as_of", "left")
        .join(_count_gaps(runs, limits), "as_of", "left")
        .fillna({"gap": 0})
    )

    def is_outlier(volume: Column) -> Column:
        return (
            F.abs(z_score(volume, F.col("mean"), F.col("std"))) > limits.max_deviations
        )

    has_runs = F.col("latest").isNotNull()
    finding_counts = {
        "latest_status": F.when(
            has_runs, is_unsuccessful("latest.status").cast("bigint")
        ),
        "volume": F.when(F.col("std") > 0, F.size(F.filter("volumes", is_outlier))),
    }
    check_names = [*finding_counts, *run_failure_conditions(limits), "gap"]
    return (
        window_metrics.withColumns(finding_counts)
        .unpivot(["as_of", "latest"], check_names, "check_name", "n_findings")
        .where(has_runs | (F.col("check_name") == "latest_status"))
        .select("as_of", "check_name", "n_findings")
        .withColumn("verdict", verdict(F.col("n_findings"), CLEAR))
    )


def _build_date_spine(runs: DataFrame) -> DataFrame:
    run_date = F.col("end_time").cast("date")
    date_range = runs.agg(F.sequence(F.min(run_date), F.max(run_date)).alias("days"))
    return date_range.select(F.explode("days").alias("as_of"))


def _compute_rolling_totals(runs: DataFrame, limits: ImportLimits) -> DataFrame:
    """Compute each day's baseline and lookback metrics: latest run, failure counts and volumes."""
    failure_conditions = run_failure_conditions(limits)
    daily_totals = runs.groupBy(F.col("end_time").cast("date").alias("day")).agg(
        F.max(F.struct(*RUN_ORDER)).alias("last_run"),
        F.sum(F.col("no_of_cas").cast("bigint")).alias("volume"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )

    age = F.col("age")
    on_weekday = is_weekday(F.col("day"))
    is_recent = age <= limits.lookback_days
    min_baseline_age = (
        0 if limits.baseline_includes_recent else limits.lookback_days + 1
    )
    baseline_volume = F.when(
        on_weekday & age.between(min_baseline_age, limits.history_days), F.col("volume")
    )
    recent_volume = F.when(on_weekday & is_recent, F.coalesce("volume", F.lit(0)))
    ages = F.sequence(F.lit(0), F.lit(max(limits.history_days, limits.lookback_days)))
    return (
        daily_totals.withColumn("age", F.explode(ages))
        .groupBy(F.date_add("day", age).alias("as_of"))
        .agg(
            F.max(F.when(is_recent, F.col("last_run"))).alias("latest"),
            *[
                F.sum(F.when(is_recent, F.col(name))).alias(name)
                for name in failure_conditions
            ],
            F.collect_list(recent_volume).alias("volumes"),
            F.avg(baseline_volume).alias("mean"),
            F.stddev_samp(baseline_volume).alias("std"),
        )
    )


def _count_gaps(runs: DataFrame, limits: ImportLimits) -> DataFrame:
    """For each day, count the gaps whose bounding runs are both in its lookback window."""
    first_as_of = F.col("after.end_time").cast("date")
    last_as_of = F.date_add(F.col("before.end_time").cast("date"), limits.lookback_days)
    return (
        find_event_gaps(runs, ["end_time"], timedelta(minutes=limits.max_gap_minutes))
        .where(first_as_of <= last_as_of)
        .select(F.explode(F.sequence(first_as_of, last_as_of)).alias("as_of"))
        .groupBy("as_of")
        .agg(F.count("*").alias("gap"))
    )
