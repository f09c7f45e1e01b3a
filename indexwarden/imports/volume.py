"""Anomaly detection for corporate-action import volume per weekday, using a yearly baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal, is_weekday, time_literal
from indexwarden.operators.baselines import clip_outliers, z_score
from indexwarden.operators.frames import with_totals
from indexwarden.settings import DEFAULTS, ImportLimits


def weekday_volumes(runs: DataFrame, since: date = date.min) -> DataFrame:
    """Sum the imported actions per weekday `run_date`. `volume` is null if all counts are null."""
    run_date = F.col("end_time").cast("date")
    return (
        runs.where((F.col("end_time") >= time_literal(since)) & is_weekday(run_date))
        .groupBy(run_date.alias("run_date"))
        .agg(F.sum(F.col("no_of_cas").cast("bigint")).alias("volume"))
    )


def score_volumes(
    runs: DataFrame, as_of: date, limits: ImportLimits = DEFAULTS.imports
) -> DataFrame:
    """Compute the volume z-score against the baseline for each weekday in the history.

    `z_prior` always uses the days before the lookback window as its baseline. A day whose counts
    are all null is scored with a volume of 0 but excluded from both baselines.
    """
    daily_volumes = weekday_volumes(
        runs, since=as_of - timedelta(days=limits.history_days)
    )
    prior_volume = F.when(~is_recent_day(as_of, limits), F.col("volume"))
    baseline_volume = (
        F.col("volume") if limits.baseline_includes_recent else prior_volume
    )
    with_baselines = with_totals(
        daily_volumes,
        baseline_mean=F.avg(baseline_volume),
        baseline_std=F.stddev_samp(baseline_volume),
        prior_mean=F.avg(prior_volume),
        prior_std=F.stddev_samp(prior_volume),
    ).fillna({"volume": 0})
    z = z_score(F.col("volume"), F.col("baseline_mean"), F.col("baseline_std"))
    return with_baselines.withColumns(
        {
            "z": z,
            "z_prior": z_score(
                F.col("volume"), F.col("prior_mean"), F.col("prior_std")
            ),
            "unusual": F.abs(z) > limits.max_deviations,
        }
    ).drop("prior_mean", "prior_std")


def compute_clipped_baseline(
    runs: DataFrame, as_of: date, limits: ImportLimits = DEFAULTS.imports
) -> DataFrame:
    """Compute the volume baseline by iterative sigma clipping, and flag the excluded days."""
    daily_volumes = weekday_volumes(
        runs, since=as_of - timedelta(days=limits.history_days)
    )
    return clip_outliers(daily_volumes.dropna(), "volume", limits.max_deviations)


def is_recent_day(as_of: date, limits: ImportLimits) -> Column:
    """Return whether `run_date` falls in or after the lookback window for `as_of`."""
    return F.col("run_date") >= day_literal(
        as_of - timedelta(days=limits.lookback_days)
    )
