"""Forecast import volume by day of week, with prediction intervals."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.imports.volume import weekday_volumes
from indexwarden.operators.frames import with_totals
from indexwarden.storage.scratch import materialize


def forecast_volumes(
    runs: DataFrame, cutoff: date, coverage: float = 0.95
) -> DataFrame:
    """Forecast the volume of each weekday on or after `cutoff` from the days before the cutoff.

    `expected` is the median for that day of week. The prediction interval is based on the median
    relative error over all training days, scaled to contain `coverage` of normally distributed
    errors. Medians make both robust to historical outages and volume spikes.
    """
    is_before_cutoff = F.col("run_date") < day_literal(cutoff)
    train_volume = F.when(is_before_cutoff, F.col("volume"))
    weekday_window = Window.partitionBy(F.weekday("run_date"))
    median_volume = F.coalesce(
        F.median(train_volume).over(weekday_window), "overall", F.lit(0.0)
    )

    expected = F.col("expected")
    scale = F.greatest(F.abs(expected), F.lit(1.0))
    coverage_factor = NormalDist().inv_cdf((1 + coverage) / 2) / NormalDist().inv_cdf(
        0.75
    )
    margin = F.coalesce("median_error", F.lit(0.0)) * coverage_factor * scale
    return (
        materialize(weekday_volumes(runs).dropna(), "weekday-volumes")
        .transform(with_totals, overall=F.median(train_volume))
        .withColumn("expected", median_volume)
        .transform(
            with_totals, median_error=F.median(F.abs(train_volume - expected) / scale)
        )
        .withColumns({"low": expected - margin, "high": expected + margin})
        .where(~is_before_cutoff)
        .withColumn("unusual", ~F.col("volume").between(F.col("low"), F.col("high")))
        .drop("overall", "median_error")
    )
