"""Baseline statistics over daily totals.

Inputs have one row per calendar day, so at most 366 rows a year regardless of the source log size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of a value, or null if the standard deviation is zero or undefined."""
    return F.try_divide(value - mean, stddev)


def clip_outliers(
    daily_totals: DataFrame, value_col: str, max_z_score: float
) -> DataFrame:
    """Flag outlier days by iterative sigma clipping, repeating until no outliers remain.

    Adds `dropped_in`, the iteration that excluded the day (null for inliers), and the inliers'
    `baseline_mean` and `baseline_std`. All iterations run in one `aggregate` over the daily values.
    """

    def is_outlier(x: Column, stats: Column) -> Column:
        return F.abs(x - stats["mean"]) > stats["std"] * max_z_score

    def clip_once(state: Column, _: Column) -> Column:
        stats = F.element_at(state["bands"], -1)
        inliers = F.filter(state["kept"], lambda x: ~is_outlier(x, stats))
        next_state = F.struct(
            inliers.alias("kept"),
            F.array_append(state["bands"], _mean_and_stddev(inliers)).alias("bands"),
        )
        has_outliers = F.exists(state["kept"], lambda x: is_outlier(x, stats))
        return F.when(has_outliers, next_state).otherwise(state)

    values = F.col("values")
    initial_state = F.struct(
        values.alias("kept"), F.array(_mean_and_stddev(values)).alias("bands")
    )
    iterations = daily_totals.agg(
        F.collect_list(F.struct(*daily_totals.columns)).alias("days"),
        F.sort_array(F.collect_list(F.col(value_col).cast("double"))).alias("values"),
    ).select(
        "days", F.aggregate(values, initial_state, clip_once)["bands"].alias("bands")
    )

    outlier_flags = F.transform(
        "bands", lambda stats: is_outlier(F.col(value_col), stats)
    )
    final_stats = F.element_at("bands", -1)
    return iterations.select(F.inline("days"), "bands").select(
        *daily_totals.columns,
        F.nullif(F.array_position(outlier_flags, True), F.lit(0))
        .cast("int")
        .alias("dropped_in"),
        final_stats["mean"].alias("baseline_mean"),
        final_stats["std"].alias("baseline_std"),
    )


def _mean_and_stddev(values: Column) -> Column:
    """Return the mean and sample standard deviation of an array, each null where undefined."""
    origin = F.get(values, 0)

    def merge(acc: Column, x: Column) -> Column:
        offset = x - acc["origin"]
        return F.struct(
            acc["origin"].alias("origin"),
            (acc["n"] + 1).alias("n"),
            (acc["total"] + offset).alias("total"),
            (acc["squares"] + offset * offset).alias("squares"),
        )

    def finish(acc: Column) -> Column:
        mean_offset = F.try_divide(acc["total"], acc["n"])
        variance = F.try_divide(
            acc["squares"] - acc["total"] * mean_offset, acc["n"] - 1
        )
        return F.struct(
            (acc["origin"] + mean_offset).alias("mean"), F.sqrt(variance).alias("std")
        )

    zeros = [F.lit(0.0).alias(name) for name in ("n", "total", "squares")]
    return F.aggregate(values, F.struct(origin.alias("origin"), *zeros), merge, finish)
