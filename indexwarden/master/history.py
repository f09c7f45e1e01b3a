"""Data quality checks, compaction and profiling for the master's full attribute history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.logic import is_distinct_from, is_true
from indexwarden.functions.text import is_blank
from indexwarden.master.catalog import SERIES_KEY, VALUE_COLUMNS, value_as_text
from indexwarden.operators.frames import spread
from indexwarden.operators.joins import join_null_safe
from indexwarden.operators.periods import (
    merge_periods,
    find_overlapping_pairs,
    find_period_gaps,
)
from indexwarden.operators.validity import has_valid_period
from indexwarden.storage.job_runs import JobRun

# Sorting is fastest when the leading key has high cardinality.
_SERIES_KEY_ID_FIRST = ("entity_id", "entity_type", "name", "provider_query_id")


def find_overlaps(master: DataFrame) -> DataFrame:
    """Find pairs of overlapping periods in a series; these cause join fan-out in daily checks."""
    return find_overlapping_pairs(master, _SERIES_KEY_ID_FIRST, VALUE_COLUMNS).select(
        *SERIES_KEY,
        "overlap_from",
        "overlap_to",
        is_distinct_from(F.col("earlier"), F.col("later")).alias("conflicting"),
    )


def find_gaps(master: DataFrame) -> DataFrame:
    """Find uncovered date ranges between the validity periods of each series."""
    return find_period_gaps(master, _SERIES_KEY_ID_FIRST).select(
        *SERIES_KEY, "gap_from", "gap_to", "n_days"
    )


def compact_history(master: DataFrame, run: JobRun) -> DataFrame:
    """Merge duplicate, overlapping and adjacent periods with the same value and write the result.

    Each entity's point-in-time values are unchanged. Rows with a missing bound or an inverted
    period are written to the run's quarantine table with a reason.
    """
    merge_keys = [
        name for name in master.columns if name not in ("valid_from", "valid_to")
    ]
    reason = F.when(has_valid_period().isNull(), "missing_bound").otherwise(
        "backward_period"
    )
    run.write(
        "quarantine",
        master.where(~is_true(has_valid_period())).withColumn("reason", reason),
    )
    compacted = run.write("history", merge_periods(master, merge_keys))
    run.finish()
    return compacted


def profile_attributes(master: DataFrame) -> DataFrame:
    """Compute exact counts of rows, duplicates, entities, values and quality issues per attribute.

    Distinct rows, entities and values are aggregated separately. A single aggregation would
    allocate buffer space for all the other counts for every distinct entity and value.
    """
    attribute_key = ["entity_type", "name"]
    row_key = [*SERIES_KEY, *VALUE_COLUMNS, "valid_from", "valid_to"]
    distinct_rows = (
        spread(master, *row_key)
        .groupBy(*row_key)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("value", value_as_text())
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_copies")).otherwise(0))

    row_stats = distinct_rows.groupBy(*attribute_key).agg(
        F.sum("n_copies").alias("n_rows"),
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
        count_rows_where(F.col("value").isNull()).alias("n_null"),
        count_rows_where(is_blank(F.col("value"))).alias("n_blank"),
        count_rows_where(~is_true(has_valid_period())).alias("n_bad_period"),
        F.max(F.length("value")).alias("max_length"),
    )
    entity_counts = (
        spread(master, *attribute_key, "entity_id")
        .groupBy(*attribute_key)
        .agg(F.count_distinct("entity_id").alias("n_entities"))
    )
    # Many rows share a value, so rely on partial aggregation to reduce them before the shuffle.
    value_counts = master.groupBy(*attribute_key).agg(
        F.count_distinct(value_as_text()).alias("n_values")
    )
    profile = join_null_safe(
        join_null_safe(row_stats, entity_counts, attribute_key),
        value_counts,
        attribute_key,
    )
    count_cols = ["n_rows", "n_repeats", "n_entities", "n_values"]
    return profile.select(
        *attribute_key, *count_cols, "n_null", "n_blank", "n_bad_period", "max_length"
    )
