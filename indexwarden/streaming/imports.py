"""Streaming monitors for the importer's run log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import duration_literal, time_bucket
from indexwarden.functions.logic import is_true, matching_labels
from indexwarden.imports.runs import (
    RUN_ORDER,
    filter_finished_runs,
    is_unsuccessful,
    run_failure_conditions,
    run_duration_seconds,
)
from indexwarden.operators.sequences import (
    aggregate_segments,
    slot_block,
    with_next_value,
)
from indexwarden.settings import DEFAULTS, ImportLimits
from indexwarden.storage.versioned import VersionedTable
from indexwarden.streaming.monitor import Monitor, with_state_partitions

# The state holds only a few rows per day, regardless of how many runs are aggregated.
_CALENDAR_STATE_PARTITIONS = 2


def alert_monitor(
    runs: DataFrame, folder: str, limits: ImportLimits = DEFAULTS.imports
) -> Monitor:
    """Append one alert per finished run and failed check, exactly once via the file sink."""
    alerts = filter_finished_runs(runs).select(
        "id",
        F.explode(matching_labels(run_failure_conditions(limits))).alias("alert"),
        "end_time",
        (run_duration_seconds() / 60).alias("run_minutes"),
    )
    spark = runs.sparkSession
    path = f"{folder}/alerts"
    writer = alerts.writeStream.format("parquet").option("path", path)
    return Monitor(
        folder, writer, lambda: spark.read.schema(alerts.schema).parquet(path)
    )


def counter_monitor(
    runs: DataFrame, folder: str, limits: ImportLimits = DEFAULTS.imports
) -> Monitor:
    """Maintain counters over each day's lookback window, with one state row per day."""
    run_date = F.col("end_time").cast("date")
    as_of_dates = F.sequence(run_date, F.date_add(run_date, limits.lookback_days))
    latest = F.max(F.struct(*RUN_ORDER))
    counters = (
        filter_finished_runs(with_state_partitions(runs, _CALENDAR_STATE_PARTITIONS))
        .withColumn("as_of", F.explode(as_of_dates))
        .groupBy("as_of")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(is_unsuccessful()).alias("n_non_success"),
            F.coalesce(F.sum(F.col("no_of_cas").cast("bigint")), F.lit(0)).alias(
                "volume"
            ),
            latest["id"].alias("latest_id"),
            latest["status"].alias("latest_status"),
        )
    )
    table = VersionedTable(runs.sparkSession, f"{folder}/counters")
    table.create_if_missing(counters.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["as_of"])

    writer = counters.writeStream.outputMode("update").foreachBatch(process_batch)
    return Monitor(folder, writer, table.read)


def session_monitor(
    runs: DataFrame, folder: str, limits: ImportLimits = DEFAULTS.imports
) -> Monitor:
    """Sessionize import runs, starting a new session when a gap exceeds `max_gap_minutes`.

    The state holds one row per time slot (72 per day by default). Slots are as wide as the maximum
    gap, so runs in the same slot always share a session. Each batch rebuilds the sessions from all
    slots, so a late run can merge two sessions.
    """
    max_gap = timedelta(minutes=limits.max_gap_minutes)
    slots = (
        filter_finished_runs(with_state_partitions(runs, _CALENDAR_STATE_PARTITIONS))
        .groupBy(time_bucket(F.col("end_time"), max_gap).alias("slot"))
        .agg(
            F.min("end_time").alias("first_end"),
            F.max("end_time").alias("last_end"),
            F.count("*").alias("n_runs"),
            F.count_if(is_unsuccessful()).alias("n_non_success"),
        )
    )
    table = VersionedTable(runs.sparkSession, f"{folder}/sessions")
    table.create_if_missing(slots.drop("slot").schema)

    def process_batch(all_slots: DataFrame, _: int) -> None:
        table.replace(_sessionize(all_slots, max_gap))

    writer = slots.writeStream.outputMode("complete").foreachBatch(process_batch)
    return Monitor(folder, writer, table.read)


def _sessionize(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    return aggregate_segments(
        with_next_value(slots, "first_end", "next_end"),
        order=["slot"],
        closes=is_true(
            F.col("next_end") - F.col("last_end") > duration_literal(max_gap)
        ),
        measures={
            "first_end": (F.min, F.col("first_end")),
            "last_end": (F.max, F.col("last_end")),
            "n_runs": (F.sum, F.col("n_runs")),
            "n_non_success": (F.sum, F.col("n_non_success")),
        },
        block=slot_block(F.col("slot")),
    )
