"""Delivery checks, ingestion and change detection for corporate action files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal, weekdays_between
from indexwarden.functions.logic import is_distinct_from
from indexwarden.operators.frames import cached, run_concurrently, union_all
from indexwarden.settings import DEFAULTS, ActionRules
from indexwarden.sources.action_files import (
    FIELDS,
    action_files,
    action_lines,
    file_name,
    filter_valid_lines,
    filter_malformed_lines,
)
from indexwarden.sources.drop_folder import read_drop_folder
from indexwarden.storage.versioned import DatePartitioning, VersionedTable

# Business key that identifies an action across lines and files.
ACTION_KEY = ("isin", "action_type", "effective_date")

_FILE_KEY = ("feed", "file_date")
_DIFF_SIDE_SCHEMA = "struct<is_new: boolean, file_date: date, previous_date: date>"


class ActionLineStore:
    """A typed table and a quarantine table for ingested lines, both partitioned by file date."""

    def __init__(self, spark: SparkSession, base_dir: str):
        partitioning = DatePartitioning("file_date")
        self.loaded = VersionedTable(spark, f"{base_dir}/action_lines", partitioning)
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/action_line_quarantine", partitioning
        )

    def load(self, drop_files: DataFrame) -> None:
        """Ingest the given action files, replacing any lines previously loaded from them."""
        files = action_files(drop_files)

        def upsert_lines(write: tuple[VersionedTable, DataFrame]) -> None:
            table, df = write
            table.upsert(df, _FILE_KEY, scope=files.select(*_FILE_KEY))

        with cached(action_lines(files)) as lines:
            writes = [
                (self.loaded, filter_valid_lines(lines)),
                (self.quarantine, filter_malformed_lines(lines)),
            ]
            run_concurrently(lines.sparkSession, upsert_lines, writes)

    def all_lines(self) -> DataFrame:
        """Return the union of loaded and quarantined lines, distinguished by `problem`."""
        lines = union_all([self.loaded.read(), self.quarantine.read()])
        return lines.select(*_FILE_KEY, *FIELDS, "problem")


def load_drop_folder(
    spark: SparkSession, drop_dir: str, out_dir: str, file_date: date | None = None
) -> DataFrame:
    """Ingest a drop folder's action files for one or all dates, quarantining malformed lines."""
    store = ActionLineStore(spark, out_dir)
    store.load(read_drop_folder(spark, drop_dir, file_name(file_date)))
    return store.all_lines()


def get_delivery_statuses(
    drop_files: DataFrame, as_of: date, rules: ActionRules = DEFAULTS.actions
) -> DataFrame:
    """Classify each feed's delivery as 'missing', 'small' or 'ok' for each weekday before `as_of`.

    All feeds are expected to deliver starting from the earliest file date of any feed.
    """
    files = action_files(drop_files)
    first_day = files.agg(F.min("file_date")).scalar()
    expected_dates = weekdays_between(
        F.col("first_day"), day_literal(as_of - timedelta(days=1))
    )
    expected_files = (
        files.select("feed")
        .distinct()
        .withColumn("first_day", first_day)
        .select("feed", F.explode(expected_dates).alias("file_date"))
    )
    state = (
        F.when(F.col("size_kb").isNull(), "missing")
        .when(F.col("size_kb") < rules.min_file_kb, "small")
        .otherwise("ok")
    )
    return expected_files.join(files, list(_FILE_KEY), "left").select(
        *_FILE_KEY, "size_bytes", "size_kb", state.alias("state")
    )


def diff_consecutive_files(drop_files: DataFrame) -> DataFrame:
    """Return added actions, removed actions and status changes between a feed's consecutive files.

    Each line is emitted as the new side of its own file's diff and the old side of the next, so a
    single aggregation computes all diffs and each file is parsed only once.
    """
    files = action_files(drop_files)
    feed_window = Window.partitionBy("feed").orderBy("file_date")
    adjacent_dates = files.select(
        *_FILE_KEY,
        F.lag("file_date").over(feed_window).alias("date_before"),
        F.lead("file_date").over(feed_window).alias("date_after"),
    )
    new_side = F.struct(F.lit(True), "file_date", "date_before").cast(_DIFF_SIDE_SCHEMA)
    old_side = F.struct(F.lit(False), "date_after", "file_date").cast(_DIFF_SIDE_SCHEMA)

    is_new = F.col("is_new")
    old_status = F.max(F.when(~is_new, F.col("status")))
    new_status = F.max(F.when(is_new, F.col("status")))
    change_type = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(is_distinct_from(old_status, new_status), "status")
    )
    return (
        filter_valid_lines(action_lines(files))
        .where(F.col("isin").isNotNull())
        .join(adjacent_dates, list(_FILE_KEY), "left")
        .select("feed", *ACTION_KEY, "status", F.inline(F.array(new_side, old_side)))
        .dropna(subset=["file_date", "previous_date"])
        .groupBy("feed", "file_date", "previous_date", *ACTION_KEY)
        .agg(
            change_type.alias("change"),
            old_status.alias("old_status"),
            new_status.alias("new_status"),
        )
        .where(F.col("change").isNotNull())
    )
