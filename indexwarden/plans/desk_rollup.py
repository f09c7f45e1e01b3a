"""Consolidate all desks' status documents from the drop folder into one report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.logic import ERROR, colour, is_true
from indexwarden.sources.status_files import parse_status_documents


def desk_report(drop_files: DataFrame, suites: Sequence[str]) -> DataFrame:
    """Return one colour-coded row per desk, day, suite and check.

    A desk that reports on a day is expected to report every suite. A document that is 'missing',
    'unreadable' or 'stale' (timestamped on another day) produces one ERROR row with that `problem`.
    """
    # A desk has at most one document per day and suite, so collecting them into one row is safe.
    entry = F.struct("suite", F.struct("timestamp", "checks"))
    expected_df = (
        parse_status_documents(drop_files, suites)
        .groupBy("desk", "report_day")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("documents"))
        .withColumn("suite", F.explode(F.lit(list(suites))))
    )
    document = F.try_element_at("documents", "suite")
    problem = (
        F.when(document.isNull(), "missing")
        .when(document["checks"].isNull(), "unreadable")
        .when(
            ~is_true(
                document["timestamp"].startswith(F.col("report_day").cast("string"))
            ),
            "stale",
        )
    )
    error = F.array(
        F.struct(F.col("suite").alias("check_label"), F.lit(ERROR).alias("status"))
    )
    checks = F.when(problem.isNull(), document["checks"]).otherwise(error)
    status_df = expected_df.select(
        "desk", "report_day", "suite", F.inline(checks), problem.alias("problem")
    )
    return status_df.withColumn("colour", colour(F.col("status")))
