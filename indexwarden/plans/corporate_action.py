"""Check for due notices and for corporate actions confirmed too late for the daily file.

Writes `files` (the files read), `quarantine` (their malformed lines), `notices` and
`late_actions`. If there are late actions, also writes `client_report` as CSV.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexwarden.actions.late import client_report, late_actions
from indexwarden.actions.notices import last_file_date, notices
from indexwarden.functions.dates import day_literal
from indexwarden.functions.logic import ERROR, verdict
from indexwarden.indexes.membership import MEMBERSHIP_TABLES
from indexwarden.operators.frames import cached, union_all
from indexwarden.plans.suite import Outcome, Suite
from indexwarden.settings import Settings
from indexwarden.sources.action_files import (
    action_files,
    action_lines,
    file_name,
    filter_valid_lines,
    filter_malformed_lines,
)
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun

# Placeholders: file date, late-action verdict, notice verdict.
STATUS_FORMAT = "Last bd: %s | Late CAs:%s | ECA notice:%s"

_log = logging.getLogger(__name__)


def load_daily_inputs(
    spark: SparkSession, data_dir: str, as_of: date, drop_dir: str | None
) -> Tables:
    """Load the tables in `data_dir` and, from `drop_dir` if given, only the files due."""
    tables = Tables.from_folder(spark, data_dir)
    return tables.with_drop_folder(drop_dir, file_name(last_file_date(as_of)))


def check_corporate_actions(
    tables: Tables, as_of: date, settings: Settings, run: JobRun
) -> Outcome:
    """Check the last weekday's files and the day's updates; the result is one row of counts."""
    rules = settings.actions
    file_date = last_file_date(as_of)
    files = action_files(tables.drop_files, file_date)
    is_small = (F.col("size_kb") < rules.min_file_kb).alias("is_small")
    with cached(action_lines(files)) as lines:
        notices_df = notices(
            filter_valid_lines(lines), tables.static_data, as_of, rules
        )
        file_sizes_df, _, notices_df, late_actions_df = run.write_all(
            files=files.select("file_path", "size_kb", is_small),
            quarantine=filter_malformed_lines(lines),
            notices=notices_df.orderBy(
                F.desc("send_notice_today"), "effective_date", "isin"
            ),
            late_actions=late_actions(tables, as_of, settings),
        )

    summary = _build_summary(file_date, file_sizes_df, notices_df, late_actions_df)
    counts = summary.first()
    if counts.n_small_files:
        _log.warning(
            "%d action files are small; see %s", counts.n_small_files, run.path("files")
        )
    if counts.n_late_actions:
        run.write_csv("client_report", client_report(late_actions_df))
    n_findings = (
        counts.n_late_actions + counts.n_notices_due if counts.n_files else None
    )
    return Outcome(summary, {"Corporate actions": counts.status}, n_findings)


def _build_summary(
    file_date: date,
    file_sizes_df: DataFrame,
    notices_df: DataFrame,
    late_actions_df: DataFrame,
) -> DataFrame:
    flag_dfs = [
        file_sizes_df.select("is_small"),
        notices_df.select((F.col("send_notice_today") == "Yes").alias("is_due")),
        late_actions_df.select(F.lit(True).alias("is_late")),
    ]
    counts = union_all(flag_dfs).agg(
        day_literal(file_date).alias("file_date"),
        F.count("is_small").alias("n_files"),
        F.count_if("is_small").alias("n_small_files"),
        F.count("is_due").alias("n_notices"),
        F.count_if("is_due").alias("n_notices_due"),
        F.count("is_late").alias("n_late_actions"),
    )
    status = F.format_string(
        STATUS_FORMAT,
        F.lit(file_date.isoformat()),
        verdict(F.col("n_late_actions")),
        verdict(F.col("n_notices_due")),
    )
    return counts.withColumn(
        "status", F.when(F.col("n_files") > 0, status).otherwise(ERROR)
    )


def _read_findings(run: JobRun) -> DataFrame:
    due_notices = run.read("notices").where(F.col("send_notice_today") == "Yes")
    return union_all([due_notices, run.read("late_actions")])


CORPORATE_ACTION = Suite(
    "corporate_action",
    (
        *MEMBERSHIP_TABLES,
        "master_attributes",
        "provider_actions",
        "booked_actions",
        "drop_files",
        "static_data",
    ),
    check_corporate_actions,
    _read_findings,
    takes_day_tables=True,
)
