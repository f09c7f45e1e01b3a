"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from indexwarden.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_session_folders: dict[tuple[str, str], str] = {}
_session_folders_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _session_folders_lock:
        if cache_key not in _session_folders:
            _session_folders[cache_key] = files.make_session_folder(spark, parent)
    return f"{_session_folders[cache_key]}/{prefix}-{uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a scratch path for temporary job output."""
    return out_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast if and only if it is small.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
