"""Helpers for reading input streams and writing them to tables."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from indexwarden.sources.drop_folder import MAX_FILE_AGE_OPTIONS
from indexwarden.sources.schemas import SCHEMAS
from indexwarden.storage.versioned import VersionedTable


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream an input table from Parquet files arriving under `INBOX/TABLE`."""
    reader = spark.readStream.options(recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS)
    return reader.schema(SCHEMAS[table]).parquet(f"{inbox}/{table}")


def with_state_partitions(stream: DataFrame, n_partitions: int) -> DataFrame:
    """Bind the stream to a new session that differs only in its shuffle partition count.

    Spark keeps one state store per shuffle partition, commits each on every batch, and fixes the
    count when the query first starts. The caller's setting is sized for large batch jobs.
    """
    spark = stream.sparkSession
    view = f"stream_{uuid4().hex}"
    stream_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": n_partitions,
    }.items():
        if stream_session.conf.get(key, None) != value:
            stream_session.conf.set(key, value)
    stream.createGlobalTempView(view)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


@dataclass(frozen=True)
class Monitor:
    """A streaming query and its result. Safe to stop; resumes from the checkpoint in `folder`."""

    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, such as `processingTime="1 minute"`."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is newer than the batch ID in the table's progress marker, if any.

    Spark can replay the last batch after a restart, so non-idempotent writes must skip it.
    """
    return table.progress is None or batch_id > table.progress
