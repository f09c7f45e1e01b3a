"""A keyed change log for monitor results, where write cost scales with each batch's changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indexwarden.operators.frames import union_all
from indexwarden.operators.joins import lookup
from indexwarden.storage.versioned import VersionedTable
from indexwarden.streaming.monitor import is_new_batch

BATCHES_PER_COMPACTION = 200


class ChangeLog:
    """A merge-on-read log in which the latest batch for each key supersedes earlier ones.

    Each batch appends the keys it evaluated and their rows. Keys must be non-null and can have any
    number of rows. The log is periodically compacted to the current rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._schema = StructType.fromDDL(f"{schema}, is_row boolean, batch_id bigint")
        self._table = VersionedTable(spark, path).create_if_missing(self._schema)

    def record(self, batch_id: int, scope: DataFrame | None, df: DataFrame) -> None:
        """Upsert `df` and delete keys in `scope` that have no new rows. Skip replayed batches.

        If `scope` is None, only the keys in `df` change and no tombstones are written.
        """
        if not is_new_batch(self._table, batch_id):
            return
        changes = df.withColumn("is_row", F.lit(True))
        if scope is not None:
            tombstones = (
                scope.select(*self._keys).distinct().withColumn("is_row", F.lit(False))
            )
            changes = union_all([changes, tombstones])
        changes = changes.withColumn("batch_id", F.lit(batch_id)).to(self._schema)
        self._table.append(changes, progress=batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._table.replace(self._current())

    def read(self) -> DataFrame:
        """Return the current rows for each key."""
        return self._current().drop("is_row", "batch_id")

    def _current(self) -> DataFrame:
        log = self._table.read()
        latest = log.groupBy(*self._keys).agg(F.max("batch_id").alias("batch_id"))
        current = lookup(
            log.where("is_row"), latest, [*self._keys, "batch_id"], "left_semi"
        )
        return current.select(*log.columns)
