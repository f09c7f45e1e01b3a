"""Versioned Parquet tables with atomic commits."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indexwarden.operators.frames import cached, create_empty_df
from indexwarden.operators.joins import join_null_safe
from indexwarden.storage import files

# Partition value for rows with a null date. Spark reads it back as null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by 'day', 'week', 'month' or 'year' of a date or timestamp column.

    A date column partitioned by day is used directly as the partition column, so any filter on it
    benefits from partition pruning.
    """

    column: str
    unit: str = "day"

    def of(self, time_col: Column) -> Column:
        """Return the partition value for a date or timestamp: the first day of its period."""
        day = time_col.cast("date")
        first_day = day if self.unit == "day" else F.trunc(day, self.unit)
        return F.coalesce(first_day.cast("string"), F.lit(NULL_PARTITION))

    def touched_by(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in `df`; the date range bounds the result size."""
        partitions = df.select(self.of(F.col(self.column))).distinct()
        return {partition for (partition,) in partitions.collect()}


class VersionedTable:
    """A table that supports a single writer and concurrent readers.

    Each write creates new Parquet folders, then publishes a numbered commit file listing the
    table's folders. A job that fails before committing leaves the previous version intact. A commit
    can store a `progress` marker, such as the last applied batch ID, atomically with the data.

    `partitioning` only applies to new tables; existing tables keep their stored partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: DatePartitioning | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._initial_partitioning = partitioning
        self._latest: dict = {"version": 0, "folders": [], "progress": None}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head()["version"]

    @property
    def progress(self):
        """The last committed progress marker, or None."""
        return self._head()["progress"]

    @cached_property
    def partitioning(self) -> DatePartitioning | None:
        """The table's partitioning, or None if it is unpartitioned."""
        head = self._head()
        if not head["version"]:
            return self._initial_partitioning
        return head["partitioning"] and DatePartitioning(**head["partitioning"])

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        head = self._head()
        if not head["version"]:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(head["schema"])
        folders = [
            f"{self.path}/{folder}"
            for folder in head["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        # Partition directories are spread across the folders of multiple writes.
        read_options = {
            "basePath": f"{self.path}/data",
            "ignoreInvalidPartitionPaths": True,
        }
        df = self.spark.read.options(**read_options).schema(schema).parquet(*folders)
        return df.select(*schema.names)

    def create_if_missing(self, schema: StructType) -> "VersionedTable":
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self._commit(self._head(), schema, folders=[], progress=None)
        return self

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress=None,
        rebalance: bool = True,
    ) -> None:
        """Drop the given partitions (all by default) and add `df` in a single commit.

        Disable `rebalance` if `df` is already clustered by partition into evenly sized tasks.
        """
        head = self._head()
        retained = (
            []
            if partitions is None
            else _exclude_partitions(head["folders"], partitions)
        )
        self._commit(head, df.schema, retained + self._write(df, rebalance), progress)

    def replace_partitions_of(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        head, written = self._head(), self._write(df)
        retained = _exclude_partitions(
            head["folders"], set(map(_parse_partition_value, written))
        )
        self._commit(head, df.schema, retained + written, progress=None)

    def append(self, df: DataFrame, progress=None) -> None:
        """Append rows without rewriting existing data."""
        self.replace(df, partitions=(), progress=progress)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table."""
        if self._is_empty():
            self.replace(df)
            return
        with cached(df):
            existing_keys = self.read(self._partitions_holding(df, keys)).select(*keys)
            self.append(join_null_safe(df, existing_keys, keys, "left_anti"))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Delete the existing rows whose keys appear in `scope` and insert `df`.

        `scope` defaults to `df`. Keys that are in `scope` but not in `df` are deleted.
        """
        if self._is_empty():
            self.replace(df)
            return
        with cached(df if scope is None else scope) as scope_df:
            partitions = self._partitions_holding(scope_df, keys)
            retained = join_null_safe(
                self.read(partitions), scope_df.select(*keys), keys, "left_anti"
            )
            self.replace(retained.unionByName(df), partitions)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        progress=None,
    ) -> None:
        """Merge changes into the table; `combine` reduces existing and new rows to one per key."""
        if self._is_empty():
            self.replace(combine(changes), progress=progress)
            return
        partitions = self._partitions_holding(changes, keys)
        self.replace(
            combine(self.read(partitions).unionByName(changes)), partitions, progress
        )

    def _partitions_holding(
        self, changes: DataFrame, keys: Sequence[str]
    ) -> set[str] | None:
        """Return the old and new partitions of the changed keys; only these need rewriting."""
        if self.partitioning is None:
            return None
        column = self.partitioning.column
        affected = changes.select(column)
        if column not in keys:
            changed_keys = changes.select(*keys).distinct()
            existing = join_null_safe(self.read(), changed_keys, keys, "left_semi")
            affected = existing.select(column).union(affected)
        return self.partitioning.touched_by(affected)

    def _write(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        folder = f"data/{uuid4().hex}"
        path = f"{self.path}/{folder}"
        if self.partitioning is None:
            df.write.parquet(path)
            return [folder]
        partition_col = self.partitioning.column
        unit = self.partitioning.unit
        if (unit, dict(df.dtypes)[partition_col]) != ("day", "date"):
            df = df.withColumn(unit, self.partitioning.of(F.col(partition_col)))
            partition_col = unit
        if rebalance:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", partition_col)
        df.write.partitionBy(partition_col).parquet(path)
        return [f"{folder}/{name}" for name in files.list_names(self.spark, path)]

    def _commit(
        self, head: dict, schema: StructType, folders: list[str], progress
    ) -> None:
        """Commit the version after `head`; fail if another writer has already committed it."""
        commit = {
            "version": head["version"] + 1,
            "schema": schema.jsonValue(),
            "partitioning": self.partitioning and asdict(self.partitioning),
            "folders": folders,
            "progress": head["progress"] if progress is None else progress,
        }
        files.write_text_atomically(
            self.spark, self._commit_file(commit["version"]), json.dumps(commit)
        )
        self._latest = commit

    def _is_empty(self) -> bool:
        return not self._head()["folders"]

    def _head(self) -> dict:
        cached_version = self._latest["version"]
        if not cached_version or files.exists(
            self.spark, self._commit_file(cached_version + 1)
        ):
            commits_dir = f"{self.path}/commits"
            if names := files.list_names(self.spark, commits_dir):
                self._latest = json.loads(
                    files.read_text(self.spark, f"{commits_dir}/{names[-1]}")
                )
        return self._latest

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _exclude_partitions(
    folders: Sequence[str], partitions: Collection[str]
) -> list[str]:
    return [
        folder for folder in folders if _parse_partition_value(folder) not in partitions
    ]
