"""JDBC extraction of the input tables, so that checks put no load on the live databases.

Configure a database NAME with the session settings `spark.indexwarden.jdbc.NAME.OPTION`, where
OPTION is any of Spark's JDBC options, such as `url`, `user` and `password`.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indexwarden.functions.dates import day_literal
from indexwarden.operators.frames import union_all
from indexwarden.sources.schemas import SCHEMAS
from indexwarden.storage.job_runs import JobRun
from indexwarden.storage.scratch import new_scratch_path

SETTINGS_PREFIX = "spark.indexwarden.jdbc"
EXTRACT_JOB = "extract"


@dataclass(frozen=True)
class Database:
    """JDBC connection options and load limits for a source database."""

    options: Mapping[str, str] = field(repr=False)
    max_connections: int = 8
    rows_per_range: int = 1_000_000

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Load the named database's options from Spark conf; `numPartitions` caps connections."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise KeyError(f"{prefix}url is not set")
        max_connections = int(options.pop("numPartitions", cls.max_connections))
        return cls(options, max_connections)

    def read_in_waves(
        self, spark: SparkSession, source: str, partition_column: str
    ) -> list[DataFrame]:
        """Split a table, view or aliased subquery into batches to be read sequentially.

        Each partition covers a range of the numeric or date `partition_column` and averages
        `rows_per_range` rows, so a task retry rereads only that range. A batch has at most
        `max_connections` partitions. Rows where the column is null or outside the bounds queried
        here are also read.
        """
        bounds_query = f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi, COUNT(*) AS n FROM {source}"
        lower_bound, upper_bound, n_rows = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        predicates = _build_range_predicates(
            partition_column,
            lower_bound,
            upper_bound,
            math.ceil(n_rows / self.rows_per_range),
        )
        offsets = range(0, len(predicates), self.max_connections)
        batches = [
            predicates[offset : offset + self.max_connections] for offset in offsets
        ]
        return [
            self._reader(spark).jdbc(self.options["url"], source, predicates=batch)
            for batch in batches
        ]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            preferTimestampNTZ=True, fetchsize=10_000
        )
        return reader.options(**self.options)


@dataclass(frozen=True)
class SourceTable:
    """Source database and extraction settings for an input table.

    `source` is the table, view or aliased subquery to read if it differs from `table`, such as
    `ticks.runs` or `(SELECT ...) AS runs`. Extracted files are sorted by `sort_by`, the column the
    checks filter on, so scans can skip most row groups. A struct column is read from a separate
    detail table joined on `split_by`: `detail_source`, or `TABLE_COLUMN` by default.
    """

    table: str
    database: str
    split_by: str
    sort_by: str
    source: str | None = None
    detail_source: str | None = None


SOURCE_TABLES = (
    SourceTable("import_runs", "index", split_by="id", sort_by="end_time"),
    SourceTable(
        "index_variations", "index", split_by="variation_id", sort_by="client_id"
    ),
    SourceTable(
        "index_timespans", "index", split_by="timespan_id", sort_by="valid_from"
    ),
    SourceTable(
        "timespan_members", "index", split_by="listing_id", sort_by="timespan_id"
    ),
    SourceTable("listings", "index", split_by="listing_id", sort_by="security_type"),
    SourceTable(
        "config_listings", "index", split_by="listing_id", sort_by="price_type"
    ),
    SourceTable("master_attributes", "index", split_by="entity_id", sort_by="name"),
    SourceTable(
        "provider_actions", "index", split_by="provider_event_id", sort_by="provider_id"
    ),
    SourceTable(
        "booked_actions", "index", split_by="action_id", sort_by="effective_date"
    ),
    SourceTable("static_data", "index", split_by="stock_exchange_id", sort_by="kind"),
    SourceTable("sector_facts", "provider", split_by="fact_date", sort_by="fact_date"),
)


def extract_tables(
    spark: SparkSession,
    as_of: date,
    out_dir: str,
    origins: Sequence[SourceTable] = SOURCE_TABLES,
) -> DataFrame:
    """Extract the tables to a dated folder for `Tables.from_folder` and return their row counts.

    Tables are extracted sequentially to respect each database's connection limit. The folder is
    committed as that date's extract only after every table has been written.
    """
    databases = {
        spec.database: Database.from_settings(spark, spec.database) for spec in origins
    }
    run = JobRun.start(spark, out_dir, EXTRACT_JOB, as_of)
    count_dfs = []
    for spec in origins:
        batches = _read_with_declared_schema(spark, databases[spec.database], spec)
        extracted_df = _materialize_parts(batches, run.path(f"{spec.table}.parquet"))
        count_dfs.append(
            extracted_df.agg(
                F.lit(spec.table).alias("table_name"),
                F.lit(spec.database).alias("database"),
                day_literal(as_of).alias("as_of"),
                F.count("*").alias("n_rows"),
            )
        )
    manifest_df = run.write("manifest", union_all(count_dfs))
    run.finish()
    return manifest_df


def _build_range_predicates(
    column: str, lower_bound, upper_bound, n_ranges: int
) -> list[str]:
    """Build SQL predicates for equal-width ranges, such that every row matches exactly one."""
    if lower_bound == upper_bound or n_ranges < 2:
        return ["1 = 1"]
    boundaries = sorted(
        {
            lower_bound + (upper_bound - lower_bound) * i // n_ranges
            for i in range(1, n_ranges)
        }
    )
    boundaries = [
        f"'{boundary}'" if isinstance(boundary, date) else str(boundary)
        for boundary in boundaries
    ]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {stop}"
        for start, stop in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _read_with_declared_schema(
    spark: SparkSession, database: Database, spec: SourceTable
) -> list[DataFrame]:
    """Read a table in batches, cast to its declared schema and sorted within partitions."""
    schema = StructType.fromDDL(SCHEMAS[spec.table])
    key_column = spec.split_by
    batches = database.read_in_waves(spark, spec.source or spec.table, key_column)
    for column in schema:
        if isinstance(column.dataType, StructType):
            detail_source = spec.detail_source or f"{spec.table}_{column.name}"
            parent_df, detail_df = (
                _materialize_parts(source_batches, new_scratch_path(spark, "extract"))
                for source_batches in (
                    batches,
                    database.read_in_waves(spark, detail_source, key_column),
                )
            )
            detail_struct = F.struct(*column.dataType.names).alias(column.name)
            batches = [
                parent_df.join(
                    detail_df.select(key_column, detail_struct), key_column, "left"
                )
            ]
    columns = [F.col(c.name).cast(c.dataType).alias(c.name) for c in schema]
    return [
        batch_df.select(*columns).sortWithinPartitions(spec.sort_by)
        for batch_df in batches
    ]


def _materialize_parts(batches: Sequence[DataFrame], path: str) -> DataFrame:
    for batch_df in batches:
        batch_df.write.mode("append").parquet(path)
    return batches[0].sparkSession.read.schema(batches[0].schema).parquet(path)
