"""Storage-independent access to the input tables used by the checks."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexwarden.operators.frames import create_empty_df, run_concurrently
from indexwarden.sources.drop_folder import read_drop_folder
from indexwarden.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or has a type mismatch."""


class Tables:
    """Input tables exposed as attributes and loaded lazily on access."""

    import_runs: DataFrame
    index_variations: DataFrame
    index_timespans: DataFrame
    timespan_members: DataFrame
    listings: DataFrame
    config_listings: DataFrame
    master_attributes: DataFrame
    provider_actions: DataFrame
    booked_actions: DataFrame
    sector_facts: DataFrame
    drop_files: DataFrame
    static_data: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        stored_schema: Callable[[str], StructType] | None = None,
    ):
        self.spark = spark
        self._open_table = open_table
        self._stored_schema = stored_schema or (lambda name: open_table(name).schema)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Load tables from `FOLDER/NAME.parquet`, each a single file or a folder of files."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
            lambda name: spark.read.parquet(f"{folder}/{name}.parquet").schema,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Tables":
        """Load tables or views registered in the catalog as `NAMESPACE.NAME`."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> "Tables":
        """Create an instance from the given DataFrames; all other tables are empty."""
        empty_tables = cls(
            spark,
            lambda name: create_empty_df(spark, StructType.fromDDL(SCHEMAS[name])),
        )
        return empty_tables.replacing(**dfs)

    def taking(self, names: str | Collection[str], source: "Tables") -> "Tables":
        """Return a copy that loads the named tables from `source`."""
        names = {names} if isinstance(names, str) else set(names)
        if unknown_names := names - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown_names)}")
        return Tables(
            self.spark,
            lambda name: (source if name in names else self)._open_table(name),
            lambda name: (source if name in names else self)._stored_schema(name),
        )

    def replacing(self, **dfs: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return self.taking(dfs, Tables(self.spark, dfs.get))

    def with_drop_folder(self, folder: str | None, file_glob: str = "*") -> "Tables":
        """Return a copy that reads `drop_files` from a live folder, or `self` if none is given."""
        if folder is None:
            return self
        live_tables = Tables(
            self.spark, lambda _: read_drop_folder(self.spark, folder, file_glob)
        )
        return self.taking("drop_files", live_tables)

    def verify(self, *names: str) -> None:
        """Raise `SchemaError` unless the named tables have all declared columns and types.

        A column missing from a Parquet file reads as null, which could let a check pass silently.
        """
        errors = []
        for name, schema in zip(
            names, run_concurrently(self.spark, self._stored_schema, names)
        ):
            actual_types = {
                field.name: field.dataType.simpleString() for field in schema
            }
            for field in StructType.fromDDL(SCHEMAS[name]):
                actual = actual_types.get(field.name, "missing")
                expected = field.dataType.simpleString()
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self._open_table(name)
