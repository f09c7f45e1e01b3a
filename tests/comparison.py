"""Helpers for comparing query results with their reference SQL definitions."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.definitions import load_sql_definition
from indexwarden.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_reference(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> int:
    """Assert that the schema and rows match the reference SQL, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_definition(query_name))
        expected_types = [
            SPARK_TYPES[str(column_type)] for column_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_rows_distributed(df: DataFrame, expected_count: int) -> None:
    """Assert the total row count and that every partition holds fewer than half of the rows."""
    partition_counts = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == expected_count > 2 * max(partition_counts)


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the columns of each shuffle in the initial physical plan, excluding cached plans."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    exchange_columns = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            exchange_columns.append(list(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return exchange_columns
