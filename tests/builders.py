"""Build small input tables from dictionaries. Omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexwarden import Tables
from indexwarden.settings import DEFAULT_AS_OF
from indexwarden.sources.schemas import SCHEMAS

T = DEFAULT_AS_OF
OPEN_END = date.max
HEADER = "ISIN;RIC;ConstituentName;CorpActionType;CorpActionCategory;Status;EffectiveDate;Comment"


def day(offset: int) -> date:
    """Return the date `offset` days after the as-of date T (a Wednesday)."""
    return T + timedelta(days=offset)


def at(**timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from midnight on T."""
    return datetime(T.year, T.month, T.day) + timedelta(**timedelta_kwargs)


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    converted_rows = []
    for row in rows:
        assert set(row) <= set(arrow_schema.names), row
        converted_rows.append(
            {
                **row,
                **{
                    k: Decimal(row[k])
                    for k in decimal_columns
                    if row.get(k) is not None
                },
            }
        )
    return pa.Table.from_pylist(converted_rows, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table([dict(zip(columns, r)) for r in rows], schema), schema
    )


def make_tables(spark: SparkSession, **rows_by_table: Iterable[Mapping]) -> Tables:
    dfs = {
        name: spark.createDataFrame(
            make_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name]
        )
        for name, rows in rows_by_table.items()
    }
    return Tables.from_frames(spark, **dfs)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def attribute(
    attr, entity_id: int, value, start=date(2020, 1, 1), end=OPEN_END, source=1
) -> dict:
    """Build a `master_attributes` row for a catalog attribute."""
    return {
        "entity_type": attr.entity_type,
        "entity_id": entity_id,
        "name": attr.name,
        "provider_query_id": source,
        attr.stored_in: value,
        "valid_from": start,
        "valid_to": end,
    }


def import_run(
    run_id: int, end: datetime | None, status="success", **overrides
) -> dict:
    return {
        "id": run_id,
        "start_time": end,
        "end_time": end,
        "status": status,
        **overrides,
    }


def timespan(timespan_id: int, variation_id, kind="Open", on=T, config_id=1) -> dict:
    return {
        "timespan_id": timespan_id,
        "variation_id": variation_id,
        "config_id": config_id,
        "valid_from": on,
        "type": kind,
    }


def drop_file(path: str, content: str) -> dict:
    return {"file_path": path, "modified_at": at(), "content": content}


def action_file(feed: str, file_date: date, *lines: str) -> dict:
    content = "".join(f"{line}\n" for line in (HEADER, *lines))
    return drop_file(f"actions/{feed}/corporateactions-{file_date}.csv", content)
