"""History tables filtered to the rows that one day's checks need, materialized once for reuse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.indexes.membership import get_members, get_snapshots
from indexwarden.master import catalog
from indexwarden.operators.frames import run_concurrently
from indexwarden.operators.validity import ends_on_or_after
from indexwarden.settings import FIXING, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize


class DayTables(Tables):
    """Tables with the histories replaced by one day's subsets; `whole` holds the full tables."""

    def __init__(self, full_tables: Tables, **subsets: DataFrame):
        super().__init__(
            full_tables.spark, partial(getattr, full_tables.replacing(**subsets))
        )
        self.whole = full_tables

    def verify(self, *names: str) -> None:
        """Validate the source tables; subsets have all declared columns even if a source does not."""
        self.whole.verify(*names)


def materialize_day_tables(
    tables: Tables, as_of: date, settings: Settings
) -> DayTables:
    """Materialize the day's snapshots, in-scope fixings, their members and unexpired master rows.

    Checks read these instead of the full histories. A `DayTables` input is returned unchanged.
    """
    if isinstance(tables, DayTables):
        return tables
    day = F.col("snapshot_day")
    is_fixing_in_scope = (F.col("type") == FIXING) & (
        day >= day_literal(settings.fixings.since)
    )
    snapshots = get_snapshots(tables).where(
        (day == day_literal(as_of)) | is_fixing_in_scope
    )
    is_used = ends_on_or_after(as_of) & F.col("name").isin(
        catalog.get_attribute_names()
    )
    subsets = {
        "index_timespans": snapshots.withColumnRenamed("snapshot_day", "valid_from"),
        "timespan_members": get_members(tables, snapshots),
        "master_attributes": tables.master_attributes.where(
            is_used
        ).sortWithinPartitions("name"),
    }
    materialized_dfs = run_concurrently(
        tables.spark, lambda name: materialize(subsets[name], name), subsets
    )
    return DayTables(tables, **dict(zip(subsets, materialized_dfs)))


def get_full_tables(tables: Tables) -> Tables:
    """Return the tables with their full history, unwrapping `DayTables` if needed."""
    return tables.whole if isinstance(tables, DayTables) else tables
