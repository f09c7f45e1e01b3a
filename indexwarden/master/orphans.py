"""Find orphaned foreign keys, whose rows the daily checks' inner joins would silently drop."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.operators.frames import union_all
from indexwarden.sources.tables import Tables


class ForeignKey(NamedTuple):
    """A constraint that values of `expression` in `table` exist in the parent table's `key`."""

    name: str
    table: str
    expression: str
    key: str


KEY_TABLES = {
    "timespan_id": "index_timespans",
    "variation_id": "index_variations",
    "listing_id": "listings",
    "security_id": "listings",
}

FOREIGN_KEYS = (
    ForeignKey("member_timespan", "timespan_members", "timespan_id", "timespan_id"),
    ForeignKey("member_listing", "timespan_members", "listing_id", "listing_id"),
    ForeignKey("member_security", "timespan_members", "security_id", "security_id"),
    ForeignKey("config_listing", "config_listings", "listing_id", "listing_id"),
    ForeignKey("action_security", "booked_actions", "security_id", "security_id"),
    ForeignKey("timespan_variation", "index_timespans", "variation_id", "variation_id"),
    ForeignKey(
        "attribute_listing",
        "master_attributes",
        "CASE WHEN entity_type = 'listing' THEN entity_id END",
        "listing_id",
    ),
)


def find_orphans(tables: Tables) -> DataFrame:
    """Count orphaned rows per `relation` and `missing_id`.

    Each child table is scanned once and aggregated to counts per ID before a single anti-join.
    """
    child_tables = dict.fromkeys(fk.table for fk in FOREIGN_KEYS)
    fk_values = union_all(
        _extract_foreign_key_values(tables, table) for table in child_tables
    )
    fk_counts = (
        fk_values.dropna().groupBy("relation", "id").agg(F.count("*").alias("n_rows"))
    )
    parent_keys = union_all(
        getattr(tables, table).select(F.lit(key).alias("key"), F.col(key).alias("id"))
        for key, table in KEY_TABLES.items()
    )
    return (
        fk_counts.withColumn(
            "key", F.get(F.lit([fk.key for fk in FOREIGN_KEYS]), "relation")
        )
        .join(parent_keys.distinct(), ["key", "id"], "left_anti")
        .select(
            F.get(F.lit([fk.name for fk in FOREIGN_KEYS]), "relation").alias(
                "relation"
            ),
            F.col("id").alias("missing_id"),
            "n_rows",
        )
    )


def _extract_foreign_key_values(tables: Tables, table: str) -> DataFrame:
    """Return a table's foreign key values, each with its constraint's index in `FOREIGN_KEYS`."""
    fk_structs = [
        F.struct(F.lit(index).alias("relation"), F.expr(fk.expression).alias("id"))
        for index, fk in enumerate(FOREIGN_KEYS)
        if fk.table == table
    ]
    return getattr(tables, table).select(F.inline(F.array(*fk_structs)))
