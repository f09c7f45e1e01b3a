"""Membership overlap between indexes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.indexes.membership import (
    get_holdings,
    get_members,
    get_snapshots,
    with_client,
)
from indexwarden.operators.similar_sets import find_similar_sets
from indexwarden.settings import OPEN
from indexwarden.sources.tables import Tables

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def estimate_security_coverage(tables: Tables) -> DataFrame:
    """Count holdings and estimate distinct securities by client, by day, by both and overall.

    One HyperLogLog sketch is built per client and day; the three rollups merge those sketches.
    """
    snapshots = with_client(
        tables, get_snapshots(tables).where(F.col("snapshot_day").isNotNull())
    )
    sketches = (
        get_holdings(tables, snapshots, "client_id", "snapshot_day")
        .where(F.col("security_id").isNotNull())
        .groupBy("client_id", "snapshot_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("security_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    level = F.get(
        F.lit(["client_day", "client", "day", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("client_id", "snapshot_day")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_securities"),
        )
        .select("level", "client_id", "snapshot_day", "n_rows", "n_securities")
    )


def find_similar_configs(
    tables: Tables, as_of: date, min_similarity: float = 0.8
) -> DataFrame:
    """Find config pairs whose listings have a Jaccard similarity of at least `min_similarity`."""
    opens = get_snapshots(tables, [OPEN], as_of)
    members = get_members(tables, opens, F.col("config_id").alias("timespan_config"))
    pairs = find_similar_sets(members, "timespan_config", "listing_id", min_similarity)
    return pairs.withColumnsRenamed({"owner_a": "config_a", "owner_b": "config_b"})
