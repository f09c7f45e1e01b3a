"""Data quality checks for malformed, shared and placeholder identifiers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.identifiers import isin_problem, sedol_problem
from indexwarden.functions.text import is_blank
from indexwarden.master import catalog
from indexwarden.master.catalog import ISIN, RIC, SEDOL
from indexwarden.operators.attributes import filter_by_attributes
from indexwarden.operators.graphs import connected_components
from indexwarden.operators.grouping import find_heavy_hitters
from indexwarden.operators.joins import lookup, semi_join
from indexwarden.operators.periods import find_shared_periods
from indexwarden.operators.validity import valid_on
from indexwarden.sources.tables import Tables

PLACEHOLDER = "N/A"

IDENTIFIERS = (
    ISIN,
    SEDOL,
    RIC,
    catalog.TERMINAL_TICKER,
    catalog.PROVIDER_SYMBOL,
    catalog.SHARE_CLASS_ID,
    catalog.COMPANY_ID,
)


def find_format_errors(master: DataFrame, as_of: date) -> DataFrame:
    """Return ISINs and SEDOLs in effect on `as_of` that have an invalid format or check digit."""
    identifier = F.col("identifier")
    problem = F.when(F.col("name") == ISIN.name, isin_problem(identifier)).otherwise(
        sedol_problem(identifier)
    )
    return (
        _with_identifier(
            filter_by_attributes(master.where(valid_on(as_of)), [ISIN, SEDOL])
        )
        .select("name", "entity_id", "identifier", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def find_collisions(master: DataFrame) -> DataFrame:
    """Return the date ranges in which multiple entities shared an ISIN, RIC or SEDOL."""
    identifiers = _with_identifier(filter_by_attributes(master, [ISIN, RIC, SEDOL]))
    return find_shared_periods(identifiers, ["name", "identifier"], holder="entity_id")


def find_frequent_values(master: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return likely placeholders: values in more than `min_share` of an identifier type's rows."""
    rows = master.where(
        F.col("name").isin([attribute.name for attribute in IDENTIFIERS])
    )
    return find_heavy_hitters(
        _with_identifier(rows), "name", "identifier", min_share
    ).select("name", "identifier", F.col("n_rows").alias("n_estimate"), "n_total")


def build_identity_clusters(tables: Tables) -> DataFrame:
    """Cluster securities into connected components by the ISINs and SEDOLs they ever shared.

    Securities that share an identifier each get an edge to the lowest security ID among them,
    so the edge count grows linearly rather than quadratically for a widely shared identifier.
    """
    listings = tables.listings.select("listing_id", "security_id")
    securities = listings.select("security_id").distinct()
    master = tables.master_attributes.where(
        ~is_blank(F.col("string_value")) & (F.col("string_value") != PLACEHOLDER)
    )
    isins = semi_join(ISIN.rows(master, "name"), listings, "security_id")
    sedols = SEDOL.rows(master, "name").join(listings, "listing_id")
    identifiers = isins.select(
        "security_id", "name", F.col("isin").alias("identifier")
    ).union(sedols.select("security_id", "name", "sedol"))
    shared_identifiers = (
        identifiers.groupBy("name", "identifier")
        .agg(
            F.min("security_id").alias("lowest"), F.max("security_id").alias("highest")
        )
        .where(F.col("lowest") < F.col("highest"))
    )
    edges = lookup(identifiers, shared_identifiers, ["name", "identifier"], "inner")
    components = connected_components(edges, "security_id", "lowest").toDF(
        "security_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = securities.join(components, "security_id", "left").select(
        "security_id", F.coalesce("cluster_id", "security_id").alias("cluster_id")
    )
    return lookup(clustered, cluster_sizes, ["cluster_id"]).select(
        "security_id",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _with_identifier(df: DataFrame) -> DataFrame:
    non_null = df.where(F.col("string_value").isNotNull())
    return non_null.withColumnRenamed("string_value", "identifier")
