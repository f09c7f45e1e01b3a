"""Daily reconciliation of sector data between the security master and the provider."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.functions.logic import is_true
from indexwarden.indexes.membership import get_client_securities
from indexwarden.master.catalog import ECONOMY_ID, ECONOMY_NAME, ISIN
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.attributes import with_attributes
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import lookup
from indexwarden.operators.reconcile import Comparison, reconcile
from indexwarden.settings import DEFAULTS, SectorRules, Settings
from indexwarden.sources.tables import Tables

# Ordering columns for deduplication: the last fact per ISIN is the provider's current record.
FACT_ORDER = ("fact_date", "econ_num", "econ_name")

COMPARISONS = (
    Comparison("name_match", "master_name", "provider_name", nulls_agree=True),
    Comparison("num_match", "master_num", "provider_num"),
)


def is_fresh(as_of: date, rules: SectorRules) -> Column:
    """Return a predicate for facts that are at most `rules.fresh_days` days old on `as_of`."""
    return F.col("fact_date") >= day_literal(as_of - timedelta(days=rules.fresh_days))


def filter_valid_facts(facts_df: DataFrame) -> DataFrame:
    """Return the facts with a non-null ISIN and fact date."""
    return facts_df.where(F.col("isin").isNotNull() & F.col("fact_date").isNotNull())


def get_latest_facts(
    facts_df: DataFrame, as_of: date, rules: SectorRules = DEFAULTS.sectors
) -> DataFrame:
    """Return the latest fact per ISIN, flagging stale facts and conflicting codes on that date."""
    negated_code = (-F.col("econ_num").cast("bigint")).alias("negated")
    min_code_on_latest_date = -F.max(F.struct("fact_date", negated_code))["negated"]
    latest_df = get_latest_per_key(
        filter_valid_facts(facts_df),
        ["isin"],
        FACT_ORDER,
        min_code_on_latest_date.alias("lowest_num"),
    )
    return latest_df.select(
        "isin",
        *FACT_ORDER,
        (~is_fresh(as_of, rules)).alias("stale"),
        is_true(F.col("lowest_num") < F.col("econ_num")).alias("conflicting"),
    )


def compare_client_sectors(
    tables: Tables,
    as_of: date,
    settings: Settings = DEFAULTS,
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Compare the master sector of each client security with the provider's latest fresh fact.

    Securities with no master history are excluded, and conflicting master values produce one row
    each. If `tables` holds only a subset of the master, pass the full history as `history_df`.
    """
    history_df = tables.master_attributes if history_df is None else history_df
    known_ids_df = (
        history_df.where(F.col("entity_type") == ISIN.entity_type)
        .select(F.col("entity_id").alias("security_id"))
        .distinct()
    )
    securities_df = get_client_securities(tables, as_of, settings.client_id).join(
        known_ids_df, "security_id"
    )
    master_df = with_attributes(
        securities_df,
        get_master_snapshot(tables, as_of),
        [ISIN, ECONOMY_ID, ECONOMY_NAME],
    )
    master_df = master_df.toDF("security_id", "isin", "master_num", "master_name")

    fresh_df = filter_valid_facts(tables.sector_facts).where(
        is_fresh(as_of, settings.sectors)
    )
    provider_df = get_latest_per_key(fresh_df, ["isin"], FACT_ORDER)
    provider_df = provider_df.toDF("isin", "fact_date", "provider_num", "provider_name")

    string_columns = ["isin", "master_name", "provider_name"]
    return reconcile(
        master_df, provider_df, ["isin"], COMPARISONS, stripped=string_columns
    ).select(
        *master_df.columns,
        "fact_date",
        "provider_num",
        "provider_name",
        "name_match",
        "num_match",
    )


def get_sector_code_ranges(master_df: DataFrame) -> DataFrame:
    """Return the `lowest` and `highest` master sector code for each security."""
    return (
        ECONOMY_ID.rows(master_df)
        .groupBy("security_id")
        .agg(F.min("economy_id").alias("lowest"), F.max("economy_id").alias("highest"))
    )


def compare_sectors_two_way(
    tables: Tables, as_of: date, rules: SectorRules = DEFAULTS.sectors
) -> DataFrame:
    """Full outer join master and fresh provider sector codes on ISIN, adding a match `state`."""
    snapshot_df = get_master_snapshot(tables, as_of)
    master_df = (
        lookup(
            ISIN.values(snapshot_df).dropna(),
            get_sector_code_ranges(snapshot_df),
            ["security_id"],
        )
        .groupBy("isin")
        .agg(
            F.count("*").alias("n_securities"),
            F.min("lowest").alias("master_min"),
            F.max("highest").alias("master_max"),
        )
    )
    fresh_df = filter_valid_facts(tables.sector_facts).where(is_fresh(as_of, rules))
    provider_df = get_latest_per_key(fresh_df, ["isin"], ["fact_date", "econ_num"])

    provider_code = F.col("econ_num")
    state = (
        F.when(F.col("fact_date").isNull(), "master_only")
        .when(F.col("n_securities").isNull(), "provider_only")
        .when(F.col("master_min").isNull() | provider_code.isNull(), "no_code")
        .when(
            (F.col("master_min") == provider_code)
            & (F.col("master_max") == provider_code),
            "match",
        )
        .otherwise("mismatch")
    )
    return (
        master_df.join(provider_df, "isin", "full")
        .withColumn("state", state)
        .withColumnRenamed("econ_num", "provider_num")
        .fillna({"n_securities": 0})
    )
